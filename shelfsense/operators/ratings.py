"""Implicit user-product ratings derived from action type and recency.

The production rules skip future timestamps and unknown actions and expect bots to be removed first.
The model study's rules are lenient: every row with a product is rated, and unknown actions get 0.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.errors import InvalidHistoryError
from shelfsense.functions.calendar import utc_iso
from shelfsense.functions.weights import (
    action_weight,
    days_before,
    recency_decay,
    repeat_decay,
)
from shelfsense.operators import catalog
from shelfsense.operators.joins import Lookup
from shelfsense.operators.ranking import by_score, top_per_key, top_rows
from shelfsense.session import materialize
from shelfsense.settings import (
    ACTION_WEIGHTS,
    DECAY_DAYS,
    LIST_SIZE,
    MIN_PRODUCT_INTERACTIONS,
    MIN_USER_INTERACTIONS,
    REPEAT_DECAY,
)

log = logging.getLogger(__name__)

# Thousands of repeats decay a rating close to double underflow; values below this are set to 0.
RATING_EPSILON = 1e-300


def find_violations(
    interactions: DataFrame, as_of: int, *, tallied: bool = False
) -> DataFrame:
    """Return the rows that violate the production rules, flagged `in_future` or `unknown_action`.

    Set `tallied` if the input comes from `tally` and is already flagged.
    """
    flagged = interactions if tallied else _flag_violations(interactions, as_of)
    return flagged.filter(F.col("in_future") | F.col("unknown_action"))


def tally(interactions: DataFrame, as_of: int) -> DataFrame:
    """Count rows by `product_id` (including null) and the two `find_violations` flags."""
    return (
        _flag_violations(interactions, as_of)
        .groupBy("product_id", "in_future", "unknown_action")
        .count()
    )


def validate_history(
    interactions: DataFrame, as_of: int, strict: bool = False, *, tallied: bool = False
) -> dict[str, int]:
    """Count violations and warn about any, or raise if `strict`. Set `tallied` for input from `tally`."""
    row_count = F.col("count") if tallied else F.lit(1)
    totals = (
        F.sum(F.when(F.col(flag), row_count))
        for flag in ("in_future", "unknown_action")
    )
    future_count, unknown_count = (
        total or 0
        for total in find_violations(interactions, as_of, tallied=tallied)
        .agg(*totals)
        .first()
    )
    if future_count or unknown_count:
        message = f"{future_count} rows lie after {as_of} and {unknown_count} have an unknown action"
        if strict:
            raise InvalidHistoryError(message)
        log.warning("%s; they are not rated", message)
    return {"future_rows": future_count, "unknown_action_rows": unknown_count}


def compute_ratings_lenient(
    interactions: DataFrame, as_of: int, decay_days: float = DECAY_DAYS
) -> DataFrame:
    """Return all rows with a product, adding `base_weight`, `days_ago` and a time-decayed `rating`."""
    weight = F.col("base_weight")
    decayed = F.when(
        weight > 0, weight * recency_decay(F.col("days_ago"), decay_days)
    ).otherwise(0.0)
    return (
        interactions.filter(F.col("product_id").isNotNull())
        .withColumns({"base_weight": action_weight(), "days_ago": days_before(as_of)})
        .withColumn("rating", decayed)
    )


def compute_ratings(
    interactions: DataFrame, as_of: int, decay_days: float = DECAY_DAYS
) -> DataFrame:
    """Apply `compute_ratings_lenient` after dropping future timestamps and unknown actions."""
    valid = interactions.filter((F.col("created") <= as_of) & _is_known_action())
    return compute_ratings_lenient(valid, as_of, decay_days)


def pair_ratings(
    rated: DataFrame,
    repeat_factor: float = REPEAT_DECAY,
    negligible: float = RATING_EPSILON,
) -> DataFrame:
    """Aggregate ratings by user and product and discount repeats. Supports streaming DataFrames."""
    pairs = rated.groupBy("user_uid", "product_id").agg(
        F.count("*").alias("interaction_count"),
        F.sum("rating").alias("total_rating"),
        F.min("created").alias("first_seen"),
    )
    return discount_repeats(pairs, repeat_factor, negligible)


def discount_repeats(
    pairs: DataFrame,
    repeat_factor: float = REPEAT_DECAY,
    negligible: float = RATING_EPSILON,
) -> DataFrame:
    """Add `rating`, the pair's `total_rating` decayed according to its `interaction_count`."""
    rating = F.col("total_rating") * repeat_decay(
        F.col("interaction_count"), repeat_factor
    )
    return pairs.withColumn(
        "rating", F.when(rating < negligible, 0.0).otherwise(rating)
    )


def active_keys(df: DataFrame, key: str, activity: Column, min_activity: int) -> Lookup:
    """Build a lookup of the `key` values whose `activity` aggregate is at least `min_activity`."""
    totals = df.groupBy(key).agg(activity.alias("activity"))
    return Lookup(
        totals.filter(F.col("activity") >= min_activity), key, frequency="activity"
    )


def rating_matrix(
    humans: DataFrame,
    as_of: int,
    min_user: int = MIN_USER_INTERACTIONS,
    min_product: int = MIN_PRODUCT_INTERACTIONS,
) -> DataFrame:
    """Build the production matrix from pairs whose user and product meet the interaction thresholds.

    Both counts are taken before either filter is applied. `humans` excludes bots, so there is no
    user skew and a single shuffle by user serves both the pair aggregation and the user totals.
    """
    total_interactions = F.sum("interaction_count")
    pairs = pair_ratings(
        compute_ratings(humans, as_of).repartition("user_uid"), negligible=0.0
    )
    columns = ["user_uid", "product_id", "interaction_count", "rating"]
    is_active = total_interactions.over(Window.partitionBy("user_uid")) >= min_user
    pairs = materialize(pairs.select(*columns, is_active.alias("user_is_active")))
    products = active_keys(pairs, "product_id", total_interactions, min_product)
    active_pairs = products.join_to(
        pairs.filter("user_is_active").select(columns), "left_semi"
    )
    # The matrix is read several times. A broadcast semi join is cheap to recompute, but a shuffle join isn't.
    return active_pairs if products.is_small else materialize(active_pairs)


def study_ratings(
    interactions: DataFrame,
    as_of: int,
    min_user: int = MIN_USER_INTERACTIONS,
    min_product: int = MIN_PRODUCT_INTERACTIONS,
) -> DataFrame:
    """Build the model study's matrix, including bots, with each pair's `first_seen` timestamp."""
    pairs = materialize(pair_ratings(compute_ratings_lenient(interactions, as_of)))
    users = active_keys(pairs, "user_uid", F.sum("interaction_count"), min_user)
    products = active_keys(pairs, "product_id", F.sum("interaction_count"), min_product)
    return users.join_to(products.join_to(pairs, "left_semi"), "left_semi")


def top_products_overall(
    matrix: DataFrame, products: DataFrame, size: int = LIST_SIZE
) -> DataFrame:
    """Return the top available products by total rating, the fallback list for cold-start users."""
    scores = matrix.groupBy("product_id").agg(F.sum("rating").alias("score"))
    candidates = scores.join(catalog.available(products), "product_id")
    top_products = top_rows(candidates, by_score("score", "product_id"), size)
    return top_products.select("rank", "product_id", "title", "score")


def explain_top_products(
    rated: DataFrame, num_products: int = 10, rows_per_product: int = 5
) -> DataFrame:
    """Return the latest rated interactions for each of the highest-rated products."""
    totals = rated.groupBy("product_id").agg(F.sum("rating").alias("total_rating"))
    top_products = top_rows(
        totals, by_score("total_rating", "product_id"), num_products, "product_rank"
    )
    newest_first = [F.desc("created"), F.desc("id"), "user_uid", "action"]
    top_product_rows = rated.join(F.broadcast(top_products), "product_id")
    return top_per_key(
        top_product_rows, ["product_id"], newest_first, rows_per_product, "row_rank"
    ).select(
        "product_rank",
        "row_rank",
        "product_id",
        "total_rating",
        "user_uid",
        "action",
        utc_iso().alias("created_iso"),
        "base_weight",
        "days_ago",
        "rating",
    )


def stage_summary(rated: DataFrame) -> DataFrame:
    """Return the count, mean, min and max of each row-level and pair-level rating measure."""
    row_measures = {
        "base_weight": "base_weight",
        "days_since": "days_ago",
        "individual_rating": "rating",
    }
    pair_measures = {
        name: name for name in ("total_rating", "interaction_count", "rating")
    }
    return _describe(rated, row_measures).union(
        _describe(pair_ratings(rated), pair_measures)
    )


def _describe(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(column).alias("value_count"),
            F.avg(column).alias("mean_value"),
            F.min(column).cast("double").alias("min_value"),
            F.max(column).cast("double").alias("max_value"),
        )
        for measure, column in measures.items()
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def _flag_violations(interactions: DataFrame, as_of: int) -> DataFrame:
    return interactions.withColumns(
        {"in_future": F.col("created") > as_of, "unknown_action": ~_is_known_action()}
    )


def _is_known_action() -> Column:
    return F.col("action").isin(*ACTION_WEIGHTS)
