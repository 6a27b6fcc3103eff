"""Reports on actions and products."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.functions.measures import count_action, percent, percent_or_zero
from shelfsense.functions.weights import action_weight
from shelfsense.operators.distributions import histogram
from shelfsense.operators.ranking import filter_to_top_keys, top_rows
from shelfsense.settings import CART, VIEW

log = logging.getLogger(__name__)


def action_counts(interactions: DataFrame) -> DataFrame:
    """Return the interaction count, percentage of total and rating weight for each action."""
    counts = interactions.groupBy("action").agg(
        F.count("*").alias("total_interactions")
    )
    grand_total = counts.agg(F.sum("total_interactions")).scalar()
    return counts.withColumns(
        {
            "share_pct": percent("total_interactions", grand_total),
            "base_weight": action_weight(),
        }
    )


def product_profiles(interactions: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate interaction counts, distinct users and any additional `measures` per product."""
    return _group_by_product(interactions).agg(
        F.count("*").alias("total_interactions"),
        F.countDistinct("user_uid").alias("unique_users"),
        *measures,
    )


def top_products(interactions: DataFrame, limit: int = 30) -> DataFrame:
    """Return the top products by interaction count, with distinct users and view-to-cart conversion rate."""
    top_interactions = filter_to_top_keys(interactions, "product_id", limit)
    profiles = product_profiles(
        top_interactions,
        count_action(CART).alias("cart_adds"),
        count_action(VIEW).alias("views"),
    )
    top_profiles = top_rows(
        profiles, [F.desc("total_interactions"), "product_id"], limit
    )
    return top_profiles.withColumn(
        "conversion_rate", percent_or_zero("cart_adds", "views")
    )


def best_conversion(
    interactions: DataFrame, limit: int = 20, min_views: int = 10
) -> DataFrame:
    """Return the top products by view-to-cart conversion rate among those with at least `min_views` views."""
    counts = _group_by_product(interactions).agg(
        count_action(VIEW).alias("views"), count_action(CART).alias("cart_adds")
    )
    rates = counts.filter(F.col("views") >= min_views).withColumn(
        "conversion_rate", percent("cart_adds", "views")
    )
    return top_rows(rates, [F.desc("conversion_rate"), "product_id"], limit)


def interaction_histogram(
    interactions: DataFrame, actions: str | Sequence[str] | None = None, bins: int = 50
) -> DataFrame:
    """Build a histogram of interaction counts per product, optionally filtered to `actions`."""
    if actions is not None:
        selected_actions = [actions] if isinstance(actions, str) else list(actions)
        interactions = interactions.filter(F.col("action").isin(selected_actions))
    counts = _group_by_product(interactions).agg(F.count("*").alias("interactions"))
    bin_counts = histogram(counts, "interactions", bins)
    if bin_counts.isEmpty():
        log.warning(
            "no interactions are left for a histogram of actions %s", actions or "all"
        )
    return bin_counts.withColumnRenamed("count", "product_count")


def interaction_histograms(
    interactions: DataFrame, scopes: Mapping[str, Sequence[str] | None], bins: int = 50
) -> DataFrame:
    """Build an `interaction_histogram` for each named action filter and union the results."""
    histograms = [
        interaction_histogram(interactions, actions, bins).select(
            F.lit(scope).alias("scope"), "*"
        )
        for scope, actions in scopes.items()
    ]
    return reduce(DataFrame.union, histograms)


def dataset_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the distinct count of its first column."""
    sizes = [
        df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.countDistinct(df.columns[0]).alias("distinct_ids"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, sizes)


def _group_by_product(interactions: DataFrame):
    return interactions.filter(F.col("product_id").isNotNull()).groupBy("product_id")
