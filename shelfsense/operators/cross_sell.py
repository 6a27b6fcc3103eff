"""Cross-sell recommendations based on product pair weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.functions.measures import percent
from shelfsense.operators import catalog
from shelfsense.operators.joins import Lookup
from shelfsense.operators.ranking import by_score, top_per_key, top_rows
from shelfsense.settings import LIST_SIZE, MIN_PAIR_WEIGHT
from shelfsense.sources.schemas import TARGET_PRODUCT_COL, SOURCE_PRODUCT_COL


def top_offers(
    pairs: DataFrame,
    products: DataFrame,
    size: int = LIST_SIZE,
    min_weight: float = MIN_PAIR_WEIGHT,
    *,
    stored_weights: bool = False,
) -> DataFrame:
    """Return each product's top available recommendations as `(product_id, rank, recommended_id, score)`.

    The source product need not be available. Recomputed weights are compared to nine decimal
    places; with `stored_weights`, they are stable across runs and are compared exactly.
    """
    eligible_pairs = pairs.filter(
        (F.col("interaction_weight") > min_weight)
        & (F.col(SOURCE_PRODUCT_COL) != F.col(TARGET_PRODUCT_COL))
    )
    candidates = eligible_pairs.select(
        F.col(SOURCE_PRODUCT_COL).alias("product_id"),
        F.col(TARGET_PRODUCT_COL).alias("recommended_id"),
        F.col("interaction_weight").alias("score"),
    )
    available_ids = catalog.available(products).select(
        F.col("product_id").alias("recommended_id")
    )
    candidates = Lookup(available_ids, "recommended_id").join_to(
        candidates, "left_semi"
    )
    exact_order = [F.desc("score"), "recommended_id"]
    order = exact_order if stored_weights else by_score("score", "recommended_id")
    top_candidates = top_per_key(candidates, ["product_id"], order, size)
    return top_candidates.select("product_id", "rank", "recommended_id", "score")


def hit_rate(offers: DataFrame, evaluation_pairs: DataFrame) -> DataFrame:
    """Evaluate `offers` against session pairs from a later period and return one row of metrics.

    `pairs` counts pairs of different products, `covered_pairs` those whose source product has offers,
    and `hits` those whose target is among the offers. Misses contribute 0 to the mean reciprocal rank.
    """
    pair_counts = (
        evaluation_pairs.filter(F.col("left_product_id") != F.col("right_product_id"))
        .groupBy(
            F.col("left_product_id").alias("product_id"),
            F.col("right_product_id").alias("recommended_id"),
        )
        .count()
    )
    covered_products = offers.filter(F.col("rank") == 1).select(
        "product_id", F.lit(True).alias("is_covered")
    )
    count = F.col("count")
    per_product = (
        pair_counts.join(offers, ["product_id", "recommended_id"], "left")
        .groupBy("product_id")
        .agg(
            F.sum(count).alias("pairs"),
            F.sum(F.when(F.col("rank").isNotNull(), count)).alias("hits"),
            F.sum(F.coalesce(count / F.col("rank"), F.lit(0.0))).alias(
                "reciprocal_ranks"
            ),
        )
    )
    totals = per_product.join(covered_products, "product_id", "left").agg(
        F.sum("pairs").alias("pairs"),
        F.sum(F.when(F.col("is_covered"), F.col("pairs"))).alias("covered_pairs"),
        F.sum("hits").alias("hits"),
        F.try_divide(F.sum("reciprocal_ranks"), F.sum("pairs")).alias(
            "mean_reciprocal_rank"
        ),
    )
    return totals.fillna(0, ["pairs", "covered_pairs", "hits"]).withColumn(
        "hit_pct", percent("hits", "pairs")
    )


def source_products(pairs: DataFrame) -> DataFrame:
    """Return the distinct source products in `pairs`, each of which gets a recommendation list."""
    return pairs.select(F.col(SOURCE_PRODUCT_COL).alias("product_id")).distinct()


def paired_products(pairs: DataFrame) -> DataFrame:
    """Flag each `product_id` in `pairs` as a source (`is_shown`) and/or target (`is_offered`), in a single pass."""
    unpivoted = F.stack(
        F.lit(2), SOURCE_PRODUCT_COL, F.lit(True), TARGET_PRODUCT_COL, F.lit(False)
    ).alias("product_id", "is_shown")
    return (
        pairs.select(unpivoted)
        .groupBy("product_id")
        .agg(
            F.bool_or("is_shown").alias("is_shown"),
            F.bool_or(~F.col("is_shown")).alias("is_offered"),
        )
    )


def related_products(
    pairs: DataFrame, product_id: int | None, size: int = 30
) -> DataFrame:
    """Return one product's highest-weighted pairs for inspection, without eligibility filters."""
    product_pairs = pairs.filter(
        F.col(SOURCE_PRODUCT_COL) == F.lit(product_id).cast("bigint")
    )
    return top_rows(
        product_pairs, [F.desc("interaction_weight"), TARGET_PRODUCT_COL], size
    )
