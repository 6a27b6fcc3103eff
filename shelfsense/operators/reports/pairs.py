"""Reports on a table of cross-sell pair weights."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.functions.measures import bucket
from shelfsense.operators.ranking import top_rows
from shelfsense.sources.schemas import TARGET_PRODUCT_COL, SOURCE_PRODUCT_COL

WEIGHT = "interaction_weight"

# Lower bounds of weight ranges, with their labels.
_COMMON_RANGES = {
    0: "0-0.1",
    0.1: "0.1-0.5",
    0.5: "0.5-1.0",
    1: "1.0-2.0",
    2: "2.0-5.0",
}
OPEN_RANGES = {**_COMMON_RANGES, 5: "5.0+"}
BOUNDED_RANGES = {**_COMMON_RANGES, 5: "5.0-100.0", 100: "Other"}


def pairs_per_product(pairs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the source products with the most candidates, along with their weight statistics."""
    source_stats = pairs.groupBy(F.col(SOURCE_PRODUCT_COL).alias("product_id")).agg(
        F.count("*").alias("total_recommendations"),
        F.avg(WEIGHT).alias("avg_weight"),
        F.max(WEIGHT).alias("max_weight"),
        F.min(WEIGHT).alias("min_weight"),
    )
    return top_rows(
        source_stats, [F.desc("total_recommendations"), "product_id"], limit
    )


def popular_targets(pairs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the target products recommended for the most source products."""
    target_stats = pairs.groupBy(F.col(TARGET_PRODUCT_COL).alias("product_id")).agg(
        F.count("*").alias("recommended_by_count"),
        F.sum(WEIGHT).alias("total_weight"),
        F.avg(WEIGHT).alias("avg_weight"),
    )
    return top_rows(target_stats, [F.desc("recommended_by_count"), "product_id"], limit)


def weight_stats(pairs: DataFrame) -> DataFrame:
    """Return one row with the count, mean, min and max of all weights."""
    return pairs.agg(
        F.count("*").alias("pair_count"),
        F.avg(WEIGHT).alias("avg_weight"),
        F.min(WEIGHT).alias("min_weight"),
        F.max(WEIGHT).alias("max_weight"),
    )


def weight_buckets(pairs: DataFrame, ranges: Mapping[float, str]) -> DataFrame:
    """Compute the pair count and mean weight per bucket. Weights below every range go to 'Other'."""
    label = F.coalesce(bucket(WEIGHT, ranges), F.lit("Other")).alias("bucket")
    return pairs.groupBy(label).agg(
        F.count("*").alias("pair_count"), F.avg(WEIGHT).alias("avg_weight")
    )
