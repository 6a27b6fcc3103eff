"""Reports on the stored cross-sell pair weights."""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators.reports import pairs
from shelfsense.queries.common import top_n_sql
from shelfsense.sources.tables import read_table


def _weight_buckets_sql(upper_buckets_sql: str) -> str:
    return f"""
    SELECT CASE WHEN w < 1e-1 THEN '0-0.1' WHEN w < 5e-1 THEN '0.1-0.5' WHEN w < 1 THEN '0.5-1.0'
            WHEN w < 2 THEN '1.0-2.0' WHEN w < 5 THEN '2.0-5.0' {upper_buckets_sql} END AS bucket,
        count(*) AS pair_count, avg(w) AS avg_weight
    FROM (SELECT interaction_weight AS w FROM product_pairs) GROUP BY 1"""


def pairs_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products with the most cross-sell candidates."""
    return pairs.pairs_per_product(read_table(spark, data_dir, "product_pairs"))


PAIRS_PER_PRODUCT_SQL = top_n_sql(
    """SELECT product_to_recommend_id AS product_id, count(*) AS total_recommendations,
        avg(interaction_weight) AS avg_weight, max(interaction_weight) AS max_weight,
        min(interaction_weight) AS min_weight
    FROM product_pairs GROUP BY 1""",
    "total_recommendations DESC, product_id",
    20,
)


def popular_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products that appear most often as cross-sell targets."""
    return pairs.popular_targets(read_table(spark, data_dir, "product_pairs"))


POPULAR_TARGETS_SQL = top_n_sql(
    """SELECT product_for_recommendation_id AS product_id, count(*) AS recommended_by_count,
        sum(interaction_weight) AS total_weight, avg(interaction_weight) AS avg_weight
    FROM product_pairs GROUP BY 1""",
    "recommended_by_count DESC, product_id",
    20,
)


def weight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, min and max of all pair weights."""
    return pairs.weight_stats(read_table(spark, data_dir, "product_pairs"))


WEIGHT_STATS_SQL = """
    SELECT count(*) AS pair_count, avg(interaction_weight) AS avg_weight,
        min(interaction_weight) AS min_weight, max(interaction_weight) AS max_weight
    FROM product_pairs"""


def weight_buckets_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pair weights by bucket, with an overflow bucket for weights of 100 or more."""
    return pairs.weight_buckets(
        read_table(spark, data_dir, "product_pairs"), pairs.BOUNDED_RANGES
    )


WEIGHT_BUCKETS_BOUNDED_SQL = _weight_buckets_sql(
    "WHEN w < 100 THEN '5.0-100.0' ELSE 'Other'"
)


def weight_buckets_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pair weights by bucket, with no upper bound on the last bucket."""
    return pairs.weight_buckets(
        read_table(spark, data_dir, "product_pairs"), pairs.OPEN_RANGES
    )


WEIGHT_BUCKETS_OPEN_SQL = _weight_buckets_sql("ELSE '5.0+'")
