"""Reports on previously published recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators import lists
from shelfsense.operators.reports import stores
from shelfsense.queries.common import AS_OF, AVAILABLE_IDS
from shelfsense.sources.tables import read_table


def homepage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the state of their personalized homepage list: current, expired or none."""
    interactions_df = read_table(spark, data_dir, "interactions")
    store_df = read_table(spark, data_dir, "homepage_store")
    return stores.homepage_coverage(interactions_df, store_df, AS_OF)


HOMEPAGE_COVERAGE_SQL = f"""
    SELECT CASE WHEN list_key IS NULL THEN 'none' WHEN expires_at > {AS_OF} THEN 'current' ELSE 'expired' END AS state,
        count(DISTINCT user_uid) AS user_count, count(*) AS total_interactions,
        100 * user_count / (SELECT count(DISTINCT user_uid) FROM interactions) AS user_pct
    FROM interactions LEFT JOIN homepage_store ON user_uid = list_key GROUP BY 1"""


def stale_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unexpired homepage and cross-sell lists that contain an unavailable product."""
    lists_by_store = {
        "homepage": lists.filter_unexpired(
            read_table(spark, data_dir, "homepage_store"), AS_OF
        ),
        "cross_sell": read_table(spark, data_dir, "cross_sell_store"),
    }
    return stores.stale_lists(lists_by_store, read_table(spark, data_dir, "products"))


STALE_LISTS_SQL = f"""
    WITH lists AS (
        SELECT 'homepage' AS store, list_key, list_json::BIGINT[] AS ids FROM homepage_store WHERE expires_at > {AS_OF}
        UNION ALL SELECT 'cross_sell', product_id::VARCHAR, list_json::BIGINT[] FROM cross_sell_store)
    SELECT store, list_key, count(*) AS unavailable_products, min(rank)::INT AS first_rank
    FROM (SELECT store, list_key, unnest(ids) AS product_id, generate_subscripts(ids, 1) AS rank FROM lists)
    WHERE product_id NOT IN ({AVAILABLE_IDS}) GROUP BY ALL"""
