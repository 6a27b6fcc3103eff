"""Reports on actions, products and view-to-cart conversion."""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators.reports import latency, products
from shelfsense.queries.common import ACTION_WEIGHT, action_count_sql, top_n_sql
from shelfsense.settings import CART, PURCHASE
from shelfsense.sources.tables import read_table

HISTOGRAM_SCOPES = {"all": None, "cart_or_purchase": (CART, PURCHASE)}

_PRODUCT_SUMMARY_SQL = f"""
    SELECT product_id, count(*) AS total_interactions, count(DISTINCT user_uid) AS unique_users,
        {action_count_sql("add_to_cart")} AS cart_adds, {action_count_sql("content_view")} AS views,
        coalesce(100 * cart_adds / nullif(views, 0), 0) AS conversion_rate
    FROM interactions WHERE product_id IS NOT NULL GROUP BY product_id"""
_VIEW_TO_CART_GAPS_SQL = """
    SELECT created - lag(created) OVER timeline AS value FROM interactions
    WHERE product_id IS NOT NULL AND action IN ('content_view', 'add_to_cart')
    WINDOW timeline AS (PARTITION BY user_uid, product_id ORDER BY created, id, action DESC)
    QUALIFY action = 'add_to_cart' AND lag(action) OVER timeline = 'content_view'
        AND value > 0 AND value < 72 * 3600"""


def _histogram_sql(values_sql: str, unit_size: int) -> str:
    return f"""
    WITH counted AS ({values_sql}),
    span AS (SELECT min(value) - margin AS lo, max(value) + margin AS hi FROM counted,
                (SELECT (min(value) = max(value))::INT * {unit_size} / 2 AS margin FROM counted) GROUP BY margin)
    SELECT bin::INT AS bin, (lo + bin * (hi - lo) / 50) / {unit_size} AS bin_from,
        (lo + (bin + 1) * (hi - lo) / 50) / {unit_size} AS bin_to,
        (SELECT count(*) FROM counted WHERE least(floor(50 * (value - lo) / (hi - lo)), 49) = bin) AS n
    FROM span, range(50) bins(bin)"""


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction count, percentage share and base rating weight for each action."""
    return products.action_counts(read_table(spark, data_dir, "interactions"))


ACTION_COUNTS_SQL = f"""
    SELECT action, count(*) AS total_interactions, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
        {ACTION_WEIGHT} AS base_weight
    FROM interactions GROUP BY action"""


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions and distinct users per product."""
    return products.product_profiles(read_table(spark, data_dir, "interactions"))


PRODUCT_PROFILES_SQL = (
    f"SELECT product_id, total_interactions, unique_users FROM ({_PRODUCT_SUMMARY_SQL})"
)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 products by interaction count."""
    return products.top_products(read_table(spark, data_dir, "interactions"))


TOP_PRODUCTS_SQL = top_n_sql(
    _PRODUCT_SUMMARY_SQL, "total_interactions DESC, product_id", 30
)


def best_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by view-to-cart conversion rate, among those with at least 10 views."""
    return products.best_conversion(read_table(spark, data_dir, "interactions"))


BEST_CONVERSION_SQL = top_n_sql(
    f"SELECT product_id, views, cart_adds, conversion_rate FROM ({_PRODUCT_SUMMARY_SQL}) WHERE views >= 10",
    "conversion_rate DESC, product_id",
    20,
)


def product_interaction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of interactions per product, for all actions and for cart adds and purchases only."""
    return products.interaction_histograms(
        read_table(spark, data_dir, "interactions"), HISTOGRAM_SCOPES
    )


_PRODUCT_COUNTS_TEMPLATE = "SELECT count(*) AS value FROM interactions WHERE product_id IS NOT NULL AND {} GROUP BY product_id"
PRODUCT_INTERACTION_HISTOGRAM_SQL = f"""
    SELECT scope, bin, bin_from, bin_to, n AS product_count FROM (
        SELECT 'all' AS scope, * FROM ({_histogram_sql(_PRODUCT_COUNTS_TEMPLATE.format("true"), 1)})
        UNION ALL SELECT 'cart_or_purchase', *
        FROM ({_histogram_sql(_PRODUCT_COUNTS_TEMPLATE.format("action IN ('add_to_cart', 'purchase')"), 1)}))"""


def view_to_cart_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for view-to-cart latency, in hours."""
    return latency.latency_summary(
        latency.view_to_cart_gaps(read_table(spark, data_dir, "interactions"))
    )


VIEW_TO_CART_LATENCY_SQL = f"""
    SELECT count(*) AS conversions, avg(value / 3600) AS mean_hours, median(value / 3600) AS median_hours,
        stddev_samp(value / 3600) AS stddev_hours, count(*) FILTER (value < 3600) AS quick_conversions,
        100 * avg((value < 3600)::INT) AS quick_pct
    FROM ({_VIEW_TO_CART_GAPS_SQL})"""


def view_to_cart_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of view-to-cart latency."""
    return latency.latency_histogram(
        latency.view_to_cart_gaps(read_table(spark, data_dir, "interactions"))
    )


VIEW_TO_CART_HISTOGRAM_SQL = f"""
    SELECT bin, bin_from AS from_hours, bin_to AS to_hours, n AS conversions FROM ({_histogram_sql(_VIEW_TO_CART_GAPS_SQL, 3600)})"""
