"""Reports on user activity, conversion and retention."""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators.ranking import filter_to_top_keys
from shelfsense.operators.reports import users
from shelfsense.queries.bots import USER_DAILY_COUNTS_SQL
from shelfsense.queries.common import UTC_DATE, action_count_sql, top_n_sql
from shelfsense.sources.tables import read_table

_USER_SUMMARY_SQL = f"""
    SELECT user_uid, count(*) AS total_interactions, count(DISTINCT product_id) AS unique_products,
        min(created) AS first_ts, max(created) AS last_ts, count(DISTINCT {UTC_DATE}) AS active_days,
        {action_count_sql("content_view")} AS views, {action_count_sql("add_to_cart")} AS carts, {action_count_sql("purchase")} AS purchases
    FROM interactions GROUP BY user_uid"""


def _bucket_lower_bound_sql(column: str, bounds: str) -> str:
    return f"list_max([bound FOR bound IN [{bounds}] IF bound <= {column}])"


def _load_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_summary(read_table(spark, data_dir, "interactions"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's interaction count, distinct product count, first and last timestamps and active days."""
    return users.user_profiles(_load_user_summary(spark, data_dir))


USER_PROFILES_SQL = f"""
    SELECT * EXCLUDE (views, carts, purchases), (last_ts - first_ts) / 86400 AS span_days FROM ({_USER_SUMMARY_SQL})"""


def top_users(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top `limit` users by interaction count."""
    top_user_interactions_df = filter_to_top_keys(
        read_table(spark, data_dir, "interactions"), "user_uid", limit
    )
    return users.top_users(users.user_summary(top_user_interactions_df), limit)


TOP_USERS_SQL = top_n_sql(
    f"""SELECT user_uid, total_interactions, unique_products, carts AS add_to_cart_count,
    views AS content_view_count FROM ({_USER_SUMMARY_SQL})""",
    "total_interactions DESC, user_uid",
    20,
)


def activity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by interaction count; ties share a rank."""
    return users.activity_rank(_load_user_summary(spark, data_dir))


ACTIVITY_RANK_SQL = f"""
    SELECT user_uid, total_interactions, rank() OVER (ORDER BY total_interactions DESC) AS activity_rank
    FROM ({_USER_SUMMARY_SQL})"""


def activity_bucket_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity bucket, with the bucket's user count and percentage share."""
    return users.activity_bucket_members(_load_user_summary(spark, data_dir))


ACTIVITY_BUCKET_MEMBERS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY bucket_from) AS bucket_users,
        100 * bucket_users / count(*) OVER () AS bucket_pct
    FROM (SELECT user_uid, total_interactions,
            {_bucket_lower_bound_sql("total_interactions", "1, 5, 10, 20, 50, 100, 500, 10000")} AS bucket_from
          FROM ({_USER_SUMMARY_SQL}))"""


def activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in each of seven activity segments."""
    return users.activity_segments(_load_user_summary(spark, data_dir))


ACTIVITY_SEGMENTS_SQL = """
    SELECT segment, count(*) AS user_count, 100 * count(*) / sum(count(*)) OVER () AS user_pct
    FROM (SELECT CASE WHEN count(*) < 5 THEN '1-4 (Neaktivni)' WHEN count(*) < 10 THEN '5-9 (Slabo aktivni)'
            WHEN count(*) < 20 THEN '10-19 (Umereno aktivni)' WHEN count(*) < 50 THEN '20-49 (Aktivni)'
            WHEN count(*) < 100 THEN '50-99 (Veoma aktivni)' WHEN count(*) < 500 THEN '100-499 (Super aktivni)'
            ELSE '500+ (Power korisnici)' END AS segment
          FROM interactions GROUP BY user_uid)
    GROUP BY segment"""


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase rate, cart usage and mean activity span for each of four activity segments."""
    return users.segment_conversion(_load_user_summary(spark, data_dir))


SEGMENT_CONVERSION_SQL = f"""
    SELECT CASE WHEN total_interactions < 5 THEN 'Neaktivan' WHEN total_interactions < 20 THEN 'Umereni'
            WHEN total_interactions < 100 THEN 'Aktivan' ELSE 'Power User' END AS segment,
        count(*) AS user_count,
        round(10 * sum(total_interactions) / count(*)) / 10 AS avg_interactions,
        round(10 * sum(unique_products) / count(*)) / 10 AS avg_unique_products,
        count(*) FILTER (WHERE purchases > 0) AS purchasers,
        round(10000 * count(*) FILTER (WHERE purchases > 0) / count(*)) / 100 AS purchase_rate_pct,
        count(*) FILTER (WHERE carts > 0) AS cart_users,
        round(sum(last_ts - first_ts) / (8640 * count(*))) / 10 AS avg_active_days
    FROM ({_USER_SUMMARY_SQL}) GROUP BY 1"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each funnel stage: view, add to cart and purchase."""
    return users.conversion_funnel(_load_user_summary(spark, data_dir))


CONVERSION_FUNNEL_SQL = f"""
    SELECT *, coalesce(100 * users_with_view / nullif(total_users, 0), 0) AS view_rate,
        coalesce(100 * users_with_cart / nullif(total_users, 0), 0) AS cart_rate,
        coalesce(100 * view_and_cart / nullif(users_with_view, 0), 0) AS conversion_rate
    FROM (SELECT count(*) AS total_users, count(*) FILTER (WHERE views > 0) AS users_with_view,
            count(*) FILTER (WHERE carts > 0) AS users_with_cart,
            count(*) FILTER (WHERE purchases > 0) AS users_with_purchase,
            count(*) FILTER (WHERE views > 0 AND carts > 0) AS view_and_cart
          FROM ({_USER_SUMMARY_SQL}))"""


def user_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min and max interaction count per active user-day."""
    return users.user_day_stats(read_table(spark, data_dir, "interactions"))


USER_DAY_STATS_SQL = f"""
    SELECT count(*) AS total_user_days, avg(daily_interactions) AS avg_daily_interactions,
        max(daily_interactions) AS max_daily_interactions, min(daily_interactions) AS min_daily_interactions
    FROM ({USER_DAILY_COUNTS_SQL})"""


def retention_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users by number of active days and report the overall percentage of returning users."""
    return users.retention_buckets(_load_user_summary(spark, data_dir))


RETENTION_BUCKETS_SQL = f"""
    WITH users AS ({_USER_SUMMARY_SQL})
    SELECT {_bucket_lower_bound_sql("active_days", "1, 2, 5, 10, 20, 50, 1000")} AS bucket_from, count(*) AS user_count,
        (SELECT 100 * avg((active_days >= 2)::INT) FROM users) AS returning_pct
    FROM users GROUP BY 1"""


def multi_product_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who added at least two distinct products to the cart."""
    return users.multi_product_carts(read_table(spark, data_dir, "interactions"))


MULTI_PRODUCT_CARTS_SQL = """
    SELECT count(*) AS users_with_multiple, coalesce(avg(n), 0) AS avg_products_per_user,
        coalesce(max(n), 0) AS max_products_per_user
    FROM (SELECT count(DISTINCT product_id) AS n FROM interactions WHERE action = 'add_to_cart' GROUP BY user_uid)
    WHERE n >= 2"""
