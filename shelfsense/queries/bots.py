"""Queries for detecting, inspecting and removing bot users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators import bots
from shelfsense.operators.ranking import most_frequent_keys
from shelfsense.queries.common import UTC_DATE, top_n_sql
from shelfsense.sources.tables import read_table

COMPARED_LIMITS = (25, 50, 100, 150, 200, 300, 500, 1_000)


def user_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily interaction counts per user, along with each user's daily maximum."""
    return bots.daily_counts_with_peak(read_table(spark, data_dir, "interactions"))


USER_DAILY_COUNTS_SQL = f"""
    SELECT user_uid, {UTC_DATE} AS created_date, count(*) AS daily_interactions,
        max(count(*)) OVER (PARTITION BY user_uid) AS max_daily_interactions
    FROM interactions GROUP BY 1, 2"""


def bot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with more than 150 interactions on any single day."""
    return bots.find_bots(read_table(spark, data_dir, "interactions"))


BOT_USERS_SQL = f"""
    SELECT user_uid, max_daily_interactions, count(*) FILTER (daily_interactions > 150) AS days_over_limit,
        sum(daily_interactions)::BIGINT AS total_interactions
    FROM ({USER_DAILY_COUNTS_SQL}) WHERE max_daily_interactions > 150 GROUP BY ALL"""


def bot_free_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction history with all rows from bot users removed."""
    return bots.remove_bots(read_table(spark, data_dir, "interactions"))


BOT_FREE_INTERACTIONS_SQL = (
    f"FROM interactions ANTI JOIN ({BOT_USERS_SQL}) USING (user_uid)"
)


def bot_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and percentage of history rows removed by the bot filter."""
    return bots.removal_report(read_table(spark, data_dir, "interactions"))


BOT_REMOVAL_REPORT_SQL = f"""
    SELECT count(*) AS original_rows, count(*) - count(b.user_uid) AS final_rows,
        count(b.user_uid) AS removed_rows, 100 * count(b.user_uid) / nullif(count(*), 0) AS removal_pct,
        count(DISTINCT b.user_uid) AS bot_users
    FROM interactions i LEFT JOIN ({BOT_USERS_SQL}) b ON i.user_uid = b.user_uid"""


def bot_limit_sensitivity(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = COMPARED_LIMITS
) -> DataFrame:
    """Report how many users and rows each daily limit would remove, to help tune the threshold."""
    return bots.limit_sensitivity(read_table(spark, data_dir, "interactions"), limits)


BOT_LIMIT_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""SELECT {limit} AS daily_limit, count(DISTINCT user_uid) FILTER (max_daily_interactions > {limit}) AS bot_users,
        sum(if(max_daily_interactions > {limit}, daily_interactions, 0))::BIGINT AS removed_rows,
        100 * removed_rows / sum(daily_interactions) AS removal_pct
    FROM ({USER_DAILY_COUNTS_SQL}) HAVING count(*) > 0"""
    for limit in COMPARED_LIMITS
)


def busiest_users_recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 rows for each of the top 10 users by peak daily interaction count."""
    return bots.busiest_users_recent_rows(read_table(spark, data_dir, "interactions"))


_DAILY_PEAKS_SQL = (
    f"SELECT DISTINCT user_uid, max_daily_interactions FROM ({USER_DAILY_COUNTS_SQL})"
)
BUSIEST_USERS_RECENT_ROWS_SQL = f"""
    SELECT user_rank, row_number() OVER (PARTITION BY user_uid
            ORDER BY created DESC, id DESC, product_id NULLS LAST, action)::INT AS row_rank,
        user_uid, max_daily_interactions, max_daily_interactions > 150 AS is_bot,
        id, action, product_id, created
    FROM interactions
    JOIN ({top_n_sql(_DAILY_PEAKS_SQL, "max_daily_interactions DESC, user_uid", 10, "user_rank")}) USING (user_uid)
    QUALIFY row_rank <= 20"""


def user_history_lookup(
    spark: SparkSession, data_dir: str, user_uid: str | None = None
) -> DataFrame:
    """Return a user's full history with daily counts. Defaults to the most active user."""
    interactions = read_table(spark, data_dir, "interactions")
    if user_uid is None:
        top_user = most_frequent_keys(interactions, "user_uid", 1).first()
        user_uid = top_user and top_user.user_uid
    return bots.user_history(interactions, user_uid)


USER_HISTORY_LOOKUP_SQL = f"""
    SELECT *, max(daily_interactions) OVER () AS max_daily_interactions
    FROM (SELECT *, {UTC_DATE} AS created_date, count(*) OVER (PARTITION BY {UTC_DATE}) AS daily_interactions
          FROM interactions
          WHERE user_uid = (SELECT user_uid FROM interactions GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))"""
