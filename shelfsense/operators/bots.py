"""Bot detection: identify crawlers and staff by abnormally high daily interaction counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.functions.calendar import utc_date
from shelfsense.functions.measures import percent
from shelfsense.operators.joins import Lookup
from shelfsense.operators.ranking import top_per_key, top_rows
from shelfsense.settings import DAILY_LIMIT


def daily_counts(interactions: DataFrame) -> DataFrame:
    """Count interactions per user and UTC day. Also supports streaming DataFrames."""
    by_day = interactions.groupBy("user_uid", utc_date().alias("created_date"))
    return by_day.agg(F.count("*").alias("daily_interactions"))


def daily_counts_with_peak(interactions: DataFrame) -> DataFrame:
    """Return `daily_counts` with each user's peak daily count. The window runs over the daily aggregates."""
    peak = F.max("daily_interactions").over(Window.partitionBy("user_uid"))
    return daily_counts(interactions).withColumn("max_daily_interactions", peak)


def find_bots(interactions: DataFrame, daily_limit: int = DAILY_LIMIT) -> DataFrame:
    """Return users who exceed `daily_limit` on any day, with their peak count and days over the limit."""
    return _user_peaks(interactions, daily_limit).filter(F.col("days_over_limit") > 0)


def bot_list(interactions: DataFrame, daily_limit: int = DAILY_LIMIT) -> Lookup:
    """Build a lookup of bot user ids for anti-joins against this or another table."""
    days_over_limit = daily_counts(interactions).filter(
        F.col("daily_interactions") > daily_limit
    )
    row_count = F.sum("daily_interactions").alias("busy_rows")
    return Lookup(
        days_over_limit.groupBy("user_uid").agg(row_count),
        "user_uid",
        frequency="busy_rows",
    )


def remove_bots(interactions: DataFrame, daily_limit: int = DAILY_LIMIT) -> DataFrame:
    """Drop all interactions from bots, including those on days within the limit."""
    return bot_list(interactions, daily_limit).join_to(interactions, "left_anti")


def removal_report(
    interactions: DataFrame, daily_limit: int = DAILY_LIMIT
) -> DataFrame:
    """Return a single-row summary of the rows and users that `remove_bots` drops."""
    is_bot = F.col("days_over_limit") > 0
    row_count = F.col("total_interactions")
    totals = _user_peaks(interactions, daily_limit).agg(
        F.coalesce(F.sum(row_count), F.lit(0)).alias("original_rows"),
        F.coalesce(F.sum(F.when(is_bot, row_count)), F.lit(0)).alias("removed_rows"),
        F.count_if(is_bot).alias("bot_users"),
    )
    return totals.select(
        "original_rows",
        (F.col("original_rows") - F.col("removed_rows")).alias("final_rows"),
        "removed_rows",
        percent("removed_rows", "original_rows").alias("removal_pct"),
        "bot_users",
    )


def limit_sensitivity(
    interactions: DataFrame, daily_limits: Sequence[int]
) -> DataFrame:
    """Count the users and rows that each limit would remove, in a single pass over `interactions`."""
    by_peak = _user_peaks(interactions, DAILY_LIMIT).groupBy("max_daily_interactions")
    peak_histogram = by_peak.agg(
        F.count("*").alias("users"), F.sum("total_interactions").alias("rows")
    )

    def sum_for_bots(column_name: str) -> Column:
        return F.sum(
            F.when(
                F.col("max_daily_interactions") > F.col("daily_limit"),
                F.col(column_name),
            ).otherwise(0)
        )

    return (
        peak_histogram.withColumn(
            "daily_limit", F.explode(F.lit(sorted(set(daily_limits))))
        )
        .groupBy("daily_limit")
        .agg(
            sum_for_bots("users").alias("bot_users"),
            sum_for_bots("rows").alias("removed_rows"),
            percent(sum_for_bots("rows"), F.sum("rows")).alias("removal_pct"),
        )
    )


def busiest_users_recent_rows(
    interactions: DataFrame,
    n_users: int = 10,
    rows_per_user: int = 20,
    daily_limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Return the latest interactions of the users with the highest peak daily counts, for manual review."""
    peaks = _user_peaks(interactions, daily_limit).select(
        "user_uid", "max_daily_interactions"
    )
    top_users = top_rows(
        peaks, [F.desc("max_daily_interactions"), "user_uid"], n_users, "user_rank"
    )
    latest_first = [
        F.desc("created"),
        F.desc("id"),
        F.asc_nulls_last("product_id"),
        "action",
    ]
    top_user_interactions = interactions.join(F.broadcast(top_users), "user_uid")
    return top_per_key(
        top_user_interactions, ["user_uid"], latest_first, rows_per_user, "row_rank"
    ).select(
        "user_rank",
        "row_rank",
        "user_uid",
        "max_daily_interactions",
        (F.col("max_daily_interactions") > daily_limit).alias("is_bot"),
        "id",
        "action",
        "product_id",
        "created",
    )


def user_history(interactions: DataFrame, user_uid: str | None) -> DataFrame:
    """Return one user's interactions, each with that day's count and the user's peak daily count."""
    user_rows = interactions.filter(F.col("user_uid") == F.lit(user_uid).cast("string"))
    daily_stats = F.broadcast(daily_counts_with_peak(user_rows).drop("user_uid"))
    return (
        user_rows.withColumn("created_date", utc_date())
        .join(daily_stats, "created_date")
        .select(
            *interactions.columns,
            "created_date",
            "daily_interactions",
            "max_daily_interactions"
        )
    )


def _user_peaks(interactions: DataFrame, daily_limit: int) -> DataFrame:
    return (
        daily_counts(interactions)
        .groupBy("user_uid")
        .agg(
            F.max("daily_interactions").alias("max_daily_interactions"),
            F.count_if(F.col("daily_interactions") > daily_limit).alias(
                "days_over_limit"
            ),
            F.sum("daily_interactions").alias("total_interactions"),
        )
    )
