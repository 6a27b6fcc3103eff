"""Reports on users: profiles, segments, funnel and retention.

Most reports take the output of `user_summary`, which handles skewed users through partial aggregation
before the shuffle. Unpartitioned windows only run over a few segment-level rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.functions.calendar import utc_date
from shelfsense.functions.measures import (
    bucket,
    count_action,
    percent,
    percent_or_zero,
    rounded_ratio,
)
from shelfsense.operators.bots import daily_counts
from shelfsense.operators.joins import Lookup
from shelfsense.operators.ranking import top_rows, with_preceding_total
from shelfsense.session import materialize
from shelfsense.settings import CART, DAY, PURCHASE, VIEW

# Lower bounds on interactions per user. Labels match the shop's Serbian-language reports.
ACTIVITY_BUCKETS = (1, 5, 10, 20, 50, 100, 500, 10_000)
ACTIVITY_SEGMENTS = {
    1: "1-4 (Neaktivni)",
    5: "5-9 (Slabo aktivni)",
    10: "10-19 (Umereno aktivni)",
    20: "20-49 (Aktivni)",
    50: "50-99 (Veoma aktivni)",
    100: "100-499 (Super aktivni)",
    500: "500+ (Power korisnici)",
}
CONVERSION_SEGMENTS = {1: "Neaktivan", 5: "Umereni", 20: "Aktivan", 100: "Power User"}

# Lower bounds on active days per user.
RETENTION_BUCKETS = (1, 2, 5, 10, 20, 50, 1_000)


def user_summary(interactions: DataFrame) -> DataFrame:
    """Aggregate interactions to one row per user with the measures used by the reports below.

    Spark prunes measures that a report does not use. Checkpoint the result before running several reports.
    """
    return interactions.groupBy("user_uid").agg(
        F.count("*").alias("total_interactions"),
        F.countDistinct("product_id").alias("unique_products"),
        F.min("created").alias("first_ts"),
        F.max("created").alias("last_ts"),
        F.countDistinct(utc_date()).alias("active_days"),
        *[
            count_action(action).alias(f"{action}_count")
            for action in (VIEW, CART, PURCHASE)
        ],
    )


def user_profiles(summary: DataFrame) -> DataFrame:
    """Return each user's interaction and product counts, first and last timestamps, active days and activity span."""
    measures = [
        "total_interactions",
        "unique_products",
        "first_ts",
        "last_ts",
        "active_days",
    ]
    return summary.select(
        "user_uid", *measures, (_span_seconds() / DAY).alias("span_days")
    )


def top_users(summary: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top users by interaction count, with their distinct product, cart add and view counts."""
    measures = [
        "total_interactions",
        "unique_products",
        "add_to_cart_count",
        "content_view_count",
    ]
    return top_rows(
        summary.select("user_uid", *measures),
        [F.desc("total_interactions"), "user_uid"],
        limit,
    )


def activity_rank(summary: DataFrame) -> DataFrame:
    """Rank users by interaction count using competition ranking. Only the distinct counts are sorted."""
    users = materialize(summary.select("user_uid", "total_interactions"))
    frequencies = users.groupBy("total_interactions").count()
    cumulative_counts = with_preceding_total(
        frequencies, F.desc("total_interactions"), F.col("count"), "ahead"
    )
    ranks = cumulative_counts.select(
        "total_interactions", "count", (F.col("ahead") + 1).alias("activity_rank")
    )
    return Lookup(ranks, "total_interactions", frequency="count").join_to(users)


def activity_bucket_members(summary: DataFrame) -> DataFrame:
    """Return each user's activity bucket, with the bucket's user count and percentage of all users."""
    bucket_from = bucket(
        "total_interactions", {bound: bound for bound in ACTIVITY_BUCKETS}
    )
    users = materialize(
        summary.select(
            "user_uid", "total_interactions", bucket_from.alias("bucket_from")
        )
    )
    bucket_counts = users.groupBy("bucket_from").agg(F.count("*").alias("bucket_users"))
    bucket_stats = F.broadcast(
        bucket_counts.withColumn("bucket_pct", _percent_of_total("bucket_users"))
    )
    return users.join(bucket_stats, "bucket_from").select(
        *users.columns, "bucket_users", "bucket_pct"
    )


def activity_segments(summary: DataFrame) -> DataFrame:
    """Return the count and percentage of users in each activity segment."""
    segment = bucket("total_interactions", ACTIVITY_SEGMENTS).alias("segment")
    segment_counts = summary.groupBy(segment).agg(F.count("*").alias("user_count"))
    return segment_counts.withColumn("user_pct", _percent_of_total("user_count"))


def segment_conversion(summary: DataFrame) -> DataFrame:
    """Return the purchase rate, cart usage and average activity for each conversion segment."""
    user_count = F.count("*")
    return summary.groupBy(
        bucket("total_interactions", CONVERSION_SEGMENTS).alias("segment")
    ).agg(
        user_count.alias("user_count"),
        rounded_ratio(F.sum("total_interactions"), user_count, 1).alias(
            "avg_interactions"
        ),
        rounded_ratio(F.sum("unique_products"), user_count, 1).alias(
            "avg_unique_products"
        ),
        F.count_if(_has_action(PURCHASE)).alias("purchasers"),
        rounded_ratio(100 * F.count_if(_has_action(PURCHASE)), user_count, 2).alias(
            "purchase_rate_pct"
        ),
        F.count_if(_has_action(CART)).alias("cart_users"),
        rounded_ratio(F.sum(_span_seconds()), user_count * DAY, 1).alias(
            "avg_active_days"
        ),
    )


def conversion_funnel(summary: DataFrame) -> DataFrame:
    """Count users who viewed, added to cart and purchased, regardless of event order or product."""
    return summary.agg(
        F.count("*").alias("total_users"),
        F.count_if(_has_action(VIEW)).alias("users_with_view"),
        F.count_if(_has_action(CART)).alias("users_with_cart"),
        F.count_if(_has_action(PURCHASE)).alias("users_with_purchase"),
        F.count_if(_has_action(VIEW) & _has_action(CART)).alias("view_and_cart"),
    ).withColumns(
        {
            "view_rate": percent_or_zero("users_with_view", "total_users"),
            "cart_rate": percent_or_zero("users_with_cart", "total_users"),
            "conversion_rate": percent_or_zero("view_and_cart", "users_with_view"),
        }
    )


def user_day_stats(interactions: DataFrame) -> DataFrame:
    """Return summary statistics for interactions per user per active day."""
    return daily_counts(interactions).agg(
        F.count("*").alias("total_user_days"),
        F.avg("daily_interactions").alias("avg_daily_interactions"),
        F.max("daily_interactions").alias("max_daily_interactions"),
        F.min("daily_interactions").alias("min_daily_interactions"),
    )


def retention_buckets(summary: DataFrame) -> DataFrame:
    """Count users per active-days bucket, with the overall percentage active on more than one day."""
    bucket_from = bucket("active_days", {bound: bound for bound in RETENTION_BUCKETS})
    bucket_counts = summary.groupBy(bucket_from.alias("bucket_from")).agg(
        F.count("*").alias("user_count")
    )
    returning = F.when(F.col("bucket_from") >= 2, F.col("user_count")).otherwise(0)
    return bucket_counts.withColumn(
        "returning_pct", percent(_grand_total(returning), _grand_total("user_count"))
    )


def multi_product_carts(interactions: DataFrame) -> DataFrame:
    """Summarize the cross-sell audience: users who added at least two distinct products to their cart."""
    carts = interactions.filter(F.col("action") == CART).groupBy("user_uid")
    multi_product_users = carts.agg(
        F.countDistinct("product_id").alias("products")
    ).filter(F.col("products") >= 2)
    return multi_product_users.agg(
        F.count("*").alias("users_with_multiple"),
        F.avg("products").alias("avg_products_per_user"),
        F.max("products").alias("max_products_per_user"),
    ).fillna(0)


def _has_action(action: str) -> Column:
    return F.col(f"{action}_count") > 0


def _span_seconds() -> Column:
    return F.col("last_ts") - F.col("first_ts")


def _grand_total(column: Column | str) -> Column:
    return F.sum(column).over(Window.partitionBy())


def _percent_of_total(column: str) -> Column:
    return percent(column, _grand_total(column))
