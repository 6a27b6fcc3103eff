"""Behaviour report job: writes one table per analysis and summarizes the key metrics in one row."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from shelfsense.operators.reports import latency, pairs, periods, products, users
from shelfsense.session import materialize
from shelfsense.sources.versioned import VersionedTable

# The analyses are independent, and most end in a stage too small to saturate the cluster.
CONCURRENT_REPORTS = 4

Analysis = Callable[[DataFrame], DataFrame]

INTERACTION_ANALYSES: dict[str, Analysis] = {
    "action_counts": products.action_counts,
    "top_products": products.top_products,
    "best_conversion": products.best_conversion,
    "hourly_activity": periods.hourly_activity,
    "weekday_activity": periods.weekday_activity,
    "month_of_year_activity": periods.month_of_year_activity,
    "user_day_stats": users.user_day_stats,
    "multi_product_carts": users.multi_product_carts,
    "view_to_cart_latency": lambda df: latency.latency_summary(
        latency.view_to_cart_gaps(df)
    ),
}
USER_ANALYSES: dict[str, Analysis] = {
    "top_users": users.top_users,
    "conversion_funnel": users.conversion_funnel,
    "activity_bucket_members": users.activity_bucket_members,
    "retention_buckets": users.retention_buckets,
}
PAIR_ANALYSES: dict[str, Analysis] = {
    "pairs_per_product": pairs.pairs_per_product,
    "weight_buckets_bounded": lambda df: pairs.weight_buckets(df, pairs.BOUNDED_RANGES),
    "weight_stats": pairs.weight_stats,
    "popular_targets": pairs.popular_targets,
}


def run_behaviour_report(
    interactions: DataFrame, pair_weights: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite one table per analysis under `output_path`, and return a one-row summary read from them."""
    spark = interactions.sparkSession
    user_summary = materialize(users.user_summary(interactions))

    def write_report(name: str, analysis: Analysis, source: DataFrame) -> DataFrame:
        result = analysis(source)
        table = VersionedTable(spark, f"{output_path}/{name}", result.schema.toDDL())
        table.replace(result)
        return table.read()

    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(CONCURRENT_REPORTS) as pool:
        futures = {
            name: pool.submit(with_session(write_report), name, analysis, source)
            for analyses, source in (
                (INTERACTION_ANALYSES, interactions),
                (USER_ANALYSES, user_summary),
                (PAIR_ANALYSES, pair_weights),
            )
            for name, analysis in analyses.items()
        }
        return _summarize_reports(
            {name: future.result() for name, future in futures.items()}
        )


def _summarize_reports(reports: dict[str, DataFrame]) -> DataFrame:
    def aggregate_scalar(report_name: str, agg_expr: Column) -> Column:
        return reports[report_name].agg(agg_expr).scalar()

    def select_scalar(report_name: str, column: str, condition: Column | str) -> Column:
        return reports[report_name].filter(condition).select(column).scalar()

    frequency_order = F.struct(-F.col("total_interactions"), "action")
    return (
        reports["action_counts"]
        .agg(
            F.sum("total_interactions").alias("total_interactions"),
            F.min_by("action", frequency_order).alias("top_action"),
        )
        .withColumns(
            {
                "top_users_avg_interactions": aggregate_scalar(
                    "top_users", F.avg("total_interactions")
                ),
                "top_users_avg_products": aggregate_scalar(
                    "top_users", F.avg("unique_products")
                ),
                "top_products_avg_conversion": aggregate_scalar(
                    "top_products", F.avg("conversion_rate")
                ),
                "best_conversion_rate": select_scalar(
                    "best_conversion", "conversion_rate", "rank = 1"
                ),
                "peak_hour": select_scalar(
                    "hourly_activity", "created_hour", "is_peak"
                ),
                "quiet_hour": select_scalar(
                    "hourly_activity", "created_hour", "is_quietest"
                ),
                "busiest_weekday": select_scalar(
                    "weekday_activity", "created_day_of_week", "is_busiest"
                ),
                "slowest_weekday": select_scalar(
                    "weekday_activity", "created_day_of_week", "is_slowest"
                ),
                "best_month": select_scalar(
                    "month_of_year_activity", "created_month", "is_best"
                ),
                "funnel_conversion_rate": reports["conversion_funnel"]
                .select("conversion_rate")
                .scalar(),
                "returning_pct": aggregate_scalar(
                    "retention_buckets", F.max("returning_pct")
                ),
                "most_offered_product": select_scalar(
                    "popular_targets", "product_id", "rank = 1"
                ),
                "median_hours_to_cart": reports["view_to_cart_latency"]
                .select("median_hours")
                .scalar(),
            }
        )
    )
