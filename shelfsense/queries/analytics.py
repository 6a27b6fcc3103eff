"""Queries that load the analytics tables and generate the full behaviour report."""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators.reports import products as product_reports
from shelfsense.plans import behaviour_report, export, load
from shelfsense.queries import pairs, periods, products, users
from shelfsense.queries.common import UTC_DATE
from shelfsense.queries.ingest import READ_INTERACTIONS_CSV_SQL
from shelfsense.session import new_work_dir
from shelfsense.sources.tables import read_table, register_views, table_path

DATASETS = ("interactions", "product_details", "product_pairs")


def dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three datasets as SQL views and count their rows and distinct IDs."""
    tables = {name: read_table(spark, data_dir, name) for name in DATASETS}
    register_views(tables)
    return product_reports.dataset_sizes(tables)


DATASET_SIZES_SQL = """
    SELECT 'interactions' AS dataset, count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM interactions
    UNION ALL SELECT 'product_details', count(*), count(DISTINCT id) FROM product_details
    UNION ALL SELECT 'product_pairs', count(*), count(DISTINCT product_to_recommend_id) FROM product_pairs"""


def load_interactions_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the interaction export, add calendar columns, and return the stored table."""
    output_dir = new_work_dir(spark, "analytics")
    load.load_interactions(read_table(spark, data_dir, "interaction_lines"), output_dir)
    return load.interactions_table(spark, output_dir).read()


LOAD_INTERACTIONS_CALENDAR_SQL = f"""
    SELECT *, make_timestamp(created * 1000000) AS created_datetime, {UTC_DATE} AS created_date,
        hour(created_datetime)::INT AS created_hour, (isodow(created_date) - 1)::INT AS created_day_of_week,
        month(created_date)::INT AS created_month
    FROM ({READ_INTERACTIONS_CSV_SQL})"""


def load_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pair weights as CSV, load those files, and return the stored table."""
    output_dir = new_work_dir(spark, "analytics")
    exported = export.export_pair_weights(
        read_table(spark, data_dir, "product_pairs"), f"{output_dir}/export"
    )
    load.load_pairs(exported, output_dir)
    return load.pairs_table(spark, output_dir).read()


LOAD_PAIR_WEIGHTS_SQL = "FROM product_pairs"


def analytics_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both analytics tables, verify them and return their counts."""
    lines_path = table_path(data_dir, "interaction_lines")
    pair_weights_path = table_path(data_dir, "product_pairs")
    return load.run_analytics_load(
        spark, lines_path, pair_weights_path, new_work_dir(spark, "analytics")
    )


ANALYTICS_LOAD_JOB_SQL = f"""
    SELECT 'interactions' AS table_name, count(*) AS source_rows, count(*) - count(id) AS rejected_rows,
        count(id) AS loaded_rows, count(DISTINCT product_id) AS distinct_products
    FROM interaction_lines LEFT JOIN ({READ_INTERACTIONS_CSV_SQL}) USING (line_id)
    UNION ALL SELECT 'product_recommendations', count(*), 0, count(*), count(DISTINCT product_to_recommend_id)
    FROM product_pairs"""


def analytics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all behaviour reports and return their summary metrics."""
    interactions = read_table(spark, data_dir, "interactions")
    pair_weights = read_table(spark, data_dir, "product_pairs")
    return behaviour_report.run_behaviour_report(
        interactions, pair_weights, new_work_dir(spark, "reports")
    )


ANALYTICS_REPORT_JOB_SQL = f"""
    SELECT (SELECT nullif(count(*), 0) FROM interactions) AS total_interactions,
        (SELECT action FROM interactions GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_action,
        (SELECT avg(total_interactions) FROM ({users.TOP_USERS_SQL})) AS top_users_avg_interactions,
        (SELECT avg(unique_products) FROM ({users.TOP_USERS_SQL})) AS top_users_avg_products,
        (SELECT avg(conversion_rate) FROM ({products.TOP_PRODUCTS_SQL})) AS top_products_avg_conversion,
        (SELECT max(conversion_rate) FROM ({products.BEST_CONVERSION_SQL})) AS best_conversion_rate,
        (SELECT created_hour FROM ({periods.HOURLY_ACTIVITY_SQL}) WHERE is_peak) AS peak_hour,
        (SELECT created_hour FROM ({periods.HOURLY_ACTIVITY_SQL}) WHERE is_quietest) AS quiet_hour,
        (SELECT created_day_of_week FROM ({periods.WEEKDAY_ACTIVITY_SQL}) WHERE is_busiest) AS busiest_weekday,
        (SELECT created_day_of_week FROM ({periods.WEEKDAY_ACTIVITY_SQL}) WHERE is_slowest) AS slowest_weekday,
        (SELECT created_month FROM ({periods.MONTH_OF_YEAR_ACTIVITY_SQL}) WHERE is_best) AS best_month,
        (SELECT conversion_rate FROM ({users.CONVERSION_FUNNEL_SQL})) AS funnel_conversion_rate,
        (SELECT max(returning_pct) FROM ({users.RETENTION_BUCKETS_SQL})) AS returning_pct,
        (SELECT product_id FROM ({pairs.POPULAR_TARGETS_SQL}) WHERE rank = 1) AS most_offered_product,
        (SELECT median_hours FROM ({products.VIEW_TO_CART_LATENCY_SQL})) AS median_hours_to_cart"""
