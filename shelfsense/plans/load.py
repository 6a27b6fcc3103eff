"""Load the exports into tables optimized for analysts' queries.

Parquet has no indexes, so the tables rely on daily partitions, sorted files and Bloom filters for
data skipping: a filter on date, user or product prunes nearly all data.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.errors import VerificationError
from shelfsense.functions import calendar
from shelfsense.plans import ingest
from shelfsense.sources import csv_files, schemas
from shelfsense.sources.tables import records_to_df
from shelfsense.sources.versioned import Metrics, Validator, VersionedTable

log = logging.getLogger(__name__)

CALENDAR_SCHEMA = (
    f"line_id bigint, {schemas.INTERACTIONS}, created_datetime timestamp, created_date date, "
    "created_hour int, created_day_of_week int, created_month int"
)
SUMMARY_SCHEMA = (
    "table_name string, source_rows bigint, rejected_rows bigint, loaded_rows bigint, "
    "distinct_products bigint"
)


def interactions_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the interactions table under `output_path`."""
    return VersionedTable(
        spark,
        f"{output_path}/interactions",
        CALENDAR_SCHEMA,
        partition_by=["created_date"],
        options=_bloom_filter_options("product_id"),
    )


def pairs_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the pair weights table under `output_path`."""
    path = f"{output_path}/product_recommendations"
    options = _bloom_filter_options(schemas.TARGET_PRODUCT_COL)
    return VersionedTable(spark, path, schemas.PRODUCT_PAIRS, options=options)


def run_analytics_load(
    spark: SparkSession, lines_path: str, pairs_path: str, output_path: str
) -> DataFrame:
    """Overwrite both tables, provided that both inputs exist, and return one summary row per table.

    A path that ends in `.parquet` is read as Parquet, any other as CSV.
    """
    lines = csv_files.read_lines(spark, lines_path)
    pairs = csv_files.read_export(spark, pairs_path, schemas.PRODUCT_PAIRS)
    summary = [
        {"table_name": "interactions", **load_interactions(lines, output_path)},
        {"table_name": "product_recommendations", **load_pairs(pairs, output_path)},
    ]
    return records_to_df(spark, summary, SUMMARY_SCHEMA)


def load_interactions(lines: DataFrame, output_path: str) -> Metrics:
    """Overwrite the interactions table, partitioned by day and sorted by user and product within partitions."""
    spark = lines.sparkSession
    ingest_result = ingest.ingest_lines(
        lines, VersionedTable(spark, f"{output_path}/rejected_lines")
    )
    interactions = add_calendar_columns(
        csv_files.select_valid_interactions(ingest_result.parsed)
    )
    # Rebalancing, unlike repartitioning, splits a skewed date partition across multiple tasks.
    sorted_interactions = interactions.hint(
        "rebalance", "created_date"
    ).sortWithinPartitions("created_date", "user_uid", "product_id", "created")
    validator = _make_load_validator(
        ingest_result.total, ingest_result.rejected, "product_id"
    )
    return interactions_table(spark, output_path).replace(
        sorted_interactions, review=validator
    )


def load_pairs(pairs: DataFrame, output_path: str) -> Metrics:
    """Overwrite the pairs table, sorted by source product and then by descending weight."""
    sorted_pairs = pairs.orderBy(
        schemas.SOURCE_PRODUCT_COL,
        F.desc("interaction_weight"),
        schemas.TARGET_PRODUCT_COL,
    )
    validator = _make_load_validator(pairs.count(), 0, schemas.SOURCE_PRODUCT_COL)
    return pairs_table(pairs.sparkSession, output_path).replace(
        sorted_pairs, review=validator
    )


def add_calendar_columns(interactions: DataFrame) -> DataFrame:
    """Add timestamp, date, hour, weekday and month columns derived from `created`, in UTC."""
    return interactions.withColumns(
        {
            "created_datetime": F.timestamp_seconds("created"),
            "created_date": calendar.utc_date(),
            "created_hour": calendar.utc_hour(),
            "created_day_of_week": calendar.utc_weekday(),
            "created_month": calendar.utc_month(),
        }
    )


def _make_load_validator(
    source_rows: int, rejected_rows: int, product_col: str
) -> Validator:
    def validate(written_df: DataFrame) -> Metrics:
        loaded_rows, distinct_products = written_df.agg(
            F.count("*"), F.countDistinct(product_col)
        ).first()
        if loaded_rows != source_rows - rejected_rows:
            raise VerificationError(
                f"{loaded_rows} rows were written instead of {source_rows - rejected_rows}"
            )
        log.info("loaded %d rows, such as %s", loaded_rows, written_df.first())
        return {
            "source_rows": source_rows,
            "rejected_rows": rejected_rows,
            "loaded_rows": loaded_rows,
            "distinct_products": distinct_products,
        }

    return validate


def _bloom_filter_options(column: str) -> dict[str, str]:
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
