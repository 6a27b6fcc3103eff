"""Retention and incremental merges for the cached interaction history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.operators import cleaning
from shelfsense.operators.ranking import first_per_key
from shelfsense.settings import DAY, HISTORY_DAYS
from shelfsense.sources.schemas import INTERACTION_COLUMNS

# Ingestion order of new rows. These columns are null for cached rows, so those sort first.
INGESTION_ORDER_COLUMNS = ("page_id", "record_position", "product_position")


@dataclass(frozen=True)
class CacheState:
    """Cache state needed for a refresh. Events at or after the high-water mark are ingested."""

    window_start: int
    high_water_mark: int
    cached_rows: int
    expired_rows: int


def window_start(as_of: int, retention_days: int = HISTORY_DAYS) -> int:
    """Return the start of the retention window."""
    return as_of - retention_days * DAY


def filter_since(df: DataFrame, start: int) -> DataFrame:
    """Return the rows created at or after `start`."""
    return df.filter(F.col("created") >= start)


def inspect_cache(
    cache: DataFrame, as_of: int, retention_days: int = HISTORY_DAYS
) -> CacheState:
    """Compute the cache state in one pass.

    Future timestamps never advance the high-water mark, as that would cause events to be skipped.
    """
    start = window_start(as_of, retention_days)
    created = F.col("created")
    high_water_mark, cached_count, expired_count = cache.agg(
        F.max(F.when(created.between(start, as_of), created)),
        F.count_if(created >= start),
        F.count_if(created < start),
    ).first()
    return CacheState(
        start,
        start if high_water_mark is None else high_water_mark,
        cached_count,
        expired_count,
    )


def new_interactions(records: DataFrame, high_water_mark: int) -> DataFrame:
    """Return cleaned API records at or after the high-water mark, with their ingestion order."""
    cleaned = cleaning.clean(filter_since(records, high_water_mark))
    return cleaned.select(*INTERACTION_COLUMNS, *INGESTION_ORDER_COLUMNS)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one row per event id, preferring cached rows and then the earliest ingested."""
    order = [
        *INGESTION_ORDER_COLUMNS,
        "created",
        F.asc_nulls_last("product_id"),
        "action",
        "user_uid",
    ]
    return first_per_key(events, ["id"], order)


def merge_by_event(cached: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new rows into the history, deduplicating by event id.

    A multi-product order keeps only one of its products. The result has the columns of `cached`.
    """
    combined = incoming.unionByName(cached, allowMissingColumns=True)
    return deduplicate_events(combined).select(cached.columns)


def merge_by_event_and_product(cached: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new rows by event id and product, adding each row's `origin`. Cached rows take precedence."""
    combined = cached.select(
        *INTERACTION_COLUMNS, F.lit("cache").alias("origin")
    ).union(incoming.select(*INTERACTION_COLUMNS, F.lit("new")))
    order = [F.col("origin") == "new", "created", "action", "user_uid"]
    return first_per_key(combined, ["id", "product_id"], order)
