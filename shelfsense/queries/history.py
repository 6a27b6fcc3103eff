"""Queries for refreshing the cached interaction history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfsense.plans import refresh
from shelfsense.plans.warehouse import Warehouse
from shelfsense.queries.common import (
    AS_OF,
    RUN_SETTINGS,
    WINDOW_START,
    create_temp_table,
    create_temp_warehouse,
)
from shelfsense.queries.ingest import (
    CLEAN_INTERACTIONS_SQL,
    READ_ACTIVITY_PAGES_SQL,
    clean_records_sql,
)
from shelfsense.settings import DAY, HISTORY_DAYS
from shelfsense.sources import schemas
from shelfsense.sources.tables import read_table, records_to_df

REFRESH_REPORT_SCHEMA = (
    "window_start bigint, high_water_mark bigint, cached_rows bigint, expired_rows bigint, "
    "new_rows bigint, dropped_duplicates bigint, written_rows bigint"
)

_CACHED_AND_NEW_SQL = f"""
    WITH cached AS (FROM interactions WHERE created >= {WINDOW_START}),
    mark AS (SELECT coalesce(max(created), {WINDOW_START}) AS created FROM cached WHERE created <= {AS_OF}),
    fresh AS ({clean_records_sql(f"FROM ({READ_ACTIVITY_PAGES_SQL}) WHERE created >= (FROM mark)")}),
    merged AS (FROM cached UNION ALL BY NAME FROM fresh)"""


def history_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed event pages into the 100-day history and return the stored table."""
    warehouse = Warehouse(spark, create_temp_warehouse(spark, data_dir))
    refresh.refresh_history(warehouse, RUN_SETTINGS)
    return warehouse.interactions()


_DEDUPLICATE_EVENTS_SQL = """
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY page_id NULLS FIRST, record_position,
        product_position, created, product_id NULLS LAST, action, user_uid)"""
HISTORY_REFRESH_JOB_SQL = f"""{_CACHED_AND_NEW_SQL}
    SELECT id, action, user_uid, created, product_id FROM merged {_DEDUPLICATE_EVENTS_SQL}"""


def incremental_refresh_job(
    spark: SparkSession, data_dir: str, num_runs: int = 7
) -> DataFrame:
    """Replay `num_runs` daily refreshes, each ingesting only newly landed pages, and return the history."""
    warehouse = Warehouse(spark, create_temp_warehouse(spark, data_dir))
    for as_of in range(AS_OF - (num_runs - 1) * DAY, AS_OF, DAY):
        refresh.refresh_history(
            warehouse, replace(RUN_SETTINGS, as_of=as_of), landed_by=as_of
        )
    refresh.refresh_history(warehouse, RUN_SETTINGS)
    return warehouse.history.read()


def _refresh_run_sql(number: int) -> str:
    as_of = AS_OF - (7 - number) * DAY
    window_start = as_of - HISTORY_DAYS * DAY
    return f"""
    history_{number} AS MATERIALIZED (
        SELECT id, action, user_uid, created, product_id, merged_at
        FROM (FROM history_{number - 1} WHERE created >= {window_start}
              UNION ALL BY NAME FROM landed WHERE merged_at = {as_of} AND created >= (
                  SELECT coalesce(max(created), {window_start}) FROM history_{number - 1}
                  WHERE created BETWEEN {window_start} AND {as_of}))
        {_DEDUPLICATE_EVENTS_SQL})"""


INCREMENTAL_REFRESH_JOB_SQL = f"""
    WITH history_0 AS (SELECT *, NULL::BIGINT AS merged_at FROM interactions),
    clocks AS (
        SELECT page_id, {AS_OF} - {DAY} * greatest(0, least(6,
            ({AS_OF}000000 - epoch_us(fetched_at)) // {DAY}000000)) AS merged_at
        FROM activity_pages),
    landed AS MATERIALIZED (FROM ({clean_records_sql(READ_ACTIVITY_PAGES_SQL)}) JOIN clocks USING (page_id)),
    {",".join(map(_refresh_run_sql, range(1, 8)))}
    FROM history_7"""


def history_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the window start, high-water mark and row counts for a dry run of the history refresh."""
    cache = read_table(spark, data_dir, "interactions")
    pages = read_table(spark, data_dir, "activity_pages")
    return records_to_df(
        spark,
        [refresh.preview_history_refresh(cache, pages, AS_OF)],
        REFRESH_REPORT_SCHEMA,
    )


HISTORY_REFRESH_REPORT_SQL = f"""{_CACHED_AND_NEW_SQL}
    SELECT {WINDOW_START}::BIGINT AS window_start, (FROM mark) AS high_water_mark,
        count(*) - count(page_id) AS cached_rows,
        (SELECT count(*) FROM interactions WHERE created < {WINDOW_START}) AS expired_rows,
        count(page_id) AS new_rows, count(*) - count(DISTINCT id) AS dropped_duplicates,
        count(DISTINCT id) AS written_rows
    FROM merged"""


def merge_history_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a backlog of raw records into the history, keeping late-arriving events and all products per order."""
    target = create_temp_table(
        spark, "merged_history", f"{schemas.INTERACTIONS}, origin string"
    )
    cache = read_table(spark, data_dir, "interactions")
    refresh.merge_backlog(
        cache, read_table(spark, data_dir, "activities"), target, AS_OF
    )
    return target.read()


MERGE_HISTORY_LOSSLESS_SQL = f"""
    SELECT id, action, user_uid, created, product_id, origin
    FROM (SELECT *, 'cache' AS origin FROM interactions
          UNION ALL BY NAME SELECT *, 'new' AS origin FROM ({CLEAN_INTERACTIONS_SQL}))
    WHERE created >= {WINDOW_START}
    QUALIFY 1 = row_number() OVER (PARTITION BY id, product_id ORDER BY origin, created, action, user_uid)"""
