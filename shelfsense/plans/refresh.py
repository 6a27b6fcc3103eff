"""Refresh the cached interaction history and the product catalogue from landed API pages.

Each refresh is committed with its metrics under the run label. A restarted run detects the
existing commit and skips that step.
"""

import logging
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.errors import MissingInputError
from shelfsense.operators import bots, catalog, cleaning, history, ratings
from shelfsense.operators.joins import Lookup
from shelfsense.plans import ingest
from shelfsense.plans.warehouse import Warehouse
from shelfsense.session import materialize, observe_row_count, materialize_with_metrics
from shelfsense.settings import HISTORY_DAYS, RunSettings
from shelfsense.sources import api_pages
from shelfsense.sources.versioned import Metrics, VersionedTable

log = logging.getLogger(__name__)


@dataclass
class RefreshedData:
    """Input data shared by both recommenders."""

    history: DataFrame
    products: DataFrame
    daily_limit: int
    figures: Metrics
    as_of: int

    @cached_property
    def bot_list(self) -> Lookup:
        """Lookup of bot users, computed once for both recommenders."""
        return bots.bot_list(self.history, self.daily_limit)

    @cached_property
    def humans(self) -> DataFrame:
        """Interaction history with bot users removed."""
        return self.bot_list.join_to(self.history, "left_anti")

    @cached_property
    def tally(self) -> DataFrame:
        """Non-bot interaction counts, materialized once for all count-based checks, metrics and thresholds."""
        return materialize(ratings.tally(self.humans, self.as_of))

    @cached_property
    def bot_figures(self) -> Metrics:
        """Bot removal metrics: the number of bot users, removed rows and remaining rows."""
        original_rows = self.figures["written_rows"]
        final_rows = self.tally.agg(F.sum("count")).first()[0] or 0
        return {
            "bot_users": self.bot_list.count,
            "removed_rows": original_rows - final_rows,
            "final_rows": final_rows,
        }


def refresh(warehouse: Warehouse, settings: RunSettings) -> RefreshedData:
    """Refresh the catalogue and the history, and return the stored tables with their metrics."""
    metrics = {
        **refresh_catalog(warehouse, settings),
        **refresh_history(warehouse, settings),
    }
    return RefreshedData(
        warehouse.interactions(),
        warehouse.catalog.read(),
        settings.daily_limit,
        metrics,
        settings.as_of,
    )


def refresh_history(
    warehouse: Warehouse, settings: RunSettings, landed_by: int | None = None
) -> Metrics:
    """Drop expired rows, add events at or after the high-water mark, and deduplicate by event ID.

    Only unprocessed pages are parsed; the processed page IDs are committed with the history.
    If `landed_by` (Unix seconds) is set, pages fetched after it are deferred to a later run.
    """
    if committed_metrics := warehouse.history.figures(settings.label):
        return committed_metrics
    pages = warehouse.activity_pages()
    previous_page_ids = warehouse.history.sources()
    if landed_by is not None:
        pages = pages.filter(F.unix_micros("fetched_at") <= landed_by * 1_000_000)
    if previous_page_ids is not None:
        pages = api_pages.exclude_processed_pages(pages, previous_page_ids)
    ingest_result = ingest.ingest_pages(
        pages, warehouse.table("rejected_activity_pages"), settings.label
    )
    cache = warehouse.current_history()
    cached_df, new_df, counts = _get_cached_and_new_rows(
        cache, ingest_result.parsed, settings.as_of, settings.history_days
    )
    if not counts["cached_rows"] + counts["new_rows"]:
        raise MissingInputError(
            "the history would be empty: there is no cached and no new event"
        )

    merged_df = history.merge_by_event(
        cached_df, new_df.withColumn("merged_at", F.lit(settings.as_of).cast("bigint"))
    )
    merged_df, get_row_count = observe_row_count(merged_df)

    def collect_metrics(_: DataFrame) -> Metrics:
        page_counts = {
            "new_pages": ingest_result.total,
            "rejected_activity_pages": ingest_result.rejected,
        }
        return {**_add_write_metrics(counts, get_row_count()), **page_counts}

    processed_page_ids = ingest_result.parsed.select("page_id")
    if previous_page_ids is not None:
        processed_page_ids = processed_page_ids.union(previous_page_ids).hint(
            "rebalance"
        )
    metrics = warehouse.history.replace(
        merged_df, settings.label, collect_metrics, sources=processed_page_ids
    )
    log.info("history refreshed: %s", metrics)
    return metrics


def preview_history_refresh(
    cache: DataFrame, pages: DataFrame, as_of: int, days: int = HISTORY_DAYS
) -> Metrics:
    """Return the metrics for a dry run of `refresh_history`, without writing anything."""
    cached_df, new_df, counts = _get_cached_and_new_rows(cache, pages, as_of, days)
    return _add_write_metrics(
        counts, cached_df.select("id").union(new_df.select("id")).distinct().count()
    )


def refresh_catalog(warehouse: Warehouse, settings: RunSettings) -> Metrics:
    """Overwrite the catalogue with the latest record for each product in the landed pages."""
    if committed_metrics := warehouse.catalog.figures(settings.label):
        return committed_metrics
    ingest_result = ingest.ingest_pages(
        warehouse.product_pages(),
        warehouse.table("rejected_product_pages"),
        settings.label,
    )

    def validate_and_collect_metrics(written_df: DataFrame) -> Metrics:
        non_null_counts = dict(
            catalog.non_null_counts(written_df)
            .select("column_name", "non_null")
            .collect()
        )
        if not non_null_counts["id"]:
            raise MissingInputError("the catalogue pages hold no product")
        return {
            "catalog_rows": non_null_counts["id"],
            "catalog_non_null": non_null_counts,
            "rejected_product_pages": ingest_result.rejected,
        }

    products = catalog.latest_products(
        api_pages.extract_product_records(ingest_result.parsed)
    )
    metrics = warehouse.catalog.replace(
        products, settings.label, validate_and_collect_metrics
    )
    log.info("catalogue refreshed: %s", metrics)
    return metrics


def merge_backlog(
    cache: DataFrame,
    activities: DataFrame,
    target: VersionedTable,
    as_of: int,
    days: int = HISTORY_DAYS,
) -> Metrics:
    """Merge the cache and a backlog of raw records into `target`, deduplicating by event and product.

    Unlike the daily refresh, this includes late-arriving events and keeps every product in an order.
    """
    window_start = history.window_start(as_of, days)
    cached_df = history.filter_since(cache, window_start)
    new_df, new_metrics = materialize_with_metrics(
        cleaning.clean(history.filter_since(activities, window_start)),
        count=F.count("*"),
    )
    counts = {"cached_rows": cached_df.count(), "new_rows": new_metrics["count"]}
    merged_df = history.merge_by_event_and_product(cached_df, new_df)
    metrics = target.replace(
        merged_df,
        review=lambda written_df: _add_write_metrics(counts, written_df.count()),
    )
    log.info("backlog merged: %s", metrics)
    return metrics


def _get_cached_and_new_rows(
    cache: DataFrame, pages: DataFrame, as_of: int, days: int
) -> tuple[DataFrame, DataFrame, Metrics]:
    state = history.inspect_cache(cache, as_of, days)
    records = api_pages.extract_activity_records(pages, info_as_text=False)
    new_df, new_metrics = materialize_with_metrics(
        history.new_interactions(records, state.high_water_mark), count=F.count("*")
    )
    return (
        history.filter_since(cache, state.window_start),
        new_df,
        {**asdict(state), "new_rows": new_metrics["count"]},
    )


def _add_write_metrics(counts: Metrics, written_rows: int) -> Metrics:
    dropped_duplicates = counts["cached_rows"] + counts["new_rows"] - written_rows
    return {
        **counts,
        "dropped_duplicates": dropped_duplicates,
        "written_rows": written_rows,
    }
