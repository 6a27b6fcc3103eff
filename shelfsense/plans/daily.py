"""Daily pipeline: refreshes the inputs once, runs both recommenders and writes a report for the shop owner."""

import json
import logging
import time
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.operators import bots, catalog, ratings
from shelfsense.operators.cross_sell import top_offers
from shelfsense.plans import cross_sell, homepage, owner_lists
from shelfsense.plans.refresh import refresh, refresh_catalog
from shelfsense.plans.warehouse import Locations, Warehouse
from shelfsense.settings import RunSettings
from shelfsense.sources import files
from shelfsense.sources.key_value import KeyValueSink
from shelfsense.sources.schemas import TARGET_PRODUCT_COL
from shelfsense.sources.tables import records_to_df

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "history_rows bigint, catalog_rows bigint, bot_users bigint, removed_rows bigint, "
    "matrix_entries bigint, matrix_users bigint, matrix_products bigint, missing_products bigint, "
    "unavailable_products bigint, homepage_keys bigint, cross_sell_keys bigint"
)


def run_daily(
    spark: SparkSession,
    locations: Locations,
    settings: RunSettings,
    sink: KeyValueSink | None = None,
) -> DataFrame:
    """Run every stage that this run hasn't completed yet, and return the one-row report.

    Writes two files to the warehouse's `reports` directory: a text summary for the owner, with metrics
    and sample lists, and a JSON file with each stage's metrics and duration. New lists are sent to `sink`.
    On failure, the traceback is written to the `errors` directory and the exception is re-raised.
    The published lists are never left partially written: they are either yesterday's or today's.
    """
    warehouse = Warehouse(spark, locations)
    try:
        return _run_stages(warehouse, settings, sink)
    except Exception:
        _record_error(warehouse, settings, traceback.format_exc())
        raise


def run_republish(
    spark: SparkSession,
    locations: Locations,
    settings: RunSettings,
    sink: KeyValueSink | None = None,
) -> DataFrame:
    """Refresh the catalogue and rebuild all lists from the stored model and pair weights.

    Between daily runs, this removes sold-out products from the lists and restores restocked ones
    without retraining. The rebuilt lists are sent to `sink`. Returns the union of both full tables.
    """
    warehouse = Warehouse(spark, locations)
    settings = replace(
        settings, run_id=f"{settings.run_id or settings.as_of}-republish"
    )
    model = warehouse.current_model()
    pairs = warehouse.current_pair_weights()
    metrics = refresh_catalog(warehouse, settings)
    products = warehouse.catalog.read()
    candidates = model.products.select("product_id").union(
        pairs.select(TARGET_PRODUCT_COL)
    )
    metrics |= warehouse.table("unavailable_products").replace(
        catalog.find_unavailable(candidates, products),
        settings.label,
        catalog.count_unavailable,
    )

    human_events = bots.remove_bots(warehouse.interactions(), settings.daily_limit)
    new_lists = homepage.fresh_lists(
        model, ratings.rating_matrix(human_events, settings.as_of), products, settings
    )
    homepage.publish(warehouse, new_lists, settings, metrics)
    offers = top_offers(pairs, products, settings.list_size, stored_weights=True)
    cross_sell.publish(warehouse, pairs, offers, settings, metrics)
    _send_to_sink(warehouse, sink)
    log.info("lists republished: %s", metrics)

    homepage_lists = warehouse.homepage_lists.read().select(
        F.lit("homepage").alias("store"), "*"
    )
    cross_sell_cols = (
        F.lit("cross_sell"),
        F.col("product_id").cast("string"),
        "list_json",
        F.lit(None),
        "refreshed",
    )
    return homepage_lists.union(
        warehouse.cross_sell_lists.read().select(*cross_sell_cols)
    )


def _send_to_sink(warehouse: Warehouse, sink: KeyValueSink | None) -> None:
    homepage.serve(warehouse, sink)
    cross_sell.serve(warehouse, sink)


def _run_stages(
    warehouse: Warehouse, settings: RunSettings, sink: KeyValueSink | None
) -> DataFrame:
    durations = {}
    with _timed(durations, "refresh"):
        data = refresh(warehouse, settings)
    with _timed(durations, "homepage"):
        homepage_metrics = homepage.update_homepage(warehouse, data, settings)
    with _timed(durations, "cross_sell"):
        cross_sell_metrics = cross_sell.update_cross_sell(warehouse, data, settings)
    _send_to_sink(warehouse, sink)

    report = {
        "history_rows": data.figures["written_rows"],
        "catalog_rows": data.figures["catalog_rows"],
        "bot_users": homepage_metrics["bot_users"],
        "removed_rows": homepage_metrics["removed_rows"],
        "matrix_entries": homepage_metrics["matrix"]["entries"],
        "matrix_users": homepage_metrics["matrix"]["users"],
        "matrix_products": homepage_metrics["matrix"]["products"],
        "missing_products": homepage_metrics["missing_products"],
        "unavailable_products": homepage_metrics["unavailable_products"],
        "homepage_keys": homepage_metrics["keys"],
        "cross_sell_keys": cross_sell_metrics["keys"],
    }
    table = warehouse.table("daily_report", REPORT_SCHEMA)
    table.replace(
        records_to_df(warehouse.spark, [report], REPORT_SCHEMA), settings.label
    )
    stage_metrics = {
        "refresh": data.figures,
        "homepage": homepage_metrics,
        "cross_sell": cross_sell_metrics,
    }
    path = _new_file_path(warehouse, settings, "reports", "json")
    files.create_text(
        warehouse.spark,
        path,
        json.dumps({**report, "seconds": durations, **stage_metrics}, indent=2),
    )
    summary = "".join(
        f"{name.replace('_', ' ')}: {count}\n" for name, count in report.items()
    )
    text = f"{summary}\n{owner_lists.format_sections([*homepage_metrics['lists'], *cross_sell_metrics['lists']])}"
    files.create_text(
        warehouse.spark, _new_file_path(warehouse, settings, "reports", "txt"), text
    )
    log.info("daily report: %s; all figures are in %s", report, path)
    return table.read()


@contextmanager
def _timed(seconds: dict[str, float], stage: str) -> Iterator[None]:
    start = time.monotonic()
    yield
    seconds[stage] = round(time.monotonic() - start, 1)


def _new_file_path(
    warehouse: Warehouse, settings: RunSettings, directory: str, extension: str
) -> str:
    return f"{warehouse.locations.warehouse}/{directory}/{settings.label}-{time.time_ns()}.{extension}"


def _record_error(
    warehouse: Warehouse, settings: RunSettings, stack_trace: str
) -> None:
    path = _new_file_path(warehouse, settings, "errors", "txt")
    log.error("%s failed; see %s", settings.label, path)
    try:
        files.create_text(warehouse.spark, path, stack_trace)
    except Exception:
        log.exception("the error could not be recorded")
