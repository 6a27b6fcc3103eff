"""Cross-sell job: for each product, recommends the products that users interact with next."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.errors import MissingInputError
from shelfsense.operators import catalog, cross_sell, lists, sessions
from shelfsense.plans import owner_lists
from shelfsense.plans.refresh import RefreshedData, refresh
from shelfsense.plans.warehouse import Locations, Warehouse
from shelfsense.session import materialize, observe_row_count
from shelfsense.settings import LIST_SIZE, RunSettings
from shelfsense.sources.key_value import KeyValueSink
from shelfsense.sources.schemas import SOURCE_PRODUCT_COL
from shelfsense.sources.versioned import Metrics

log = logging.getLogger(__name__)


def run_cross_sell(
    spark: SparkSession,
    locations: Locations,
    settings: RunSettings,
    sink: KeyValueSink | None = None,
) -> DataFrame:
    """Refresh inputs, compute pair weights, publish and send the new lists to `sink`. Return the full table."""
    warehouse = Warehouse(spark, locations)
    update_cross_sell(warehouse, refresh(warehouse, settings), settings)
    serve(warehouse, sink)
    return warehouse.cross_sell_lists.read()


def update_cross_sell(
    warehouse: Warehouse, data: RefreshedData, settings: RunSettings
) -> Metrics:
    """Compute pair weights from the refreshed history and publish the lists, unless this run already has."""
    if existing_metrics := warehouse.cross_sell_lists.figures(settings.label):
        return existing_metrics
    metrics = {
        **data.bot_figures,
        **update_pair_weights(warehouse, data.humans, settings, data.tally),
    }
    pairs = warehouse.pair_weights.read()
    # Both the report and the lists reuse these two, which scale with the number of products rather than pairs.
    paired_products = materialize(cross_sell.paired_products(pairs))
    offers = materialize(
        cross_sell.top_offers(pairs, data.products, settings.list_size)
    )
    source_products = paired_products.filter("is_shown").select(
        F.col("product_id").alias(SOURCE_PRODUCT_COL)
    )
    metrics |= catalog.count_unavailable(
        catalog.find_unavailable(paired_products.filter("is_offered"), data.products)
    )
    example = owner_lists.build_cross_sell_section(
        source_products, data.products, settings.example_product, offers=offers
    )
    metrics = publish(
        warehouse, source_products, offers, settings, {**metrics, "lists": example}
    )
    log.info("cross-sell lists published: %s", metrics)
    return metrics


def update_pair_weights(
    warehouse: Warehouse,
    human_events: DataFrame,
    settings: RunSettings,
    activity_counts: DataFrame | None = None,
) -> Metrics:
    """Compute and store the session pair weights, unless this run has already done so."""
    if existing_metrics := warehouse.pair_weights.figures(settings.label):
        return existing_metrics
    events, get_event_count = observe_row_count(
        sessions.active_events(human_events, tally=activity_counts)
    )
    weights, get_pair_count = observe_row_count(sessions.pair_weights(events))

    def validate(_: DataFrame) -> Metrics:
        if not (pair_count := get_pair_count()):
            raise MissingInputError(
                "no user met two products within one session; nothing is published"
            )
        return {"rows_after_thresholds": get_event_count(), "pairs": pair_count}

    return warehouse.pair_weights.replace(weights, settings.label, validate)


def backtest(
    human_events: DataFrame, products: DataFrame, cutoff: int, size: int = LIST_SIZE
) -> DataFrame:
    """Build lists from the events before `cutoff` and return their `hit_rate` on the sessions after it."""
    is_train = F.col("created") < cutoff
    weights = sessions.pair_weights(
        sessions.active_events(human_events.filter(is_train))
    )
    offers = materialize(cross_sell.top_offers(weights, products, size))
    return cross_sell.hit_rate(
        offers, sessions.pair_events(human_events.filter(~is_train))
    )


def publish(
    warehouse: Warehouse,
    pairs: DataFrame,
    offers: DataFrame,
    settings: RunSettings,
    metrics: Metrics | None = None,
) -> Metrics:
    """Atomically upsert the `offers` for every source product in `pairs`. Lists never expire."""
    new_lists = lists.cross_sell_lists(cross_sell.source_products(pairs), offers)
    merged, get_key_count = observe_row_count(
        lists.upsert(warehouse.current_cross_sell_lists(), new_lists, "product_id")
    )
    return warehouse.cross_sell_lists.replace(
        merged, settings.label, lambda _: {**(metrics or {}), "keys": get_key_count()}
    )


def serve(warehouse: Warehouse, sink: KeyValueSink | None) -> None:
    """Send the lists rebuilt by the last publish to `sink`, if one is given."""
    if sink:
        sink.send("cross_sell", warehouse.cross_sell_lists.read().filter("refreshed"))
