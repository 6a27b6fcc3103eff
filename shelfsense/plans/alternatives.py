"""Product page alternatives: the most similar available products according to the model."""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators import catalog, lists, scoring
from shelfsense.plans.warehouse import Locations, Warehouse
from shelfsense.session import materialize
from shelfsense.settings import LIST_SIZE, RunSettings
from shelfsense.sources.key_value import KeyValueSink
from shelfsense.sources.versioned import VersionedTable


def run_alternatives(
    spark: SparkSession,
    locations: Locations,
    settings: RunSettings,
    sink: KeyValueSink | None = None,
) -> DataFrame:
    """Publish alternatives from the warehouse's model and catalogue, and return the full table."""
    warehouse = Warehouse(spark, locations)
    table = warehouse.alternative_lists
    products = warehouse.catalog.read_existing()
    publish(table, warehouse.current_model().products, products, settings.list_size)
    if sink:
        sink.send("alternatives", table.read())
    return table.read()


def publish(
    table: VersionedTable,
    vectors: DataFrame,
    products: DataFrame,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Atomically overwrite `table` with one list per product in `vectors`, and return the ranked rows."""
    ranked = materialize(
        scoring.similar_products(
            vectors, catalog.filter_available(vectors, products), size
        )
    )
    table.replace(lists.build_json_lists(vectors, ranked, "product_id", "similar_id"))
    return ranked
