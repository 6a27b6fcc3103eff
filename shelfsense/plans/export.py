"""CSV exports for downstream consumers. Each overwrites the previous export and returns the written rows."""

from pyspark.sql import DataFrame

from shelfsense.operators import catalog
from shelfsense.sources import csv_files, schemas

PUBLISHED_CATALOG_SCHEMA = (
    "id bigint, title string, description string, text string, category string"
)
PRODUCT_TEXT_SCHEMA = "id bigint, text string, price double"


def export_published_catalog(details: DataFrame, path: str) -> DataFrame:
    """Export the published products with their descriptions and multi-line HTML."""
    return csv_files.write_export(
        catalog.published(details), path, PUBLISHED_CATALOG_SCHEMA, multiline=True
    )


def export_product_text(details: DataFrame, path: str) -> DataFrame:
    """Export every product's HTML text and price."""
    return csv_files.write_export(details, path, PRODUCT_TEXT_SCHEMA, multiline=True)


def export_pair_weights(pairs: DataFrame, path: str) -> DataFrame:
    """Export the cross-sell pair weights at full precision."""
    return csv_files.write_export(pairs, path, schemas.PRODUCT_PAIRS, multiline=False)
