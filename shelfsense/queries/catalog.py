"""Queries for product catalogue refresh, data quality and exports."""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators import catalog
from shelfsense.plans import export, refresh
from shelfsense.plans.warehouse import Warehouse
from shelfsense.queries.common import (
    RUN_SETTINGS,
    create_temp_warehouse,
    build_production_matrix,
)
from shelfsense.queries.ingest import page_elements_sql
from shelfsense.queries.ratings import RATING_MATRIX_SQL
from shelfsense.session import new_work_dir
from shelfsense.sources.tables import read_table


def _json_integer_sql(field_name: str, sql_type: str) -> str:
    return rf"try_cast(regexp_extract(element ->> '$.{field_name}', '^(-?[0-9]+)(\.0)?$', 1) AS {sql_type})"


def catalog_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product table from the landed catalogue pages and return the stored table."""
    warehouse = Warehouse(spark, create_temp_warehouse(spark, data_dir))
    refresh.refresh_catalog(warehouse, RUN_SETTINGS)
    return warehouse.catalog.read()


CATALOG_REFRESH_JOB_SQL = f"""
    SELECT {_json_integer_sql("id", "BIGINT")} AS id, {_json_integer_sql("stock", "INT")} AS stock,
        element ->> '$.status' AS status, element ->> '$.title' AS title
    FROM ({page_elements_sql("product_pages", "$.data.products")})
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY page_id DESC, record_position DESC)"""


def catalog_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each product in the interaction history with catalogue data, using defaults where missing."""
    interactions = read_table(spark, data_dir, "interactions")
    return catalog.enrich_with_catalog(
        interactions, read_table(spark, data_dir, "products")
    )


CATALOG_ALIGNED_SQL = """
    SELECT product_id, p.id IS NOT NULL AS in_catalog, coalesce(p.stock, 0) AS stock,
        coalesce(p.status, 'Draft') AS status, coalesce(p.title, 'Unknown Title') AS title,
        coalesce(p.stock <> 0 AND p.status = 'Published', false) AS available
    FROM (SELECT DISTINCT product_id FROM interactions WHERE product_id IS NOT NULL)
    LEFT JOIN products p ON p.id = product_id"""


def unavailable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unavailable products in the homepage training matrix, with the catalogue fields that explain why."""
    return catalog.find_unavailable(
        build_production_matrix(spark, data_dir),
        read_table(spark, data_dir, "products"),
    )


UNAVAILABLE_PRODUCTS_SQL = f"""
    SELECT * EXCLUDE (available) FROM ({CATALOG_ALIGNED_SQL})
    WHERE NOT available AND product_id IN (SELECT product_id FROM ({RATING_MATRIX_SQL}))"""


def catalog_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each catalogue column."""
    return catalog.non_null_counts(read_table(spark, data_dir, "products"))


CATALOG_FILL_PROFILE_SQL = """
    SELECT unnest(['id', 'stock', 'status', 'title', 'sku', 'price', 'manufacturer']) AS column_name,
        unnest([count(id), count(stock), count(status), count(title), count(sku),
                count(*) FILTER (NOT isnan(price)), count(manufacturer)]) AS non_null,
        count(*) AS total_rows
    FROM products"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each category."""
    return catalog.category_counts(read_table(spark, data_dir, "product_details"))


CATEGORY_COUNTS_SQL = """
    SELECT category, count(*) AS product_count FROM product_details
    WHERE category IS NOT NULL GROUP BY category"""


def catalog_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published products as CSV and return the exported rows."""
    details = read_table(spark, data_dir, "product_details")
    return export.export_published_catalog(
        details, new_work_dir(spark, "catalog_export")
    )


CATALOG_EXPORT_JOB_SQL = """
    SELECT id, nullif(title, '') AS title, nullif(description, '') AS description,
        nullif(text, '') AS text, nullif(category, '') AS category
    FROM product_details WHERE status = 'Published'"""


def read_product_text_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every product's multi-line HTML as CSV and return the exported rows."""
    details = read_table(spark, data_dir, "product_details")
    return export.export_product_text(details, new_work_dir(spark, "product_text"))


READ_PRODUCT_TEXT_CSV_SQL = (
    "SELECT id, nullif(text, '') AS text, price FROM product_details"
)
