"""Product catalogue availability filters and completeness checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shelfsense.operators.ranking import first_per_key

PUBLISHED = "Published"

# Fallback values for null fields and for products missing from the catalogue.
DEFAULTS = {"stock": 0, "status": "Draft", "title": "Unknown Title"}


def latest_products(records: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the last record returned by the API in full, including its nulls."""
    latest_first = [F.desc("page_id"), F.desc("record_position")]
    return first_per_key(records, ["id"], latest_first).drop(
        "page_id", "record_position"
    )


def published(products: DataFrame) -> DataFrame:
    """Return the products whose status is exactly 'Published', regardless of stock."""
    return products.filter(F.col("status") == PUBLISHED)


def available(products: DataFrame) -> DataFrame:
    """Return `(product_id, title)` for the products eligible for recommendation."""
    title = F.coalesce("title", F.lit(DEFAULTS["title"])).alias("title")
    return products.filter(_is_available()).select(
        F.col("id").alias("product_id"), title
    )


def filter_available(df: DataFrame, products: DataFrame) -> DataFrame:
    """Filter `df`, which has one row per `product_id`, to the products eligible for recommendation."""
    return df.join(available(products), "product_id", "left_semi")


def enrich_with_catalog(df: DataFrame, products: DataFrame) -> DataFrame:
    """Join each distinct `product_id` in `df` to the catalogue, filling missing values with defaults."""
    product_ids = (
        df.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    )
    return (
        product_ids.join(products, product_ids.product_id == products.id, "left")
        .select("product_id", F.col("id").isNotNull().alias("in_catalog"), *DEFAULTS)
        .fillna(DEFAULTS)
        .withColumn("available", _is_available())
    )


def find_unavailable(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the products in `df` that can't be recommended, with the catalogue fields that explain why."""
    return (
        enrich_with_catalog(df, products).filter(~F.col("available")).drop("available")
    )


def count_unavailable(found: DataFrame) -> dict[str, int]:
    """Count the products returned by `find_unavailable`, and how many of them are missing from the catalogue."""
    missing_count = F.count_if(~F.col("in_catalog")).alias("missing_products")
    return (
        found.agg(missing_count, F.count("*").alias("unavailable_products"))
        .first()
        .asDict()
    )


def non_null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with the number of values that are neither null nor NaN."""
    count_exprs = [
        (
            F.count_if(~F.isnan(field.name) & F.col(field.name).isNotNull())
            if isinstance(field.dataType, DoubleType | FloatType)
            else F.count(field.name)
        )
        for field in df.schema
    ]
    counts = df.agg(F.count("*"), *count_exprs).toDF("total_rows", *df.columns)
    by_column = counts.unpivot("total_rows", df.columns, "column_name", "non_null")
    return by_column.select("column_name", "non_null", "total_rows")


def category_counts(product_details: DataFrame) -> DataFrame:
    """Count products per category, excluding null categories."""
    categorised = product_details.filter(F.col("category").isNotNull())
    return categorised.groupBy("category").agg(F.count("*").alias("product_count"))


def _is_available() -> Column:
    """Match published products with non-zero stock. Negative stock is a back order, which can still be sold."""
    return (F.col("stock") != 0) & (F.col("status") == PUBLISHED)
