"""Read and parse raw responses from the shop's event and catalogue APIs.

A page is valid if its status is 200 and its body is valid JSON. No records are extracted from
other pages; `find_unreadable_pages` returns them so they can be quarantined and fetched again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsense.functions import json_values as json
from shelfsense.operators.joins import Lookup
from shelfsense.sources import files

HTTP_OK = 200

# Record schemas. The APIs quote numbers inconsistently, so numeric fields are cast individually below.
ACTIVITY_RECORD = (
    "id: variant, action: string, user_uid: string, info: variant, created: variant"
)
PRODUCT_RECORD = "id: variant, stock: variant, status: string, title: string"


def read_pages(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read pages with `schema` from Parquet, or from JSON files if `path` is a glob like `pages/*.json`.

    Each JSON file is the body of one successful response, with its modification time as `fetched_at`.
    The numeric suffix of its name, as in `purchase-000017.json`, becomes its `page_id` and must be
    unique across files.
    """
    files.require_exists(spark, path)
    json.allow_duplicate_keys(spark)
    if not path.endswith(".json"):
        return spark.read.schema(schema).parquet(path)
    file_name = F.col("_metadata.file_name")
    page_id = F.regexp_extract(file_name, r"([0-9]+)\.json\z", 1).try_cast("bigint")
    missing_id_error = F.raise_error(
        F.concat(F.lit("a page's file name must end in its number: "), file_name)
    )
    # Unlike the text reader, binaryFile doesn't open a file unless its content is selected.
    pages = spark.read.load(path, "binaryFile").select(
        F.coalesce(page_id, missing_id_error).alias("page_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(HTTP_OK).alias("status_code"),
        F.col("content").cast("string").alias("body"),
    )
    return pages.to(StructType.fromDDL(schema))


def exclude_processed_pages(pages: DataFrame, processed_ids: DataFrame) -> DataFrame:
    """Return the pages whose `page_id` isn't in `processed_ids`.

    New pages are identified from the id column alone. Their id range is then pushed down to the
    scan, which skips the bodies of previously ingested pages.
    """
    new_ids = (
        pages.select("page_id")
        .join(processed_ids, "page_id", "left_anti")
        .groupBy("page_id")
        .count()
    )
    lookup = Lookup(
        new_ids,
        "page_id",
        frequency="count",
        first=F.min("page_id"),
        last=F.max("page_id"),
    )
    in_range = F.col("page_id").between(lookup.figures["first"], lookup.figures["last"])
    return lookup.join_to(pages.filter(in_range), "left_semi")


def parse(pages: DataFrame) -> DataFrame:
    """Replace each valid page's `body` with a parsed `document`, and set a rejection `reason` on the rest.

    Already parsed pages are returned unchanged, so a job can parse once and then call all functions below.
    """
    if "document" in pages.columns:
        return pages
    is_http_ok = F.col("status_code") == HTTP_OK
    is_unreadable = F.col("document").isNull()
    parsed_pages = json.with_parsed_json(
        pages, F.when(is_http_ok, F.col("body")), "document"
    )
    reason = F.when(is_http_ok, "invalid_json").otherwise("failed_request")
    return parsed_pages.withColumns(
        {
            "body": F.when(is_unreadable, F.col("body")),
            "reason": F.when(is_unreadable, reason),
        }
    )


def find_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the invalid pages with their rejection `reason`: 'failed_request' or 'invalid_json'."""
    return parse(pages).filter(F.col("reason").isNotNull()).drop("document")


def extract_activity_records(
    pages: DataFrame, *, info_as_text: bool = True
) -> DataFrame:
    """Return one row per element of `data.activities` that has an integer `id` and `created`.

    `page_id` and `record_position` define the ingestion order. As text, `info` is null unless it is
    a JSON object. Keep it as a VARIANT when passing it directly to cleaning, to avoid parsing it twice.
    """
    info = F.col("record.info")
    if info_as_text:
        info = F.when(json.is_object(info), F.to_json(info))
    return (
        _explode_records(pages, "$.data.activities", ACTIVITY_RECORD)
        .select(
            "page_id",
            "record_position",
            json.as_strict_integer(F.col("record.id")).alias("id"),
            "record.action",
            "record.user_uid",
            info.alias("info"),
            json.as_strict_integer(F.col("record.created")).alias("created"),
        )
        .filter(F.col("id").isNotNull() & F.col("created").isNotNull())
    )


def extract_product_records(pages: DataFrame) -> DataFrame:
    """Return one row per element of `data.products` that has an id. Products are not deduplicated."""
    return (
        _explode_records(pages, "$.data.products", PRODUCT_RECORD)
        .select(
            "page_id",
            "record_position",
            json.as_whole_number(F.col("record.id"), "bigint").alias("id"),
            json.as_whole_number(F.col("record.stock"), "int").alias("stock"),
            "record.status",
            "record.title",
        )
        .filter(F.col("id").isNotNull())
    )


def record_count(record_type: str) -> Column:
    """Return the size of a parsed page's `data.<record_type>` array, including invalid elements, or 0 if absent."""
    return F.coalesce(
        F.array_size(
            json.get_field("document", f"$.data.{record_type}", "array<variant>")
        ),
        F.lit(0),
    )


def _explode_records(pages: DataFrame, json_path: str, record_schema: str) -> DataFrame:
    records = json.get_field("document", json_path, f"array<struct<{record_schema}>>")
    return parse(pages).select(
        "page_id", F.posexplode(records).alias("record_position", "record")
    )
