"""Read tables from a data directory, where each is a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsense.functions.json_values import allow_duplicate_keys
from shelfsense.session import repartition_if_needed
from shelfsense.sources import files, schemas

# Tables that contain unparsed text.
JSON_TABLES = ("activities", "activity_pages", "product_pages")
RAW_TABLES = (*JSON_TABLES, "interaction_lines")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, applying its declared schema if it has one."""
    reader = (
        spark.read.schema(schemas.TABLE_SCHEMAS[name])
        if name in schemas.TABLE_SCHEMAS
        else spark.read
    )
    df = reader.parquet(table_path(data_dir, name))
    if name in JSON_TABLES:
        allow_duplicate_keys(spark)
    return repartition_if_needed(df) if name in RAW_TABLES else df


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under the given name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_all_tables(spark: SparkSession, data_dir: str) -> None:
    """Register a temporary view for every known table present in `data_dir`."""
    existing_tables = [
        name
        for name in schemas.TABLE_SCHEMAS
        if files.exists(spark, table_path(data_dir, name))
    ]
    register_views(
        {name: read_table(spark, data_dir, name) for name in existing_tables}
    )


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as job metrics. Keys not in `schema` are ignored."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        list(records), schema=to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)
