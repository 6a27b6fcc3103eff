"""Helpers for parsing loosely typed JSON with Spark's VARIANT type.

VARIANT preserves information that a fixed schema would lose: the original JSON type (string, number
or array) and the full precision of large ids written like 5000012717.0.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_END_SENTINEL = uuid.uuid4().hex


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. Raw JSON readers call this before parsing.

    Spark only supports this at session level. Without it, one such record would drop every event in its page.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def with_parsed_json(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse `text` into a VARIANT column, which is null unless `text` is exactly one JSON value.

    Spark ignores anything after the first complete value. To detect trailing content, the text is wrapped
    in an array with a random sentinel and accepted only if the sentinel is parsed as the second element.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    # The generator blocks predicate pushdown, which would make downstream filters parse the text again.
    parsed_df = df.withColumn(output_col, F.explode(F.array(wrapped)))
    return parsed_df.withColumn(
        output_col,
        F.when(
            get_field(output_col, "$[1]", "string") == _END_SENTINEL,
            get_field(output_col, "$[0]"),
        ),
    )


def get_field(value: Column | str, path: str, data_type: str = "variant") -> Column:
    """Extract `path` from a VARIANT, returning null if it is missing or can't be cast to `data_type`."""
    return F.try_variant_get(value, path, data_type)


def is_present(value: Column) -> Column:
    """Check whether a field exists and isn't JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether a VARIANT is a JSON object, including an empty one."""
    return value.try_cast("map<string, variant>").isNotNull()


def is_scalar(value: Column) -> Column:
    """Check whether a VARIANT is neither an array nor an object."""
    return ~F.schema_of_variant(value).rlike("^(ARRAY|OBJECT)")


def as_strict_integer(value: Column) -> Column:
    """Cast a JSON integer or a string of digits to bigint, returning null for anything else."""
    variant_type = F.schema_of_variant(value)
    text = value.try_cast("string")
    is_integer = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & text.rlike(r"\A[0-9]+\z")
    )
    return F.when(is_integer, text.try_cast("bigint"))


def as_text(value: Column) -> Column:
    """Cast a VARIANT to string, normalizing JSON numbers so that 100, 100.00 and 1e2 all become '100'."""
    text = value.try_cast("string")
    number = value.try_cast("double")
    is_whole_double = (
        text.contains(".")
        & (F.schema_of_variant(value) == "DOUBLE")
        & (number == F.rint(number))
    )
    return F.when(
        is_whole_double & (F.abs(number) <= 2**53),
        number.try_cast("bigint").cast("string"),
    ).otherwise(text)


def as_whole_number(value: Column, data_type: str) -> Column:
    """Cast an integral number or a string like '12', '-12' or '12.0'. Return null on invalid input or overflow."""
    return F.regexp_extract(as_text(value), r"\A(-?[0-9]+)(?:\.0)?\z", 1).try_cast(
        data_type
    )
