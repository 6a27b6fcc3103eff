"""Read and write CSV exports: the line-delimited interaction export, and files with multiline records."""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsense.session import repartition_if_needed
from shelfsense.sources import files, schemas

# RFC 4180 quoting, with no trimming and no conversion of line endings inside a value.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# Multiline CSV files aren't splittable, so cap their size.
RECORDS_PER_MULTILINE_FILE = 50_000

# Validation pattern for each field of the interaction export. An empty product id is allowed.
INTERACTION_FIELD_PATTERNS = {
    "id": r"[0-9]{1,18}",
    "action": r"(?s).+",
    "user_uid": r"(?s).+",
    "created": r"[0-9]{1,10}",
    "product_id": r"([0-9]{1,15}(\.0)?)?",
}

# A field is either fully quoted or doesn't start with a quote. Spark's CSV reader would trim and repair others.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'


def write_export(
    df: DataFrame, path: str, schema: str, *, multiline: bool = False
) -> DataFrame:
    """Write `df` to `<path>/current` as plain CSV files with a header, and return the data read back.

    The files are written to a staging directory that is renamed once complete. The previous export moves
    to `<path>/_replaced`, which readers skip as hidden. Empty strings are read back as null.
    """
    spark = df.sparkSession
    timestamp_ns = time.time_ns()
    options = {
        **LOSSLESS_CSV_OPTIONS,
        "multiLine": multiline,
        "maxRecordsPerFile": RECORDS_PER_MULTILINE_FILE * multiline,
    }
    staging_dir = f"{path}/_staged-{timestamp_ns}"
    current_dir = f"{path}/current"
    df.select(StructType.fromDDL(schema).names).write.options(**options).csv(
        staging_dir
    )
    if files.exists(spark, current_dir):
        files.rename(spark, current_dir, f"{path}/_replaced/{timestamp_ns}")
    files.rename(spark, staging_dir, current_dir)
    return spark.read.schema(schema).options(**options).csv(current_dir)


def read_export(
    spark: SparkSession, path: str, schema: str, *, multiline: bool = False
) -> DataFrame:
    """Read an external export as Parquet if `path` ends in `.parquet`, otherwise as CSV with a header.

    A malformed CSV record fails the read.
    """
    files.require_exists(spark, path)
    if _is_parquet(path):
        return spark.read.schema(schema).parquet(path)
    options = {
        name: value for name, value in LOSSLESS_CSV_OPTIONS.items() if name != "lineSep"
    }
    return spark.read.schema(schema).options(**options, multiLine=multiline).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as `(line_id, line)` rows from Parquet or plain text files.

    For text files, ids are unique and increasing within each file, but not consecutive.
    """
    if _is_parquet(path):
        return repartition_if_needed(
            read_export(spark, path, schemas.INTERACTION_LINES)
        )
    files.require_exists(spark, path)
    line_id = F.monotonically_increasing_id().alias("line_id")
    return spark.read.text(path).select(line_id, F.col("value").alias("line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace each valid `line` with its typed fields, and set a rejection `reason` on the rest.

    The reason is 'bad_quoting', 'field_count', or 'bad_<field>' for the first invalid field. Already
    parsed lines are returned unchanged, so a job can parse once and then call both functions below.
    """
    if "reason" in lines.columns:
        return lines
    has_quotes = F.col("line").contains('"')
    unquoted = F.transform(
        F.regexp_extract_all(
            F.concat("line", F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
        ),
        _unquote,
    )
    has_valid_quoting = F.col("line").rlike(
        rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
    )
    # The explode blocks predicate pushdown, which would make downstream filters split the line again.
    fields = F.when(~has_quotes, F.split("line", ",")).when(has_valid_quoting, unquoted)
    split_df = lines.select("*", F.explode(F.array(fields)).alias("fields"))

    raw_cols = {
        name: F.get("fields", index)
        for index, name in enumerate(INTERACTION_FIELD_PATTERNS)
    }
    reason = F.when(F.col("fields").isNull(), "bad_quoting").when(
        F.size("fields") != len(raw_cols), "field_count"
    )
    for name, pattern in INTERACTION_FIELD_PATTERNS.items():
        reason = reason.when(
            ~raw_cols[name].rlike(rf"\A(?:{pattern})\z"), f"bad_{name}"
        )
    raw_cols["product_id"] = F.substring_index(raw_cols["product_id"], ".", 1)
    schema = StructType.fromDDL(schemas.INTERACTIONS)
    typed_cols = {
        name: column.try_cast(schema[name].dataType)
        for name, column in raw_cols.items()
    }
    parsed_df = split_df.withColumns({**typed_cols, "reason": reason}).drop("fields")
    return parsed_df.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )


def select_valid_interactions(lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed interactions, each with its `line_id`."""
    return (
        parse_lines(lines)
        .filter(F.col("reason").isNull())
        .select("line_id", *INTERACTION_FIELD_PATTERNS)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their rejection `reason`."""
    return (
        parse_lines(lines)
        .filter(F.col("reason").isNotNull())
        .drop(*INTERACTION_FIELD_PATTERNS)
    )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
