"""Helpers that connect DataFrames to the vectorized functions run in Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsense.llm.arrays import offsets_from_counts
from shelfsense.operators.joins import Lookup

# Vectorized functions need about 20 bytes of working memory per byte of text. This size fits in the CPU cache.
CHUNK_BYTES = 1 << 20

# A task aggregates and flushes its partial counts once it has buffered more than this many.
MAX_PENDING_COUNTS = 800_000

# Id tables with up to this many rows are broadcast; at the limit the hash table takes about 100 MB.
MAX_BROADCAST_IDS = 4_000_000
# Narrow rows are cheap to shuffle, so only a small broadcast is worthwhile.
MAX_LOOKUP_BYTES = 4 << 20


def column(name: str) -> Column:
    """Return the column with this literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_of(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def find_column_index(rows: DataFrame, name: str | None) -> int | None:
    """Return the index of the named column, or None. Case-insensitive as in Spark, but prefers an exact match."""
    if name in rows.columns:
        return rows.columns.index(name)
    return next(
        (
            i
            for i, candidate in enumerate(rows.columns)
            if name and candidate.lower() == name.lower()
        ),
        None,
    )


def with_internal_names(rows: DataFrame, text_column: str) -> DataFrame:
    """Rename the text column to `text` and the rest to `other_<index>` to avoid collisions with result columns."""
    text_index = find_column_index(rows, text_column)
    if text_index is None:
        raise ValueError(f"there is no column {text_column} among {rows.columns}")
    return rows.toDF(
        *("text" if i == text_index else f"other_{i}" for i in range(len(rows.columns)))
    )


def chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `limit` string bytes or list elements. An oversized row gets its own slice."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = offsets_from_counts(lengths.fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks, and NumPy can't use memory retained by Arrow's allocator.
    pa.default_memory_pool().release_unused()


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str | StructType,
    limit: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to its input one chunk at a time."""

    def apply_by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in chunk_slices(values, limit):
                yield func(values[row_slice])

    return F.arrow_udf(apply_by_chunk, return_type)


def with_udf_columns(
    rows: DataFrame,
    source: Column,
    func: Callable[[pa.Array], pa.Array],
    fields: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to `source` as a chunked UDF and add the `fields` of the resulting struct as columns."""
    schema = StructType.fromDDL(fields)
    result = chunked_udf(func, schema, limit)(source)
    return rows.withColumns({name: result[name] for name in schema.names})


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `rows`, with chunks sized by the `text` column."""

    def apply_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], limit):
                yield func(batch[row_slice])

    return rows.mapInArrow(apply_by_chunk, schema)


def count_keys_in_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Table],
    keys: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `rows` and sum the resulting `count` column by `keys`.

    Counts are pre-aggregated map-side, so even a hot key adds only a few rows per task to the shuffle.
    """
    key_names = StructType.fromDDL(keys).names

    def sum_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(key_names, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select([*key_names, "count_sum"])
            .rename_columns([*key_names, "count"])
            .to_batches(1 << 16)
        )

    def count_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], limit):
                pending.append(func(batch[row_slice]))
                if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                    yield from sum_counts(pending)
                    pending = []
        if pending:
            yield from sum_counts(pending)

    return (
        rows.mapInArrow(count_by_chunk, f"{keys}, count long")
        .groupBy(*key_names)
        .agg(F.sum("count").alias("count"))
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time. Intended for large rows, such as blocks."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def broadcast_if_small(ids: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to `ids` if `max_rows`, an upper bound on its row count, is within `MAX_BROADCAST_IDS`."""
    return F.broadcast(ids) if max_rows <= MAX_BROADCAST_IDS else ids


def aggregate_per_key(
    rows: DataFrame, key: str, having: Column | None = None, **aggregates: Column
) -> Lookup:
    """Aggregate by `key` and return a lookup that can be joined back to `rows` with hot keys salted.

    `having` filters the keys and may reference the aggregates or the row count column, `members`.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    table = rows.groupBy(key).agg(F.count("*").alias("members"), *agg_exprs)
    return lookup_from_counts(table if having is None else table.filter(having), key)


def lookup_from_counts(table: DataFrame, key: str) -> Lookup:
    """Build a lookup from a table whose `members` column is each key's row count on the other side of the join."""
    return Lookup(table, key, frequency="members", broadcast_bytes=MAX_LOOKUP_BYTES)
