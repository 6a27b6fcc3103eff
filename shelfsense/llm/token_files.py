"""Count the tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with an end-of-document id after each document.
Files are split into blocks, which tasks read and scan independently. A prefix scan over the
block summaries then gives each block the number of preceding documents and the end offset of the
last one, which resolves documents that span block boundaries. Token data is never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsense.llm import arrays
from shelfsense.llm.frames import iter_rows
from shelfsense.session import materialize, get_parallelism

# `ends` holds separator offsets within the block. EOF without a separator is also included and sets `unclosed`.
BLOCKS = "file string, block long, ends array<int>, unclosed boolean"
BLOCKS_PER_SECTION = 4096


def document_lengths(
    spark: SparkSession,
    path: str,
    separator: int,
    *,
    dtype: str = "<u2",
    block_tokens: int = 8 << 20,
    whole_files: bool = False,
) -> DataFrame:
    """Return one row per document in the token files at `path` (a file, directory or glob pattern).

    The columns are `file`, `document` (zero-based index within the file), `start` (offset of its
    first token), `n_tokens` (excluding the separator) and `terminated`. Two consecutive separators
    produce an empty document. Tokens after the last separator form an unterminated
    document. Empty files have no documents, and trailing bytes of an incomplete token are ignored.

    Tasks read their blocks through Arrow filesystems: local or mounted, HDFS, S3, GCS and Azure.
    For other storage, set `whole_files` to read through Spark; each file must then be under 2 GB.
    """
    if not 0 <= separator <= np.iinfo(dtype).max or not 0 < block_tokens < 2**31:
        raise ValueError(
            f"the separator must fit {dtype}, and a block holds from 1 to 2**31 - 1 tokens"
        )
    files = spark.read.format("binaryFile").load(path)
    files = files.withColumn(
        "tokens", F.expr(f"length div {np.dtype(dtype).itemsize}")
    ).filter("tokens > 0")
    block_ids = F.sequence(F.lit(0), F.expr(f"(tokens - 1) div {block_tokens}"))
    if whole_files:
        splits = files.select("path", "tokens", "content", block_ids.alias("blocks"))
    else:
        exploded = files.select("path", "tokens", F.explode(block_ids).alias("block"))
        repartitioned = exploded.repartition(
            4 * get_parallelism(spark), "path", "block"
        )
        splits = repartitioned.select(
            "path", "tokens", F.array("block").alias("blocks")
        )
    block_summaries = splits.mapInArrow(
        partial(_find_separators, separator, np.dtype(dtype), block_tokens), BLOCKS
    )
    return _merge_blocks(materialize(block_summaries), block_tokens)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and path."""
    scheme, delimiter, remainder = location.partition(":/")
    if not delimiter:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(remainder, safe='/:@')}"
    )


def _find_separators(
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for file in iter_rows(batches):
        for block_id in file["blocks"]:
            block_start = block_id * block_tokens
            count = min(block_tokens, file["tokens"] - block_start)
            tokens = np.frombuffer(
                _read(file, block_start * dtype.itemsize, count * dtype.itemsize),
                dtype,
                count,
            )
            ends = np.flatnonzero(tokens == separator).astype(np.int32)
            is_unterminated = bool(
                block_start + count == file["tokens"] and tokens[-1] != separator
            )
            if is_unterminated:
                ends = np.append(ends, np.int32(count))
            summary = {
                "ends": arrays.list_array(ends, [0, len(ends)]),
                "unclosed": [is_unterminated],
            }
            yield pa.record_batch(
                {"file": [file["path"]], "block": [block_id]} | summary
            )


def _read(file: dict, offset: int, size: int) -> bytes:
    if "content" in file:
        return file["content"][offset : offset + size]
    filesystem, path = resolve_filesystem(file["path"])
    with filesystem.open_input_file(path) as source:
        return source.read_at(size, offset)


def _merge_blocks(blocks: DataFrame, block_tokens: int) -> DataFrame:
    """Build document rows with a prefix scan within and then across sections of blocks, to parallelize large files."""
    block_start = F.col("block") * block_tokens
    blocks_with_ends = blocks.filter(F.size("ends") > 0).select(
        "*",
        F.expr(f"block div {BLOCKS_PER_SECTION}").alias("section"),
        F.size("ends").alias("documents"),
        (block_start + F.element_at("ends", -1)).alias("last_end"),
    )
    sections = blocks_with_ends.groupBy("file", "section").agg(
        F.sum("documents").alias("documents"), F.max("last_end").alias("last_end")
    )
    prior_sections = (
        Window.partitionBy("file")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    section_offsets = sections.select(
        "file",
        "section",
        F.coalesce(F.sum("documents").over(prior_sections), F.lit(0)).alias(
            "carried_documents"
        ),
        F.coalesce(F.max("last_end").over(prior_sections), F.lit(-1)).alias(
            "carried_end"
        ),
    )
    prior_blocks = (
        Window.partitionBy("file", "section")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_with_offsets = blocks_with_ends.join(
        section_offsets, ["file", "section"]
    ).select(
        *blocks.columns,
        (
            F.col("carried_documents")
            + F.coalesce(F.sum("documents").over(prior_blocks), F.lit(0))
        ).alias("first_document"),
        F.coalesce(F.max("last_end").over(prior_blocks), "carried_end").alias(
            "previous_end"
        ),
    )

    def build_document_struct(end, index):
        start = (
            F.when(index == 0, F.col("previous_end")).otherwise(
                block_start + F.get("ends", index - 1)
            )
            + 1
        )
        return F.struct(
            (F.col("first_document") + index).alias("document"),
            start.alias("start"),
            (block_start + end - start).alias("n_tokens"),
            (~F.col("unclosed") | (index < F.size("ends") - 1)).alias("terminated"),
        )

    return blocks_with_offsets.select(
        "file", F.inline(F.transform("ends", build_document_struct))
    )
