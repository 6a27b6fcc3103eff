"""Remove duplicate passages from a corpus, detected by doubling the window length at each level.

A window of words can only be a duplicate if both of its halves are. All short windows are counted
first; the duplicates are then extended to twice the length and counted again, until no
candidates remain or the target length is reached.

Rows are packed into compressed blocks once. At each level, a block sends each distinct candidate
hash to that hash's bucket and receives one bit in response. These requests shuffle hashes, not positions
or words, so even a passage found in a third of all documents costs one hash per block. The shorter
levels are only prefilters, so 32-bit hashes are sufficient; the final level compares all 64 bits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsense.llm import arrays
from shelfsense.llm.frames import (
    chunk_slices,
    column,
    iter_rows,
    with_internal_names,
    find_column_index,
)
from shelfsense.llm.words import Words, sequence_hashes, split_words
from shelfsense.session import materialize_with_metrics, get_parallelism

RESULT_FIELDS = (
    "n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
)

# `keys` holds hashes; a hash that is duplicated within the block is listed twice. One request
# per block also carries the block's `candidates` bitmap, which is passed through to the response.
REQUEST_SCHEMA = "block long, bucket long, keys binary, candidates binary"
RESPONSE_SCHEMA = "block long, bucket long, repeated binary, candidates binary"


def level_lengths(window: int, shortest: int) -> list[int]:
    """Return window lengths from at most `shortest` up to `window`, growing from n to 2n or 2n - 1 per level."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def remove_repeats(
    documents: DataFrame,
    window: int = 35,
    *,
    text_column: str = "text",
    shortest: int = 10,
    block_bytes: int = 4 << 20,
    bucket_windows: int = 1 << 20,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, whether
    across rows (including duplicate rows) or within one text, and are detected on the original input.
    Each word is removed with its trailing whitespace; the rest of the text is unchanged, and null
    texts stay null. Texts shorter than the window are never modified. No id column is required.

    Adds `n_words`, `n_removed` and `removed_spans` (half-open ranges of word indices in the
    input). `shortest` caps the window length of the first level; `block_bytes` and `bucket_windows`
    limit per-task memory use. These three parameters do not affect the result.
    """
    if min(window, shortest) < 1:
        raise ValueError("a window has one word at least")
    new_fields = StructType.fromDDL(RESULT_FIELDS)
    documents = documents.drop(*new_fields.names)
    documents = documents.withColumn(
        text_column, F.make_valid_utf8(column(text_column).cast("string"))
    )
    input_columns = documents.columns
    rows = with_internal_names(documents, text_column)

    packed = rows.mapInArrow(
        partial(_pack_blocks, block_bytes), "rows binary, n_words long"
    )
    blocks, metrics = materialize_with_metrics(
        packed.withColumn("block", F.monotonically_increasing_id()),
        words=F.sum("n_words"),
    )
    blocks = blocks.drop("n_words")
    num_buckets = max(
        4 * get_parallelism(rows.sparkSession),
        math.ceil((metrics["words"] or 0) / bucket_windows),
    )

    # Build all levels into one query plan so the blocks are shuffled once and each level reuses that exchange.
    # The inner join drops blocks with no duplicate windows; once none remain, later levels have no input.
    active_blocks, level = blocks, None
    for length in level_lengths(window, shortest):
        previous = level
        level = _Level(
            length, num_buckets, np.uint64 if length == window else np.uint32
        )
        requests = active_blocks.mapInArrow(
            partial(_build_requests, previous, level), REQUEST_SCHEMA
        )
        responses = _responses_by_block(requests, level)
        active_blocks = blocks.join(responses, "block")
    schema = StructType([*rows.schema, *new_fields]).toNullable()
    return (
        blocks.join(responses, "block", "left")
        .mapInArrow(partial(_remove_duplicate_spans, level), schema)
        .toDF(*input_columns, *new_fields.names)
    )


def without_repeats(
    documents: DataFrame,
    window: int = 35,
    *,
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Apply `remove_repeats`, keeping only the input columns and dropping rows whose words were all removed.

    If the input has a `length_column`, it is updated with the new character count of each modified text.
    """
    rows = with_internal_names(documents, text_column)
    is_modified = F.col("n_removed") > 0
    deduplicated = remove_repeats(rows, window).filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    if (length_index := find_column_index(documents, length_column)) is not None:
        field = rows.schema[length_index]
        new_length = F.when(
            is_modified, F.length("text").cast(field.dataType)
        ).otherwise(F.col(field.name))
        deduplicated = deduplicated.withColumn(field.name, new_length)
    return deduplicated.select(rows.columns).toDF(*documents.columns)


@dataclass(frozen=True)
class _Level:
    """The window length and hash partitioning for one doubling level."""

    length: int
    buckets: int
    key_type: type

    def questions(
        self, block_id: int, words: Words, starts: np.ndarray
    ) -> pa.RecordBatch:
        """Build one request row per bucket from the hashes of the windows at `starts`."""
        hashes = np.sort(sequence_hashes(words.hashes(), starts, self.length))
        hashes = hashes[_first_two_per_hash(hashes)]
        buckets, offsets = self._deal(hashes)
        is_candidate = np.zeros(len(words), bool)
        is_candidate[starts] = True
        candidates = [None] * len(buckets)
        candidates[len(starts) % len(buckets)] = np.packbits(is_candidate).tobytes()
        return pa.record_batch(
            {
                "block": np.full(len(buckets), block_id),
                "bucket": buckets,
                "keys": arrays.binary_array(hashes.astype(self.key_type), offsets),
                "candidates": pa.array(candidates, pa.binary()),
            }
        )

    def answers(self, requests: pa.Table) -> pa.Table:
        """Respond to each request in a bucket with a bitmap of its keys that occur more than once in the bucket."""
        data, offsets = arrays.bytes_and_offsets(requests["keys"].combine_chunks())
        keys = data.view(self.key_type)
        offsets //= keys.itemsize
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = (counts > 1)[inverse]
        byte_offsets = arrays.offsets_from_counts((np.diff(offsets) + 7) // 8)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[arrays.concat_ranges(8 * byte_offsets[:-1], np.diff(offsets))] = repeated
        bitmaps = arrays.binary_array(np.packbits(bits), byte_offsets)
        return requests.set_column(
            2,
            "repeated",
            pc.if_else(arrays.row_sums(repeated, offsets) > 0, bitmaps, None),
        )

    def survivors(self, words: Words, block: dict) -> np.ndarray:
        """Return a mask of the words that start a duplicate window, based on the block's responses."""
        is_duplicate = np.zeros(len(words), bool)
        if block["answers"] is None:
            return is_duplicate
        starts = np.flatnonzero(_unpack_bits(block["candidates"], len(words)))
        hashes = sequence_hashes(words.hashes(), starts, self.length)
        order = np.argsort(hashes)
        is_requested = _first_two_per_hash(hashes[order])
        buckets, offsets = self._deal(hashes[order[is_requested]])
        repeated = np.zeros(offsets[-1], bool)
        for response in block["answers"]:
            i = np.searchsorted(buckets, response["bucket"])
            repeated[offsets[i] : offsets[i + 1]] = _unpack_bits(
                response["repeated"], offsets[i + 1] - offsets[i]
            )
        is_duplicate[starts[order]] = repeated[np.cumsum(is_requested) - 1]
        return is_duplicate

    def _deal(self, sorted_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Partition sorted hashes by their high 32 bits, returning the non-empty bucket ids and their offsets."""
        bucket_ids = ((sorted_hashes >> 32) * np.uint64(self.buckets) >> 32).astype(
            np.int64
        )
        bucket_starts = np.flatnonzero(arrays.run_starts(bucket_ids))
        return bucket_ids[bucket_starts], np.append(bucket_starts, len(bucket_ids))


def _first_two_per_hash(sorted_hashes: np.ndarray) -> np.ndarray:
    keep = np.ones(len(sorted_hashes), bool)
    keep[2:] = sorted_hashes[2:] != sorted_hashes[:-2]
    return keep


def _unpack_bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)


def _responses_by_block(requests: DataFrame, level: _Level) -> DataFrame:
    """Aggregate responses into one row per block with duplicate windows, holding one or two bits per word."""
    response = F.when(F.col("repeated").isNotNull(), F.struct("bucket", "repeated"))
    return (
        requests.groupBy("bucket")
        .applyInArrow(lambda bucket: level.answers(bucket), RESPONSE_SCHEMA)
        .groupBy("block")
        .agg(
            F.collect_list(response).alias("answers"),
            F.max("candidates").alias("candidates"),
        )
        .filter(F.size("answers") > 0)
    )


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], block_bytes):
            n_words = len(split_words(batch["text"][chunk_slice].fill_null("")))
            yield pa.record_batch(
                {"rows": [arrays.compress(batch[chunk_slice])], "n_words": [n_words]}
            )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.RecordBatch, Words]]:
    for block in iter_rows(batches):
        rows = arrays.decompress(block["rows"])
        yield block, rows, split_words(rows["text"].fill_null(""))


def _build_requests(
    previous: _Level | None, level: _Level, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield requests for all windows at the first level, then only for those whose halves are both duplicates."""
    for block, _, words in _unpack_blocks(batches):
        starts = words.window_starts(level.length)
        if previous:
            is_duplicate = previous.survivors(words, block)
            starts = starts[
                is_duplicate[starts]
                & is_duplicate[starts + level.length - previous.length]
            ]
        if len(starts):
            yield level.questions(block["block"], words, starts)


def _remove_duplicate_spans(
    level: _Level, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, rows, words in _unpack_blocks(batches):
        window_starts = np.flatnonzero(level.survivors(words, block))
        starts, ends, span_offsets = arrays.merge_intervals(
            window_starts, window_starts + level.length, words.bounds
        )
        n_removed = arrays.row_sums(ends - starts, span_offsets)
        result = {
            "text": pc.if_else(
                n_removed > 0,
                _strip_spans(words, starts, ends, span_offsets),
                rows["text"],
            ),
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed_spans": arrays.span_lists(
                starts, ends, span_offsets, words.bounds
            ),
        }
        yield pa.record_batch(dict(zip(rows.schema.names, rows.columns)) | result)


def _strip_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, span_offsets: np.ndarray
) -> pa.StringArray:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    text_ends = words.text_bounds[1:] - 1
    byte_starts = words.starts[starts]
    sizes = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends],
            text_ends[arrays.row_indices(span_offsets)],
        )
        - byte_starts
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_starts + sizes]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep[text_ends] = False
    lengths = np.diff(words.text_bounds) - 1 - arrays.row_sums(sizes, span_offsets)
    return arrays.string_array(words.data[keep], arrays.offsets_from_counts(lengths))
