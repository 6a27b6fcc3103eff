"""Detect benchmark contamination in documents using word-level Wu-Manber multi-pattern search.

The patterns are the word n-grams of the benchmark items. A cursor reads a two-word block, and a
shift table gives the minimum distance to the next position where a pattern can end; skipped
words are not hashed. When the shift is zero, the block's hash selects the bucket of patterns
ending in that block, a hash of the preceding words narrows the candidates, and an exact word
comparison confirms the match.

The tables are shipped to the tasks, so the search itself does not shuffle the documents. A
benchmark too large to ship is split into shards, each of which costs one more scan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.llm import arrays
from shelfsense.llm.frames import with_udf_columns, column, with_internal_names, text_of
from shelfsense.llm.words import ALPHANUMERIC, Words, sequence_hashes, split_words
from shelfsense.session import materialize, materialize_with_metrics

SPANS = "array<struct<start: int, end: int>>"
HIT_FIELDS = f"n_words long, hit_spans {SPANS}, item_ids array<string>"

BLOCK_WORDS = 2
# Texts are split into lanes of this many words, whose cursors advance together in vectorized steps.
LANE_WORDS = 96
# A pattern's key is its bucket followed by this many bits of its prefix hash.
PREFIX_BITS = 36


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the words in each document that are part of an n-gram shared with a benchmark item.

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters. An n-gram is
    `window` consecutive words of an item, or the entire item if it is shorter. Items without words
    match nothing. Items that share an id count as one; an item with a null id flags words but is
    omitted from `item_ids`.

    Adds `n_words`, `hit_spans` (half-open ranges of word indices), `item_ids` (as sorted strings),
    `n_hit` and `contaminated`. The benchmark is processed in shards of about `shard_bytes`, whose
    tables use roughly ten times that much memory. The shard size does not affect the result.
    """
    if window < 1:
        raise ValueError("a window has one word at least")
    items = benchmark.select(
        column(item_id_column).cast("string").alias("id"),
        text_of(item_text_column).alias("text"),
    )
    shards = (
        _Shard.of(shard_items, window)
        for shard_items in _iter_item_shards(items, shard_bytes)
    )
    text = text_of(text_column)
    annotated = with_udf_columns(documents, text, next(shards).search, HIT_FIELDS)
    digest = F.unhex(F.sha2(text, 256))
    extra_hits = [
        _hits_by_digest(
            documents.select(text.alias("text"), digest.alias("digest")), shard
        )
        for shard in shards
    ]
    if extra_hits:
        annotated = _merge_hits(annotated, digest, reduce(DataFrame.union, extra_hits))
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return annotated.withColumns(
        {"n_hit": n_hit, "contaminated": F.size("hit_spans") > 0}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    df = with_internal_names(documents, text_column)
    clean = find_contamination(df, benchmark, window).filter(~F.col("contaminated"))
    return clean.select(df.columns).toDF(*documents.columns)


def _iter_item_shards(items: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and yield them one shard at a time. Always yields at least one shard."""
    item_bytes = F.octet_length("text") + F.coalesce(F.octet_length("id"), F.lit(0)) + 1
    items, metrics = materialize_with_metrics(items.distinct(), size=F.sum(item_bytes))
    num_shards = max(1, math.ceil((metrics["size"] or 0) / shard_bytes))
    for shard in range(num_shards):
        yield items.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(num_shards)) == shard
        ).toArrow()


def _hits_by_digest(texts: DataFrame, shard: "_Shard") -> DataFrame:
    annotated = with_udf_columns(texts, F.col("text"), shard.search, HIT_FIELDS)
    hit = F.when(
        F.size("hit_spans") > 0, F.array(F.struct("digest", "hit_spans", "item_ids"))
    )
    return materialize(annotated.select(F.inline(hit)).distinct())


def _merge_hits(
    annotated: DataFrame, digest: Column, extra_hits: DataFrame
) -> DataFrame:
    """Merge the hits in `annotated` with `extra_hits`, which has at most one row per text for each other shard.

    The checkpoint gives the join a plain shuffle on both sides, so adaptive query execution can split
    partitions skewed by a heavily duplicated text.
    """
    column_names = annotated.columns
    keyed = annotated.select(F.struct("*").alias("row"), digest.alias("digest"))
    grouped_hits = extra_hits.groupBy("digest").agg(
        F.flatten(F.collect_list("hit_spans")).alias("spans"),
        F.flatten(F.collect_list("item_ids")).alias("ids"),
    )
    spans = F.concat("row.hit_spans", F.coalesce("spans", F.array()))
    ids = F.array_union("row.item_ids", F.coalesce("ids", F.array()))
    row = (
        F.col("row")
        .withField("hit_spans", _merge_spans(spans))
        .withField("item_ids", F.sort_array(ids))
    )
    return (
        keyed.join(materialize(grouped_hits), "digest", "left")
        .select(row.alias("row"))
        .select("row.*")
        .toDF(*column_names)
    )


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge those that are adjacent or overlapping."""

    def add_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span.start <= last.end, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(SPANS), add_span)


@dataclass(frozen=True)
class _Patterns:
    """Wu-Manber tables for the distinct n-grams of one length.

    Each length gets its own tables because the shortest pattern in a table caps all its shifts.
    """

    length: int
    shifts: np.ndarray  # indexed by a block's hash slot
    keys: np.ndarray  # one per pattern, sorted ascending
    starts: np.ndarray  # start offset of each pattern in the benchmark's words
    items: np.ndarray  # indices of the items containing each pattern
    item_bounds: np.ndarray

    @classmethod
    def of(
        cls, words: Words, symbols: np.ndarray, starts: np.ndarray, length: int
    ) -> "_Patterns":
        hashes = words.hashes()
        block_size = min(BLOCK_WORDS, length)
        max_shift = min(length - block_size + 1, 255)
        table_size = 1 << max(
            16, (8 * min(len(words), len(starts) * max_shift)).bit_length()
        )
        shifts = np.full(table_size, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            block_ends = starts + length - 1 - shift
            slots = _slots(
                hashes[block_ends - block_size + 1], hashes[block_ends], table_size
            )
            shifts[slots] = shift
        keys = _keys(slots, sequence_hashes(hashes, starts, length - block_size))

        ngrams = np.lib.stride_tricks.sliding_window_view(symbols, length)[starts]
        order = np.lexsort((*ngrams.T, keys))
        run_starts = np.flatnonzero(
            np.append(True, np.diff(ngrams[order], axis=0).any(axis=1))
        )
        items = (np.searchsorted(words.bounds, starts[order], side="right") - 1).astype(
            np.int32
        )
        return cls(
            length,
            shifts,
            keys[order[run_starts]],
            starts[order[run_starts]],
            items,
            np.append(run_starts, len(order)),
        )

    def stops(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pattern end positions, where the shift is zero, and their hash slots."""
        block_size = min(BLOCK_WORDS, self.length)
        cursors = np.arange(self.length - 1, len(words), LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        candidate_slots = [cursors[:0]]
        while len(cursors):
            slots = _slots(
                *words.hashes(np.append(cursors - block_size + 1, cursors)).reshape(
                    2, -1
                ),
                len(self.shifts),
            )
            shifts = self.shifts[slots]
            candidate_ends.append(cursors[shifts == 0])
            candidate_slots.append(slots[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidate_ends), np.concatenate(candidate_slots)

    def occurrences(
        self, words: Words, vocabulary: pa.Array, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        candidate_ends, slots = self.stops(words)
        starts = candidate_ends - self.length + 1
        in_same_text = (
            starts
            >= words.bounds[
                np.searchsorted(words.bounds, candidate_ends, side="right") - 1
            ]
        )
        starts = starts[in_same_text]
        slots = slots[in_same_text]

        prefix_length = max(self.length - BLOCK_WORDS, 0)
        word_hashes = words.hashes((starts[:, None] + np.arange(self.length)).ravel())
        keys = _keys(
            slots,
            sequence_hashes(
                word_hashes, np.arange(len(starts)) * self.length, prefix_length
            ),
        )
        low = np.searchsorted(self.keys, keys)
        high = np.searchsorted(self.keys, keys, side="right")
        starts = np.repeat(starts, high - low)
        patterns = arrays.concat_ranges(low, high - low)

        actual = pc.index_in(
            words.strings((starts[:, None] + np.arange(self.length)).ravel()),
            vocabulary,
        )
        expected = symbols[self.starts[patterns, None] + np.arange(self.length)]
        is_match = (
            actual.fill_null(-1).to_numpy().reshape(expected.shape) == expected
        ).all(axis=1)
        return starts[is_match], patterns[is_match]

    def holders(
        self, rows: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (text row, pattern) pairs into (text row, item) pairs for the items containing each pattern."""
        rows, patterns = np.divmod(
            np.unique(rows * len(self.keys) + patterns), len(self.keys)
        )
        counts = self.item_bounds[patterns + 1] - self.item_bounds[patterns]
        return (
            np.repeat(rows, counts),
            self.items[arrays.concat_ranges(self.item_bounds[patterns], counts)],
        )


def _slots(
    first_hashes: np.ndarray, last_hashes: np.ndarray, table_size: int
) -> np.ndarray:
    return (((first_hashes >> 32) ^ last_hashes) & np.uint64(table_size - 1)).astype(
        np.int64
    )


def _keys(slots: np.ndarray, prefix_hashes: np.ndarray) -> np.ndarray:
    return slots.astype(np.uint64) << PREFIX_BITS | prefix_hashes >> (64 - PREFIX_BITS)


@dataclass(frozen=True)
class _Shard:
    """Search index for one shard of benchmark items."""

    ids: pa.Array  # distinct and sorted
    id_of_item: np.ndarray  # index into `ids`, or -1 for a null id
    vocabulary: pa.Array
    symbols: np.ndarray  # the items' words, encoded as vocabulary indices
    tables: list[_Patterns]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Shard":
        words = split_words(
            pc.ascii_lower(items["text"].combine_chunks()), ALPHANUMERIC
        )
        encoded = words.strings().dictionary_encode()
        symbols = encoded.indices.to_numpy()
        tables = []
        for length in np.unique(
            np.minimum(words.counts[words.counts > 0], window)
        ).tolist():
            starts = (
                words.window_starts(window)
                if length == window
                else words.bounds[:-1][words.counts == length]
            )
            tables.append(_Patterns.of(words, symbols, starts, length))
        ids = items["id"].drop_null().unique().sort()
        return cls(
            ids,
            pc.index_in(items["id"], ids).fill_null(-1).to_numpy(),
            encoded.dictionary,
            symbols,
            tables,
        )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
        longest_match = np.zeros(len(words), np.int32)
        row_id_pairs = [np.zeros(0, np.int64)]
        for table in self.tables:
            starts, patterns = table.occurrences(words, self.vocabulary, self.symbols)
            longest_match[starts] = table.length
            rows, items = table.holders(
                np.searchsorted(words.bounds, starts, side="right") - 1, patterns
            )
            ids = self.id_of_item[items]
            row_id_pairs.append((rows << 32 | ids)[ids >= 0])
        starts = np.flatnonzero(longest_match)
        spans = arrays.merge_intervals(
            starts, starts + longest_match[starts], words.bounds
        )
        rows, ids = np.divmod(np.unique(np.concatenate(row_id_pairs)), 1 << 32)
        return arrays.struct_array(
            n_words=words.counts,
            hit_spans=arrays.span_lists(*spans, words.bounds),
            item_ids=arrays.list_array(
                self.ids.take(ids), np.searchsorted(rows, np.arange(len(texts) + 1))
            ),
        )
