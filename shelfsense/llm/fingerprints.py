"""Order MinHash fingerprints (Marcais, DeBlasio, Pandey and Kingsford, 2019).

Standard MinHash treats a text as a set, so it misses reordering and repetition. Here every k-mer
is tagged with its occurrence number, which makes repeats distinct. Each of several random
permutations selects its few smallest tagged k-mers, which are sorted by position and hashed as a
tuple. Two texts match on a tuple only if they contain the same k-mers in the same order, so the
match rate decreases as their edit distance grows.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.llm import arrays
from shelfsense.llm.frames import chunk_slices, text_of
from shelfsense.llm.words import HASH_BASE, LOW_BYTE_MASKS, uint64_windows

DIGITS_PER_TUPLE = 8
# Permutations are applied to a text in batches of about this many values, to fit in the CPU cache.
CELLS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash configuration. Fingerprints are comparable only if computed with the same parameters."""

    k: int = 6  # k-mer length in UTF-8 bytes, at most 8
    tuple_size: int = 2
    tuples: int = 64
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.k <= 8 and self.tuple_size >= 1 and self.tuples >= 1):
            raise ValueError(
                "k lies between 1 and 8, and there is at least one tuple of at least one k-mer"
            )

    def fingerprint(self, documents: DataFrame, **columns: str) -> DataFrame:
        """Add a column of hexadecimal fingerprints for each `new_name="text column"`.

        Defaults to `fingerprint="text"`. Identical texts have identical fingerprints, and texts
        are deduplicated across columns within a batch so each is hashed once. A text shorter
        than `k`, including the empty string, is a single k-mer. Requires no shuffle.
        """
        columns = columns or {"fingerprint": "text"}
        fingerprint_udf = F.arrow_udf(
            lambda *texts: self._of_columns(texts), "array<string>"
        )
        fingerprints = fingerprint_udf(*map(text_of, columns.values()))
        return documents.withColumns(
            {name: fingerprints[i] for i, name in enumerate(columns)}
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints, from 0 to 1.

        A tuple matches only if all its k-mers do, so the fraction of matching tuples is raised to the power
        `1 / tuple_size`. The result estimates the fraction of k-mers the texts share in the same order.
        """
        width = DIGITS_PER_TUPLE // 2
        starts = F.sequence(F.lit(1), F.lit(width * self.tuples), F.lit(width))

        def find_matching_tuples(pair: Column) -> Column:
            return F.filter(
                starts,
                lambda pos: F.substring(pair[0], pos, width)
                == F.substring(pair[1], pos, width),
            )

        # Use `transform` so the two fingerprints are decoded once instead of once per tuple.
        matches = F.transform(
            F.array(F.array(F.unhex(left), F.unhex(right))), find_matching_tuples
        )[0]
        return F.pow(F.size(matches) / self.tuples, 1 / self.tuple_size)

    def of_texts(self, texts: pa.Array) -> list[str]:
        """Compute the fingerprint of each text."""
        data, offsets = arrays.bytes_and_offsets(texts)
        byte_windows = uint64_windows(data)
        multipliers = arrays.odd_multipliers(self.tuples, self.seed)[:, None]
        selected = np.empty((len(texts), self.tuples, self.tuple_size), np.uint64)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            k = min(self.k, end - start)
            kmers = byte_windows[start : end - k + 1] & LOW_BYTE_MASKS[k]
            selected[row] = kmers[
                self._minimal_positions(kmers, multipliers)
            ] ^ np.uint64(k * HASH_BASE % 2**64)
        tuple_hashes = np.arange(self.tuples, dtype=np.uint64) * np.uint64(HASH_BASE)
        for i in range(self.tuple_size):
            tuple_hashes = arrays.mix64(tuple_hashes + selected[:, :, i])
        return [row.tobytes().hex() for row in tuple_hashes.astype("<u4")]

    def _minimal_positions(
        self, kmers: np.ndarray, multipliers: np.ndarray
    ) -> np.ndarray:
        """Return the sorted positions of the smallest occurrence-tagged k-mers under each permutation."""
        # Sorting hashes with the position in their low bits groups equal k-mers in text order.
        positions = np.arange(len(kmers), dtype=np.uint64)
        keys = kmers * np.uint64(HASH_BASE) >> 31 << 31 | positions
        keys.sort()
        hashes = keys >> 31
        occurrences = positions - np.maximum.accumulate(
            positions * arrays.run_starts(hashes)
        )
        tagged_hashes = arrays.mix64(occurrences << 33 | hashes).astype(np.uint32) | 1

        min_indices = np.empty((self.tuples, self.tuple_size), np.int64)
        batch_size = max(1, CELLS_PER_BATCH // len(kmers))
        for start in range(0, self.tuples, batch_size):
            permuted = tagged_hashes * multipliers[start : start + batch_size]
            rows = np.arange(len(permuted))
            for rank in range(self.tuple_size):
                min_indices[start : start + batch_size, rank] = argmins = (
                    permuted.argmin(axis=1)
                )
                permuted[rows, argmins] = 0xFFFFFFFF
        return np.sort(keys[min_indices] & 0x7FFFFFFF, axis=1)

    def _of_columns(self, columns: tuple[pa.Array, ...]) -> pa.ListArray:
        chunks = []
        for row_slice in chunk_slices(columns[0]):
            encoded = pa.concat_arrays(
                [texts[row_slice] for texts in columns]
            ).dictionary_encode()
            row_major_indices = (
                encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
            )
            chunks.append(
                pa.array(self.of_texts(encoded.dictionary)).take(row_major_indices)
            )
        fingerprints = pa.chunked_array(chunks, pa.string()).combine_chunks()
        return arrays.list_array(
            fingerprints, np.arange(0, len(fingerprints) + 1, len(columns))
        )
