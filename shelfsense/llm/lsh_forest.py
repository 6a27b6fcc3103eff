"""An LSH forest over MinHash labels (Bawa, Condie and Ganesan, 2005), stored as sorted rows.

Each tree assigns a set a label: a sequence of MinHash values. Sorting the labels flattens the tree,
so every subtree is a contiguous range of rows. A label is stored as two integers. `root` is a hash
of the tree index and the first `min_depth` values, and identifies the coarsest bucket to search.
`tail` packs one byte for each of the next eight values.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.llm import arrays
from shelfsense.llm.frames import aggregate_per_key

TAIL_DEPTH = 8
LABELS = "roots array<long>, tails array<long>"


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters: number of trees, minimum bucket depth and number of nearest neighbours."""

    trees: int
    min_depth: int = 6
    neighbours: int = 2
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_probability: float = 1e-6, min_depth: int = 6
    ) -> "Forest":
        """Size a forest so that a pair exactly at `threshold` shares no bucket with at most `miss_probability`.

        `min_depth` is reduced for low thresholds to limit the number of trees.
        """
        while min_depth > 1 and threshold**min_depth < 0.25:
            min_depth -= 1
        miss_per_tree = max(1 - threshold**min_depth, miss_probability)
        return cls(
            math.ceil(math.log(miss_probability) / math.log(miss_per_tree)), min_depth
        )

    def labels(self, shingles: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        """Compute the `LABELS` columns for sets of shingle hashes. Empty sets get no labels."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        depth = self.min_depth + TAIL_DEPTH
        values = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        minhashes = np.empty((depth * self.trees, len(starts)), np.uint32)
        for multiplier, row in zip(
            arrays.odd_multipliers(len(minhashes), self.seed), minhashes
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )

        levels = minhashes.reshape(depth, self.trees, len(starts))
        roots = arrays.mix64(np.arange(1, self.trees + 1, dtype=np.uint64))[:, None]
        for level in levels[: self.min_depth]:
            roots = arrays.mix64(roots ^ level)
        tails = np.zeros_like(roots)
        for level in levels[self.min_depth :]:
            tails = tails << 8 | (level >> 1 & 0xFF)
        label_offsets = arrays.offsets_from_counts(non_empty * self.trees)
        return {
            "roots": arrays.list_array(roots.T.ravel().view(np.int64), label_offsets),
            "tails": arrays.list_array(tails.T.ravel().view(np.int64), label_offsets),
        }

    def surroundings(self, labelled: DataFrame) -> DataFrame:
        """Return the neighbourhood of each `id` whose `LABELS` may share a bucket with another id.

        - `nearest`: the ids whose labels share the longest prefixes with its own, across all
          trees. The search depth is therefore adaptive: deep in dense buckets, and as shallow as
          `min_depth` in sparse ones.
        - `roots`: its buckets at `min_depth`, excluding most singleton buckets.
        - `centrality`: the sum of log subtree sizes along the paths to its leaves. Among many
          variants of one text, the original scores highest.

        Entries are range-partitioned so that a skewed bucket is spread across many tasks.
        """
        entries = labelled.select(
            "id", F.inline(F.arrays_zip("roots", "tails")).alias("root", "tail")
        )
        sorted_entries = entries.repartitionByRange(
            "root", "tail", "id"
        ).sortWithinPartitions("root", "tail", "id")
        schema = "id long, root long, crowding double, near array<struct<depth: long, id: long>>"
        deepest_first = F.sort_array(F.flatten(F.collect_list("near")), asc=False)
        return (
            sorted_entries.mapInArrow(lambda batches: self._walk(batches), schema)
            .groupBy("id")
            .agg(
                F.slice(
                    F.array_distinct(deepest_first["id"]), 1, self.neighbours
                ).alias("nearest"),
                F.collect_list("root").alias("roots"),
                F.sum("crowding").alias("centrality"),
            )
        )

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the neighbours of each entry within its sorted batch."""
        for batch in filter(len, batches):
            ids, roots, tails = (
                batch[name].to_numpy() for name in ("id", "root", "tail")
            )
            # prefix_lengths[i] is the length of the longest common prefix of entries i - 1 and i.
            tail_xor = (tails[1:] ^ tails[:-1]).view(np.uint64)
            equal_bytes = sum(
                tail_xor >> shift == 0 for shift in range(0, 8 * TAIL_DEPTH, 8)
            )
            prefix_lengths = np.pad(
                np.where(roots[1:] == roots[:-1], self.min_depth + equal_bytes, 0), 1
            )
            # Always keep the first and last entries, since their buckets may continue in another batch.
            may_share_bucket = np.maximum(prefix_lengths[:-1], prefix_lengths[1:]) > 0
            may_share_bucket[[0, -1]] = True
            rows = np.flatnonzero(may_share_bucket)
            yield pa.record_batch(
                {
                    "id": ids[rows],
                    "root": roots[rows],
                    "crowding": self._crowding(prefix_lengths)[rows],
                    "near": self._nearest(ids, prefix_lengths, rows),
                }
            )

    def _crowding(self, prefix_lengths: np.ndarray) -> np.ndarray:
        total = np.zeros(len(prefix_lengths) - 1)
        for depth in range(self.min_depth, self.min_depth + TAIL_DEPTH + 1):
            subtree_ids = np.cumsum(prefix_lengths[:-1] < depth) - 1
            total += np.log(np.bincount(subtree_ids))[subtree_ids]
        return total

    def _nearest(
        self, ids: np.ndarray, prefix_lengths: np.ndarray, rows: np.ndarray
    ) -> pa.ListArray:
        """Return each row's neighbours from the deepest subtree that has enough, going no shallower than `min_depth`."""
        steps = np.arange(1, self.neighbours + 1)
        depths_before = np.minimum.accumulate(
            prefix_lengths.take(rows[:, None] - steps + 1, mode="clip"), axis=1
        )
        depths_after = np.minimum.accumulate(
            prefix_lengths.take(rows[:, None] + steps, mode="clip"), axis=1
        )
        depths = np.hstack([depths_before, depths_after])
        neighbour_rows = rows[:, None] + np.append(-steps, steps)
        bucket_depth = np.maximum(
            np.sort(depths, axis=1)[:, -self.neighbours], self.min_depth
        )
        in_bucket = depths >= bucket_depth[:, None]
        neighbours = arrays.struct_array(
            depth=depths[in_bucket], id=ids[neighbour_rows[in_bucket]]
        )
        return arrays.list_array(
            neighbours, arrays.offsets_from_counts(in_bucket.sum(axis=1))
        )


def candidate_pairs(surroundings: DataFrame) -> DataFrame:
    """Return (`id`, `other`) pairs linking each id to its nearest neighbours and the most central member of its buckets."""
    members = surroundings.select("id", "centrality", F.explode("roots").alias("root"))
    centres = aggregate_per_key(
        members,
        "root",
        F.col("members") > 1,
        centre=F.max(F.struct("centrality", "id")),
    )
    centre_pairs = (
        centres.join_to(members).groupBy("id").agg(F.max("centre")["id"].alias("other"))
    )
    return centre_pairs.union(surroundings.select("id", F.explode("nearest")))
