"""Exchange clustering (Kneser and Ney, 1993), distributed following Uszkoreit and Brants (2008).

Units, such as words, are indexed from 0. Each is moved to the class that most increases the
likelihood of a class bigram model. Bigram counts are partitioned once, into shards that hold the
left and right contexts of their units. Sweeps then need no shuffle: each shard receives the current
assignments and class bigram counts, reassigns a subset of its units, and returns their new classes.

Unit 0 marks text boundaries, and class 0 is reserved for it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsense.llm import arrays
from shelfsense.llm.frames import iter_rows, map_chunks
from shelfsense.session import materialize, get_parallelism

SHARD_SCHEMA = "shard long, contexts binary"
MAX_SHARDS = 4096
CELLS_PER_SHARD = 1 << 23
# Bigram counts are pre-aggregated over text chunks of this size before the shuffle.
BIGRAM_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class Clustering:
    """A clustering result: class assignments, class bigram counts and the log-likelihood per sweep."""

    classes: np.ndarray
    bigrams: np.ndarray
    history: list[float]


def exchange_clustering(
    texts: DataFrame,
    encode: Callable[[pa.Array], np.ndarray],
    initial_classes: np.ndarray,
    n_classes: int,
    sweeps: int,
) -> Clustering:
    """Refine `initial_classes` on the bigrams of `texts` and return the clustering with the highest likelihood.

    `encode` converts a batch of texts to one sequence of units, with unit 0 before, between and after them.
    Only about half of the units may move in each sweep, which limits how stale the counts become.
    """
    spark = texts.sparkSession
    layout = _Layout.of(len(initial_classes), get_parallelism(spark))
    partial_counts = map_chunks(
        texts,
        lambda batch: layout.deal(encode(batch["text"])),
        SHARD_SCHEMA,
        BIGRAM_CHUNK_BYTES,
    )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "contexts": [layout.add_up(batches)]}
        )

    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(merge_counts, SHARD_SCHEMA)
    )
    shards = shards.coalesce(spark.sparkContext.defaultParallelism)

    def count_class_bigrams(classes: np.ndarray) -> np.ndarray:
        task_counts = shards.mapInArrow(
            partial(layout.class_bigrams, classes, n_classes), "count double"
        ).toArrow()
        return (
            task_counts["count"]
            .to_numpy()
            .reshape(-1, n_classes, n_classes)
            .sum(axis=0)
        )

    states = [(initial_classes, count_class_bigrams(initial_classes))]
    for sweep in range(sweeps):
        classes, bigrams = states[-1]
        movable = (
            np.random.default_rng(sweep // 2).integers(2, size=len(initial_classes))
            == sweep % 2
        )
        movable[0] = False
        moves = shards.mapInArrow(
            partial(layout.moves, classes, bigrams, movable), "unit long, class long"
        ).toArrow()
        classes = classes.copy()
        classes[moves["unit"].to_numpy()] = moves["class"].to_numpy()
        states.append((classes, count_class_bigrams(classes)))
    history = [log_likelihood(bigrams) for _, bigrams in states]
    return Clustering(*states[int(np.argmax(history))], history)


def log_likelihood(bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the training log-likelihood, in nats."""
    return float(_n_log_n(bigrams).sum() - 2 * _n_log_n(bigrams.sum(axis=1)).sum())


def best_class(
    bigrams: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> int:
    """Return the non-zero class with the largest likelihood gain for a unit currently excluded from `bigrams`.

    `next_counts` and `prev_counts` count its neighbours by class; `self_count` is how often it follows itself.
    """
    baseline = _n_log_n(bigrams)
    gains = (
        _n_log_n(bigrams + next_counts)
        - baseline
        + _n_log_n(bigrams.T + prev_counts)
        - baseline.T
    )
    np.fill_diagonal(
        gains,
        _n_log_n(bigrams.diagonal() + next_counts + prev_counts + self_count)
        - baseline.diagonal(),
    )
    class_counts = bigrams.sum(axis=1) + prev_counts
    net_gains = gains.sum(axis=1) - 2 * (
        _n_log_n(class_counts + next_counts.sum() + self_count) - _n_log_n(class_counts)
    )
    return 1 + int(np.argmax(net_gains[1:]))


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


@dataclass(frozen=True)
class _Layout:
    """Shard s holds units s, s + shards, ... Each cell encodes (unit, side, neighbour); side 0 is the right context."""

    units: int
    shards: int
    bits: int

    @classmethod
    def of(cls, n_units: int, n_tasks: int) -> "_Layout":
        bits = n_units.bit_length()
        return cls(
            n_units,
            max(
                min(n_tasks, MAX_SHARDS),
                math.ceil((2 * n_units << bits) / CELLS_PER_SHARD),
            ),
            bits,
        )

    @property
    def cells(self) -> int:
        return 2 * math.ceil(self.units / self.shards) << self.bits

    def deal(self, sequence: np.ndarray) -> pa.RecordBatch:
        """Count the bigrams in a sequence of units and partition them into one row per shard and side."""
        unit_ids = np.arange(self.units)
        unit_offsets = unit_ids % self.shards * self.cells + (
            2 * (unit_ids // self.shards) << self.bits
        )
        unit_offsets = unit_offsets.astype(np.min_scalar_type(self.shards * self.cells))
        sequence = sequence.astype(unit_offsets.dtype)
        shards, contexts = [], []
        for side, (units, neighbours) in enumerate(
            [(sequence[:-1], sequence[1:]), (sequence[1:], sequence[:-1])]
        ):
            cells, counts = np.unique(
                unit_offsets[units] + (side << self.bits) + neighbours,
                return_counts=True,
            )
            shard_offsets = np.searchsorted(
                cells, np.arange(self.shards + 1) * self.cells
            )
            for shard, (start, end) in enumerate(pairwise(shard_offsets)):
                if start < end:
                    shards.append(shard)
                    contexts.append(
                        _pack_contexts(
                            cells[start:end] - shard * self.cells, counts[start:end]
                        )
                    )
        return pa.record_batch({"shard": shards, "contexts": contexts})

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> bytes:
        totals = np.zeros(self.cells, np.int64)
        for row in iter_rows(batches):
            cells, counts = _unpack_contexts(row["contexts"])
            totals[cells] += counts
        cells = np.flatnonzero(totals > 0)
        return _pack_contexts(cells, totals[cells])

    def class_bigrams(
        self, classes: np.ndarray, n_classes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bigrams = np.zeros((n_classes, n_classes))
        for row in iter_rows(batches):
            units, context_counts, _ = self._profiles(row, classes, n_classes)
            np.add.at(bigrams, classes[units], context_counts[:, 0])
        yield pa.record_batch({"count": bigrams.ravel()})

    def moves(
        self,
        classes: np.ndarray,
        bigrams: np.ndarray,
        movable: np.ndarray,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            units, context_counts, self_counts = self._profiles(
                row, classes, len(bigrams)
            )
            mask = movable[units] & context_counts.any(axis=(1, 2))
            counts, new_classes = bigrams.copy(), []
            for unit, (next_counts, prev_counts), self_count in zip(
                units[mask], context_counts[mask], self_counts[mask]
            ):
                next_counts[classes[unit]] -= self_count
                prev_counts[classes[unit]] -= self_count
                _add_unit_counts(
                    counts, classes[unit], -next_counts, -prev_counts, -self_count
                )
                new_classes.append(
                    best_class(counts, next_counts, prev_counts, self_count)
                )
                _add_unit_counts(
                    counts, new_classes[-1], next_counts, prev_counts, self_count
                )
            yield pa.record_batch(
                {"unit": units[mask], "class": pa.array(new_classes, pa.int64())}
            )

    def _profiles(
        self, row: dict, classes: np.ndarray, n_classes: int
    ) -> tuple[np.ndarray, ...]:
        """Return a shard's units, their neighbour counts by side and class, and their self-transition counts."""
        units = np.arange(row["shard"], self.units, self.shards)
        cells, counts = _unpack_contexts(row["contexts"])
        class_cells = (cells >> self.bits) * n_classes + classes[
            cells & ((1 << self.bits) - 1)
        ]
        context_counts = np.bincount(
            class_cells, counts, 2 * len(units) * n_classes
        ).reshape(-1, 2, n_classes)
        self_cells = (2 * np.arange(len(units)) << self.bits) + units
        positions = np.minimum(np.searchsorted(cells, self_cells), len(cells) - 1)
        return (
            units,
            context_counts,
            np.where(cells[positions] == self_cells, counts[positions], 0),
        )


def _add_unit_counts(
    bigrams: np.ndarray,
    class_id: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> None:
    bigrams[class_id] += next_counts
    bigrams[:, class_id] += prev_counts
    bigrams[class_id, class_id] += self_count


def _pack_contexts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    columns = {"gap": np.diff(cells, prepend=0), "count": counts}
    downcast = {
        name: values.astype(np.min_scalar_type(values.max()))
        for name, values in columns.items()
    }
    return arrays.compress(pa.record_batch(downcast))


def _unpack_contexts(contexts: bytes) -> tuple[np.ndarray, np.ndarray]:
    batch = arrays.decompress(contexts)
    return np.cumsum(batch["gap"].to_numpy().astype(np.int64)), batch[
        "count"
    ].to_numpy().astype(np.int64)
