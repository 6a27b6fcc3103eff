"""Exactly-once streaming writes to a `VersionedTable`."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfsense.operators.joins import Lookup
from shelfsense.sources.versioned import VersionedTable

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
BATCHES_PER_COMPACTION_CHECK = 50


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class CompactingTable:
    """A table that appends each micro-batch as a delta and is compacted periodically.

    Compaction runs only once the deltas are at least as large as the base commit. This keeps
    reads cheap and bounds the total rewrite cost at twice the size of the appended data.
    """

    def __init__(
        self, table: VersionedTable, check_every: int = BATCHES_PER_COMPACTION_CHECK
    ):
        self.stored = table
        self.check_every = check_every

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.stored.read()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self.stored.has(f"batch-{batch_id}")

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, so replays after a restart are safe, and compact if due."""
        if not self.has_batch(batch_id):
            self.stored.append(batch_df, f"batch-{batch_id}")
        if (batch_id + 1) % self.check_every == 0 and self._has_doubled():
            self.stored.replace(self.compacted(), f"compaction-{batch_id}")

    def compacted(self) -> DataFrame:
        """Return the current snapshot, rebalanced for compaction."""
        return self.read().hint("rebalance")

    def follow(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the streaming query. The checkpoint is kept in the table directory so it stays with the data."""
        return (
            stream.writeStream.option(
                "checkpointLocation", f"{self.stored.path}/stream"
            )
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )

    def _has_doubled(self) -> bool:
        base_size, *delta_sizes = (
            self.stored.size(commit) for commit in self.stored.live_commits()
        )
        return bool(delta_sizes) and sum(delta_sizes) >= base_size


class KeyedTable(CompactingTable, ABC):
    """A merge-on-read table that resolves all appended rows into one current row per key."""

    def __init__(self, table: VersionedTable, keys: list[str]):
        super().__init__(table)
        self.keys = keys

    @abstractmethod
    def resolve(self, df: DataFrame) -> DataFrame:
        """Merge rows into one per key. Merging a subset of the rows first must not change the result."""

    def read(self) -> DataFrame:
        """Read the current snapshot. If few keys changed since the last compaction, only those are shuffled."""
        commits = self.stored.live_commits()
        if not commits or commits[0].mode != "replace":
            return self.resolve(self.stored.read())
        base_df = self.stored.read_commits(commits[:1])
        if len(commits) == 1:
            return base_df
        delta_df = self.stored.read_commits(commits[1:])
        key_hash = F.xxhash64(*self.keys).alias("key_hash")
        changed_keys = Lookup(delta_df.select(key_hash).distinct(), "key_hash")
        if not changed_keys.is_small:
            return self.resolve(base_df.union(delta_df))
        hashed_df = base_df.select("*", key_hash)
        stale_df, unchanged_df = (
            changed_keys.join_to(hashed_df, how).drop("key_hash")
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.unionByName(self.resolve(stale_df.union(delta_df)))
