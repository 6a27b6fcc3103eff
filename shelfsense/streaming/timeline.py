"""Day-partitioned event storage for time-range lookups by later micro-batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.operators.joins import Lookup
from shelfsense.session import materialize_with_metrics
from shelfsense.settings import DAY
from shelfsense.sources import schemas
from shelfsense.sources.versioned import VersionedTable
from shelfsense.streaming.sink import CompactingTable


class DayPartitionedInteractions(CompactingTable):
    """Interactions partitioned by day, so a micro-batch reads only the partitions it needs."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            VersionedTable(
                spark, path, f"{schemas.INTERACTIONS}, day bigint", partition_by=["day"]
            )
        )

    def read(self) -> DataFrame:
        """Read all stored interactions, without the partition column."""
        return self.stored.read().drop("day")

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, rebalancing by day to avoid small files."""
        super().add_batch(
            batch_df.withColumn("day", _day_index(0)).hint("rebalance", "day"), batch_id
        )

    def compacted(self) -> DataFrame:
        """Return all rows, rebalanced by day for compaction."""
        return self.stored.read().hint("rebalance", "day")

    def around(
        self, batch_df: DataFrame, join_key: str, margin: int = 0
    ) -> tuple[DataFrame, DataFrame]:
        """Return the checkpointed batch and the stored rows in nearby day partitions that match on `join_key`.

        A partition is read if its day is within `margin` seconds of a batch row. For a typical batch
        size the keys are broadcast, so those partitions are filtered on read without a shuffle.
        """
        checkpointed_df, metrics = materialize_with_metrics(
            batch_df,
            spans=F.collect_set(F.array(_day_index(-margin), _day_index(margin))),
        )
        days = sorted(
            {
                day
                for first_day, last_day in metrics["spans"]
                for day in range(first_day, last_day + 1)
            }
        )
        batch_keys = Lookup(
            checkpointed_df.groupBy(join_key).count(), join_key, frequency="count"
        )
        return checkpointed_df, batch_keys.join_to(
            self.stored.read_partitions(days).drop("day"), "left_semi"
        )


def _day_index(offset_seconds: int) -> Column:
    return F.floor((F.col("created") + offset_seconds) / DAY)
