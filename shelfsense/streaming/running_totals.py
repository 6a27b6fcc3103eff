"""Running aggregates: daily counts for bot detection, and user-product ratings.

Each micro-batch appends partial sums, which are merged on read or during compaction. The
streaming queries are stateless, so the cost of a batch doesn't grow with the table's history.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfsense.operators import bots, ratings
from shelfsense.settings import DAILY_LIMIT
from shelfsense.sources.versioned import VersionedTable
from shelfsense.streaming.sink import AVAILABLE_NOW_TRIGGER, KeyedTable

CLOCK_LABEL = "clock"


class _RunningTotals(KeyedTable):
    """A keyed table that merges rows by summing all non-key columns."""

    def resolve(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in self.keys)
        )


class BotDetector(_RunningTotals):
    """Running interaction counts per user and UTC day, flagged once they exceed the daily limit."""

    SCHEMA = "user_uid string, created_date date, daily_interactions bigint"

    def __init__(self, spark: SparkSession, path: str, daily_limit: int = DAILY_LIMIT):
        super().__init__(
            VersionedTable(spark, path, self.SCHEMA), ["user_uid", "created_date"]
        )
        self.daily_limit = daily_limit

    def start(
        self, interactions: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start processing a stream of interactions, resuming from the last checkpoint."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.add_batch(bots.daily_counts(batch_df), batch_id)

        return self.follow(interactions, write_batch, trigger)

    def read(self) -> DataFrame:
        """Return the daily counts with an `over_limit` flag."""
        return (
            super()
            .read()
            .withColumn("over_limit", F.col("daily_interactions") > self.daily_limit)
        )


class LiveRatings(_RunningTotals):
    """Unfiltered user-product ratings at the fixed reference time `as_of`.

    The stored totals depend on `as_of`, so restarting with a different value raises an error.
    """

    SCHEMA = "user_uid string, product_id bigint, interaction_count bigint, total_rating double"

    def __init__(self, spark: SparkSession, path: str, as_of: int):
        super().__init__(
            VersionedTable(spark, path, self.SCHEMA), ["user_uid", "product_id"]
        )
        self.as_of = as_of

    def start(
        self, interactions: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start processing a stream of interactions, resuming from the last checkpoint."""
        metadata = self.stored.figures(CLOCK_LABEL) or self.stored.append(
            self.stored.read().limit(0), CLOCK_LABEL, lambda _: {"as_of": self.as_of}
        )
        if metadata["as_of"] != self.as_of:
            raise ValueError(
                f"the ratings in {self.stored.path} are as of {metadata['as_of']}, not {self.as_of}"
            )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.add_batch(
                ratings.pair_ratings(ratings.compute_ratings(batch_df, self.as_of)),
                batch_id,
            )

        return self.follow(interactions, write_batch, trigger)

    def read(self) -> DataFrame:
        """Return the totals with a `rating` discounted for repeat interactions."""
        return ratings.discount_repeats(super().read())
