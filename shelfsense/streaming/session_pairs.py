"""Build session pairs from a stream of interactions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfsense.operators import sessions
from shelfsense.operators.joins import Lookup
from shelfsense.settings import SESSION_SECONDS
from shelfsense.sources.schemas import INTERACTION_COLUMNS
from shelfsense.sources.versioned import VersionedTable
from shelfsense.streaming.sink import AVAILABLE_NOW_TRIGGER, CompactingTable
from shelfsense.streaming.timeline import DayPartitionedInteractions


class SessionPairs(CompactingTable):
    """Session event pairs, each written exactly once by the micro-batch in which its second event arrives.

    A stream-stream join would either need unbounded state or, with a watermark, drop late events.
    Instead, past events are stored in a table, and each batch reads only the nearby day partitions.
    Users in `bots`, from `operators.bots.bot_list`, are excluded. A crawler that isn't listed yet
    is paired like any other user, with a tiled join that spreads the skew across many tasks.
    """

    SCHEMA = (
        "user_uid string, left_id bigint, right_id bigint, left_product_id bigint, "
        "right_product_id bigint, gap_seconds bigint, weight double"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bots: Lookup,
        session_seconds: int = SESSION_SECONDS,
    ):
        super().__init__(VersionedTable(spark, path, self.SCHEMA))
        self.events = DayPartitionedInteractions(spark, f"{path}/events")
        self.bots = bots
        self.session_seconds = session_seconds

    def start(
        self, interactions: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start processing a stream of interactions, resuming from the last checkpoint."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            product_events = batch_df.filter(F.col("product_id").isNotNull()).select(
                *INTERACTION_COLUMNS
            )
            self._write_batch(self.bots.join_to(product_events, "left_anti"), batch_id)

        return self.follow(interactions, write_batch, trigger)

    def _write_batch(self, non_bot_events: DataFrame, batch_id: int) -> None:
        new_events, existing_events = self.events.around(
            non_bot_events, "user_uid", self.session_seconds
        )
        # Write pairs before events, so a replayed batch doesn't find its own events among the existing ones.
        self.add_batch(
            sessions.pair_new_events(new_events, existing_events, self.session_seconds),
            batch_id,
        )
        self.events.add_batch(new_events, batch_id)
