"""Clean and deduplicate a stream of raw tracker records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfsense.functions.json_values import allow_duplicate_keys
from shelfsense.operators import cleaning
from shelfsense.sources.schemas import INTERACTION_COLUMNS
from shelfsense.streaming.sink import AVAILABLE_NOW_TRIGGER
from shelfsense.streaming.timeline import DayPartitionedInteractions


class CleanInteractions(DayPartitionedInteractions):
    """Cleaned interactions, deduplicated by event and product no matter how late a duplicate arrives.

    Batches are deduplicated against the table itself. A duplicate has the same timestamp as the
    original, so each batch reads only its own day partitions and there is no unbounded state.
    """

    def start(
        self, activities: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start processing a stream of raw records, resuming from the last checkpoint."""
        allow_duplicate_keys(activities.sparkSession)
        return self.follow(activities, self._write_batch, trigger)

    def _write_batch(self, activities: DataFrame, batch_id: int) -> None:
        cleaned_df, existing_df = self.around(
            cleaning.clean(activities).select(*INTERACTION_COLUMNS).distinct(), "id"
        )
        self.add_batch(
            cleaned_df.join(existing_df, ["id", "product_id"], "left_anti"), batch_id
        )
