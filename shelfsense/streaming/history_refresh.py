"""Merge a stream of API pages into the cached history."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfsense.functions.json_values import allow_duplicate_keys
from shelfsense.operators import history
from shelfsense.session import materialize, delete_checkpoints
from shelfsense.settings import HISTORY_DAYS
from shelfsense.sources import api_pages, schemas
from shelfsense.sources.versioned import VersionedTable
from shelfsense.streaming.sink import AVAILABLE_NOW_TRIGGER, KeyedTable, CompactingTable

SEED_LABEL = "seed"


class LiveHistory(KeyedTable):
    """Streaming counterpart of the daily history refresh, built incrementally from API pages.

    Rows retain their ingestion order, so deduplication keeps an event's first occurrence even if its
    page arrives last. The retention window and high-water mark are fixed when the table is seeded.
    """

    SCHEMA = f"{schemas.INTERACTIONS}, page_id bigint, record_position int, product_position int"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(VersionedTable(spark, path, self.SCHEMA), ["id"])
        rejected_schema = f"{schemas.ACTIVITY_PAGES}, reason string"
        self.rejected_pages = CompactingTable(
            VersionedTable(spark, f"{path}/rejected_pages", rejected_schema)
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        return history.deduplicate_events(df)

    def seed(self, cache: DataFrame, as_of: int, days: int = HISTORY_DAYS) -> None:
        """Initialize the table with the unexpired rows of `cache`. No-op if it is already seeded."""
        if self.stored.has(SEED_LABEL):
            return
        state = history.inspect_cache(cache, as_of, days)
        null_order_cols = {
            name: F.lit(None) for name in history.INGESTION_ORDER_COLUMNS
        }
        seed_df = history.filter_since(cache, state.window_start).withColumns(
            null_order_cols
        )
        self.stored.replace(
            self.resolve(seed_df.to(self.stored.read().schema)),
            SEED_LABEL,
            lambda _: asdict(state),
        )

    def start(
        self, pages: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start processing a stream of pages, resuming from the last checkpoint. Unreadable pages are quarantined."""
        state = self.stored.figures(SEED_LABEL)
        if state is None:
            raise ValueError("seed the history before starting its stream")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            parsed_pages = materialize(api_pages.parse(batch_df))
            self.rejected_pages.add_batch(
                api_pages.find_unreadable_pages(parsed_pages), batch_id
            )
            records = api_pages.extract_activity_records(
                parsed_pages, info_as_text=False
            )
            new_interactions = history.new_interactions(
                records, state["high_water_mark"]
            )
            self.add_batch(self.resolve(new_interactions), batch_id)
            delete_checkpoints(parsed_pages)

        allow_duplicate_keys(pages.sparkSession)
        return self.follow(pages, write_batch, trigger)

    def interactions(self) -> DataFrame:
        """Return the current history, with one row per event."""
        return self.read().select(*schemas.INTERACTION_COLUMNS)
