"""Tests that each streaming job matches its batch counterpart despite late data, restarts and replays."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfsense.operators import bots, cleaning, history, ratings, sessions
from shelfsense.settings import DAY, HOUR
from shelfsense.sources import api_pages, schemas
from shelfsense.sources.versioned import VersionedTable
from shelfsense.streaming.clean_activities import CleanInteractions
from shelfsense.streaming.history_refresh import LiveHistory
from shelfsense.streaming.running_totals import BotDetector, LiveRatings
from shelfsense.streaming.session_pairs import SessionPairs
from shelfsense.streaming.sink import CompactingTable, read_parquet_stream
from shelfsense.streaming.timeline import DayPartitionedInteractions
from tests.samples import (
    NOW,
    make_activity_page,
    make_event,
    interactions,
    random_events,
    record,
    table,
    tuples,
)

EVENTS = [
    make_event("u1", 1, NOW + 900 * DAY),
    *random_events(150, seed=11),
    *[make_event("bot", 1)] * 31,
]


@pytest.fixture
def deliver(spark, tmp_path, conf):
    """Return a runner that streams three micro-batches, with a crash and restart after the second is written."""
    conf("spark.sql.shuffle.partitions", "2")

    def run(sink, start_query, batches, schema):
        def write_input(rows):
            table(spark, rows, schema).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "landing")
            )

        def run_query():
            start_query(
                read_parquet_stream(spark, str(tmp_path / "landing"), schema, 1)
            ).awaitTermination()

        def add_batch_then_fail(batch_df, batch_id):
            original_add_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

        write_input(batches[0])
        write_input(batches[1])
        original_add_batch, sink.add_batch, sink.check_every = (
            sink.add_batch,
            add_batch_then_fail,
            1,
        )
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_query()
        sink.add_batch, sink.check_every = original_add_batch, 50
        write_input(batches[2])
        run_query()

    return run


def split_into_batches(rows):
    return [rows[start::3] for start in range(3)]


def test_bot_detector_matches_batch_counts(spark, tmp_path, deliver):
    detector = BotDetector(spark, str(tmp_path / "watch"), daily_limit=30)
    deliver(detector, detector.start, split_into_batches(EVENTS), schemas.INTERACTIONS)
    assert tuples(detector.read().drop("over_limit")) == tuples(
        bots.daily_counts(interactions(spark, EVENTS))
    )
    assert tuples(detector.read().filter("over_limit"), "user_uid") == [("bot",)]
    assert not (tmp_path / "watch" / "stream" / "state").exists()


def test_live_ratings_match_batch_ratings(spark, tmp_path, deliver):
    sink = LiveRatings(spark, str(tmp_path / "ratings"), NOW)
    deliver(sink, sink.start, split_into_batches(EVENTS), schemas.INTERACTIONS)
    expected = tuples(
        ratings.pair_ratings(ratings.compute_ratings(interactions(spark, EVENTS), NOW)),
        *sink.read().columns,
    )
    assert tuples(sink.read()) == [pytest.approx(row) for row in expected]
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "landing"), schemas.INTERACTIONS
    )
    with pytest.raises(ValueError, match=f"as of {NOW}"):
        LiveRatings(spark, sink.stored.path, NOW + 1).start(stream_df)


def test_session_pairs_match_batch_pairs(spark, tmp_path, deliver):
    events_df = interactions(spark, EVENTS)
    sink = SessionPairs(
        spark, str(tmp_path / "pairs"), bots.bot_list(events_df, daily_limit=30)
    )
    deliver(sink, sink.start, split_into_batches(EVENTS), schemas.INTERACTIONS)
    assert tuples(sink.read()) == tuples(
        sessions.pair_events(bots.remove_bots(events_df, 30), ["id"])
    )


def test_pairing_for_unlisted_crawler_is_distributed_across_tasks(spark):
    events = [
        make_event("crawler", n % 12, NOW + 7 * n, event_id=n) for n in range(300)
    ]
    existing_df = interactions(spark, events[::2])
    new_df = interactions(spark, events[1::2])
    new_pairs_df = sessions.pair_new_events(new_df, existing_df, tile_rows=30)
    expected_df = sessions.pair_events(new_df.union(existing_df), ["id"]).exceptAll(
        sessions.pair_events(existing_df, ["id"])
    )
    assert tuples(new_pairs_df) == tuples(expected_df)
    pairs_per_task = [
        count
        for _, count in tuples(
            new_pairs_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    ]
    assert max(pairs_per_task) < sum(pairs_per_task) / 3


def test_batch_reads_only_relevant_day_partitions(spark, tmp_path):
    timeline = DayPartitionedInteractions(spark, str(tmp_path))
    for batch_id in range(2):
        timeline.add_batch(
            interactions(
                spark, [make_event("u", day, day * DAY) for day in range(-2, 20)]
            ),
            batch_id,
        )
    _, nearby_df = timeline.around(
        interactions(spark, [make_event("u", 0, 0), make_event("u", 0, 99 * DAY)]),
        "user_uid",
        HOUR,
    )
    assert tuples(nearby_df, "product_id") == [(-1,), (-1,), (0,), (0,)]
    assert {path.split("/")[-2] for path in nearby_df.inputFiles()} == {
        "day=-1",
        "day=0",
    }


def test_clean_interactions_match_deduplicated_batch_output(spark, tmp_path, deliver):
    records = [
        (
            n,
            "purchase",
            "u",
            json.dumps({"content_ids": f"{n},7,7"}),
            NOW - n * 40 * DAY,
        )
        for n in range(-1, 9)
    ]
    batches = [
        records[:5],
        [(99, "purchase", "u", "{", NOW), *records[3:7]],
        records + records,
    ]
    sink = CleanInteractions(spark, str(tmp_path / "clean"))
    deliver(sink, sink.start, batches, schemas.ACTIVITIES)
    expected_df = (
        cleaning.clean(table(spark, records, schemas.ACTIVITIES))
        .drop("product_position")
        .distinct()
    )
    assert tuples(sink.read()) == tuples(expected_df)


def test_live_history_matches_batch_merge(spark, tmp_path, deliver):
    seed_df = interactions(
        spark,
        [make_event("u", 1, event_id=1)] * 2
        + [make_event("u", 2, NOW - 101 * DAY, event_id=2)],
    )
    pages = [
        make_activity_page(
            5,
            [
                record(1, "v", {"id": 5}),
                record(3, "v", {"id": 5}),
                record(4, "v", {"id": 5}, NOW),
            ],
        ),
        make_activity_page(6, '{"data": {"activ'),
        make_activity_page(
            2,
            [
                record(n, "v", {"id": 2}, NOW - age)
                for n, age in ((3, HOUR), (5, 5 * HOUR), (6, 2 * DAY))
            ],
        ),
    ]
    sink = LiveHistory(spark, str(tmp_path / "history"))

    def seed_and_start(stream_df):
        sink.seed(seed_df, NOW)
        return sink.start(stream_df)

    deliver(
        sink,
        seed_and_start,
        [pages[:1], pages[1:2], [pages[2], pages[0]]],
        schemas.ACTIVITY_PAGES,
    )
    assert tuples(sink.interactions(), "id", "product_id") == [
        (1, 1),
        (3, 2),
        (4, 5),
        (5, 2),
    ]
    new_df = history.new_interactions(
        api_pages.extract_activity_records(table(spark, pages, schemas.ACTIVITY_PAGES)),
        NOW - DAY,
    )
    assert tuples(sink.interactions()) == tuples(
        history.merge_by_event(history.filter_since(seed_df, NOW - 100 * DAY), new_df)
    )
    assert tuples(sink.rejected_pages.read(), "page_id") == [(6,)]


def test_table_is_compacted_only_after_doubling_in_size(spark, tmp_path):
    sink, next_id = (
        CompactingTable(
            VersionedTable(spark, str(tmp_path), "id bigint"), check_every=1
        ),
        0,
    )
    for batch_id, batch_size in enumerate([10_000, 4_000, 4_000, 4_000, 4_000]):
        sink.add_batch(spark.range(next_id, next_id + batch_size, 1, 1), batch_id)
        next_id += batch_size
    assert [
        commit.label for commit in sink.stored.commits() if commit.mode == "replace"
    ] == ["compaction-3"]
    assert tuples(sink.read()) == [(n,) for n in range(next_id)]
