"""Edge cases for the behaviour reports."""

import random
from itertools import pairwise

import pytest

from shelfsense.operators import catalog
from shelfsense.operators.reports import latency, pairs, products, users
from shelfsense.settings import CART, DAY, HOUR, VIEW
from shelfsense.sources import schemas
from tests.samples import NOW, make_event, interactions, table, tuples


def test_view_to_cart_gaps_match_python_reference(spark):
    rng = random.Random(4)
    events = [
        make_event(
            f"u{rng.randrange(3)}",
            rng.choice([1, 2, None]),
            rng.randrange(-60, 60) * DAY + rng.choice([0, 0, 1]),
            rng.choice([VIEW, CART, "purchase"]),
            rng.randrange(3),
        )
        for _ in range(2_500)
    ]
    timeline = sorted(
        (u, p, t, n, a == CART)
        for n, a, u, t, p in events
        if p is not None and a != "purchase"
    )
    expected = [
        (*view[:2], cart[2] - view[2])
        for view, cart in pairwise(timeline)
        if view[:2] == cart[:2]
        and not view[4]
        and cart[4]
        and 0 < cart[2] - view[2] < 72 * HOUR
    ]
    assert tuples(latency.view_to_cart_gaps(interactions(spark, events))) == sorted(
        expected
    )


def test_boundary_values_fall_in_upper_bucket(spark):
    event_counts = {"a": 4, "b": 5, "c": 5, "d": 9_999, "e": 10_000}
    df = interactions(
        spark,
        [
            make_event(user, 1)
            for user, count in event_counts.items()
            for _ in range(count)
        ],
    )
    summary_df = users.user_summary(df)
    members = tuples(
        users.activity_bucket_members(summary_df),
        "user_uid",
        "bucket_from",
        "bucket_pct",
    )
    assert members == [
        ("a", 1, 20),
        ("b", 5, 40),
        ("c", 5, 40),
        ("d", 500, 20),
        ("e", 10_000, 20),
    ]
    assert [rank for _, _, rank in tuples(users.activity_rank(summary_df))] == [
        5,
        3,
        3,
        2,
        1,
    ]

    weights_df = table(
        spark,
        [(1, n, w) for n, w in enumerate([0.0, 0.1, 0.4999, 5.0, 100.0])],
        schemas.PRODUCT_PAIRS,
    )
    bucket_counts = tuples(
        pairs.weight_buckets(weights_df, pairs.BOUNDED_RANGES), "bucket", "pair_count"
    )
    assert bucket_counts == [
        ("0-0.1", 1),
        ("0.1-0.5", 2),
        ("5.0-100.0", 1),
        ("Other", 1),
    ]


def test_segment_averages_round_half_up(spark):
    events = [make_event(f"u{n}", None, NOW) for n in range(20)] + [
        make_event(f"u{n}", 1, NOW + DAY) for n in range(3)
    ]
    result_df = users.segment_conversion(
        users.user_summary(interactions(spark, events))
    )
    assert tuples(
        result_df, "avg_interactions", "avg_unique_products", "avg_active_days"
    ) == [(1.2, 0.2, 0.2)]


def test_non_null_counts_exclude_nan(spark):
    df = table(
        spark,
        [("", float("nan")), (None, 0.0), ("a", None)],
        "title string, price double",
    )
    assert tuples(catalog.non_null_counts(df)) == [("price", 1, 3), ("title", 2, 3)]


def test_report_prunes_unused_user_summary_columns(spark, data_dir, capsys):
    users.activity_segments(
        users.user_summary(spark.read.parquet(f"{data_dir}/interactions.parquet"))
    ).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<user_uid:string>" in plan and "Expand" not in plan
