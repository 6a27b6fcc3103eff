"""Edge cases for bot removal, ratings and the weighted rating matrix."""

from math import exp, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsense.errors import InvalidHistoryError
from shelfsense.operators import bots, matrix, ratings
from shelfsense.settings import DAY
from shelfsense.sources import schemas
from tests.samples import NOW, make_event, interactions, table, tuples

RATINGS_SCHEMA = "user_uid string, product_id bigint, rating double"


def test_flags_bots_only_above_limit_within_one_utc_day(spark):
    df = interactions(
        spark,
        [make_event("limit", 1, NOW - 1)] * 150
        + [make_event("bot", None, NOW - 1, "search")] * 151
        + [make_event("bot", 1, NOW - 9 * DAY), make_event("BOT", 1)]
        + [make_event("midnight", 1, NOW - 1), make_event("midnight", 1, NOW)] * 100,
    )
    assert tuples(bots.find_bots(df)) == [("bot", 151, 1, 152)]
    assert tuples(bots.remove_bots(df).groupBy("user_uid").count()) == [
        ("BOT", 1),
        ("limit", 150),
        ("midnight", 200),
    ]
    assert tuples(bots.removal_report(df)) == [
        (503, 351, 152, pytest.approx(15200 / 503), 1)
    ]
    assert tuples(bots.removal_report(df.limit(0))) == [(0, 0, 0, None, 0)]


def test_validate_history_warns_by_default_and_raises_when_strict(spark, caplog):
    df = interactions(
        spark,
        [
            make_event("u", 1, NOW),
            make_event("u", 1, NOW + 1),
            make_event("u", None, action="purchase "),
        ],
    )
    assert ratings.validate_history(df, NOW) == {
        "future_rows": 1,
        "unknown_action_rows": 1,
    }
    assert "not rated" in caplog.text
    assert tuples(ratings.compute_ratings(df, NOW), "days_ago", "rating") == [
        (0.0, 0.1)
    ]
    with pytest.raises(InvalidHistoryError):
        ratings.validate_history(df, NOW, strict=True)


@pytest.mark.parametrize("copies", [0, 3])
def test_violation_counts_match_for_raw_and_aggregated_history(spark, copies):
    timestamps = (NOW, NOW + 1, None)
    actions = ("purchase", "search", "", None)
    events = [
        make_event("u", product, ts, action)
        for product in (1, None)
        for ts in timestamps
        for action in actions
    ]
    df = interactions(spark, events * copies)
    expected = {"future_rows": 8 * copies, "unknown_action_rows": 12 * copies}
    assert ratings.validate_history(df, NOW) == expected
    assert (
        ratings.validate_history(ratings.tally(df, NOW), NOW, tallied=True) == expected
    )


@pytest.mark.parametrize("build", [ratings.rating_matrix, ratings.study_ratings])
def test_user_and_product_thresholds_use_unfiltered_counts(spark, large_tables, build):
    events = [
        make_event("three", 1, NOW - 25 * DAY, "purchase"),
        make_event("three", 1, NOW, "add_to_cart"),
        make_event("three", 2),
    ]
    events += [
        make_event("two", 1),
        make_event("two", 1),
        make_event("two", None),
        make_event("one", 1),
    ]
    events += [make_event("other", 2)] * 3
    actual = tuples(
        build(interactions(spark, events), NOW),
        "user_uid",
        "product_id",
        "interaction_count",
        "rating",
    )
    assert actual == [("three", 1, 2, pytest.approx((exp(-1) + 0.5) * 0.8))]


def test_lenient_ratings_keep_future_events_unknown_actions_and_bots(spark):
    events = [
        make_event("future", 1, NOW + 25 * DAY),
        make_event("unknown", 1, action="search"),
        *[make_event("bot", 1)] * 3_200,
    ]
    ratings_df = ratings.pair_ratings(
        ratings.compute_ratings_lenient(interactions(spark, events), NOW)
    )
    actual = dict(tuples(ratings_df, "user_uid", "rating"))
    assert actual == {"future": pytest.approx(0.1 * exp(1)), "unknown": 0.0, "bot": 0.0}


def test_bm25_matches_hand_computed_weights(spark):
    rows = [("broad", product, 1.0) for product in (1, 2, 3, 4)] + [
        ("narrow", 1, 2.0),
        ("zero", 2, 0.0),
    ]
    rows += [("half", 3, 1.0), ("half", 4, 1.0)]
    weights = tuples(
        matrix.bm25(table(spark, rows, RATINGS_SCHEMA)).filter("weight <> 0"),
        "user_uid",
        "weight",
    )
    assert weights == [
        (
            "narrow",
            pytest.approx(log(3.5 / 1.5) * 2 * 2.2 / (1.2 * (0.7 + 0.3 * 3 / 2) + 2)),
        )
    ]
    assert tuples(
        matrix.bm25(table(spark, [("u", 1, 0.0)], RATINGS_SCHEMA)), "weight"
    ) == [(0.0,)]


def test_top_products_overall_includes_only_sellable_products(spark):
    products = [
        (1, -2, "Published", None),
        (2, 0, "Published", "a"),
        (3, None, "Published", "b"),
    ]
    products += [(4, 1, "Published ", "c"), (5, 1, "Published", "d")]
    rating_rows = [("u", product, 0.3) for product in (1, 2, 3, 4, 6)] + [
        ("u", 5, 0.1),
        ("v", 5, 0.2),
    ]
    top_df = ratings.top_products_overall(
        table(spark, rating_rows, RATINGS_SCHEMA),
        table(spark, products, schemas.CATALOG),
    )
    assert tuples(top_df, "rank", "product_id", "title") == [
        (1, 1, "Unknown Title"),
        (2, 5, "d"),
    ]


def test_split_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "concat('u', id % 200) AS user_uid", "id div 200 AS product_id"
    )
    held_out = tuples(matrix.heldout_split(matrix.with_split(df)))
    assert abs(len(held_out) - 4_000) < 2 * 20_000**0.5
    assert (
        len({row[0] for row in held_out}) == 200
        and len({row[1] for row in held_out}) == 100
    )
    assert (
        tuples(matrix.heldout_split(matrix.with_split(df.repartition(5)))) == held_out
    )
    assert tuples(matrix.heldout_split(matrix.with_split(df, seed=1))) != held_out


def test_approximate_percentiles_are_within_rank_tolerance(spark):
    weights_df = spark.range(0, 90_000, 1, 7).select(
        F.greatest(F.hash("id") / 1e9 + 0.7, F.lit(0.0)).alias("weight")
    )
    values = np.sort(weights_df.toArrow()["weight"].to_numpy())
    actual = tuples(matrix.approximate_percentiles(weights_df))
    assert (actual[0], actual[-1]) == (
        (0, 90_000, values[0]),
        (100, 90_000, values[-1]),
    )
    for pct, _, weight in actual[1:-1]:
        assert values[900 * pct - 20] <= weight <= values[900 * pct + 20]
    assert tuples(matrix.approximate_percentiles(weights_df.limit(0))) == [
        (pct, 0, None) for pct in matrix.QUARTILES
    ]
