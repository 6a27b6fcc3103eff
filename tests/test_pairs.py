"""Test session pairs, co-occurrence and cross-sell offers against brute-force results."""

import random
from collections import Counter
from datetime import datetime, timedelta
from math import exp

import pytest

from shelfsense.operators import co_occurrence, cross_sell, lists, sessions
from shelfsense.settings import ACTION_WEIGHTS, HOUR
from shelfsense.sources import schemas
from tests.samples import NOW, make_event, interactions, random_events, table, tuples

PURCHASES_SCHEMA = "customer bigint, product_id bigint, ordered_at timestamp_ntz"


def brute_force_weights(events):
    weights = Counter()
    for _, _, left_user, start, left in events:
        for _, action, right_user, end, right in events:
            gap = end - start
            if (
                left_user == right_user
                and None not in (left, right)
                and (0 < gap < 12 * HOUR or gap == 0 and left != right)
            ):
                weights[left, right] += ACTION_WEIGHTS.get(action, 0) * exp(
                    -((gap / 86_400 / 25) ** 2)
                )
    return dict(weights)


def collect_by_pair(df):
    return {row[:2]: row[2] for row in tuples(df)}


def test_session_ends_just_before_twelve_hours(spark):
    rows = [
        make_event("u", 1, NOW, event_id=1),
        make_event("u", 2, NOW, "purchase", event_id=2),
        make_event("u", 1, NOW + 12 * HOUR - 1, "search", event_id=3),
        make_event("u", 3, NOW + 24 * HOUR - 1, event_id=4),
        make_event("U", 4, NOW + 1, event_id=5),
    ]
    pairs = sessions.pair_events(interactions(spark, rows), carry=["id"])
    assert tuples(pairs, "left_id", "right_id", "gap_seconds", "weight") == [
        (1, 2, 0, 1.0),
        (1, 3, 43_199, 0.0),
        (2, 1, 0, 0.1),
        (2, 3, 43_199, 0.0),
    ]


def test_pair_weights_match_brute_force(spark):
    events = random_events(300, seed=1)
    assert collect_by_pair(
        sessions.pair_weights(interactions(spark, events))
    ) == pytest.approx(brute_force_weights(events))


@pytest.mark.parametrize("tile_rows", [4, 1_000])
def test_order_weights_match_brute_force_for_any_tile_size(spark, tile_rows):
    rng = random.Random(2)
    start = datetime(2023, 3, 12)
    offsets = {
        key: rng.randrange(8) * 4 * HOUR + rng.choice([0, 0, 0.5]) for key in range(30)
    }
    orders = [
        (key, rng.choice([7, 7, 7, 8, None]), start + timedelta(seconds=offset))
        for key, offset in offsets.items()
    ]
    line_items = [
        (rng.randrange(33), rng.choice([None, *range(12)])) for _ in range(150)
    ]
    purchases = sessions.order_purchases(
        table(
            spark,
            [*orders, (30, 7, None)],
            "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
        ),
        table(spark, line_items, "l_orderkey bigint, l_partkey bigint"),
    )
    customer_by_order = {key: customer for key, customer, _ in orders if customer}
    events = [
        make_event(customer_by_order[key], part, offsets[key], "purchase")
        for key, part in line_items
        if key in customer_by_order
    ]
    actual = collect_by_pair(
        sessions.order_pair_weights(purchases, tile_rows=tile_rows)
    )
    assert actual == pytest.approx(brute_force_weights(events), rel=1e-12)


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_order_weights_are_directional(spark, copies):
    earlier = datetime(2023, 3, 12, 21)
    later = datetime(2023, 3, 13, 3)
    decay = exp(-((0.25 / 25) ** 2))
    rows = [
        (7, 1, earlier),
        (7, 2, earlier),
        (7, 1, later),
        (8, 4, earlier),
        (8, None, earlier),
        (8, 3, later),
    ]
    rows += [(7, 5, None), (None, 5, earlier), (None, 6, earlier)]
    base_weights = {
        (1, 2): 1,
        (2, 1): 1 + decay,
        (1, 1): decay,
        (4, 3): decay,
        (None, 3): decay,
    }
    expected = {
        pair: weight * copies**2 for pair, weight in base_weights.items() if copies
    }
    weights = sessions.order_pair_weights(table(spark, rows * copies, PURCHASES_SCHEMA))
    assert weights.count() == len(expected) and collect_by_pair(
        weights
    ) == pytest.approx(expected, rel=1e-12)


def test_each_unordered_basket_pair_is_shuffled_once(spark, conf):
    conf("spark.sql.adaptive.enabled", "false")
    basket = table(
        spark,
        [(7, product, datetime(2023, 3, 12)) for product in range(20)],
        PURCHASES_SCHEMA,
    )
    weights = sessions.order_pair_weights(basket)
    assert len(weights.collect()) == 20 * 19
    plan_node = weights._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() == 20 * 19 / 2


@pytest.mark.parametrize("tile_rows", [3, 1_000])
def test_co_occurrence_matches_brute_force_for_any_tile_size(spark, tile_rows):
    events = random_events(200, seed=3) + [
        make_event("crawler", product) for product in range(40)
    ]
    user_products = [
        (user, product) for _, _, user, _, product in events if product is not None
    ]
    expected = Counter(
        (left, right)
        for left_user, left in user_products
        for right_user, right in user_products
        if left_user == right_user and left < right
    )
    assert (
        collect_by_pair(
            co_occurrence.co_occurrence(interactions(spark, events), tile_rows)
        )
        == expected
    )


def test_offers_are_filtered_before_top_k_selection(spark, large_tables):
    products = table(
        spark,
        [(n, 0 if n == 2 else 1, "Published", "") for n in range(1, 7)],
        schemas.CATALOG,
    )
    pairs = [
        (9, 2, 8.0),
        (9, 7, 8.0),
        (9, 4, 0.1 + 0.2),
        (9, 3, 0.3),
        (9, 5, 0.2),
        (1, 1, 5.0),
        (1, 3, 0.1),
    ]
    pairs = table(spark, pairs, schemas.PRODUCT_PAIRS)
    for stored_weights, expected in ((False, "[3, 4]"), (True, "[4, 3]")):
        offers = cross_sell.top_offers(
            pairs, products, size=2, stored_weights=stored_weights
        )
        assert tuples(
            lists.cross_sell_lists(cross_sell.source_products(pairs), offers)
        ) == [(1, "[]"), (9, expected)]
