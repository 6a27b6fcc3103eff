"""Tests for the audits of published lists, fetches and the bot limit, with hand-computed expected values."""

import pytest

from shelfsense.errors import IncompleteFetchError
from shelfsense.operators import bots, cross_sell, fetches
from shelfsense.operators.reports import stores
from shelfsense.settings import DAY
from shelfsense.sources import schemas
from tests.samples import (
    NOW,
    make_event,
    interactions,
    make_product_page,
    table,
    tuples,
)


def test_homepage_coverage_treats_list_expiring_now_as_expired(spark):
    visits = interactions(
        spark, [make_event(user, None) for user in ("a", "a", "b", "B", "")]
    )
    store = table(
        spark,
        [("a", "[]", NOW + 1), ("b", "[1]", NOW), ("absent", "[1]", NOW + 1)],
        schemas.HOMEPAGE_STORE,
    )
    actual = tuples(stores.homepage_coverage(visits, store, NOW))
    assert actual == [
        ("current", 1, 2, 25.0),
        ("expired", 1, 1, 25.0),
        ("none", 2, 2, 50.0),
    ]


def test_sold_out_and_unknown_products_make_a_list_stale(spark):
    products = table(
        spark, [(1, -1, "Published", None), (2, 0, "Published", None)], schemas.CATALOG
    )
    store = table(
        spark,
        [(7, "[1, 2, 5000000001]"), (8, "[1]"), (9, "[]")],
        schemas.CROSS_SELL_STORE,
    )
    assert tuples(stores.stale_lists({"offers": store}, products)) == [
        ("offers", "7", 2, 2)
    ]


def test_hit_rate_counts_every_pair_of_different_products(spark):
    offers = table(
        spark,
        [(1, 1, 2), (1, 2, 3)],
        "product_id bigint, rank int, recommended_id bigint",
    )
    pairs = [(1, 2), (1, 3), (1, 3), (1, 4), (1, 1), (2, 1)]
    holdout_df = table(spark, pairs, "left_product_id bigint, right_product_id bigint")
    assert cross_sell.hit_rate(offers, holdout_df).first() == pytest.approx(
        (5, 4, 3, 0.4, 60.0)
    )
    assert tuples(cross_sell.hit_rate(offers, holdout_df.limit(0))) == [
        (0, 0, 0, None, None)
    ]


def test_limit_sensitivity_includes_bot_events_on_days_below_limit(spark):
    events_df = interactions(
        spark,
        [
            *[make_event("busy", 1)] * 3,
            make_event("busy", 1, NOW - 9 * DAY),
            make_event("calm", None),
        ],
    )
    assert tuples(bots.limit_sensitivity(events_df, [3, 2, 2, 0])) == [
        (0, 2, 5, 100.0),
        (2, 1, 4, 80.0),
        (3, 0, 0, 0.0),
    ]


def test_fetch_ends_at_empty_page_and_retry_recovers_failed_offset(spark, large_tables):
    # Synthetic responses: event type, offset, status and body.
    two_records = '{"data": {"activities": [{}, 7]}}'
    no_records = '{"data": null}'
    responses = [
        ("a", 0, 500, two_records),
        ("A", 0, 200, two_records),
        ("a", 0, 200, two_records),
        ("a", 2, 200, no_records),
        ("a", 0, 200, two_records[:-1]),
        ("a", 2, 503, no_records),
        ("a", 2, 200, no_records),
        ("a", 0, 200, two_records),
    ]
    activity_pages = table(
        spark,
        [(page_id, None, *response) for page_id, response in enumerate(responses)],
        schemas.ACTIVITY_PAGES,
    )
    product_pages = table(
        spark,
        [make_product_page(0, [{}]), make_product_page(1, [])],
        schemas.PRODUCT_PAGES,
    )
    assert tuples(fetches.audit_fetches(activity_pages, product_pages)) == [
        ("activities", "A", 1, 1, 1, 0, 2, 0, False, False),
        ("activities", "a", 0, 3, 3, 1, 2, 0, True, True),
        ("activities", "a", 4, 6, 3, 2, 0, 1, True, False),
        ("activities", "a", 7, 7, 1, 0, 2, 0, False, False),
        ("products", None, 0, 1, 2, 0, 1, 0, True, True),
    ]
    with pytest.raises(IncompleteFetchError, match="3 fetches"):
        fetches.audit_fetches(activity_pages, product_pages, strict=True)
