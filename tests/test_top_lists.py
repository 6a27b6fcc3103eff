"""Test tie-breaking and edge cases in the top-N queries against hand-computed results on synthetic data."""

from math import e

import pytest

from shelfsense import queries
from shelfsense.settings import DAY
from shelfsense.sources import schemas
from tests.samples import NOW, make_event, table, tuples

ADD_TO_CART = "add_to_cart"
SCORED_PAIRS = [
    (2, 2, 0.0),
    (2, 9, 0.5),
    (2, 7, 0.5),
    (1, 7, 3.0),
    (1, 9, 1.0),
    (1, 8, 2.0),
    (5, 2, 4.0),
]


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that writes any given tables to Parquet and runs a query by name."""

    def run_query(query_name, options=None, **tables):
        for table_name, rows in tables.items():
            table(spark, rows, schemas.TABLE_SCHEMAS[table_name]).write.parquet(
                f"{tmp_path}/{table_name}.parquet"
            )
        return tuples(
            queries.get_query_registry()[query_name](
                spark, str(tmp_path), **(options or {})
            )
        )

    return run_query


def test_top_users_breaks_ties_by_byte_order_and_does_not_count_null_as_product(ask):
    rows = [
        make_event("a", 1),
        make_event("a", 1),
        make_event("B", None),
        make_event("B", 2, action=ADD_TO_CART),
        make_event("", 1, action="Cart"),
    ]
    assert ask("top_users", interactions=rows) == [
        (1, "B", 2, 1, 1, 1),
        (2, "a", 2, 1, 0, 2),
        (3, "", 1, 1, 0, 0),
    ]


def test_best_conversion_requires_ten_views_and_breaks_ties_by_id(ask):
    counts_by_product = {
        7: (30, 3),
        3: (10, 1),
        4: (9, 9),
        5: (10, 15),
        6: (0, 11),
        None: (99, 0),
    }
    rows = [
        make_event(f"u{index % 2}", product, action=action)
        for product, (views, cart_adds) in counts_by_product.items()
        for index, action in enumerate(
            ["content_view"] * views + [ADD_TO_CART] * cart_adds
        )
    ]
    assert ask("best_conversion", interactions=rows) == [
        (1, 5, 10, 15, 150),
        (2, 3, 10, 1, 10),
        (3, 7, 30, 3, 10),
    ]
    assert ask("top_products") == [
        (1, 7, 33, 2, 3, 30, 10),
        (2, 5, 25, 2, 15, 10, 150),
        (3, 4, 18, 2, 9, 9, 100),
        (4, 3, 11, 2, 1, 10, 10),
        (5, 6, 11, 2, 11, 0, 0),
    ]


def test_retention_counts_events_one_second_apart_across_midnight_as_return_visit(ask):
    timestamps_by_user = {
        "once": [NOW, NOW + DAY - 1],
        "twice": [NOW - 1, NOW],
        "four": range(0, 4 * DAY, DAY),
    }
    timestamps_by_user["five"] = range(0, 5 * DAY, DAY)
    rows = [
        make_event(user, None, created)
        for user, timestamps in timestamps_by_user.items()
        for created in timestamps
    ]
    assert ask("retention_buckets", interactions=rows) == [
        (1, 1, 75),
        (2, 2, 75),
        (5, 1, 75),
    ]


def test_busiest_users_ranks_by_peak_daily_count_and_returns_latest_rows(ask):
    steady_events = [
        make_event("steady", 1, day * DAY, event_id=day) for day in range(25)
    ]
    burst_events = [
        make_event("burst", product, 0, event_id=event_id)
        for event_id, product in ((1, None), (1, 8), (1, 8), (2, 9))
    ]
    rows = ask("busiest_users_recent_rows", interactions=steady_events + burst_events)
    assert [(row[2], row[3], row[5], row[7]) for row in rows[:4]] == [
        ("burst", 4, 2, 9),
        ("burst", 4, 1, 8),
        ("burst", 4, 1, 8),
        ("burst", 4, 1, None),
    ]
    assert [(*row[:2], row[5]) for row in rows[4:]] == [
        (2, rank, 25 - rank) for rank in range(1, 21)
    ]


def test_top_rated_limits_to_five_rows_per_product_and_breaks_ties_by_id(ask):
    views = [make_event("u", 2, NOW, event_id=event_id) for event_id in range(10)]
    rows = ask(
        "top_rated_explained",
        interactions=[
            *views,
            make_event("v", 3, NOW, "purchase"),
            make_event("v", 1, NOW, ADD_TO_CART),
        ],
    )
    assert [row[:3] for row in rows] == [
        *((1, rank, 2) for rank in range(1, 6)),
        (2, 1, 3),
        (3, 1, 1),
    ]
    assert rows[-1][3:] == (0.5, "v", ADD_TO_CART, "2024-02-01T00:00:00", 0.5, 0, 0.5)


def test_rating_summary_includes_future_events_and_unknown_actions(ask):
    rows = [
        make_event("u", 1, NOW, "purchase"),
        make_event("u", 1, NOW + 25 * DAY, ADD_TO_CART),
        make_event("v", 1, NOW - DAY, "search"),
    ]
    total_rating = 1 + e / 2
    expected = [
        ("base_weight", 3, 0.5, 0, 1),
        ("days_since", 3, -8, -25, 1),
        ("individual_rating", 3, total_rating / 3, 0, e / 2),
        ("interaction_count", 2, 1.5, 1, 2),
        ("rating", 2, 0.4 * total_rating, 0, 0.8 * total_rating),
        ("total_rating", 2, total_rating / 2, 0, total_rating),
    ]
    assert ask("rating_summary", interactions=[*rows, make_event("u", None)]) == list(
        map(pytest.approx, expected)
    )


def test_pair_reports_include_self_pairs_and_break_ties_by_id(ask):
    assert ask("pairs_per_product", product_pairs=SCORED_PAIRS) == [
        (1, 1, 3, 2, 3, 1),
        (2, 2, 3, 1 / 3, 0.5, 0),
        (3, 5, 1, 4, 4, 4),
    ]
    assert ask("popular_targets") == [
        (1, 2, 2, 4, 2),
        (2, 7, 2, 3.5, 1.75),
        (3, 9, 2, 1.5, 0.75),
        (4, 8, 1, 2, 2),
    ]
    assert ask("related_products_lookup") == [(1, 1, 7, 3), (2, 1, 8, 2), (3, 1, 9, 1)]
    assert ask("related_products_lookup", {"product_id": 2}) == [
        (1, 2, 7, 0.5),
        (2, 2, 9, 0.5),
        (3, 2, 2, 0),
    ]


def test_stale_lists_excludes_expired_lists(ask):
    homepage_lists = [("expired", "[1]", NOW), ("current", "[1]", NOW + 1)]
    assert ask(
        "stale_lists", homepage_store=homepage_lists, cross_sell_store=[], products=[]
    ) == [("homepage", "current", 1, 1)]


def test_owner_report_includes_titles_and_falls_back_to_first_list_for_unknown_keys(
    ask,
):
    cart_events = [
        make_event(f"u{user}", product, NOW, ADD_TO_CART)
        for user in range(5)
        for product in (1, 2, 3)
    ]
    titles = {1: " Drill ", 2: None, 3: "Sold out"}
    rows = ask(
        "owner_lists_report",
        {"user_uid": "stranger"},
        interactions=cart_events,
        products=[
            (product_id, 3 - product_id, "Published", title, None, None, None)
            for product_id, title in titles.items()
        ],
        user_factors=[("a", [-1.0]), ("B", [2.0])],
        product_factors=[(product_id, [float(product_id)]) for product_id in titles],
    )
    expected_overall = [
        ("overall", 1, 1, " Drill ", 2.5),
        ("overall", 2, 2, "Unknown Title", 2.5),
    ]
    assert rows == [
        ("cross_sell", 1, "1", 2, "Unknown Title", 2.5),
        ("homepage", 1, "B", 2, "Unknown Title", 4),
        ("homepage", 2, "B", 1, " Drill ", 2),
        *(
            (*row[:2], "top_overall_recommendations", *row[2:])
            for row in expected_overall
        ),
    ]
    known_key_rows = ask("owner_lists_report", {"user_uid": "a", "product_id": 3})
    assert [row[2:4] for row in known_key_rows[:4]] == [
        ("3", 1),
        ("3", 2),
        ("a", 1),
        ("a", 2),
    ]
