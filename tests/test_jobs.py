"""End-to-end job tests on a small synthetic shop dataset."""

import json
import os
from dataclasses import replace

import pytest

from shelfsense.errors import SearchError
from shelfsense.operators import bots, history, matrix, ratings
from shelfsense.plans import alternatives, tuning
from shelfsense.sources import schemas
from shelfsense.sources.key_value import KeyValueSink
from shelfsense.sources.tables import records_to_df
from shelfsense.sources.versioned import VersionedTable
from tests.samples import NOW, make_event, interactions, table, tuples
from tests.shop import EVENTS, ALS_SETTINGS, catalogue, make_export_csv_lines


def test_alternatives_rank_other_available_products_by_cosine_similarity(
    spark, tmp_path
):
    vectors = [
        (0, [3.0, 4.0]),
        (1, [0.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [8.0, 0.0]),
        (99, [-1.0, 0.0]),
    ]
    vectors = table(spark, vectors, schemas.PRODUCT_FACTORS)
    store = VersionedTable(spark, str(tmp_path))
    products = records_to_df(spark, catalogue(), schemas.CATALOG)
    ranked = tuples(alternatives.publish(store, vectors, products, size=2))
    assert [row[3] for row in ranked] == [0.6, 0.6, 0, 0, 1, 0, 1, 0, 0, -1]
    assert tuples(store.read()) == [
        (0, "[2, 3]"),
        (1, "[2, 3]"),
        (2, "[3, 1]"),
        (3, "[2, 1]"),
        (99, "[1, 2]"),
    ]
    assert alternatives.publish(store, vectors, products.limit(0)).isEmpty()
    assert tuples(store.read(), "list_json") == [("[]",)] * 5


def test_merges_prefer_cached_rows_then_earliest_fetched(spark):
    cached_df = interactions(
        spark,
        [
            make_event("u", product, created, event_id=1)
            for product, created in ((None, 5), (8, 5), (7, 6))
        ],
    )
    fetched_rows = [
        (1, "a", "v", 1, 7, 1, 0, 0),
        (2, "a", "v", 1, 3, 2, 0, 0),
        (2, "a", "v", 9, 4, 1, 5, 0),
        (2, "a", "v", 9, 3, 1, 5, 1),
    ]
    new_df = table(
        spark,
        fetched_rows,
        f"{schemas.INTERACTIONS}, page_id bigint, record_position int, product_position int",
    )
    assert tuples(history.merge_by_event(cached_df, new_df), "id", "product_id") == [
        (1, 8),
        (2, 4),
    ]
    assert tuples(
        history.merge_by_event_and_product(cached_df, new_df),
        "id",
        "product_id",
        "created",
        "origin",
    ) == [
        (1, None, 5, "cache"),
        (1, 7, 6, "cache"),
        (1, 8, 5, "cache"),
        (2, 3, 1, "new"),
        (2, 4, 9, "new"),
    ]


def test_parameter_search_ranks_successful_combinations(spark, tmp_path):
    lines = table(spark, enumerate(make_export_csv_lines()), schemas.INTERACTION_LINES)
    grid = {"factors": [0, 1, 2], "alpha": [40], "iterations": [10]}
    results = tuning.run_parameter_search(lines, str(tmp_path), NOW, grid)
    best, worst = tuples(
        results, "rank", "factors", "matrix_users", "auc_10", "composite"
    )
    assert (best[:3], worst[:3]) == ((1, 2, 40), (2, 1, 40))
    assert best[3] > 0.8 and best[4] > worst[4]
    [(failed_settings, _)] = tuples(
        VersionedTable(spark, f"{tmp_path}/failed_combinations").read()
    )
    assert "factors=0" in failed_settings
    assert (
        len(
            set(tuning.sample_param_grid({"factors": range(1, 11), "alpha": range(10)}))
        )
        == 30
    )


def test_parameter_search_raises_if_all_combinations_fail(spark, tmp_path):
    with pytest.raises(SearchError, match="invalid model settings"):
        tuning.run_parameter_search(
            table(spark, [], schemas.INTERACTION_LINES),
            str(tmp_path),
            NOW,
            {"factors": [0]},
        )
    assert not (tmp_path / "results").exists()


def test_weightings_are_compared_on_same_split(spark):
    weights = matrix.bm25(
        ratings.rating_matrix(bots.remove_bots(interactions(spark, EVENTS)), NOW)
    )
    bm25, plain = tuples(
        tuning.compare_weightings(weights, ALS_SETTINGS),
        "weighting",
        "entries",
        "users",
        "auc_10",
    )
    assert (
        (bm25[0], plain[0]) == ("bm25", "plain")
        and bm25[1:3] == plain[1:3]
        and bm25[1] == len(EVENTS)
    )
    assert min(bm25[3], plain[3]) > 0.8


def test_weighting_metrics_are_null_for_empty_matrix(spark):
    weights = matrix.bm25(ratings.rating_matrix(interactions(spark, []), NOW))
    actual = tuples(
        tuning.compare_weightings(weights, ALS_SETTINGS),
        "weighting",
        "entries",
        "users",
        "composite",
    )
    assert actual == [("bm25", 0, 0, None), ("plain", 0, 0, None)]
