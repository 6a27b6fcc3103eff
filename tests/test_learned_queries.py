"""Test queries with no SQL equivalent against brute-force results and simple baselines on the sample tables."""

import json

import numpy as np
import pytest

from shelfsense.queries import publishing, ratings, stored_model
from shelfsense.queries.catalog import CATALOG_REFRESH_JOB_SQL
from shelfsense.queries.common import AVAILABLE_IDS, substitute_tables
from shelfsense.queries.history import HISTORY_REFRESH_JOB_SQL
from shelfsense.settings import OVERALL_LIST_KEY
from tests.compare import create_duckdb_views
from tests.samples import tuples


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return {
        (user, product): weight
        for user, product, _, weight in tuples(ratings.bm25_weights(spark, data_dir))
    }


@pytest.fixture(scope="module")
def study_pairs(spark, data_dir):
    return set(tuples(ratings.study_ratings(spark, data_dir), "user_uid", "product_id"))


def assert_full_lists(rows, users, size):
    assert [row[:2] for row in rows] == [
        (user, rank) for user in sorted(users) for rank in range(1, size + 1)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(user, product) for user, _, product, _ in rows}) == len(rows)


def test_approximate_top_k_has_high_recall(spark, data_dir):
    cutoff_scores = {
        user: score
        for user, _, _, score in tuples(stored_model.model_top18(spark, data_dir))
    }
    rows = tuples(stored_model.approx_model_top18(spark, data_dir))
    assert_full_lists(rows, cutoff_scores, 18)
    assert np.mean([score >= cutoff_scores[user] for user, _, _, score in rows]) >= 0.9


def to_matrices(model_df, entries):
    """Return the user and product factor matrices of a model table, and `entries` as a matrix aligned with them."""
    rows = tuples(model_df, "side", "entity", "features")
    users, products = (
        {entity: vector for row_side, entity, vector in rows if row_side == side}
        for side in ("user", "product")
    )
    matrix = np.array(
        [
            [entries.get((user, int(product)), 0.0) for product in products]
            for user in users
        ]
    )
    assert (len(users), len(products)) == tuple(len(set(ids)) for ids in zip(*entries))
    return np.array(list(users.values())), np.array(list(products.values())), matrix


def test_homepage_job_publishes_lists_that_outperform_overall_baseline(spark, data_dir):
    def query_refreshed_tables(sql):
        query = substitute_tables(
            sql, interactions=HISTORY_REFRESH_JOB_SQL, products=CATALOG_REFRESH_JOB_SQL
        )
        return create_duckdb_views(data_dir).sql(query).fetchall()

    store = publishing.homepage_job(spark, data_dir).where("refreshed")
    lists = {
        key: set(json.loads(ids)) for key, ids in tuples(store, "list_key", "list_json")
    }
    overall_list = lists.pop(OVERALL_LIST_KEY)
    entries = query_refreshed_tables(ratings.BM25_WEIGHTS_SQL)
    assert set(lists) == {user for user, *_ in entries} and set(
        map(len, lists.values())
    ) == {18}
    assert set().union(*lists.values()) <= {
        product for (product,) in query_refreshed_tables(AVAILABLE_IDS)
    }
    positive_pairs = [
        (user, product) for user, product, _, weight in entries if weight > 0
    ]
    assert sum(product in lists[user] for user, product in positive_pairs) > sum(
        product in overall_list for _, product in positive_pairs
    )


def test_train_test_split_is_unbiased_by_weight_and_popularity(
    spark, data_dir, weights
):
    split_pdf = (
        ratings.train_test_split(spark, data_dir).toPandas().sort_values("weight")
    )
    assert sorted(zip(split_pdf.user_uid, split_pdf.product_id)) == sorted(weights)
    midpoint = len(split_pdf) // 2
    top_product = split_pdf.product_id.mode()[0]
    for subset in (
        split_pdf,
        split_pdf[:midpoint],
        split_pdf[midpoint:],
        split_pdf[split_pdf.product_id == top_product],
    ):
        assert (
            abs((subset.split == "test").sum() - len(subset) / 5)
            <= 2 * len(subset) ** 0.5
        )


def test_approximate_percentiles_are_within_rank_error_bound(spark, data_dir, weights):
    values = np.sort(list(weights.values()))
    for pct, n_entries, weight in tuples(
        ratings.approx_weight_percentiles(spark, data_dir)
    ):
        rank_error = 0.001 * n_entries + 2 if 0 < pct < 100 else 0
        low, high = (
            int(np.clip(pct / 100 * n_entries + offset, 1, n_entries)) - 1
            for offset in (-rank_error, rank_error)
        )
        assert (
            n_entries == len(values)
            and values[low] - 1e-12 <= weight <= values[high] + 1e-12
        )
