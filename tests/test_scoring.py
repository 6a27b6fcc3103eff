"""Tests for top-k scoring and ranking metrics against brute-force references."""

from functools import partial
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from shelfsense.functions import top_dots
from shelfsense.functions.top_scores import top_k_per_row
from shelfsense.operators import evaluation, scoring, shortlists
from shelfsense.operators.factors import FactorModel
from shelfsense.sources import schemas
from tests.samples import table, tuples


def make_factor_model(spark, users, products):
    return FactorModel(
        table(
            spark,
            [(f"u{n:04d}", row.tolist()) for n, row in enumerate(users)],
            schemas.USER_FACTORS,
        ),
        table(
            spark,
            [(n, row.tolist()) for n, row in enumerate(products)][::-1],
            schemas.PRODUCT_FACTORS,
        ),
    )


def brute_force_top_k(users, products, size, excluded=()):
    rows = []
    for user, scores in enumerate(users @ products.T):
        top_ids = [
            p
            for p in np.argsort(-scores, kind="stable")
            if (f"u{user:04d}", p) not in excluded
        ][:size]
        rows += [
            (f"u{user:04d}", rank, product, scores[product])
            for rank, product in enumerate(top_ids, 1)
        ]
    return rows


@pytest.fixture(scope="module")
def coarse():
    """Return small integer-valued user and product factors to force score ties. The first user is a zero vector."""
    rng = np.random.default_rng(7)
    users = rng.integers(-2, 3, (25, 3)).astype(float)
    users[0] = 0
    return users, rng.integers(-2, 3, (150, 3)).astype(float)


@pytest.mark.parametrize("tile_values", [200, scoring.TILE_VALUES])
def test_top_products_match_brute_force_across_tile_sizes(spark, coarse, tile_values):
    model = make_factor_model(spark, *coarse)
    excluded = (
        {("u0001", p) for p in range(148)}
        | {("u0002", p) for p in range(150)}
        | {("u0000", 1), ("u0003", 999)}
    )
    excluded_df = table(spark, excluded, "user_uid string, product_id bigint")
    ranked_df = scoring.top_products(
        model.users, model.products, 5, excluded_df, tile_values
    )
    assert tuples(ranked_df) == brute_force_top_k(*coarse, 5, excluded)


def get_shard_top_k(users, products, size, excluded=(), typical_users=None):
    excluded_pairs = np.array(
        [(int(user[1:]), product) for user, product in excluded], int
    ).reshape(-1, 2)
    shard = top_dots.Shard(products, typical_users=typical_users)
    top_ids, scores = shard.best(
        users, size, tuple(excluded_pairs.T), np.full(len(users), -np.inf)
    )
    return [
        (f"u{u:04d}", pos + 1, p, scores[u, pos])
        for (u, pos), p in np.ndenumerate(top_ids)
        if p >= 0
    ]


def test_low_norm_products_are_pruned_before_scoring(monkeypatch):
    def spy_offer_run(shard, top_k, users, run, *args):
        pair_counts.append(len(users) * len(run))
        original_offer_run(shard, top_k, users, run, *args)

    rng = np.random.default_rng(12)
    original_offer_run = top_dots.Shard._offer_run
    pair_counts = []
    monkeypatch.setattr(top_dots.Shard, "_offer_run", spy_offer_run)
    users = rng.integers(-64, 64, (60, 8)) / 128
    products = rng.integers(-64, 64, (20_000, 8)) / 2.0 ** rng.integers(
        0, 12, (20_000, 1)
    )
    users[0] = 0
    assert get_shard_top_k(users, products, 10) == brute_force_top_k(
        users, products, 10
    )
    assert sum(pair_counts) < len(users) * len(products) / 8


def test_pruning_is_effective_when_products_share_dominant_component(monkeypatch):
    def spy_offer_run(shard, top_k, users, run, *args):
        pair_counts.append(len(users) * len(run))
        original_offer_run(shard, top_k, users, run, *args)

    rng = np.random.default_rng(15)
    original_offer_run = top_dots.Shard._offer_run
    pair_counts = []
    monkeypatch.setattr(top_dots.Shard, "_offer_run", spy_offer_run)
    users = rng.integers(-64, 64, (60, 8)) / 128
    products = rng.integers(-64, 64, (20_000, 8)) / 2.0 ** rng.integers(
        0, 12, (20_000, 1)
    )
    users[:, 0], products[:, 0] = 2**-7, rng.integers(256, 320, 20_000)
    assert get_shard_top_k(
        users, products, 10, typical_users=users
    ) == brute_force_top_k(users, products, 10)
    assert sum(pair_counts) < len(users) * len(products) / 8


@pytest.mark.parametrize("run_products", [3, 40])
def test_top_k_handles_ties_and_differences_below_float32_precision(
    coarse, monkeypatch, run_products
):
    monkeypatch.setattr(top_dots, "RUN_PRODUCTS", run_products)
    users, products = coarse
    excluded = {("u0001", p) for p in range(148)} | {
        (f"u{u:04d}", p) for u in range(9) for p in range(0, 150, u + 2)
    }
    perturbed = (
        products + np.random.default_rng(13).integers(0, 4, products.shape) * 2.0**-40
    )
    for vectors in (
        products,
        perturbed,
        perturbed * 2.0**-200,
        -np.abs(products),
        0 * products,
    ):
        assert get_shard_top_k(users, vectors, 5, excluded) == brute_force_top_k(
            users, vectors, 5, excluded
        )


def test_top_k_is_exact_with_unrepresentative_user_sample(coarse, monkeypatch):
    monkeypatch.setattr(top_dots, "RUN_PRODUCTS", 7)
    users, products = coarse
    perturbed = (
        products + np.random.default_rng(13).integers(0, 4, products.shape) * 2.0**-40
    )
    for vectors in (
        products,
        perturbed,
        perturbed * 2.0**-200,
        products * [2**20, 1, 0],
        0 * products,
    ):
        for sample in (users, users[:1], users[1:2], users * [0, 1, 2**30]):
            assert get_shard_top_k(
                users, vectors, 5, typical_users=sample
            ) == brute_force_top_k(users, vectors, 5)


def test_shards_emit_fewer_than_twice_the_final_row_count(spark, monkeypatch):
    rng = np.random.default_rng(14)
    users = rng.integers(1, 64, (30, 4)) / 128
    products = rng.integers(1, 64, (300, 4)) / 2.0 ** rng.integers(0, 12, (300, 1))
    model = make_factor_model(spark, users, products)
    monkeypatch.setattr(scoring, "merge_lists", lambda ranked_df, _: ranked_df)
    assert (
        30 * 5
        <= scoring.top_products(model.users, model.products, 5, tile_values=200).count()
        < 2 * 30 * 5
    )


def test_user_is_scored_at_most_once_per_shard(spark, coarse, monkeypatch):
    def spy_deal(assignments_df, *args):
        assignments.extend(tuples(assignments_df, "user_uid", "shard"))
        return original_deal(assignments_df, *args)

    original_deal = scoring._deal
    assignments = []
    model = make_factor_model(spark, *coarse)
    monkeypatch.setattr(scoring, "_deal", spy_deal)
    ranked_df = scoring.top_products(model.users, model.products, 5, tile_values=100)
    assert tuples(ranked_df) == brute_force_top_k(*coarse, 5)
    assert len(assignments) == len(set(assignments)) > 25


def test_tile_mapper_consumes_user_batches_lazily(coarse):
    def make_batch(vectors, is_user):
        rows = [
            {"user_uid": f"u{n:04d}", "product_id": n, "features": row}
            for n, row in enumerate(vectors)
        ]
        return pa.RecordBatch.from_pylist([row | {"is_user": is_user} for row in rows])

    users, products = coarse
    batches = iter([make_batch(products, False), *[make_batch(users, True)] * 4])
    results = scoring._make_tile_mapper(partial(scoring._rank_batch, size=5), None)(
        batches
    )
    assert [
        tuple(row.values()) for row in next(results).to_pylist()
    ] == brute_force_top_k(users, products, 5)
    assert len(list(batches)) == 3


def test_top_k_per_row_handles_many_ties():
    scores = np.random.default_rng(3).choice(
        [-np.inf, 0.0, 1.0, 2.0], (30, 900), p=[0.3, 0.695, 0.004, 0.001]
    )
    scores[0], scores[1] = 0, -np.inf
    top_k = np.argsort(-scores, kind="stable")[:, :5]
    expected = [
        (row, rank, column)
        for row in range(30)
        if row != 1
        for rank, column in enumerate(top_k[row], 1)
    ]
    assert list(zip(*top_k_per_row(scores, 5))) == expected


def test_top_products_handle_small_and_empty_catalogs(spark, coarse):
    users, products = coarse
    for count in (0, 2):
        model = make_factor_model(spark, users, products[:count])
        ranked_df = scoring.top_products(model.users, model.products, 5)
        assert tuples(ranked_df) == brute_force_top_k(users, products[:count], 5)


def test_scores_user_and_product_factors_from_same_table(spark, coarse):
    model = FactorModel.from_table(make_factor_model(spark, *coarse).as_table())
    assert tuples(
        scoring.top_products(model.users, model.products, 5)
    ) == brute_force_top_k(*coarse, 5)


def test_approximate_top_products_meet_recall_target_on_random_factors(spark):
    rng = np.random.default_rng(8)
    users = rng.integers(-64, 64, (2_500, 6)) / 128
    products = rng.integers(-64, 64, (400, 6)) / 128
    users[:20] = 0
    model = make_factor_model(spark, users, products)
    actual = tuples(shortlists.approximate_top_products(model.users, model.products, 8))
    exact = brute_force_top_k(users, products, 8)
    scores = users @ products.T
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert all(
        score == scores[int(user[1:]), product] for user, _, product, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    kth_scores = {user: score for user, _, _, score in exact}
    assert (
        0.92 < np.mean([score >= kth_scores[user] for user, _, _, score in actual]) < 1
    )


def test_catalog_metrics_match_their_definitions(spark, coarse):
    users, products = coarse[0], coarse[1][:16]
    states = np.random.default_rng(9).choice(
        ["new", "known", "relevant"], (25, 16), p=[0.5, 0.3, 0.2]
    )
    states[1], states[2], states[3, :12] = "relevant", "new", "relevant"
    expected = []
    for scores, state in zip(users @ products.T, states):
        hits = [
            state[p] == "relevant"
            for p in np.argsort(-scores, kind="stable")
            if state[p] != "known"
        ]
        pos_ranks, neg_ranks = (
            [i for i, hit in enumerate(hits, 1) if hit == label]
            for label in (True, False)
        )
        if pos_ranks and neg_ranks:
            hit_ranks, ideal_ranks = [i for i in pos_ranks if i <= 10], range(
                1, min(len(pos_ranks), 10) + 1
            )
            auc = np.mean(
                [
                    0.5 if min(pos, neg) > 10 else pos < neg
                    for pos in pos_ranks
                    for neg in neg_ranks
                ]
            )
            average_precision = sum(n / i for n, i in enumerate(hit_ranks, 1)) / len(
                ideal_ranks
            )
            ndcg = sum(1 / log2(i + 1) for i in hit_ranks) / sum(
                1 / log2(i + 1) for i in ideal_ranks
            )
            expected.append(
                [sum(hits[:5]) / 5, len(hit_ranks) / 10, auc, average_precision, ndcg]
            )
    pairs = [
        (f"u{u:04d}", p, bool(state == "relevant"))
        for (u, p), state in np.ndenumerate(states)
        if state != "new"
    ]
    ranking = evaluation.CatalogRanking(
        table(spark, pairs, "user_uid string, product_id bigint, is_relevant boolean")
    )
    means = np.mean(expected, axis=0)
    composite = means @ [0.2, 0.25, 0.2, 0.2, 0.15]
    actual = ranking.evaluate(make_factor_model(spark, users, products)).first()
    assert actual == pytest.approx((len(expected), *means, composite))


def test_heldout_metrics_match_hand_computed_values(spark):
    rows = [
        ("a", 1, 0.0, 0.9),
        ("a", 2, 1.0, 0.5),
        ("a", 3, 1.0, None),
        ("cold", 1, 1.0, None),
        ("idle", 1, 0.0, 0.1),
    ]
    predictions_df = table(
        spark,
        rows,
        "user_uid string, product_id bigint, rating double, prediction double",
    )
    ndcg = (1 / log2(3)) / (1 + 1 / log2(3))
    assert evaluation.heldout_ranking(predictions_df).first() == pytest.approx(
        (1, 0.1, 0.25, ndcg)
    )
    assert evaluation.rating_errors(predictions_df).first() == pytest.approx(
        (5, 3, (1.07 / 3) ** 0.5, 0.5)
    )
