import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfsense.llm import frames, near_dedup
from shelfsense.llm.components import connected_components
from shelfsense.llm.lsh_forest import Forest
from shelfsense.llm.near_dedup import keep_one_per_group, near_duplicate_groups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    ascii_lower,
    collect_sorted_by_id,
    corpus,
    random_text,
    words_of,
)


def find_connected_components(node_ids, edges):
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts, size, threshold):
    words = [words_of(ascii_lower(text)) for text in texts]
    shingles = [
        {
            tuple(w[start : start + size])
            for start in range(max(len(w) - size + 1, bool(w)))
        }
        for w in words
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if (overlap := len(a & b))
        and overlap >= Fraction(str(threshold)) * (len(a) + len(b) - overlap)
    ]
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in find_connected_components(range(len(texts)), edges).items()
    ]


def generate_near_duplicate_texts(seed):
    """Generate chained variants of a few base texts at varying edit distances, plus texts that share a passage."""
    rng, texts = random.Random(seed), []
    for cluster_id, n_variants in enumerate([150, 30, 30, 3, 2, 2, 2]):
        variants = [random_text(cluster_id, 120).split()]
        for _ in range(n_variants):
            variant = list(rng.choice(variants[:1] * 3 + variants[-2:]))
            for _ in range(rng.randrange(6)):
                start = rng.randrange(len(variant))
                variant[start : start + rng.randrange(3)] = rng.choices(
                    ["the", "of", random_text(rng.random(), 1)]
                )
            variants.append(variant)
        texts += map(" ".join, variants[cluster_id % 2 :])
    texts += [f"{random_text(50, 80)} {random_text(100 + i, i)}" for i in range(30)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.85), (5, 0.8)])
def test_groups_match_brute_force(spark, size, threshold):
    texts = [
        *generate_near_duplicate_texts(size),
        *EDGE_CASE_TEXTS,
        None,
        "WORD",
        "two words",
        VERY_LONG_TEXT,
        VERY_LONG_TEXT + " and more",
    ]
    groups_df = near_duplicate_groups(corpus(spark, texts), size, threshold)
    assert collect_sorted_by_id(groups_df) == brute_force_duplicate_groups(
        texts, size, threshold
    )


def test_recovers_edges_missing_from_candidate_pairs_without_broadcast(
    spark, large_tables, monkeypatch
):
    original_candidate_pairs = near_dedup.candidate_pairs
    monkeypatch.setattr(
        near_dedup,
        "candidate_pairs",
        lambda df: original_candidate_pairs(df).filter("id % 3 = 0"),
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    texts = generate_near_duplicate_texts(1)
    assert collect_sorted_by_id(
        near_duplicate_groups(corpus(spark, texts), 3, 0.85)
    ) == brute_force_duplicate_groups(texts, 3, 0.85)


@pytest.mark.parametrize("with_original", [True, False])
def test_large_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch, with_original
):
    def make_variant(seed):
        words = random_text(0, 150).split()
        rng = random.Random(seed)
        for i in rng.sample(range(150), 1 + seed % 8):
            words[i] = random_text(rng.random(), 1)
        return " ".join(words)

    def confirmed_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    original_confirmed = near_dedup._confirmed
    comparison_counts = []
    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    texts = [
        *map(make_variant, range(800)),
        *[random_text(0, 150)] * 50 * with_original,
    ]
    assert collect_sorted_by_id(
        near_duplicate_groups(corpus(spark, texts), 3, 0.85)
    ) == brute_force_duplicate_groups(texts, 3, 0.85)
    assert sum(comparison_counts) < 10 * len(texts), comparison_counts


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    assert [
        row.component_id
        for row in collect_sorted_by_id(
            near_duplicate_groups(corpus(spark, texts), 1, 0.85)
        )
    ] == [0, 0, 2, 3]


def test_deduplication_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    text_a = random_text(1, 30)
    text_b = random_text(2, 30)
    docs_df = corpus(
        spark,
        [text_a, text_a, text_a, text_b, text_a, None, None],
        [4, 4, 9, 5, None, 6, 7],
    )
    docs_df = docs_df.select(
        F.lit("mine").alias("kept"), "*", F.lit(1).alias("id"), F.lit(2).alias("a.b")
    )
    deduped_df = keep_one_per_group(docs_df, near_duplicate_groups(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id or 0, row.kept) for row in deduped_df.collect()) == [
        (n, "mine") for n in (0, 4, 5, 6, 7)
    ]


def test_empty_input_produces_no_groups(spark):
    groups_df = near_duplicate_groups(corpus(spark, []))
    assert (
        groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and groups_df.count() == 0
    )


def test_nearest_neighbours_share_longest_common_prefix(spark):
    tails = {
        1: 0x0101010100000000,
        2: 0x0101010200000000,
        3: 0x0101020000000000,
        4: 0x0200000000000000,
    }
    rows = [(doc_id, [7], [tail]) for doc_id, tail in tails.items()] + [
        (5, [8], [tails[1]])
    ]
    signatures_df = spark.createDataFrame(
        rows, "id long, roots array<long>, tails array<long>"
    )
    nearest = {
        row.id: row.nearest
        for row in Forest(trees=1).surroundings(signatures_df).collect()
    }
    assert (nearest[1], nearest[2], set(nearest[3]), nearest.get(5, [])) == (
        [2, 3],
        [1, 3],
        {1, 2},
        [],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_forest_size_bounds_false_negative_rate(threshold):
    forest = Forest.for_threshold(threshold)
    assert (
        1 - threshold**forest.min_depth
    ) ** forest.trees <= 1e-6 and forest.trees <= 50


def test_connected_components_converge_when_edges_span_many_tasks(spark):
    node_ids = random.Random(0).sample(range(-300, 300), 600)
    chain = zip(node_ids[:199], node_ids[1:200])
    star = [(max(node_ids[200:400]), leaf) for leaf in node_ids[200:400]]
    edges = [*chain, *star, *zip(node_ids[400:500], node_ids[500:])]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=100
    )
    expected = [
        (node, root)
        for node, root in find_connected_components(node_ids, edges).items()
        if node != root
    ]
    assert sorted(components_df.collect()) == sorted(expected)
