import random
from collections import Counter
from itertools import combinations
from math import comb

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfsense.llm.fingerprints import OrderMinHash
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_sorted_by_id,
    corpus,
    random_text,
)


def exact_ordered_kmer_similarity(text_a, text_b, k):
    """Return the fraction of occurrence-indexed k-mer pairs in the union that both texts contain in the same order."""

    def iter_kmer_positions(text):
        occurrences = Counter()
        for i in range(len(text) - k + 1):
            occurrences[text[i : i + k]] += 1
            yield (text[i : i + k], occurrences[text[i : i + k]]), i

    a = dict(iter_kmer_positions(text_a))
    b = dict(iter_kmer_positions(text_b))
    n_concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return n_concordant / comb(len(a.keys() | b.keys()), 2)


def estimate_similarities(spark, sketch, pairs):
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "doc_id long, a string, b string"
    )
    fingerprints_df = sketch.fingerprint(pairs_df, a="a", b="b")
    return [
        row.near
        for row in collect_sorted_by_id(
            fingerprints_df.withColumn("near", sketch.likeness(F.col("a"), F.col("b")))
        )
    ]


def test_estimate_approximates_exact_ordered_kmer_similarity(spark):
    head = random_text(1, 25)
    tail = random_text(2, 25)
    other_tail = random_text(3, 25)
    text = head + tail
    pairs = [
        (text, variant)
        for variant in (text, tail + head, head + other_tail, text * 2, "xyz" * 9)
    ]
    for similarity, pair in zip(
        estimate_similarities(spark, OrderMinHash(tuples=4096), pairs), pairs
    ):
        assert similarity**2 == pytest.approx(
            exact_ordered_kmer_similarity(*pair, k=6), abs=0.03
        )


def test_similarity_decreases_with_edit_distance(spark):
    text, rng = random_text(4, 400), random.Random(0)
    variants = [
        "".join("#" if rng.random() < rate else char for char in text)
        for rate in (0, 0.01, 0.04, 0.1, 1)
    ]
    similarities = estimate_similarities(
        spark, OrderMinHash(tuples=512), [(text, variant) for variant in variants]
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_fingerprint_is_deterministic_and_covers_full_text(spark):
    midpoint = len(VERY_LONG_TEXT) // 2
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "a\x00",
        VERY_LONG_TEXT,
        VERY_LONG_TEXT[:midpoint] + VERY_LONG_TEXT[midpoint:].upper(),
    ]
    sketch = OrderMinHash()
    rows = collect_sorted_by_id(
        sketch.fingerprint(corpus(spark, texts).withColumn("fingerprint", F.lit(0)))
    )
    assert [row.fingerprint for row in rows] == [
        sketch.of_texts(pa.array([text or ""]))[0] for text in texts
    ]
    assert len({row.fingerprint for row in rows}) == len({text or "" for text in texts})
    assert sketch.fingerprint(corpus(spark, [])).collect() == []
