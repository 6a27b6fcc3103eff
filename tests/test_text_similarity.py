"""Suggestions by wording, against comparing every two products. The texts are made up."""

import os
from collections import Counter
from math import log

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from shelfsense.operators import text_similarity
from shelfsense.queries.cross_sell import compatible_products_from_text
from shelfsense.sources.tables import read_table
from tests.samples import table, tuples

PRODUCT_DETAILS_SCHEMA = (
    "id bigint, title string, description string, category string, status string"
)
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def brute_force_similar_products(details, size):
    counts = {
        row[0]: Counter(WORD.findall(f"{row[1] or ''} {row[2] or ''}".lower()))
        for row in details
    }
    usage = Counter(word for count in counts.values() for word in count)
    idf = {
        word: log((1 + len(details)) / (1 + products)) + 1
        for word, products in usage.items()
    }

    def vector(count):
        raw = np.array(
            [
                (1 + log(count[word])) * idf[word] if word in count else 0
                for word in usage
            ]
        )
        return raw / (np.linalg.norm(raw) or 1)

    vectors = {product: vector(count) for product, count in counts.items()}
    expected = []
    for product, _, _, category, _ in details:
        others = [
            row[0]
            for row in details
            if row[3:] == (category, "Published") and row[0] != product
        ]
        best = sorted(
            (-round(vectors[product] @ vectors[other], 9), other) for other in others
        )[:size]
        for rank, (negated, other) in enumerate(best, 1):
            expected.append(
                (product, category, rank, other, pytest.approx(-negated), negated == 0)
            )
    return expected


def status(number):
    return "Draft" if number % 7 == 0 else "Published"


@pytest.mark.parametrize("tile_rows", [7, text_similarity.TILE_ROWS])
def test_compatible_products_match_brute_force_however_they_are_tiled(spark, tile_rows):
    rng = np.random.default_rng(10)
    words = ["Drill", "drill", "bit", "saw", "žica", "12", "set", "oak"]
    categories = [None, "Tools", "Tools", "tools"]
    details = [
        (
            n,
            " ".join(rng.choice(words, 2)),
            ", ".join(rng.choice(words, n % 4)) or None,
            categories[n % 4],
            status(n),
        )
        for n in range(50)
    ]
    details += [
        (50, None, None, "Tools", "Published"),
        (51, "saw", None, "Alone", "Published"),
    ]
    found = text_similarity.find_compatible_products(
        table(spark, details, PRODUCT_DETAILS_SCHEMA), 4, tile_rows
    )
    assert tuples(found) == brute_force_similar_products(details, 4)


def test_one_large_category_with_many_copies_and_rare_words(spark):
    rng = np.random.default_rng(11)
    details = [
        (
            n,
            f"sku{n}",
            " ".join(f"w{word}" for word in rng.zipf(1.3, n % 8)) if n % 3 else "w1 w2",
            "All",
            status(n),
        )
        for n in range(400)
    ]
    found = text_similarity.find_compatible_products(
        table(spark, details, PRODUCT_DETAILS_SCHEMA), 5, tile_rows=30
    )
    assert tuples(found) == brute_force_similar_products(details, 5)


def test_sample_catalogue_matches_brute_force(spark, data_dir):
    details = tuples(
        read_table(spark, data_dir, "product_details"),
        "id",
        "title",
        "description",
        "category",
        "status",
    )
    assert tuples(
        compatible_products_from_text(spark, data_dir)
    ) == brute_force_similar_products(details, 18)


def test_far_fewer_than_all_pairs_of_one_category_are_scored(spark, monkeypatch):
    def counting(function, pairs_of):
        def counted(*arguments):
            result = function(*arguments)
            scored.append(pairs_of(result, *arguments[:2]).count())
            return result

        monkeypatch.setattr(text_similarity, function.__name__, counted)

    scored = []
    counting(
        text_similarity._match_on_shelves,
        lambda _, left, right: left.join(right, ["category", "shelf"]),
    )
    counting(text_similarity._contenders, lambda pairs, *_: pairs)
    details = read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "product_details"
    )
    text_similarity.find_compatible_products(
        details.withColumn("category", F.lit("All"))
    )
    assert len(scored) == 2 and sum(scored) < details.count() ** 2 / 5, scored


def test_only_the_best_matches_leave_a_tile_and_most_pairs_in_it_are_not_scored(
    spark, monkeypatch
):
    def keep_sides(products, candidates, *others):
        sides.extend((products, candidates, contenders(products, candidates, *others)))
        return sides[-1]

    def count_pairs(own, others, rows, *rest):
        scored.append(len(rows))
        return cosines(own, others, rows, *rest)

    rng = np.random.default_rng(15)
    contenders = text_similarity._contenders
    sides = []
    scored = []
    texts = (
        " ".join(f"w{word % 400}" for word in rng.zipf(1.1, 10)) for _ in range(1_200)
    )
    details = table(
        spark,
        [(n, text, None, "All", "Published") for n, text in enumerate(texts)],
        PRODUCT_DETAILS_SCHEMA,
    )
    monkeypatch.setattr(text_similarity, "_contenders", keep_sides)
    text_similarity.find_compatible_products(details, 3)
    products, candidates, sent = (side.toArrow() for side in sides)
    assert len(sent) <= 3 * 1_200

    cosines = text_similarity._cosines
    monkeypatch.setattr(text_similarity, "_cosines", count_pairs)
    assert len(
        text_similarity._search_tile(products, candidates.sort_by("id"), 3)
    ) == len(sent)
    assert sum(scored) < 1_200**2 / 5
