import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfsense.llm.language_id import train_language_identifier
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_sorted_by_id,
    corpus,
)

# Synthetic training sentences.
TRAINING_ROWS = [
    ("en", "the weather is nothing to be thinking about in the morning"),
    ("de", "die zeitung schreibt in der frühe über schlechtes wetter"),
    ("ru", "газета пишет о погоде"),
    (None, "zzz zzz zzz"),
    ("xx", None),
]
MIN_FREQUENCY = 0.02


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_identifier(
        make_labelled_df(spark, TRAINING_ROWS),
        longest_ngram=4,
        min_frequency=MIN_FREQUENCY,
    )


def test_words_back_off_to_longest_known_ngrams(model):
    def extract_features(word, size):
        return (
            [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]
            if size
            else [word]
        )

    weights = defaultdict(lambda: np.zeros(3))
    for lang_index, (_, text) in enumerate(TRAINING_ROWS[:3]):
        for size in range(5):
            counts = Counter(
                feature
                for word in text.split()
                for feature in extract_features(word, size)
            )
            for feature, count in counts.items():
                if count / counts.total() >= MIN_FREQUENCY:
                    weights[size, feature][lang_index] = (
                        math.log10(count / counts.total() / MIN_FREQUENCY) + 1
                    )

    def compute_gains(word):
        for size in (0, 4, 3, 2, 1):
            if matches := [
                weights[size, feature]
                for feature in extract_features(word, size)
                if (size, feature) in weights
            ]:
                return np.mean(matches, axis=0)

    words = ["the", "in", "über", "singing", "schrank", "погода", "q", "日本"]
    assert model.languages == ["en", "de", "ru"]
    np.testing.assert_allclose(
        model.word_gains(pa.array(words)), list(map(compute_gains, words)), rtol=1e-6
    )


def test_predictions_for_seen_unseen_and_edge_case_texts(spark, model):
    expected_langs = {
        "THE morning!": "en",
        "Schreiber, Frühwetter": "de",
        "ПОГОДА": "ru",
        "1 — 😀": "und",
        "日本": "en",
    }
    texts = [
        *expected_langs,
        "die " + "погоде " * 200_000,
        VERY_LONG_TEXT,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        model.predict(corpus(spark, texts).withColumn("score", F.lit("old")))
    )
    assert [row.lang_pred for row in rows[:6]] == [*expected_langs.values(), "ru"]
    for row, text in zip(rows, texts, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (row.lang_pred != "und") == has_letter == (
            row.score > 0
        ) and row.score <= 1


def test_handles_empty_input(spark, model):
    assert model.predict(corpus(spark, [])).collect() == []
    empty_model = train_language_identifier(make_labelled_df(spark, []))
    assert empty_model.predict(corpus(spark, ["words"])).collect() == [
        (0, "words", "und", 0.0)
    ]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="entries"):
        train_language_identifier(
            make_labelled_df(spark, TRAINING_ROWS), max_entries=10
        )
