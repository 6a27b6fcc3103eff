import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfsense.llm.language_model import END, train_class_model
from shelfsense.llm.word_classes import best_class, log_likelihood
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    ascii_lower,
    collect_sorted_by_id,
    corpus,
    random_text,
    words_of,
)

# Synthetic grammar: one word from each class, in this order.
WORD_CLASSES = [
    ("the", "a", "some"),
    ("cat", "dog", "bird", "fish"),
    ("runs", "sleeps", "eats"),
]
_rng = random.Random(0)
SENTENCES = [
    " ".join(_rng.choice(word_class) for word_class in WORD_CLASSES * 3)
    for _ in range(150)
]
TRAINING_TEXTS = [
    *SENTENCES,
    random_text(1, 60, vocabulary=50),
    "the the",
    *EDGE_CASE_TEXTS,
]


def tokens(text):
    return [*words_of(ascii_lower(text)), END]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = corpus(spark, TRAINING_TEXTS)
    return train_class_model(
        docs_df, n_classes=8, sweeps=6, clustered_words=12, pools=3, frequent_words=15
    )


def get_word_classes(model, words):
    _, _, unit_ids, _ = model.lexicon.read(pa.array([" ".join(words)]))
    return dict(zip(words, model.clustering.classes[unit_ids])) | {END: 0}


def test_scores_match_reference_implementation(spark, model):
    texts = [*TRAINING_TEXTS[145:], "The CAT naps", VERY_LONG_TEXT]
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    class_ids = get_word_classes(
        model,
        sorted({*counts, *(token for text in texts for token in tokens(text))} - {END}),
    )
    transitions = Counter(
        (class_ids[a], class_ids[b])
        for text in TRAINING_TEXTS
        for a, b in pairwise([END, *tokens(text)])
    )
    class_counts = Counter(map(class_ids.get, counts.elements()))
    vocab_sizes = Counter(map(class_ids.get, counts))

    def bigram_probability(prev_word, word):
        prev_class = class_ids[prev_word]
        word_class = class_ids[word]
        emission = (counts[word] + 0.1) / (
            class_counts[word_class] + 0.1 * (vocab_sizes[word_class] + (word != END))
        )
        return (
            (transitions[prev_class, word_class] + 0.1)
            / (class_counts[prev_class] + 0.8)
            * emission
        )

    docs_df = corpus(spark, texts).withColumns(
        {"score": F.lit("old"), "row": F.lit(7), "word": F.lit(8)}
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row, text in zip(
        collect_sorted_by_id(model.score(docs_df)), texts, strict=True
    ):
        words = tokens(text)
        assert (row.n_tokens, row.n_known, row.row, row.word) == (
            len(words),
            sum(word in counts for word in words),
            7,
            8,
        )
        assert row.unigram_score == pytest.approx(
            sum(math.log10((counts[word] + 0.1) / smoothed_total) for word in words)
        )
        assert row.score == pytest.approx(
            sum(
                math.log10(bigram_probability(*pair))
                for pair in pairwise([END, *words])
            )
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(words)))
    assert model.train_tokens == counts.total()


def test_clustering_separates_word_classes(model):
    class_ids = get_word_classes(
        model, [word for word_class in WORD_CLASSES for word in word_class]
    )
    assigned_ids = [
        {class_ids[word] for word in word_class} for word_class in WORD_CLASSES
    ]
    assert sum(map(len, assigned_ids)) == len(set().union(*assigned_ids))
    assert max(model.clustering.history) > model.clustering.history[0]


def test_scoring_depends_on_word_order_and_preserves_duplicate_rows(spark, model):
    docs_df = corpus(spark, ["a dog eats", "a dog eats", "eats dog a"], [None, None, 1])
    shuffled, first, second = sorted(
        model.score(docs_df).collect(), key=lambda row: row.score
    )
    assert first == second and first.score > first.unigram_score > shuffled.score


@pytest.mark.parametrize("seed", range(10))
def test_best_class_maximises_log_likelihood(seed):
    rng = np.random.default_rng(seed)
    sequence = np.concatenate([[0], rng.integers(9, size=200), [0]])
    classes = np.append(0, rng.integers(1, 4, size=8))

    def count_class_bigrams(last_word_class):
        class_sequence = np.append(classes[:8], last_word_class)[sequence]
        counts = np.zeros((5, 5))
        np.add.at(counts, (class_sequence[:-1], class_sequence[1:]), 1)
        return counts

    isolated_counts = count_class_bigrams(4)
    chosen_class = best_class(
        isolated_counts[:4, :4],
        isolated_counts[4, :4],
        isolated_counts[:4, 4],
        isolated_counts[4, 4],
    )
    assert chosen_class == max(
        range(1, 4),
        key=lambda candidate: log_likelihood(count_class_bigrams(candidate)),
    )


def test_handles_empty_input(spark):
    model = train_class_model(corpus(spark, []), n_classes=4, sweeps=1, pools=2)
    (row,) = model.score(corpus(spark, ["two words"])).collect()
    assert (row.n_tokens, row.n_known, row.perplexity) == (3, 0, pytest.approx(4))
    assert model.score(corpus(spark, [])).collect() == []
