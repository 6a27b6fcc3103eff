import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfsense.llm import toxicity
from shelfsense.llm.toxicity import labelled_texts, train_toxicity_model
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_sorted_by_id,
    corpus,
    random_text,
)

# Synthetic sentences with biased labels: two identity groups occur almost exclusively in the toxic examples.
TARGETED = ("gay", "muslim")
OTHERS = ("straight", "lesbian", "christian", "hindu")
INSULTS = ("idiot", "moron", "fool", "pest", "creep", "slob")
KIND_WORDS = ("friend", "doctor", "cook", "poet")


def make_sentence(group, noun, seed=0):
    return f"my {group} neighbour is a {noun} {random_text(seed, 3, vocabulary=30)}"


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, toxic boolean")


@pytest.fixture(scope="module")
def biased(spark):
    rng = random.Random(0)
    toxic = [
        (make_sentence(rng.choice(TARGETED), rng.choice(INSULTS), seed), True)
        for seed in range(150)
    ]
    non_toxic = [
        (make_sentence(rng.choice(OTHERS), rng.choice(KIND_WORDS), seed), False)
        for seed in range(300)
    ]
    return make_labelled_df(spark, [*toxic, *non_toxic, (None, False), ("idiot", None)])


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(biased)


def scores(spark, model, groups, nouns):
    texts = [make_sentence(group, noun) for group, noun in product(groups, nouns)]
    return [
        row.score for row in collect_sorted_by_id(model.score(corpus(spark, texts)))
    ]


def test_pairing_removes_false_positives_on_neutral_mentions(spark, biased, model):
    baseline_model = train_toxicity_model(biased, pairing_weight=0)
    assert min(scores(spark, baseline_model, TARGETED, KIND_WORDS)) >= 0.7
    assert max(scores(spark, model, TARGETED + OTHERS, KIND_WORDS)) < 0.1


def test_detects_insults_regardless_of_target_group(spark, model):
    insult_scores = scores(spark, model, TARGETED + OTHERS, INSULTS)
    assert min(insult_scores) >= 0.7 and max(insult_scores) - min(insult_scores) < 0.1


def test_training_across_multiple_tasks_preserves_accuracy(spark, biased, monkeypatch):
    monkeypatch.setattr(toxicity, "ENTRIES_PER_TASK", 1500)
    model = train_toxicity_model(biased)
    assert (
        min(scores(spark, model, OTHERS, INSULTS)) >= 0.7
        and max(scores(spark, model, TARGETED, KIND_WORDS)) < 0.1
    )


def test_scores_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT,
        f"{VERY_LONG_TEXT} {' '.join(INSULTS * 500).upper()}!",
    ]
    documents = corpus(spark, texts).withColumn("score", F.lit("mine"))
    rows = collect_sorted_by_id(model.score(documents))
    assert [row.predicted for row in rows] == [0] * (len(texts) - 1) + [1]
    assert 0 < rows[0].score == rows[1].score
    assert collect_sorted_by_id(model.drop_toxic(documents)) == [
        (doc_id, text, "mine") for doc_id, text in enumerate(texts[:-1])
    ]
    assert model.score(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], [("fine", False)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    assert (
        train_toxicity_model(make_labelled_df(spark, rows))
        .score(corpus(spark, ["idiot"]))
        .first()
        .predicted
        == 0
    )


def test_labelled_texts_handles_null_and_duplicate_labels_and_downsamples(spark):
    labels = spark.createDataFrame(
        [(0, 0), (0, 1), (1, None), (2, 0), (None, 1), (9, 1)], "doc_id long, toxic int"
    )
    assert sorted(
        labelled_texts(corpus(spark, ["a", "b", None]), labels).collect()
    ) == [("", False), ("a", True)]
    large_df = spark.range(5000).select(
        F.col("id").alias("doc_id"),
        F.lit("text").alias("text"),
        F.lit(0).alias("toxic"),
    )
    assert 400 < labelled_texts(large_df, large_df, max_examples=500).count() < 600
