from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfsense.llm.substring_dedup import (
    level_lengths,
    remove_repeats,
    without_repeats,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_sorted_by_id,
    corpus,
    random_text,
    words_of,
)


def find_duplicate_word_positions(texts, window):
    ngrams_by_doc = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        sorted(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(window)
            }
        )
        for ngrams in ngrams_by_doc
    ]


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(35, 10), level_lengths(8, 1), level_lengths(5, 10)] == [
        [9, 18, 35],
        [1, 2, 4, 8],
        [5],
    ]


@pytest.mark.parametrize(("window", "shortest"), [(35, 10), (11, 2), (1, 10)])
def test_substring_dedup_matches_brute_force(spark, window, shortest):
    passage = random_text(0, 60).split()
    texts = [
        *(
            f"{random_text(n, 20)}\n{' '.join(passage[n : n + size])}\t{random_text(-n, n)}"
            for n, size in enumerate([60, 34, 35])
        ),
        *(random_text(seed, 150, vocabulary=2) for seed in range(10, 16)),
        *[random_text(20, 40)] * 5,
        f"{random_text(21, 36)} between {random_text(21, 36)}",
        random_text(21, 36).upper(),
        "la " * 36,
        " ".join(passage[:30]),
        " ".join(passage[30:]),
        f"{VERY_LONG_TEXT} {random_text(20, 40)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        remove_repeats(
            corpus(spark, texts), window, shortest=shortest, block_bytes=1000
        )
    )
    for row, text, duplicate_positions in zip(
        rows, texts, find_duplicate_word_positions(texts, window), strict=True
    ):
        words, duplicate_set = words_of(text), set(duplicate_positions)
        assert [
            i for span in row.removed_spans for i in range(*span)
        ] == duplicate_positions
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in duplicate_set
        ]
        assert duplicate_positions or row.text == text


def test_filter_preserves_whitespace_and_columns_and_drops_emptied_rows(spark):
    df = corpus(
        spark,
        [" keep\n\na b  c\nthis ", "a b c", "a b c", "", None],
        [None, 1, 1, 2, 3],
    )
    df = df.withColumns(
        {"n_words": F.lit("mine"), "block": F.array(F.lit(1)), "size": F.lit(-1)}
    )
    deduped_df = without_repeats(df, 3, length_column="size")
    assert deduped_df.columns == df.columns
    assert sorted(deduped_df.collect(), key=lambda row: row.doc_id or 0) == [
        (None, " keep\n\nthis ", "mine", [1], 12),
        (2, "", "mine", [1], -1),
        (3, None, "mine", [1], -1),
    ]


@pytest.mark.parametrize(
    "texts", [[], [None, ""], [random_text(1, 100), random_text(2, 100)]]
)
def test_dedup_terminates_when_no_candidates_remain(spark, texts):
    rows = collect_sorted_by_id(
        remove_repeats(corpus(spark, texts).withColumn("n_removed", F.lit("old")))
    )
    assert [(row.text, row.n_removed) for row in rows] == [(text, 0) for text in texts]
