import pytest
from pyspark.sql import functions as F

from shelfsense.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    ascii_lower,
    collect_sorted_by_id,
    corpus,
    random_text,
    words_of,
)

# Synthetic items covering long, short and overlapping texts, texts with no words, and duplicate and null IDs.
BENCHMARK_ITEMS = [
    (1, random_text(1, 30)),
    (10, random_text(1, 14)),
    (2, random_text(1, 12)),
    (2, random_text(2, 12)),
    (3, "What is 2+2?"),
    (4, "日本語"),
    (5, random_text(5, 40, vocabulary=2)),
    (6, None),
    (7, "?!"),
    (None, "the same text"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(text, ngram_size=10):
    def tokenize(value):
        return words_of(ascii_lower(value), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        length = min(ngram_size, len(item_words := tokenize(item_text)))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
            if length
        }
        for i in range(len(words)):
            if tuple(words[i : i + length]) in ngrams:
                hit_positions.update(range(i, i + length))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 200])
def test_find_contamination_matches_brute_force(spark, shard_bytes):
    leaked_words = random_text(1, 30).split()
    texts = [
        *(
            f"{random_text(100 + n, n)} {', '.join(leaked_words[n % 20 :][: 9 + n % 3]).upper()}."
            for n in range(120)
        ),
        *(random_text(seed, 300, vocabulary=2) for seed in range(5)),
        " ".join(leaked_words[:6]),
        " ".join(leaked_words[6:12]),
        f"what IS 2 - 2 {random_text(2, 12)}",
        f"{VERY_LONG_TEXT} {random_text(1, 10)}",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = corpus(spark, texts).withColumns(
        {"n_hit": F.lit("old"), "digest": F.lit(1), "row": F.lit(2)}
    )
    rows = collect_sorted_by_id(
        find_contamination(docs_df, benchmark(spark), shard_bytes=shard_bytes)
    )
    for row, text in zip(rows, texts, strict=True):
        hit_positions = [i for span in row.hit_spans for i in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            text
        )
        assert (row.n_hit, row.contaminated, row.digest, row.row) == (
            len(hit_positions),
            bool(hit_positions),
            1,
            2,
        )


def test_drop_contaminated_returns_clean_rows_unchanged(spark):
    docs_df = corpus(
        spark, ["so, what is 2 + 2", "what is 2", None], [1, 1, 2]
    ).withColumn("contaminated", F.lit("mine"))
    assert collect_sorted_by_id(drop_contaminated(docs_df, benchmark(spark))) == [
        (1, "what is 2", "mine"),
        (2, None, "mine"),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(corpus(spark, []), benchmark(spark)).collect() == []
    (row,) = find_contamination(
        corpus(spark, ["some words"]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.item_ids, row.contaminated) == (2, [], False)


def test_shard_merge_uses_skew_join_for_heavily_duplicated_text(
    spark, large_tables, conf
):
    conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    questions = [random_text(seed, 12) for seed in range(4)]
    duplicates_df = corpus(spark, [" and ".join(questions)] * 3000)
    benchmark_df = spark.createDataFrame(
        list(enumerate(questions)), "item_id long, text string"
    )
    result_df = find_contamination(duplicates_df, benchmark_df, shard_bytes=100)
    assert [(row.n_hit, row.item_ids) for row in result_df.collect()] == [
        (48, ["0", "1", "2", "3"])
    ] * 3000
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
