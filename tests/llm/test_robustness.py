"""Guarantees shared by all text operators: tolerate stage retries and pass through other columns of any name."""

import pytest
from pyspark.sql import functions as F

from shelfsense.llm import pieces
from shelfsense.llm.decontamination import drop_contaminated, find_contamination
from shelfsense.llm.fingerprints import OrderMinHash
from shelfsense.llm.language_id import train_language_identifier
from shelfsense.llm.language_model import train_class_model
from shelfsense.llm.near_dedup import keep_one_per_group, near_duplicate_groups
from shelfsense.llm.piece_model import PieceModel
from shelfsense.llm.queries import PIECE_MODEL, tokenizer_path
from shelfsense.llm.substring_dedup import remove_repeats, without_repeats
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, corpus, random_text
from tests.losses import losing_shuffle_files

TEXTS = [
    *(f"{random_text(seed % 7, 120)} {random_text(seed, 2)}" for seed in range(10, 40)),
    random_text(1000, 50),
    *EDGE_CASE_TEXTS,
]
# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = "id other size count members row rows rare carried digest block spans ids other_0 a.b a`b".split()


def benchmark(df):
    return df.sparkSession.createDataFrame(
        [(1, random_text(3, 12)), (2, random_text(4, 12))], "item_id long, text string"
    )


OPERATORS = {
    "near copies": lambda df: keep_one_per_group(df, near_duplicate_groups(df)),
    "repeats": remove_repeats,
    "repeats as a filter": without_repeats,
    "fluency": lambda df: train_class_model(
        df, sweeps=1, clustered_words=9, frequent_words=9
    ).score(df),
    "leaks in shards": lambda df: find_contamination(
        df, benchmark(df), shard_bytes=100
    ),
    "leaks as a filter": lambda df: drop_contaminated(df, benchmark(df)),
    "fingerprints": OrderMinHash().fingerprint,
    "languages": lambda df: train_language_identifier(
        df.withColumn("lang", F.lit("en"))
    ).predict(df),
    "pieces": lambda df: pieces.encode(
        df, PieceModel.load(tokenizer_path(PIECE_MODEL))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_and_column_names_are_case_insensitive(spark, name):
    df = (
        corpus(spark, TEXTS)
        .toDF("Doc_Id", "Text")
        .select(
            "*", *(F.lit(column).alias(column) for column in CONFLICTING_COLUMN_NAMES)
        )
    )
    result = OPERATORS[name](df).collect()
    assert result and all(
        row[column] == column for row in result for column in CONFLICTING_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", ["near copies", "repeats", "fluency"])
def test_shuffle_file_loss_does_not_change_results(spark, conf, name):
    df = corpus(spark, TEXTS).repartition(5)
    expected = collect_sorted_by_id(OPERATORS[name](df))
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with losing_shuffle_files(spark) as retried_stages:
        actual = collect_sorted_by_id(OPERATORS[name](df))
    assert retried_stages
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == [
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected_row
        ]
