"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the `labels`
and `benchmark` tables. Every stage except the last preserves its input columns. Documents with null
or empty text pass through every stage and produce no tokens. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.llm.decontamination import drop_contaminated
from shelfsense.llm.near_dedup import keep_one_per_group, near_duplicate_groups
from shelfsense.llm.piece_model import PieceModel
from shelfsense.llm.pieces import encode
from shelfsense.llm.queries import PIECE_MODEL, tokenizer_path
from shelfsense.llm.substring_dedup import without_repeats
from shelfsense.llm.toxicity import labelled_texts, train_toxicity_model
from shelfsense.session import new_work_dir
from shelfsense.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in `sf_dir` and drop documents scoring 0.7 or higher."""
    training_df = labelled_texts(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return train_toxicity_model(training_df).drop_toxic(docs, threshold=0.7)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (80% similarity on five-word shingles)."""
    return keep_one_per_group(
        docs, near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 35 words and drop documents left empty as a result."""
    return without_repeats(docs, window=35, length_column="n_chars")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trip` (whether decoding restores the text)."""
    return encode(docs, PieceModel.load(tokenizer_path(PIECE_MODEL)), verify=True).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage writes Parquet to a new subdirectory named after the stage, under `output_dir` or, by
    default, the session's shared directory. The next stage reads its input from there.
    """
    base_dir = output_dir or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs
