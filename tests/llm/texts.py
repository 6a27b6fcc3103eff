"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(
        "w" + "".join("abcdefghij"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def words_of(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    return re.findall(pattern, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


# Null, empty, blank, a single word, non-ASCII text and whitespace, control characters, a very long word, duplicates.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "word",
    "Ünï\u00a0cödé 日本語 😀\x0bİß",
    "nul\x00byte \x1c\x85 \\",
    "x" * 5000,
    "twice the SAME text",
    "twice the SAME text",
]
# Exceeds the chunk size that tasks normally process.
VERY_LONG_TEXT = random_text(999, 200_000)


def corpus(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
