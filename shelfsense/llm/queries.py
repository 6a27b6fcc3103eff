"""Queries that apply the text operators to the tables in a data directory, with production parameters.

Each `*_SQL` constant is the DuckDB reference SQL for the query above it; the tests compare their results.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.llm.decontamination import find_contamination
from shelfsense.llm.frames import text_of
from shelfsense.llm.language_id import train_language_identifier
from shelfsense.llm.language_model import train_class_model
from shelfsense.llm.near_dedup import near_duplicate_groups
from shelfsense.llm.piece_model import PieceModel
from shelfsense.llm.pieces import encode
from shelfsense.llm.substring_dedup import remove_repeats
from shelfsense.llm.toxicity import labelled_texts, train_toxicity_model
from shelfsense.session import repartition_if_needed
from shelfsense.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def read_texts(spark: SparkSession, sf_dir: str, *more_columns: str) -> DataFrame:
    """Read `doc_id`, `text` and any additional columns from the documents table."""
    return repartition_if_needed(
        read_table(spark, sf_dir, "documents").select("doc_id", "text", *more_columns)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the held-out fold, by the CRC32 of its id. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.85."""
    return near_duplicate_groups(
        read_texts(spark, sf_dir), shingle_words=3, threshold=0.85
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)),
reachable(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON one = target)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under class bigram and unigram models trained on a 90% split."""
    documents = read_texts(spark, sf_dir).withColumn("held_out", in_fold(0, 10))
    model = train_class_model(documents.filter(~F.col("held_out")))
    return model.score(documents).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


# Omits the columns specific to the class model. Requires a `crc32` UDF to be registered in DuckDB.
UNIGRAM_SCORES_SQL = rf"""
WITH
tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = read_texts(spark, sf_dir, "lang").withColumn("held_out", in_fold(1, 3))
    model = train_language_identifier(documents.filter(~F.col("held_out")))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on two thirds of the labelled documents."""
    documents = read_texts(spark, sf_dir).withColumn("held_out", in_fold(1, 3))
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    model = train_toxicity_model(labelled_texts(documents, labels))
    return model.score(documents, threshold=0.7).select(
        "doc_id", "held_out", "score", "predicted"
    )


def piece_encoding(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode(read_texts(spark, sf_dir), model, verify=True).drop("text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark"), window=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH
texts AS (SELECT doc_id, regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM benchmark),
patterns AS (
    SELECT item_id::VARCHAR AS item, least(len(w), 10) AS n,
           unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS passage
    FROM items WHERE len(w) > 0),
passages AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS start,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM texts, (SELECT DISTINCT n FROM patterns)),
hit_words AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS word FROM passages JOIN patterns USING (n, passage)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return each document's word counts and a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(text_of("text"), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeats(read_texts(spark, sf_dir), window=35)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH
texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
words AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place,
           unnest([array_to_string(w[i:i + 34], ' ') FOR i IN range(1, len(w) - 33)]) AS passage
    FROM texts),
counted AS (SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM words),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
