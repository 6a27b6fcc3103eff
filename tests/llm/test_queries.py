"""Validate queries on the test tables against reference SQL, SentencePiece or held-out labels."""

import zlib

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfsense.llm import queries
from shelfsense.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_table, create_duckdb_views
from tests.llm.texts import collect_sorted_by_id


@pytest.mark.parametrize(
    "name", ["near_duplicates", "benchmark_contamination", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        data_dir,
        getattr(queries, f"{name.upper()}_SQL"),
    )


def test_class_model_matches_sql_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    scores = queries.language_model_scores(spark, data_dir).toArrow()
    connection = create_duckdb_views(data_dir)
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    assert_same_table(
        scores.drop(["score", "perplexity"]),
        connection.sql(queries.UNIGRAM_SCORES_SQL).to_arrow_table(),
    )
    held_out = scores.to_pandas().query("held_out")
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        predictions_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.6 and positive_rate_by_label[0] < 0.02


def test_token_ids_match_sentencepiece(spark, data_dir):
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    rows = collect_sorted_by_id(queries.piece_encoding(spark, data_dir))
    documents = collect_sorted_by_id(read_table(spark, data_dir, "documents"))
    assert [row.token_ids for row in rows] == tokenizer.encode(
        [row.text for row in documents]
    )
    assert all(row.round_trip for row in rows)
