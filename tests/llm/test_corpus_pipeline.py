import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shelfsense.llm.queries import PIECE_MODEL, tokenizer_path
from tests.llm.texts import VERY_LONG_TEXT, collect_sorted_by_id, random_text

# Synthetic documents, each designed to trigger one stage or to pass all of them.
PASSAGE = random_text(1, 55)
QUESTION = random_text(2, 14)
CLEAN_DOCS = {
    **{doc_id: random_text(doc_id, 80) + "\n" for doc_id in range(100, 140)},
    140: None,
    141: "",
    142: VERY_LONG_TEXT,
}
TOXIC_DOCS = {
    doc_id: f"{random_text(doc_id, 60)} idiot moron" for doc_id in range(200, 215)
}
PLANTED_DOCS = {
    10: random_text(10, 200),
    11: random_text(10, 200) + " appendix",
    12: random_text(10, 200).upper(),
    20: f"{random_text(20, 70)} {PASSAGE}",
    21: f"{PASSAGE}\n{random_text(21, 70)}",
    22: PASSAGE,
    30: f"{random_text(30, 50)} {QUESTION}?",
}


def write_tables(spark, data_dir, documents):
    rows = [
        (doc_id, text, None, len(text or ""), "mine", "mine")
        for doc_id, text in documents
    ]
    schema = "doc_id long, text string, lang string, n_chars long, score string, n_words string"
    spark.createDataFrame(rows, schema).write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in [*range(100, 130), *range(200, 212)]
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    write_tables(
        spark,
        tmp_path,
        [*(CLEAN_DOCS | TOXIC_DOCS | PLANTED_DOCS).items(), (100, CLEAN_DOCS[100])],
    )
    rows = collect_sorted_by_id(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )

    remaining_ids = set(CLEAN_DOCS | TOXIC_DOCS | PLANTED_DOCS)
    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(TOXIC_DOCS), {11, 12}, {22}, {30}]
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        remaining_ids -= dropped_ids
        assert {
            row.doc_id for row in stage_df.collect()
        } == remaining_ids and stage_df.dtypes == input_dtypes

    expected = CLEAN_DOCS | {
        10: PLANTED_DOCS[10],
        20: random_text(20, 70) + " ",
        21: random_text(21, 70),
        140: "",
    }
    decode = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL)).decode
    actual = [
        (row.doc_id, decode(row.token_ids), row.n_chars, row.score, row.n_words)
        for row in rows
    ]
    assert actual == [
        (doc_id, text, len(text), "mine", "mine")
        for doc_id, text in sorted(expected.items())
    ]

    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and result_df.count() == 0
