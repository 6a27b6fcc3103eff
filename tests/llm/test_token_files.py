import numpy as np
import pytest

from shelfsense.llm import token_files
from shelfsense.llm.token_files import document_lengths

END = 0x0102
# The separator's byte sequence also appears unaligned, across the boundary of the first two tokens.
FILES = {
    "plain.bin": [0x0200, 0x0001, 5, END, 6, END],
    "empty documents 100%.bin": [END, END, 1, END, END, END, END, END, END],
    "unclosed.bin": [1, END, 2, 3, 4, 5, 6, 7],
    "one_long.bin": [9] * 101,
    "random.bin": np.random.default_rng(0).choice([END, *range(8)], 400).tolist(),
    "nothing.bin": [],
}


def iter_document_spans(filename, tokens):
    start = doc_index = 0
    for position, token in enumerate(tokens):
        if token == END:
            yield filename, doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(tokens):
        yield filename, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "whole_files"),
    [("<u2", 4, False), ("<u4", 1, False), (">u2", 7, True), ("<u2", 999, False)],
)
def test_document_lengths_match_sequential_scan(
    spark, tmp_path, monkeypatch, dtype, block_tokens, whole_files
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_SECTION", 3)
    for filename, tokens in FILES.items():
        (tmp_path / filename).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x00" * (filename == "unclosed.bin")
        )
    lengths_df = document_lengths(
        spark,
        str(tmp_path),
        END,
        dtype=dtype,
        block_tokens=block_tokens,
        whole_files=whole_files,
    )
    actual = sorted(
        (row.file.rpartition("/")[2], *row[1:]) for row in lengths_df.collect()
    )
    assert actual == sorted(
        span for file in FILES.items() for span in iter_document_spans(*file)
    )


def test_empty_directory_has_no_documents(spark, tmp_path):
    assert document_lengths(spark, str(tmp_path), END).collect() == []


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="separator"):
        document_lengths(spark, str(tmp_path), 70_000)
