import random
import string
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfsense.llm import pieces
from shelfsense.llm.piece_model import BPE, UNIGRAM, PieceModel
from shelfsense.llm.queries import PIECE_MODEL, tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_sorted_by_id,
    corpus,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


def make_sentencepiece_model(scores: dict[str, float], model_type: int) -> bytes:
    """Build a serialized SentencePiece model with `<unk>`, the given pieces and no byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    normal_pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    vocab_bytes = b"".join(
        encode_field(1, piece)
        for piece in [encode_field(1, b"<unk>") + b"\x18\x02", *normal_pieces]
    )
    return (
        vocab_bytes
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    )


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text(max_size=40) | st.text(" -=a▁\nings", max_size=80), max_size=8))
def test_encode_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    assert pieces.encode_batch(model, pa.array(texts, pa.string())).to_pylist() == list(
        map(library.encode, texts)
    )


def test_encode_matches_sentencepiece_on_randomly_concatenated_pieces(model, library):
    rng = random.Random(0)
    texts = [
        library.decode(rng.choices(range(259, 32000), k=6)).replace(" ", "", 3)
        for _ in range(5000)
    ]
    assert pieces.encode_batch(model, pa.array(texts)).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("model_type", [BPE, UNIGRAM])
@pytest.mark.parametrize("seed", range(5))
def test_encode_handles_score_ties_unreachable_pieces_and_inner_spaces(
    model_type, seed
):
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("ab▁", repeat=size)
        if rng.random() < 0.6
    ]
    scores = {
        piece: -rng.randrange(1, 9 if model_type == BPE else 200) / 8
        for piece in [*"ab▁", *multichar_pieces]
    }
    serialized = make_sentencepiece_model(scores, model_type)
    texts = ["".join(rng.choices("aaabbb é?", k=rng.randrange(40))) for _ in range(300)]
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert (
        pieces.encode_batch(PieceModel.parse(serialized), pa.array(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize("unit", ["x", " ", "-", "ha", "éa", "ааб"])
def test_lattice_size_is_bounded_for_long_repeated_runs(
    model, library, monkeypatch, unit
):
    def segment_spy(model, words):
        input_sizes.append(sum(map(len, words.to_pylist())))
        return original_segment(model, words)

    original_segment = pieces._segment
    input_sizes = []
    monkeypatch.setattr(pieces, "_segment", segment_spy)
    texts = [unit * 100_001, f"before {unit * 70_000} after", "short"]
    assert pieces.encode_batch(model, pa.array(texts)).to_pylist() == library.encode(
        texts
    )
    assert sum(input_sizes) < 40 * pieces.WINDOW_BYTES


@pytest.fixture
def tiny_windows(monkeypatch):
    monkeypatch.setattr(pieces, "WINDOW_BYTES", 16)
    monkeypatch.setattr(pieces, "LONG_WORD_BYTES", 20)


@pytest.mark.parametrize("seed", range(4))
def test_windowed_encoding_matches_whole_word_encoding(tiny_windows, seed):
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abé", repeat=size)
        if rng.random() < 0.9
    ]
    serialized = make_sentencepiece_model(
        {piece: -rng.randrange(1, 9) for piece in [*"abé▁", *multichar_pieces]}, BPE
    )
    texts = [
        "".join(rng.choices("abéè", [9, 3, 3, 0.3], k=rng.randrange(200)))
        for _ in range(60)
    ]
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert (
        pieces.encode_batch(PieceModel.parse(serialized), pa.array(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize("length", range(58, 63))
def test_long_word_suffix_can_determine_first_piece(tiny_windows, length):
    letters = string.ascii_letters + string.digits
    ascending_pair_scores = {
        letters[i : i + 2]: i - 100 for i in range(len(letters) - 1)
    }
    serialized = make_sentencepiece_model(
        dict.fromkeys(letters + "▁", -200) | ascending_pair_scores, BPE
    )
    expected = SentencePieceProcessor(model_proto=serialized).encode([letters[:length]])
    assert (
        pieces.encode_batch(
            PieceModel.parse(serialized), pa.array([letters[:length]])
        ).to_pylist()
        == expected
    )


def test_decode_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(1)
    id_sequences = [
        rng.choices([0, 1, 2, 35, 28705, *range(130, 300, 3)], k=rng.randrange(6))
        for _ in range(2000)
    ]
    assert pieces.decode_batch(model, pa.array(id_sequences)).to_pylist() == list(
        map(library.decode, id_sequences)
    )


def test_round_trip_through_spark(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, VERY_LONG_TEXT, "<s>no control</s>", "a▁b"]
    encoded_df = pieces.encode(
        corpus(spark, texts).withColumn("n_tokens", F.lit("old")), model, verify=True
    )
    for row, text in zip(
        collect_sorted_by_id(pieces.decode(encoded_df, model)), texts, strict=True
    ):
        assert row.token_ids == library.encode(text or "") and row.n_tokens == len(
            row.token_ids
        )
        assert (row.decoded_text, row.round_trip) == (
            ("a b", False) if text == "a▁b" else (text or "", True)
        )


def test_decode_handles_null_empty_and_out_of_range_ids(spark, model):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -1, 2**40])],
        "doc_id long, token_ids array<long>",
    )
    assert [
        row.decoded_text for row in collect_sorted_by_id(pieces.decode(df, model))
    ] == ["", "", " ⁇ " * 3]
    assert pieces.decode(pieces.encode(corpus(spark, []), model), model).collect() == []


def test_rejects_model_that_normalises_text():
    normalising_model = (
        Path(tokenizer_path(PIECE_MODEL)).read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="normalises"):
        PieceModel.parse(normalising_model)
