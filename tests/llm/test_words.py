import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsense.llm import arrays
from shelfsense.llm.frames import chunk_slices
from shelfsense.llm.suffix_array import SuffixArray
from shelfsense.llm.words import split_letter_words, sequence_hashes, split_words
from tests.llm.texts import words_of


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab \n\x0c\x00é😀", max_size=70), min_size=2, max_size=6),
    st.booleans(),
)
def test_split_words_matches_regex_and_hashes_are_one_to_one(texts, use_large_string):
    words = split_words(
        pa.array(texts, pa.large_string() if use_large_string else pa.string())[1:]
    )
    expected = [words_of(text) for text in texts[1:]]
    assert arrays.list_array(words.strings(), words.bounds).to_pylist() == expected
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(split_words(pa.array([" ".join(variants)])).hashes())) == 100


def test_sequence_hashes_depend_only_on_words_and_order():
    hashes = split_words(pa.array(["a b c a b a"])).hashes()
    ab, bc, _, ab_again, ba = sequence_hashes(hashes, np.arange(5), 2)
    assert ab == ab_again and len({ab, bc, ba}) == 3


def test_letter_words_split_at_any_punctuation():
    assert split_letter_words(pa.array(["ÉTÉ—l’an 42x"])).strings().to_pylist() == [
        "été",
        "l",
        "an",
        "x",
    ]


def test_chunks_cover_all_rows_and_isolate_oversized_row():
    texts = pa.array(["ab", None, "cd", "x" * 50, "e"])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts, 8)] == [
        (0, 3),
        (3, 4),
        (4, 5),
    ]


def test_intervals_merge_within_a_row_but_not_across_rows():
    merged = arrays.merge_intervals(
        np.array([0, 1, 5, 6]), np.array([5, 2, 6, 8]), np.array([0, 6, 6, 9])
    )
    assert [array.tolist() for array in merged] == [[0, 6], [6, 8], [0, 1, 1, 2]]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a" * 7, *"abé\x00"]), max_size=9).map("".join),
        min_size=1,
    )
)
def test_suffix_array_finds_every_occurrence_within_a_string(strings):
    patterns = [
        b"a",
        "é".encode(),
        b"ab",
        b"a" * 8,
        b"a" * 9,
        b"a" * 14 + "é".encode(),
        b"a" * 15 + b"ba",
        b"a" * 22,
    ]
    data, offsets = arrays.bytes_and_offsets(pa.array(strings))
    actual = SuffixArray(data, offsets, 22).occurrences(
        *arrays.bytes_and_offsets(pa.array(patterns))
    )
    expected = [
        (offset + position, pattern_index)
        for offset, text in zip(offsets, map(str.encode, strings))
        for position in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text.startswith(pattern, position)
    ]
    assert sorted(zip(*actual)) == expected
