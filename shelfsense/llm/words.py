"""Vectorised word tokenisation and hashing, directly on Arrow string buffers."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfsense.llm.arrays import bytes_and_offsets, mix64, concat_ranges, string_array


def _build_word_byte_table(ascii_chars: str) -> bytes:
    """Build a translation table that maps `ascii_chars` and all non-ASCII bytes to 1, and the rest to 0."""
    return bytes(value >= 128 or chr(value) in ascii_chars for value in range(256))


NON_SPACE = _build_word_byte_table(
    "".join(chr(value) for value in range(128) if chr(value) not in string.whitespace)
)
ALPHANUMERIC = _build_word_byte_table(string.ascii_letters + string.digits)
ALPHABETIC = _build_word_byte_table(string.ascii_letters)

# Byte ranges up to this length use vectorised hashing, eight bytes at a time.
SHORT_RANGE_BYTES = 48
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Base of the polynomial rolling hash over word sequences. It must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored in order as offsets into a byte buffer."""

    data: np.ndarray  # concatenated text bytes, with one space after each text
    text_bounds: np.ndarray  # byte offsets of each text, including the trailing space
    edges: np.ndarray  # interleaved start and end byte offsets of each word
    bounds: np.ndarray  # word offsets of each text

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return 64-bit hashes of the words at `indices` (all by default)."""
        return range_hashes(self.data, self.starts[indices], self.ends[indices])

    def strings(self, indices: np.ndarray | None = None) -> pa.StringArray:
        """Return the words at `indices` (all by default) as Arrow strings."""
        words_and_separators = string_array(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_separators.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


def split_words(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> Words:
    """Split non-null texts into maximal runs of `word_bytes`."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, text_bounds = bytes_and_offsets(
        pc.binary_join_element_wise(texts, empty, space)
    )
    is_word_byte = np.frombuffer((b" " + data.tobytes()).translate(word_bytes), bool)
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    return Words(data, text_bounds, edges, np.searchsorted(edges, text_bounds) // 2)


def split_letter_words(texts: pa.Array) -> Words:
    """Split texts into lower-cased runs of letters and combining marks, in any script."""
    cleaned = pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\x00-\x7f]", " ")
    return split_words(pc.utf8_lower(cleaned), ALPHABETIC)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including `len(data)`, as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(
        (windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * np.uint64(HASH_BASE)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_RANGE_BYTES, 8):
        if not len(pending):
            break
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def sequence_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each word sequence, at a cost independent of its length."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(word_hashes), base, np.uint64))

    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * compute_powers(HASH_BASE), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts])
        * compute_powers(pow(HASH_BASE, -1, 1 << 64))[starts]
    )
