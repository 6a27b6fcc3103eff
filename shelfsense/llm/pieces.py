"""Shuffle-free SentencePiece encoding (via suffix-array matching) and decoding.

Each batch of texts is split into words at boundaries that no piece can span. The distinct words are
concatenated and indexed by a suffix array. A binary search for each vocabulary piece gives the range
of its occurrences, each of which is an edge in the segmentation lattice. The edges are sorted by
position and relaxed, vectorized across all words.

For a unigram model, the edge with the best path score is selected. For a BPE model, whose scores are
only merge ranks, an edge is selected if the merge rules allow it to follow the preceding piece.
Exactly one edge into each position qualifies, and the resulting path matches greedy merging.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.llm import arrays
from shelfsense.llm.frames import with_udf_columns, chunk_slices, column, text_of
from shelfsense.llm.piece_model import CONTROL, NORMAL, SPACE_MARKER, PieceModel
from shelfsense.llm.suffix_array import SuffixArray

# Larger batches have a lower share of distinct words. LATTICE_BYTES is the size of the distinct words per lattice.
BATCH_BYTES = 2 << 20
LATTICE_BYTES = 1 << 18
# Edge relaxation takes one step per byte of the longest word, so words above this size are encoded in windows.
LONG_WORD_BYTES = 1 << 14
WINDOW_BYTES = 1 << 10

SPACE = ord(" ")
STRAY_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")

Steps = Iterator[tuple[np.ndarray, np.ndarray]]


def encode(
    documents: DataFrame,
    model: PieceModel,
    *,
    text_column: str = "text",
    verify: bool = False
) -> DataFrame:
    """Tokenize each text, adding `token_ids` and `n_tokens`. Empty or null texts have no tokens.

    No BOS or EOS token is added, and their literal strings are treated as ordinary text. Out-of-vocabulary
    characters fall back to byte pieces, or to the unknown piece if the model has none. `verify` also
    decodes the ids and adds `round_trip`: whether the result equals the input. With byte fallback, only
    a literal U+2581 fails to round-trip, because SentencePiece treats it as a space.
    """
    fields = "token_ids array<int>, n_tokens long" + ", round_trip boolean" * verify
    return with_udf_columns(
        documents,
        text_of(text_column),
        partial(_encode_chunk, model, verify),
        fields,
        BATCH_BYTES,
    )


def decode(
    encoded: DataFrame, model: PieceModel, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded_text` column. A null or empty list decodes to an empty string.

    Control pieces produce no text, null or out-of-range ids map to the unknown piece, and each
    invalid UTF-8 byte is replaced with U+FFFD.
    """
    ids = F.coalesce(column(ids_column).try_cast("array<int>"), F.array())
    return with_udf_columns(
        encoded, ids, partial(_decode_chunk, model), "decoded_text string"
    )


def encode_batch(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
    if model.dummy_prefix:
        texts = pc.binary_join_element_wise(
            "", texts, pc.if_else(pc.equal(texts, ""), "", " ")
        )
    data, text_offsets = arrays.bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = model.seams[data[1:].astype(np.uint16) << 8 | data[:-1]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    by_word = _segment_words(model, arrays.binary_array(data, word_offsets))
    ids = by_word.values.to_numpy()
    offsets = by_word.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
    # Collapse consecutive unknown bytes into a single unknown piece.
    unknown = np.flatnonzero(ids == model.unknown)
    redundant = np.setdiff1d(unknown[1:][np.diff(unknown) == 1], offsets)
    return arrays.list_array(
        np.delete(ids, redundant), offsets - np.searchsorted(redundant, offsets)
    )


def decode_batch(model: PieceModel, id_lists: pa.ListArray) -> pa.StringArray:
    """Decode each list of token ids to text."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.kinds)), ids, model.unknown)
    data, piece_offsets = arrays.bytes_and_offsets(model.surfaces.take(ids))
    text_offsets = piece_offsets[
        arrays.offsets_from_counts(id_lists.value_lengths().to_numpy())
    ]
    # A multi-byte character cannot span a control piece.
    segment_offsets = np.union1d(
        text_offsets, piece_offsets[:-1][model.kinds[ids] == CONTROL]
    )
    segments = _as_strings(arrays.binary_array(data, segment_offsets))
    texts = pc.binary_join(
        arrays.list_array(segments, np.searchsorted(segment_offsets, text_offsets)), ""
    )
    if model.dummy_prefix:
        has_prefix = np.diff(text_offsets) > 0
        starts = text_offsets[:-1][has_prefix]
        first_pieces = ids[np.searchsorted(piece_offsets, starts, side="right") - 1]
        has_prefix[has_prefix] = (data[starts] == SPACE) & (
            model.kinds[first_pieces] == NORMAL
        )
        texts = pc.if_else(has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts)
    return texts


def _as_strings(texts: pa.BinaryArray) -> pa.StringArray:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="surrogateescape").translate(STRAY_BYTES)
                for text in texts.to_pylist()
            ]
        )


def _encode_chunk(model: PieceModel, verify: bool, texts: pa.Array) -> pa.StructArray:
    ids = encode_batch(model, texts)
    checks = {"round_trip": pc.equal(decode_batch(model, ids), texts)} if verify else {}
    return arrays.struct_array(
        token_ids=ids, n_tokens=ids.value_lengths().cast(pa.int64()), **checks
    )


def _decode_chunk(model: PieceModel, id_lists: pa.ListArray) -> pa.StructArray:
    return arrays.struct_array(decoded_text=decode_batch(model, id_lists))


def _segment_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word, segmenting each distinct word only once."""
    encoded = words.dictionary_encode()
    is_long = (pc.binary_length(encoded.dictionary).to_numpy() > LONG_WORD_BYTES) & (
        model.merges is not None
    )
    short_words = encoded.dictionary.filter(~is_long)
    chunks = [
        _segment(model, short_words[chunk_slice])
        for chunk_slice in chunk_slices(short_words, LATTICE_BYTES)
    ]
    chunks += [
        _segment_long_word(model, word)
        for word in encoded.dictionary.filter(is_long).to_pylist()
    ]
    index_map = (
        np.where(is_long, len(short_words) + np.cumsum(is_long), np.cumsum(~is_long))
        - 1
    )
    return (
        pa.chunked_array(chunks, pa.list_(pa.int32()))
        .combine_chunks()
        .take(index_map[encoded.indices.to_numpy()])
    )


def _segment_long_word(model: PieceModel, word: bytes) -> pa.ListArray:
    """BPE-encode a long word by concatenating the middle segments of windows with 50% overlap.

    The result is exact: a segment boundary is accepted only if the merge rules allow its two pieces to be
    adjacent. If no piece in a window starts at the boundary, as in repetitive text, a new window starts there.
    If the merge rules reject a boundary, the previous segment is re-encoded with double the window size.
    """
    size, stride = WINDOW_BYTES, WINDOW_BYTES // 2
    by_window = _segment_words(
        model,
        pa.array(
            [_utf8_window(word, pos, size) for pos in range(0, len(word), stride)]
        ),
    )
    encode_window = lru_cache(maxsize=256)(
        lambda window: _segment(model, pa.array([window])).values.to_numpy()
    )

    segments, start = [], 0
    while start < len(word):
        window_index = max(0, (start - stride // 2) // stride)
        ids = by_window[window_index].values.to_numpy()
        offsets = window_index * stride + arrays.offsets_from_counts(model.lengths[ids])
        if size > WINDOW_BYTES or start not in offsets:
            ids = encode_window(_utf8_window(word, start, size))
            offsets = start + arrays.offsets_from_counts(model.lengths[ids])
        first, last = np.searchsorted(
            offsets, [start, min(offsets[0] + size * 3 // 4, offsets[-1])]
        )
        if segments and not model.may_follow(segments[-1][-1], ids[first]):
            start -= int(model.lengths[segments.pop()].sum())
            size *= 2
        else:
            segments.append(ids[first:last])
            start = int(offsets[last])
    ids = np.concatenate(segments)
    return arrays.list_array(ids, np.array([0, len(ids)]))


def _utf8_window(word: bytes, start: int, size: int) -> bytes:
    """Return `size` bytes of `word` from `start`, extended to the next UTF-8 character boundary."""
    end = start + size
    while end < len(word) and word[end] & 0xC0 == 0x80:
        end += 1
    return word[start:end]


def _segment(model: PieceModel, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word, using a single lattice for all words."""
    data, word_offsets = arrays.bytes_and_offsets(words)
    lengths = model.lengths
    candidate_ids = np.flatnonzero(
        model.merges.reachable if model.merges else model.kinds == NORMAL
    ).astype(np.int32)
    index = SuffixArray(data, word_offsets, lengths.max())
    starts, pattern_indices = index.occurrences(
        *arrays.bytes_and_offsets(model.surfaces.take(candidate_ids))
    )
    pieces = candidate_ids[pattern_indices]

    # Split the lattice into independent runs at positions that no edge spans.
    positions = np.arange(len(data) + 1, dtype=np.int32)
    max_ends = positions.copy()
    np.maximum.at(max_ends, starts + 1, starts + lengths[pieces])
    is_run_start = np.maximum.accumulate(max_ends) == positions
    run_offsets = positions - np.maximum.accumulate(positions * is_run_start)

    last_pieces = np.append(np.int32(model.unknown), model.fallback[data])
    _relax_edges(
        model, _group_edges_by_offset(starts, pieces, run_offsets), lengths, last_pieces
    )

    is_piece_end = np.zeros(len(positions), bool)
    cursors = np.flatnonzero(is_run_start)[1:]
    while len(cursors):
        is_piece_end[cursors] = True
        cursors -= lengths[last_pieces[cursors]]
        cursors = cursors[~is_run_start[cursors]]
    ends = np.flatnonzero(is_piece_end)
    return arrays.list_array(
        last_pieces[ends], np.searchsorted(ends, word_offsets, side="right")
    )


def _group_edges_by_offset(
    starts: np.ndarray, pieces: np.ndarray, offsets: np.ndarray
) -> Steps:
    """Group edges by start offset within their run, yielding (starts, pieces) in ascending offset order."""
    order = np.argsort(offsets.astype(np.min_scalar_type(offsets.max())), kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    edges = np.sort(ranks[starts] << 32 | pieces)
    starts, pieces = order[edges >> 32], edges & 0xFFFFFFFF
    group_bounds = np.append(
        np.flatnonzero(arrays.run_starts(offsets[starts])), len(edges)
    )
    return (
        (starts[low:high], pieces[low:high]) for low, high in pairwise(group_bounds)
    )


def _relax_edges(
    model: PieceModel, steps: Steps, lengths: np.ndarray, last_pieces: np.ndarray
) -> None:
    """Record the last piece of the best path to each position. Edges within a step have distinct end positions."""
    best_scores = np.full(len(last_pieces), -np.inf)
    for step, (starts, pieces) in enumerate(steps):
        ends = starts + lengths[pieces]
        if model.merges:
            selected = (
                model.merges.stay_apart(last_pieces[starts], pieces)
                if step
                else slice(None)
            )
        else:
            scores = model.scores[pieces] + (best_scores[starts] if step else 0)
            selected = scores > best_scores[ends]
            best_scores[ends[selected]] = scores[selected]
        last_pieces[ends[selected]] = pieces[selected]
