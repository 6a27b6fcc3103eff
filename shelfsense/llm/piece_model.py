"""Parse the vocabulary of a SentencePiece model file and check which pieces can be adjacent under its BPE merges."""

import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_MARKER = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

CACHED_PAIRS = 1 << 20


@dataclass(frozen=True)
class Merges:
    """Lookup tables for the byte-pair encoding (BPE) merges that build each piece from its characters.

    A sequence of pieces is the encoding of its text if and only if every adjacent pair re-encodes
    to the same two pieces in isolation. This reduces greedy merging to a pairwise constraint on a path.
    Lower ranks merge first, with ties broken by leftmost position.
    """

    pairs: (
        np.ndarray
    )  # sorted keys (left << 32 | right) of all mergeable pairs, followed by a sentinel
    pair_ranks: np.ndarray
    next_ranks: (
        np.ndarray
    )  # rank of the next merge, indexed by piece id and merge step; infinite once fully merged
    first_parts: np.ndarray  # id of the piece's first part, indexed the same way
    last_parts: np.ndarray
    reachable: np.ndarray  # whether merging a piece's characters produces that piece

    @classmethod
    def of(cls, ids: dict[str, int], scores: np.ndarray) -> "Merges":
        ranks = {piece: -float(scores[piece_id]) for piece, piece_id in ids.items()}
        shape = (len(scores), max(map(len, ids)))
        next_ranks = np.full(shape, np.inf, np.float32)
        first_parts = np.zeros(shape, np.int32)
        last_parts = np.zeros(shape, np.int32)
        reachable = np.zeros(len(scores), bool)
        pairs = {np.iinfo(np.int64).max: math.inf}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    pairs[ids[piece[:split]] << 32 | ids[piece[split:]]] = ranks[piece]
            parts = list(piece)
            for step in range(len(piece)):
                first_parts[piece_id, step], last_parts[piece_id, step] = (
                    ids[parts[0]],
                    ids[parts[-1]],
                )
                candidates = [
                    (ranks[a + b], pos)
                    for pos, (a, b) in enumerate(pairwise(parts))
                    if a + b in ranks
                ]
                if not candidates:
                    break
                next_ranks[piece_id, step], pos = min(candidates)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            reachable[piece_id] = len(parts) == 1
        keys, pair_ranks = zip(*sorted(pairs.items()))
        return cls(
            np.array(keys),
            np.array(pair_ranks, np.float32),
            next_ranks,
            first_parts,
            last_parts,
            reachable,
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair's concatenated text encodes to the same two pieces. Recent results are cached."""
        keys = left.astype(np.int64) << 32 | right
        cached_entries = self._answers[self._slots(keys)]
        cache_misses = np.flatnonzero(cached_entries >> 1 != keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._replay(
                new_keys >> 32, new_keys & 0xFFFFFFFF
            )
            self._answers[self._slots(new_keys)] = new_entries
            cached_entries[cache_misses] = new_entries[inverse]
        return cached_entries & 1 == 1

    @cached_property
    def _answers(self) -> np.ndarray:
        return np.full(CACHED_PAIRS, -1, np.int64)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return keys * 0x2545F4914F6CDD1D >> 40 & (CACHED_PAIRS - 1)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in rank order and check that no merge across their boundary takes priority."""
        next_ranks = self.next_ranks.ravel()
        n_steps = self.next_ranks.shape[1]
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        left, right = left * n_steps, right * n_steps
        while len(active):
            boundary_keys = (
                self.last_parts.ravel()[left].astype(np.int64) << 32
                | self.first_parts.ravel()[right]
            )
            pos = np.searchsorted(self.pairs, boundary_keys)
            boundary_rank = np.where(
                self.pairs[pos] == boundary_keys, self.pair_ranks[pos], np.inf
            )
            left_rank = next_ranks[left]
            right_rank = next_ranks[right]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_valid[active[crosses_boundary]] = False
            pending = ~crosses_boundary & (np.minimum(left_rank, right_rank) < np.inf)
            active = active[pending]
            left = (left + (left_rank <= right_rank))[pending]
            right = (right + (left_rank > right_rank))[pending]
        return is_valid


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece lookup tables for encoding and decoding. The first three arrays are indexed by piece id."""

    surfaces: pa.BinaryArray  # the bytes that a piece decodes to
    kinds: np.ndarray
    scores: np.ndarray
    fallback: (
        np.ndarray
    )  # maps each byte value to its byte piece, or to the unknown piece
    unknown: int
    dummy_prefix: bool  # whether a space is prepended to each text
    seams: (
        np.ndarray
    )  # indexed by little-endian byte pair; true if no piece or character spans the two bytes
    merges: Merges | None  # None for a unigram model

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of input bytes each piece covers."""
        return np.where(self.kinds == NORMAL, pc.binary_length(self.surfaces), 1)

    def may_follow(self, left: int, right: int) -> bool:
        """Check whether a BPE model can emit these two pieces consecutively. Byte and unknown pieces never merge."""
        pair = np.array([left, right])
        return bool(
            (self.kinds[pair] != NORMAL).any()
            or self.merges.stay_apart(pair[:1], pair[1:])[0]
        )

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file. Only the driver needs the file; the tables are serialized with each task."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a BPE or unigram model that doesn't normalise text. Raises ValueError for unsupported models."""
        pieces, specs = [], {TRAINER: {}, NORMALIZER: {}}
        for number, value in _iter_proto_fields(serialized):
            if number == PIECES:
                pieces.append(dict(_iter_proto_fields(value)))
            elif number in specs:
                specs[number].update(_iter_proto_fields(value))
        trainer = specs[TRAINER]
        normalizer = specs[NORMALIZER]
        texts = [
            piece[PIECE_TEXT].decode().replace(SPACE_MARKER, " ") for piece in pieces
        ]
        kinds = [piece.get(PIECE_KIND, NORMAL) for piece in pieces]
        scores = np.array([piece.get(PIECE_SCORE, 0.0) for piece in pieces])
        ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == NORMAL
        }

        unsupported = {
            "is neither BPE nor unigram": trainer.get(MODEL_TYPE, UNIGRAM)
            not in (UNIGRAM, BPE),
            "normalises text": normalizer.get(CHARACTER_MAP)
            or normalizer.get(SQUEEZE_SPACES, True),
            "doesn't mark spaces before words": trainer.get(SPACE_AS_SUFFIX)
            or not normalizer.get(ESCAPE_SPACES, True),
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "has characters that only occur within pieces": set("".join(ids))
            - set(ids),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"the model {' and '.join(reasons)}")

        unknown_id = kinds.index(UNKNOWN)
        surfaces = [
            text.encode() if kind == NORMAL else b"" for text, kind in zip(texts, kinds)
        ]
        surfaces[unknown_id] = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        fallback = np.full(256, unknown_id, np.int32)
        for number in (piece_id for piece_id, kind in enumerate(kinds) if kind == BYTE):
            surfaces[number] = bytes.fromhex(
                texts[number].removeprefix("<0x").removesuffix(">")
            )
            fallback[surfaces[number][0]] = number
        return cls(
            surfaces=pa.array(surfaces),
            kinds=np.array(kinds, np.int8),
            scores=scores,
            fallback=fallback,
            unknown=unknown_id,
            dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
            seams=_build_boundary_table(ids),
            merges=Merges.of(ids, scores) if trainer.get(MODEL_TYPE) == BPE else None,
        )


def _build_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    is_boundary = np.ones((256, 256), bool)
    is_boundary[0x80:0xC0] = False
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        is_boundary[second, first] = False
    return is_boundary.ravel()


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        match tag & 7:
            case 0:
                value, offset = _read_varint(message, offset)
            case 2:
                size, offset = _read_varint(message, offset)
                value = message[offset : offset + size]
                offset = offset + size
            case 5:
                value = struct.unpack_from("<f", message, offset)[0]
                offset = offset + 4
            case _:
                raise ValueError("this is no SentencePiece model")
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
