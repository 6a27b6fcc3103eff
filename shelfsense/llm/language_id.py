"""Language identification with word-to-n-gram backoff, based on HeLI (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word backs off to the mean score of its known character n-grams, using the longest
n-gram length that has a match. A feature missing from a language gets a fixed penalty score. Each
text is assigned the language with the highest mean word score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.llm import arrays
from shelfsense.llm.frames import (
    with_udf_columns,
    column,
    count_keys_in_chunks,
    text_of,
)
from shelfsense.llm.words import split_letter_words, range_hashes
from shelfsense.session import materialize, materialize_with_metrics

UNDETERMINED = "und"
# Feature kind for whole words. For character n-grams, the kind is the n-gram length.
WORD = 0
MAX_LANGUAGES = 10_000
# Chunk size budget: bytes of text times the number of languages each word is scored against.
CHUNK_SCORES = 16 << 20


@dataclass(frozen=True)
class FeatureTable:
    """Lookup table for one feature kind, mapping each hash to its languages and gains (score minus penalty)."""

    hashes: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, hashes: np.ndarray, words: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain of each word's known features per language, or zero if it has none."""
        feature_indices = pc.index_in(hashes, self.hashes).fill_null(-1).to_numpy()
        feature_indices, words = (
            feature_indices[feature_indices >= 0],
            words[feature_indices >= 0],
        )
        counts = self.bounds[feature_indices + 1] - self.bounds[feature_indices]
        entries = arrays.concat_ranges(self.bounds[feature_indices], counts)
        flat_indices = np.repeat(words, counts) * shape[1] + self.languages[entries]
        sums = np.bincount(flat_indices, self.gains[entries], math.prod(shape)).reshape(
            shape
        )
        return sums / np.maximum(np.bincount(words, minlength=shape[0]), 1)[:, None]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identifier. Languages are sorted by training word count descending, then by name."""

    languages: list[str]
    tables: dict[int, FeatureTable]  # keyed by feature kind, in backoff order

    def predict(self, documents: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add `lang_pred` and `score`, a confidence from 0 to 1. Does not shuffle.

        Texts with no letters get `und` with score 0, as do all texts if the model is empty.
        Ties are broken by the order of `languages`.
        """
        chunk_bytes = CHUNK_SCORES // max(len(self.languages), 4)
        return with_udf_columns(
            documents,
            text_of(text_column),
            self._predict,
            "lang_pred string, score double",
            chunk_bytes,
        )

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return the gain (log10 frequency minus the penalty score) for each word and language."""
        gains = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for kind, table in self.tables.items():
            if not len(unscored):
                break
            kind_gains = table.mean_gains(
                *features(words.take(unscored), kind),
                (len(unscored), len(self.languages)),
            )
            gains[unscored] = kind_gains
            unscored = unscored[~kind_gains.any(axis=1)]
        return gains

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return arrays.struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        words = split_letter_words(texts)
        encoded = words.strings().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        gains_by_language = self.word_gains(encoded.dictionary).T.copy()
        totals = np.stack(
            [
                arrays.row_sums(gains[token_ids], words.bounds)
                for gains in gains_by_language
            ],
            axis=1,
        )
        # Words aren't independent, so scale the margins to grow only with the square root of the word count.
        margins = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(words.counts, 1)
        )[:, None]
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return arrays.struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(totals.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, 1 / (10.0**margins).sum(axis=1), 0.0),
        )


def train_language_identifier(
    documents: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    longest_ngram: int = 5,
    min_frequency: float = 2e-6,
    max_entries: int = 10_000_000,
) -> LanguageIdentifier:
    """Train on the word and n-gram counts of all labelled rows. Words are lower-cased runs of letters.

    A feature is kept if its relative frequency within its language and kind is at least `min_frequency`,
    which caps each language at 1 / `min_frequency` features per kind regardless of corpus size. The model
    uses 20 bytes per entry and is serialized with each task. Raises ValueError if it exceeds `max_entries`.
    """
    language = column(language_column).cast("string").alias("lang")
    labelled = documents.select(language, text_of(text_column).alias("text")).dropna()
    word_counts = count_keys_in_chunks(
        labelled, _count_words, "lang string, text string", 4 << 20
    )
    kinds = [WORD, *range(longest_ngram, 0, -1)]
    counts = materialize(
        count_keys_in_chunks(
            word_counts,
            partial(_count_features, kinds),
            "lang string, kind long, hash long",
        )
    )

    totals, metrics = materialize_with_metrics(
        counts.groupBy("lang", "kind").agg(F.sum("count").alias("total")),
        sums=F.count("*"),
    )
    if metrics["sums"] > MAX_LANGUAGES * len(kinds):
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    word_totals = (
        totals.filter(F.col("kind") == WORD)
        .toArrow()
        .sort_by([("total", "descending"), ("lang", "ascending")])
    )

    # The penalty score is one order of magnitude below the minimum feature frequency.
    gain = F.log10(F.col("count") / F.col("total") / min_frequency) + 1
    feature_gains = counts.join(F.broadcast(totals), ["lang", "kind"]).select(
        "lang", "kind", "hash", gain.alias("gain")
    )
    feature_gains, metrics = materialize_with_metrics(
        feature_gains.filter(F.col("gain") >= 1), entries=F.count("*")
    )
    if metrics["entries"] > max_entries:
        raise ValueError(
            f"the model has {metrics['entries']} entries; raise min_frequency or max_entries"
        )
    return LanguageIdentifier(
        word_totals["lang"].to_pylist(),
        dict(
            _build_feature_tables(feature_gains.toArrow(), kinds, word_totals["lang"])
        ),
    )


def features(words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of one kind and their word indices. For n-grams, words are space-padded on both sides."""
    if kind == WORD:
        data, offsets = arrays.bytes_and_offsets(words)
        return range_hashes(data, offsets[:-1], offsets[1:]).view(np.int64), np.arange(
            len(words)
        )
    data, offsets = arrays.bytes_and_offsets(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    offsets = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(offsets) - kind + 1, 0)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    hashes = range_hashes(data, char_offsets[starts], char_offsets[starts + kind])
    return hashes.view(np.int64), np.repeat(np.arange(len(words)), counts)


def _count_words(rows: pa.RecordBatch) -> pa.Table:
    tables = []
    for language in rows["lang"].unique():
        texts = rows["text"].filter(pc.equal(rows["lang"], language))
        words, counts = split_letter_words(texts).strings().value_counts().flatten()
        tables.append(
            pa.table(
                {
                    "lang": pa.repeat(language, len(words)),
                    "text": words,
                    "count": counts,
                }
            )
        )
    return pa.concat_tables(tables)


def _count_features(kinds: list[int], words: pa.RecordBatch) -> pa.Table:
    """Count features over the vocabulary, weighted by word count, instead of over the full text."""
    tables = []
    for language in words["lang"].unique():
        vocabulary = words.filter(pc.equal(words["lang"], language))
        for kind in kinds:
            hashes, word_indices = features(vocabulary["text"], kind)
            encoded = pa.array(hashes).dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(), vocabulary["count"].to_numpy()[word_indices]
            ).astype(np.int64)
            columns = {
                "lang": pa.repeat(language, len(counts)),
                "kind": np.full(len(counts), kind),
            }
            tables.append(
                pa.table(columns | {"hash": encoded.dictionary, "count": counts})
            )
    return pa.concat_tables(tables)


def _build_feature_tables(
    feature_gains: pa.Table, kinds: list[int], languages: pa.ChunkedArray
) -> Iterator[tuple[int, FeatureTable]]:
    for kind in kinds:
        entries = feature_gains.filter(pc.equal(feature_gains["kind"], kind)).sort_by(
            "hash"
        )
        hashes, starts = np.unique(entries["hash"].to_numpy(), return_index=True)
        language_ids = pc.index_in(entries["lang"], languages).to_numpy()
        gains = entries["gain"].to_numpy().astype(np.float32)
        yield kind, FeatureTable(
            pa.array(hashes),
            np.append(starts, len(entries)).astype(np.int32),
            language_ids,
            gains,
        )
