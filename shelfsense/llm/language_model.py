"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Classes are learned by exchange clustering over all training bigrams. Frequent words are clustered
individually. Rare words have too few contexts for that, so they are hashed by suffix into pools that
are clustered as units, which also gives unseen words a class. Counts are still exact for every word.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words are
serialized with each task. The rest are looked up with a join, so no known word can be a hot join key.
"""

import math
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
    chunk_slices,
    column,
    count_keys_in_chunks,
    text_of,
)
from shelfsense.llm.word_classes import Clustering, exchange_clustering
from shelfsense.llm.words import range_hashes, split_words
from shelfsense.session import materialize

# The end-of-text token can't collide with any word, and has its own pool and class.
END, END_POOL = "", 0
SUFFIX_BYTES = 3
MAX_FREQUENT_WORD_BYTES = 64
LOOKUP_CHUNK_BYTES = 4 << 20

RESULT_COLUMNS = ("n_tokens", "n_known", "unigram_score", "score", "perplexity")


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, by descending count. The first `clustered` are clustered individually."""

    words: pa.Array
    counts: np.ndarray
    clustered: int
    pools: int

    def read(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize texts and return the words, lexicon ranks (-1 if absent), clustering unit ids and row offsets."""
        words = split_words(pc.ascii_lower(texts))
        tokens = words.strings()
        ranks = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        unit_ids = ranks + (1 + self.pools)
        pooled_indices = np.flatnonzero((ranks < 0) | (ranks >= self.clustered))
        unit_ids[pooled_indices] = assign_pools(tokens.take(pooled_indices), self.pools)
        return tokens, ranks, unit_ids, words.bounds

    def sequence(self, texts: pa.Array) -> np.ndarray:
        """Encode texts as one sequence of unit ids, with an end-of-text token before, between and after them."""
        parts = [np.array([END_POOL], np.int32)]
        for chunk in chunk_slices(texts, LOOKUP_CHUNK_BYTES):
            _, _, unit_ids, offsets = self.read(texts[chunk])
            parts.append(np.insert(unit_ids, offsets[1:], END_POOL))
        return np.concatenate(parts)


@dataclass(frozen=True)
class ClassBigramModel:
    """A trained class bigram model. `vocabulary` has one (`word`, `pool`, `count`) row per distinct training token."""

    vocabulary: DataFrame
    lexicon: Lexicon
    clustering: Clustering
    class_types: np.ndarray  # number of distinct tokens in each class
    smoothing: float

    @property
    def train_tokens(self) -> int:
        return int(self.clustering.bigrams.sum())

    def score(self, documents: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Score each document, replacing the text column with the columns below and keeping all others.

        - `n_tokens`: word count plus the end-of-text token, so 1 for an empty text. `n_known`: tokens seen in training.
        - `score`: log10 probability of the text. `perplexity`: inverse probability, normalised per token. Each
          class emits one extra token that represents all its out-of-vocabulary words.
        - `unigram_score`: baseline log10 probability under an additively smoothed unigram model.
        """
        bigrams = self.clustering.bigrams
        smoothing = self.smoothing
        class_counts = bigrams.sum(axis=1)
        transitions = (bigrams + smoothing) / (
            class_counts[:, None] + smoothing * len(class_counts)
        )
        emission_totals = class_counts + smoothing * np.append(
            1, self.class_types[1:] + 1
        )
        score_chunk = partial(
            _read,
            self.lexicon,
            self.clustering.classes,
            np.log10(transitions / emission_totals),
            smoothing,
        )

        passthrough_columns = documents.drop(text_column, *RESULT_COLUMNS).columns
        df = documents.select(
            F.struct(*map(column, passthrough_columns)).alias("carried"),
            text_of(text_column).alias("text"),
        )
        schema = (
            "n_tokens long, n_known long, steps double, weights double, rare string"
        )
        df = with_udf_columns(
            df, F.col("text"), score_chunk, schema, LOOKUP_CHUNK_BYTES
        ).drop("text")
        df = materialize(df.withColumn("row", F.monotonically_increasing_id()))
        rare_word_stats = (
            df.filter(F.col("rare") != "")
            .select("row", F.explode(F.split("rare", " ")).alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") / smoothing + 1)).alias("rare_weights"),
            )
        )
        n_tokens = F.col("n_tokens")
        end_count = int(class_counts[0])
        weights = (
            F.col("weights")
            + F.coalesce("rare_weights", F.lit(0.0))
            + math.log10(end_count + smoothing)
        )
        unigram_total = self.train_tokens + smoothing * (
            int(self.class_types.sum()) + 1
        )
        score = F.col("steps") + weights
        return df.join(rare_word_stats, "row", "left").select(
            "carried.*",
            n_tokens,
            (
                F.col("n_known") + F.coalesce("n_rare", F.lit(0)) + int(end_count > 0)
            ).alias("n_known"),
            (weights - n_tokens * math.log10(unigram_total)).alias("unigram_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def train_class_model(
    documents: DataFrame,
    *,
    text_column: str = "text",
    n_classes: int = 64,
    sweeps: int = 10,
    clustered_words: int = 12_000,
    pools: int = 4096,
    smoothing: float = 0.1,
    frequent_words: int = 250_000,
) -> ClassBigramModel:
    """Train a class bigram model on all rows. Texts are split on ASCII whitespace, with A-Z lower-cased.

    Up to `clustered_words` words are clustered individually, with ties broken lexicographically. The
    rest are hashed into `pools` pools. Half of these words and pools may be reassigned in each of the
    `sweeps`. `smoothing` is added to every transition and emission count. Up to `frequent_words` word
    counts are serialized with each task. Rows are not deduplicated, and empty input gives a uniform model.
    """
    if n_classes < 2 or smoothing <= 0:
        raise ValueError("there are two classes at least, and smoothing is positive")
    texts = documents.select(text_of(text_column).alias("text"))
    word_counts = count_keys_in_chunks(
        texts, partial(_count_words, pools), "word string, pool int", LOOKUP_CHUNK_BYTES
    )
    vocabulary = materialize(word_counts)
    top_words = _most_frequent_words(vocabulary, max(frequent_words, clustered_words))
    n_clustered = min(clustered_words, len(top_words))
    lexicon = Lexicon(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        n_clustered,
        pools,
    )

    initial_classes = np.append(0, 1 + np.arange(pools + n_clustered) % (n_classes - 1))
    clustering = exchange_clustering(
        texts, lexicon.sequence, initial_classes, n_classes, sweeps
    )

    pool_sizes = vocabulary.groupBy("pool").count().toArrow()
    pool_types = np.bincount(
        pool_sizes["pool"].to_numpy(), pool_sizes["count"].to_numpy(), 1 + pools
    )
    pool_types = pool_types - np.bincount(
        top_words["pool"].to_numpy()[:n_clustered], minlength=1 + pools
    )
    class_types = np.bincount(
        clustering.classes, np.append(pool_types, np.ones(n_clustered)), n_classes
    )
    return ClassBigramModel(vocabulary, lexicon, clustering, class_types, smoothing)


def assign_pools(words: pa.Array, pools: int) -> np.ndarray:
    """Assign each word a 1-based pool id by hashing its suffix."""
    data, offsets = arrays.bytes_and_offsets(words)
    suffix_hashes = range_hashes(
        data, np.maximum(offsets[:-1], offsets[1:] - SUFFIX_BYTES), offsets[1:]
    )
    return (1 + suffix_hashes % pools).astype(np.int32)


def _count_words(pools: int, rows: pa.RecordBatch) -> pa.Table:
    words, counts = (
        split_words(pc.ascii_lower(rows["text"])).strings().value_counts().flatten()
    )
    word_counts = pa.table(
        {"word": words, "pool": assign_pools(words, pools), "count": counts}
    )
    return pa.concat_tables(
        [
            word_counts,
            pa.table([[END], [END_POOL], [len(rows)]], schema=word_counts.schema),
        ]
    )


def _most_frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return up to `max_words` words by descending count, cutting off at a log-scale count bucket boundary."""
    words = vocabulary.filter(
        F.octet_length("word").between(1, MAX_FREQUENT_WORD_BYTES)
    )
    count_bucket = F.floor(8 * F.log2("count"))
    running_total, cutoff_bucket = 0, -1
    for bucket, size in sorted(
        words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        running_total += size
        if running_total > max_words:
            cutoff_bucket = bucket
            break
    return (
        words.filter(count_bucket > cutoff_bucket)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )


def _read(
    lexicon: Lexicon,
    classes: np.ndarray,
    log_steps: np.ndarray,
    smoothing: float,
    texts: pa.Array,
) -> pa.Array:
    """Compute the terms of each text's score that don't need the vocabulary join.

    `steps` sums the log terms for the transitions and emission denominators. `weights` sums the log
    emission numerators, treating every `rare` word as unseen until the join corrects for it.
    """
    tokens, ranks, unit_ids, offsets = lexicon.read(texts)
    class_ids = classes[np.append(END_POOL, np.insert(unit_ids, offsets[1:], END_POOL))]
    rare_indices = np.flatnonzero(ranks < 0)
    rare_offsets = np.searchsorted(rare_indices, offsets)
    return arrays.struct_array(
        n_tokens=np.diff(offsets) + 1,
        n_known=np.diff(offsets) - np.diff(rare_offsets),
        steps=arrays.row_sums(
            log_steps[class_ids[:-1], class_ids[1:]], offsets + np.arange(len(offsets))
        ),
        weights=arrays.row_sums(
            np.log10(np.append(lexicon.counts, 0) + smoothing)[ranks], offsets
        ),
        rare=pc.binary_join(
            arrays.list_array(tokens.take(rare_indices), rare_offsets), " "
        ),
    )
