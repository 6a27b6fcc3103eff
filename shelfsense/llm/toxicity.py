"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression on words and word stems. Each feature has a presence weight and
a density weight. Weights are non-negative, so friendly words can't offset insults.

If an identity group appears more often in toxic than in non-toxic examples, a plain classifier
learns that the group's name is toxic. To mitigate this bias, every labelled text with identity terms
is paired with counterfactuals in which those terms are swapped, and the difference between the two
logits is penalised. This shifts weight from the identity terms to the unchanged words.
"""

import math
from collections.abc import Sequence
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
    broadcast_if_small,
    chunked_udf,
    column,
    count_keys_in_chunks,
    map_chunks,
    text_of,
)
from shelfsense.llm.words import split_letter_words, range_hashes
from shelfsense.session import materialize_with_metrics

# Neutral English identity terms. Terms in the same tuple are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    ("american", "canadian", "chinese", "indian", "japanese", "mexican"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

# Prefix lengths in bytes. Words that are long enough also yield these stems, which their inflections share.
STEM_BYTES = (4, 6)
# Evidence is the log-likelihood ratio of a feature's over-representation in toxic texts. Features below
# MIN_EVIDENCE are dropped, and regularisation weakens as the evidence exceeds FAIR_EVIDENCE.
MIN_EVIDENCE, FAIR_EVIDENCE = 4.0, 8.0
# Density is the count per this many words. A third of it is added to each text's length to smooth short texts.
DENSITY_WORDS = 300
# Training has converged when a full pass over the weights reduces the loss by less than this.
LOSS_TOLERANCE = 1e-3
# Approximate number of sparse matrix entries per training task, which takes about 150 MB.
ENTRIES_PER_TASK = 3_000_000
FEATURE_CHUNK_BYTES = 2 << 20

# A training row is either a labelled text or, with a null label, its feature difference from a counterfactual.
TRAINING_ROWS = "text_hash long, toxic boolean, inputs array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: word and stem hashes, two weights per feature, and a bias term."""

    features: pa.Array
    weights: np.ndarray
    bias: float

    def score(
        self, documents: DataFrame, threshold: float = 0.7, *, text_column: str = "text"
    ) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`) without a shuffle.

        Empty and null texts are scored from the bias alone.
        """
        scored = with_udf_columns(
            documents,
            text_of(text_column),
            self._score,
            "score double",
            FEATURE_CHUNK_BYTES,
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = 0.7, *, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with the schema unchanged."""
        scored = chunked_udf(self._score, "score double", FEATURE_CHUNK_BYTES)(
            text_of(text_column)
        )
        return documents.filter(scored["score"] < threshold)

    def _score(self, texts: pa.Array) -> pa.StructArray:
        rows, cols, values = _Bags.of(texts).inputs(self.features)
        logits = self.bias + np.bincount(rows, self.weights[cols] * values, len(texts))
        return arrays.struct_array(score=_sigmoid(logits))


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 50_000,
) -> DataFrame:
    """Return `text` and `toxic` for labelled documents, downsampled by id hash to about `max_examples` if needed.

    Null ids and null labels are ignored. A document with several labels is toxic if any of them is.
    """
    id_labels = labels.select(
        column(id_column).alias("id"),
        (column(label_column).cast("double") >= 0.5).alias("toxic"),
    )
    id_labels, metrics = materialize_with_metrics(
        id_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic")),
        ids=F.count("*"),
    )
    sample = id_labels.filter(
        F.pmod(F.xxhash64("id"), F.lit(max(metrics["ids"], 1))) < max_examples
    )
    texts = documents.select(
        column(id_column).alias("id"), text_of(text_column).alias("text")
    )
    return texts.join(
        broadcast_if_small(sample, min(metrics["ids"], 2 * max_examples)), "id"
    ).select("text", "toxic")


def train_toxicity_model(
    examples: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 1.0,
    swaps: int = 3,
    l1: float = 0.1,
    l2: float = 0.05,
    max_features: int = 8192,
) -> ToxicityModel:
    """Train a model on a bounded sample with `text` and boolean `toxic` columns, as from `labelled_texts`.

    Spark selects the `max_features` features most associated with toxic texts and vectorises each
    text along with `swaps` counterfactuals. Tasks fit weights on random shards sized to fit in
    memory, and the weights are averaged (Mann et al., 2009). The loss includes `pairing_weight` times
    each text's mean squared logit difference from its counterfactuals. `l1` and `l2` are the penalties
    for a feature at `FAIR_EVIDENCE`; weaker features are penalised more and stronger ones less.

    Identity terms must be single lower-case words. Examples are deduplicated, and unlabelled rows
    are dropped. Without toxic examples, no score exceeds 0.5.
    """
    deduplicated = (
        examples.select(text_of("text").alias("text"), F.col("toxic").cast("boolean"))
        .dropna()
        .distinct()
    )
    examples, metrics = materialize_with_metrics(
        deduplicated, texts=F.count("*"), toxic=F.count_if("toxic")
    )
    features, evidence = _select_features(
        examples, (metrics["toxic"] + 0.5) / (metrics["texts"] + 1), max_features
    )

    vectorize = partial(
        _build_training_batch,
        features,
        [list(group) for group in identity_terms if len(group) > 1],
        swaps,
    )
    rows = map_chunks(examples, vectorize, TRAINING_ROWS, FEATURE_CHUNK_BYTES)
    penalty_scale = np.append(np.repeat(FAIR_EVIDENCE / evidence, 2), 0)
    weights = _fit_and_average_shards(
        rows,
        l1 * penalty_scale**4,
        l2 * penalty_scale**2 + 1e-4,
        pairing_weight / max(swaps, 1),
    )
    feature_weights = weights[:-1].reshape(-1, 2)
    active = np.flatnonzero(feature_weights.any(axis=1))
    return ToxicityModel(
        features.take(active), feature_weights[active].ravel(), float(weights[-1])
    )


@dataclass(frozen=True)
class _Bags:
    """A bag-of-words encoding of texts, with a row index and a vocabulary index for each token."""

    vocabulary: pa.Array
    rows: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        words = split_letter_words(texts)
        encoded = words.strings().dictionary_encode()
        return cls(
            encoded.dictionary,
            arrays.row_indices(words.bounds),
            encoded.indices.to_numpy(),
        )

    def feature_hashes(self) -> pa.Array:
        """Return the word hashes followed by the hashes for each stem length, null where a word is too short."""
        data, offsets = arrays.bytes_and_offsets(self.vocabulary)
        starts, ends = offsets[:-1], offsets[1:]
        parts = [pa.array(range_hashes(data, starts, ends).view(np.int64))]
        for size in STEM_BYTES:
            hashes = ~range_hashes(data, starts, np.minimum(ends, starts + size))
            parts.append(pa.array(hashes.view(np.int64), mask=ends - starts < size))
        return pa.concat_arrays(parts)

    def counts(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count `features` in each text, returning row indices, feature indices and counts."""
        feature_ids = (
            pc.index_in(self.feature_hashes(), features).fill_null(-1).to_numpy()
        )
        cells = []
        for word_to_feature in feature_ids.reshape(1 + len(STEM_BYTES), -1):
            token_features = word_to_feature[self.tokens]
            cells.append(
                self.rows[token_features >= 0] << 32
                | token_features[token_features >= 0]
            )
        cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        return cells >> 32, cells & 0xFFFFFFFF, counts

    def inputs(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the sparse design matrix in COO format. Column 2f is feature f's presence, 2f + 1 its density."""
        rows, feature_ids, counts = self.counts(features)
        density = np.log1p(
            DENSITY_WORDS * counts / (np.bincount(self.rows)[rows] + DENSITY_WORDS / 3)
        )
        values = np.column_stack([np.full(len(rows), 0.5), density])
        return (
            np.repeat(rows, 2),
            (2 * feature_ids[:, None] + [0, 1]).ravel(),
            values.ravel(),
        )

    def swapped(self, groups: list[list[str]], choices: np.ndarray) -> "_Bags | None":
        """Swap identity terms within their groups, as selected per text by `choices`. Return None if there are none."""
        terms = pa.array([term for group in groups for term in group], pa.string())
        term_ids = (
            pc.index_in(self.vocabulary, terms).fill_null(-1).to_numpy()[self.tokens]
        )
        positions = np.flatnonzero(term_ids >= 0)
        if not len(positions):
            return None
        offsets = arrays.offsets_from_counts(np.array([len(group) for group in groups]))
        original_ids = term_ids[positions]
        group_ids = arrays.row_indices(offsets)[original_ids]
        group_starts = offsets[group_ids]
        group_sizes = np.diff(offsets)[group_ids]
        shifts = 1 + choices[self.rows[positions]] % (group_sizes - 1)
        tokens = self.tokens.copy()
        tokens[positions] = (
            len(self.vocabulary)
            + group_starts
            + (original_ids - group_starts + shifts) % group_sizes
        )
        return _Bags(pa.concat_arrays([self.vocabulary, terms]), self.rows, tokens)


def _select_features(
    examples: DataFrame, toxic_prior: float, max_features: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the top features and their evidence scores, in descending order of evidence."""
    counts = count_keys_in_chunks(
        examples,
        _count_document_frequencies,
        "feature long, toxic boolean",
        FEATURE_CHUNK_BYTES,
    )
    by_feature = counts.groupBy("feature").agg(
        F.sum("count").alias("texts"),
        F.sum(F.when(F.col("toxic"), F.col("count"))).alias("toxic"),
    )
    toxic_rate = F.col("toxic") / F.col("texts")
    kl_divergence = toxic_rate * F.log(toxic_rate / toxic_prior) + F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - toxic_prior)), F.lit(0.0)
    )
    scored = by_feature.filter(toxic_rate > toxic_prior).select(
        "feature", (F.col("texts") * kl_divergence).alias("evidence")
    )
    selected = (
        scored.filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    features, evidence = selected.toArrow().columns
    return features.combine_chunks(), evidence.to_numpy()


def _count_document_frequencies(examples: pa.RecordBatch) -> pa.Table:
    bags = _Bags.of(examples["text"])
    features = bags.feature_hashes().drop_null().unique()
    rows, feature_ids, _ = bags.counts(features)
    counts = np.bincount(
        2 * feature_ids + examples["toxic"].to_numpy(zero_copy_only=False)[rows]
    )
    cells = np.flatnonzero(counts)
    return pa.table(
        {
            "feature": features.take(cells // 2),
            "toxic": cells % 2 == 1,
            "count": counts[cells],
        }
    )


def _build_training_batch(
    features: pa.Array, groups: list[list[str]], swaps: int, examples: pa.RecordBatch
) -> pa.RecordBatch:
    data, text_offsets = arrays.bytes_and_offsets(examples["text"])
    text_hashes = (range_hashes(data, text_offsets[:-1], text_offsets[1:]) >> 2).astype(
        np.int64
    )

    def build_batch(
        text_indices: np.ndarray,
        labels: pa.Array,
        cells: np.ndarray,
        values: np.ndarray,
    ) -> pa.RecordBatch:
        offsets = np.append(np.searchsorted(cells >> 32, text_indices), len(cells))
        list_columns = [
            arrays.list_array(cells.astype(np.int32), offsets),
            arrays.list_array(values.astype("f4"), offsets),
        ]
        return pa.record_batch(
            [text_hashes[text_indices], labels, *list_columns],
            ["text_hash", "toxic", "inputs", "values"],
        )

    bags = _Bags.of(examples["text"])
    rows, cols, values = bags.inputs(features)
    batches = [
        build_batch(
            np.arange(len(examples)), examples["toxic"], rows << 32 | cols, values
        )
    ]
    for swap in range(swaps):
        if counterfactual := bags.swapped(groups, text_hashes + swap):
            swapped_rows, swapped_cols, swapped_values = counterfactual.inputs(features)
            combined_cells = np.append(
                rows << 32 | cols, swapped_rows << 32 | swapped_cols
            )
            cells, inverse = np.unique(combined_cells, return_inverse=True)
            diffs = np.bincount(inverse, np.append(-values, swapped_values))
            cells, diffs = cells[diffs != 0], diffs[diffs != 0]
            changed_rows = np.unique(cells >> 32)
            batches.append(
                build_batch(
                    changed_rows, pa.nulls(len(changed_rows), pa.bool_()), cells, diffs
                )
            )
    return pa.concat_batches(batches)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -700)))


def _fit_and_average_shards(
    rows: DataFrame, l1: np.ndarray, l2: np.ndarray, pairing_weight: float
) -> np.ndarray:
    """Fit each shard and average the weights. A text and its counterfactuals go to the same shard."""
    rows, metrics = materialize_with_metrics(rows, entries=F.sum(F.size("inputs") + 1))
    n_shards = max(1, math.ceil((metrics["entries"] or 0) / ENTRIES_PER_TASK))

    def fit_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"input": np.arange(len(l1)), "weight": _fit(shard, l1, l2, pairing_weight)}
        )

    sharded = rows.withColumn(
        "share", F.pmod(F.xxhash64("text_hash"), F.lit(n_shards)).cast("int")
    )
    fitted = (
        sharded.repartitionById(n_shards, "share")
        .groupBy("share")
        .applyInArrow(fit_shard, "input long, weight double")
    )
    indices, weights = fitted.groupBy("input").avg("weight").toArrow().columns
    return np.bincount(indices.to_numpy(), weights.to_numpy(), len(l1))


def _fit(
    rows: pa.Table, l1: np.ndarray, l2: np.ndarray, pairing_weight: float
) -> np.ndarray:
    """Minimise the convex loss by coordinate descent with clipped Newton steps. The last weight is the bias."""
    input_lists = rows["inputs"].combine_chunks()
    bias_index = len(l1) - 1
    labels = rows["toxic"].cast(pa.int8()).fill_null(-1).to_numpy()
    labelled = np.flatnonzero(labels >= 0)
    entry_rows = np.append(
        input_lists.value_parent_indices().to_numpy(), labelled
    ).astype(np.int32)
    entry_cols = np.append(
        input_lists.flatten().to_numpy(), np.full(len(labelled), bias_index, np.int32)
    )
    entry_values = np.append(
        rows["values"].combine_chunks().flatten().to_numpy(),
        np.ones(len(labelled), np.float32),
    )

    def split_by_column(row_mask: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        entries = np.flatnonzero(row_mask[entry_rows])
        entries = entries[np.argsort(entry_cols[entries], kind="stable")]
        splits = np.searchsorted(entry_cols[entries], np.arange(1, bias_index + 1))
        return list(
            zip(
                np.split(entry_rows[entries], splits),
                np.split(entry_values[entries].astype(float), splits),
            )
        )

    text_columns = split_by_column(labels >= 0)
    pair_columns = split_by_column(labels < 0)
    weights = np.zeros(bias_index + 1)
    logits = np.zeros(len(labels))

    def update_weight(index: int) -> float:
        (text_rows, values), (pair_rows, diffs) = (
            text_columns[index],
            pair_columns[index],
        )
        scores = _sigmoid(logits[text_rows])
        gradient = (
            values @ (scores - labels[text_rows])
            + 2 * pairing_weight * diffs @ logits[pair_rows]
        )
        gradient += l1[index] + l2[index] * weights[index]
        curvature = (
            values**2 @ (scores * (1 - scores))
            + 2 * pairing_weight * diffs @ diffs
            + l2[index]
        )
        # If no logit moves by more than 1, the curvature changes too little for a step to overshoot.
        max_step = 1 / values.max(initial=1)
        step = min(
            max(
                -gradient / curvature,
                -max_step,
                -max_step if index == bias_index else -weights[index],
            ),
            max_step,
        )
        weights[index] += step
        logits[text_rows] += step * values
        logits[pair_rows] += step * diffs
        return abs(step * gradient)

    while sum(map(update_weight, [bias_index, *range(bias_index)])) > LOSS_TOLERANCE:
        for _ in range(10):
            for index in np.flatnonzero(weights):
                update_weight(index)
    return weights
