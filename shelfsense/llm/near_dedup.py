"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets are deduplicated to one representative.
2. An LSH forest generates a few candidates per document, which are verified against the full sets.
   This is linear in the size of a duplicate group, and connects nearly all of its members.
3. An LSH bucket that still spans several components may contain a missed edge. Its members go
   through an exact similarity join, whose filters prune most pairs without generating them.

Two similar documents therefore end up in the same group whenever they share a bucket in any tree.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.llm import arrays
from shelfsense.llm.components import connected_components
from shelfsense.llm.frames import (
    broadcast_if_small,
    column,
    lookup_from_counts,
    map_chunks,
    aggregate_per_key,
    text_of,
)
from shelfsense.llm.lsh_forest import LABELS, Forest, candidate_pairs
from shelfsense.llm.words import sequence_hashes, split_words
from shelfsense.operators.tiles import tile_groups
from shelfsense.session import materialize, materialize_with_metrics

# Size of a set's parity bitmap in 64-bit words. A bit is set if an odd number of shingles hash to it.
PARITY_WORDS = 16
SETS = "id long, shingles array<long>, parity array<long>"
TILE_ROWS = 200


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    forest: Forest | None = None,
) -> DataFrame:
    """Group near-duplicates, returning the integer id, `n_shingles`, `component_id` and `kept` per input row.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text's shingle set holds the 64-bit
    hashes of its distinct sequences of `shingle_words` words. A shorter text is a single shingle, and a
    text with no words has no shingles and never matches. Documents match if the Jaccard similarity
    of their sets is at least `threshold`. `component_id` is the smallest id in the connected
    component, and that document is marked `kept`.

    Rows that share an id are one document, which can match through any of its texts. Rows with a null
    id never match and are kept. The default forest has a false negative rate of one in a million for
    pairs exactly at the threshold, and a much lower rate above it.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has one word at least, and the threshold lies in (0, 1]"
        )
    forest = forest or Forest.for_threshold(threshold)
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(
        column(id_column).cast("long").alias("id"), text_of(text_column).alias("text")
    )
    schema = f"id long, size long, digest binary, {LABELS}"
    signatures = materialize(
        map_chunks(texts, partial(_compute_signatures, shingle_words, forest), schema)
    )

    valid_signatures = signatures.filter(F.col("id").isNotNull() & (F.col("size") > 0))
    representatives = valid_signatures.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.first("roots").alias("roots"),
        F.first("tails").alias("tails"),
    )
    duplicate_digests = aggregate_per_key(
        valid_signatures, "digest", F.col("members") > 1, other=F.min("id")
    )
    exact_pairs = duplicate_digests.join_to(
        valid_signatures.select("id", "digest")
    ).select("id", "other")

    neighbourhoods, metrics = materialize_with_metrics(
        forest.surroundings(representatives), ids=F.count("*")
    )
    candidate_texts = texts.join(
        broadcast_if_small(neighbourhoods.select("id"), metrics["ids"]),
        "id",
        "left_semi",
    ).distinct()
    sets = materialize(
        map_chunks(candidate_texts, partial(_build_shingle_batch, shingle_words), SETS)
    )
    lsh_components = connected_components(
        _confirmed(candidate_pairs(neighbourhoods), sets, min_similarity)
    )

    unresolved_members = materialize(
        _multi_component_members(neighbourhoods, lsh_components)
    )
    unresolved_sets = sets.join(
        broadcast_if_small(unresolved_members, metrics["ids"]), "id"
    )
    missed_pairs = _confirmed(
        _cross_component_candidates(
            _select_probe_shingles(unresolved_sets, min_similarity), min_similarity
        ),
        sets,
        min_similarity,
    )
    components = connected_components(
        exact_pairs.filter(F.col("id") != F.col("other"))
        .union(lsh_components)
        .union(missed_pairs)
    )
    return signatures.join(components, "id", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def keep_one_per_group(
    documents: DataFrame,
    groups: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `documents` that `near_duplicate_groups` marked as `kept`.

    Rows that share a kept id are deduplicated to the one whose text sorts last. All rows with a null id are kept.
    """
    id_stats = groups.groupBy(column(id_column).alias("id")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = id_stats.filter(
        F.col("id").isNotNull() & (~F.col("kept") | (F.col("rows") > 1))
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates, ids=F.count("*"), repeated=F.count_if("kept")
    )

    def select_ids(rows: DataFrame) -> DataFrame:
        return broadcast_if_small(
            rows.select(F.col("id").alias(id_column)), metrics["ids"]
        )

    unique_docs = documents.join(select_ids(duplicates), id_column, "left_anti").select(
        *map(column, documents.columns)
    )
    if not metrics["repeated"]:
        return unique_docs
    repeated_id_docs = documents.join(
        select_ids(duplicates.filter("kept")), id_column, "left_semi"
    )
    max_text_row = F.max_by(
        F.struct(*map(column, documents.columns)), text_of(text_column)
    )
    return unique_docs.union(
        repeated_id_docs.groupBy(column(id_column).alias("id"))
        .agg(max_text_row.alias("row"))
        .select("row.*")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order, and their row offsets."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    hashes = sequence_hashes(
        words.hashes(),
        arrays.concat_ranges(words.bounds[:-1], counts),
        np.repeat(lengths, counts),
    )
    offsets = arrays.offsets_from_counts(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = arrays.run_starts(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], arrays.offsets_from_counts(
        arrays.row_sums(distinct_mask, offsets)
    )


def _compute_signatures(
    shingle_words: int, forest: Forest, rows: pa.RecordBatch
) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(rows["text"], shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    columns = {"id": rows["id"], "size": np.diff(offsets), "digest": digests}
    return pa.record_batch(columns | forest.labels(shingles, offsets))


def _build_shingle_batch(shingle_words: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(rows["text"], shingle_words)
    bitmaps = np.zeros((len(rows), PARITY_WORDS), np.uint64)
    word_indices = (shingles >> 6) % PARITY_WORDS
    np.bitwise_xor.at(
        bitmaps,
        (arrays.row_indices(offsets), word_indices),
        np.uint64(1) << (shingles & 63),
    )
    parity = arrays.list_array(
        bitmaps.ravel().view(np.int64), np.arange(len(rows) + 1) * PARITY_WORDS
    )
    sets = arrays.list_array(shingles.view(np.int64), offsets)
    return pa.record_batch({"id": rows["id"], "shingles": sets, "parity": parity})


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, least: Fraction
) -> Column:
    """Check whether sets with these sizes and overlap meet the Jaccard threshold `least`, using integer arithmetic."""
    total_size = size.cast("long") + other_size
    return (
        overlap.cast("long") * (least.denominator + least.numerator)
        >= total_size * least.numerator
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the (`id`, `other`) pairs whose full shingle sets meet the Jaccard threshold `least`.

    The centre of a large bucket appears in many pairs, which skews the join keys. Both joins have plain
    shuffles on both sides, so adaptive query execution can split the skewed partitions.
    """
    ordered_pairs = pairs.select(
        F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")
    )
    pairs_with_sets = (
        ordered_pairs.filter(F.col("id") != F.col("other"))
        .distinct()
        .join(sets, "id")
        .join(sets.select("id", "shingles").toDF("other", "other_shingles"), "other")
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    return pairs_with_sets.filter(
        _meets_threshold(overlap, F.size("shingles"), F.size("other_shingles"), least)
    ).select("id", "other")


def _has_multiple_components() -> Column:
    return F.min("component") < F.max("component")


def _multi_component_members(
    neighbourhoods: DataFrame, components: DataFrame
) -> DataFrame:
    """Return `id` and `component` for the members of buckets that span more than one component."""
    labelled = materialize(
        neighbourhoods.select("id", "roots").join(components, "id", "left")
    )
    members = labelled.select(
        "id",
        F.coalesce("component", "id").alias("component"),
        F.explode("roots").alias("root"),
    )
    multi_component_buckets = aggregate_per_key(
        members, "root", F.col("divided"), divided=_has_multiple_components()
    )
    return (
        multi_component_buckets.join_to(members, "left_semi")
        .select("id", "component")
        .distinct()
    )


def _select_probe_shingles(members: DataFrame, least: Fraction) -> DataFrame:
    """Use prefix filtering to select the shingles on which each member is joined to other components.

    Shingles are ordered by document frequency. The overlap of two sets is at most the number of shingles
    either has from their rarest shared shingle onwards (`room`). So only a set's rarest shingles can be
    the rarest shared shingle of a similar pair. Each probe also gets its shingle's `leader` (the component
    with the most probes for that shingle) and `sizes` (the set sizes of all probes for that shingle).
    """
    members_with_size = members.withColumn("size", F.size("shingles"))
    postings = members_with_size.select(
        "id", "component", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = aggregate_per_key(
        postings,
        "shingle",
        F.col("bridges"),
        bridges=_has_multiple_components(),
        holders=F.count("*"),
    )
    frequency_window = Window.partitionBy("id", "size").orderBy(
        F.desc("holders"), "shingle"
    )
    probes = materialize(
        shared_shingles.join_to(postings)
        .select(
            "shingle",
            "id",
            "component",
            "size",
            F.dense_rank().over(frequency_window).alias("room"),
        )
        .filter(_meets_threshold(F.col("room"), F.col("size"), F.col("room"), least))
    )
    probe_counts = probes.groupBy("shingle", "size", "component").count()
    shingle_stats = probe_counts.groupBy("shingle").agg(
        F.sum("count").alias("members"),
        F.max(F.struct("count", "component"))["component"].alias("leader"),
        F.collect_set("size").alias("sizes"),
        _has_multiple_components().alias("bridges"),
    )
    cross_component_probes = lookup_from_counts(
        shingle_stats.filter("bridges"), "shingle"
    ).join_to(probes)
    return materialize(
        cross_component_probes.join(
            members_with_size.select("id", "size", "parity"), ["id", "size"]
        )
    )


def _cross_component_candidates(probes: DataFrame, least: Fraction) -> DataFrame:
    """Return candidate (`id`, `other`) pairs that include every similar pair from different components.

    A probe is joined only to set sizes for which its overlap bound (`room`) can meet the threshold. The
    `leader` component's probes appear only on the right side, so they are never paired with each other.
    The Hamming distance between parity bitmaps is a lower bound on the size of the sets' symmetric
    difference, which prunes nearly all dissimilar pairs.
    """
    overlap_bound = F.col("room")
    size = F.col("size")
    other_size = F.col("other_size")
    columns = ["shingle", "id", "component", "size", "room", "parity"]
    eligible_sizes = F.explode(
        F.filter(
            "sizes",
            lambda other: _meets_threshold(
                F.least(overlap_bound, other), size, other, least
            ),
        )
    )
    left_probes = probes.filter("component <> leader").select(
        *columns, eligible_sizes.alias("other_size")
    )
    right_probes = probes.select(columns).toDF(
        "shingle", "other", *(f"other_{name}" for name in columns[2:])
    )
    tile_options = {
        "left_id": ["id"],
        "right_id": ["other"],
        "left_rows": TILE_ROWS,
        "right_rows": TILE_ROWS,
    }
    tiles = tile_groups(
        left_probes, right_probes, ["shingle", "other_size"], **tile_options
    )

    parity_xor = (
        F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])
        for i in range(PARITY_WORDS)
    )
    max_overlap = F.least(
        "other_room",
        F.floor((size + other_size - sum(map(F.bit_count, parity_xor))) / 2),
    )
    return (
        tiles.left.join(tiles.right.hint("merge"), tiles.keys)
        .filter(
            (F.col("component") != F.col("other_component"))
            & _meets_threshold(max_overlap, size, other_size, least)
        )
        .select("id", "other")
    )
