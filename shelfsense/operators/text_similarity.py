"""Content-based product similarity, which needs no interactions and so suits cold-start products.

The search is exact, but avoids an all-pairs comparison in large categories. The first pass splits a
category into blocks of similar texts, and each product's top matches within its block set a similarity
threshold. The second pass matches products by term, rarest first. From a shared term on, the norms of
the two vector suffixes bound the remaining similarity, so most terms and most pairs are pruned
without being scored (prefix filtering; Bayardo, Ma and Srikant, 2007). Both passes work on tiles of
a category and emit only each product's top matches per tile, so Spark never shuffles all the pairs.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.functions.top_scores import top_k_per_row
from shelfsense.functions.vectors import dot, flatten_lists, concat_ranges
from shelfsense.operators import catalog
from shelfsense.operators.joins import Lookup
from shelfsense.operators.ranking import top_per_key
from shelfsense.operators.tiles import tile_groups
from shelfsense.session import materialize
from shelfsense.settings import LIST_SIZE

WORD = r"[\p{L}\p{M}\p{N}]+"
SHELF_ROWS = 250
TILE_ROWS = 1_000
TERMS_PER_PASS = 2_048

# The second pass holds only one batch of pairs in memory, so each side of its tiles is scaled by this factor.
WIDER_TILES = 8
BATCH_PAIRS = 2**18

# Round similarities so that identical texts tie regardless of floating-point summation order.
DECIMALS = 9

MATCHES = "product_id bigint, category string, compatible_id bigint, similarity double"


def find_compatible_products(
    details: DataFrame, size: int = LIST_SIZE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return, for each product, the published products in its category with the most similar text.

    `similarity` is the cosine similarity of the TF-IDF vectors of title and description; ties go to the
    smaller id. If too few products share a term, the list is padded with the category's smallest ids,
    flagged `is_fallback`. Products with a null category are matched with each other.
    """
    # Make the join key null-safe. The prefix keeps real categories from colliding with the null sentinel.
    category_key = F.coalesce(F.concat(F.lit("="), "category"), F.lit(""))
    products = materialize(
        _build_term_vectors(details.withColumn("category", category_key), size)
    )
    # Products with identical vectors tie, so only those with the smallest ids can appear in any list.
    candidates = materialize(
        _first_ids_per_key(catalog.published(products), ["category", "wording"], size)
    )
    num_blocks = F.ceil(F.col("count") / min(SHELF_ROWS, tile_rows))
    category_sizes = (
        candidates.groupBy("category").count().withColumn("shelves", num_blocks)
    )
    large_categories = Lookup(
        category_sizes.filter(F.col("shelves") > 1), "category", frequency="count"
    )

    block_id = F.coalesce(F.pmod("key_term", "shelves"), F.lit(0))
    blocked_products, blocked_candidates = (
        large_categories.join_to(df, "left").withColumn("shelf", block_id)
        for df in (products, candidates)
    )
    # A very common term skews one block. A sample of that block is enough to set a threshold.
    sampled_candidates = top_per_key(
        blocked_candidates, ["category", "shelf"], [F.xxhash64("id")], 2 * SHELF_ROWS
    )
    matches = _match_on_shelves(blocked_products, sampled_candidates, size, tile_rows)
    if large_categories.count:
        matches = materialize(_rank_matches(matches, size))
        second_pass_inputs = (
            large_categories.join_to(df, "left_semi") for df in (products, candidates)
        )
        matches = matches.drop("rank").union(
            _match_across_blocks(*second_pass_inputs, matches, size, tile_rows)
        )
        matches = matches.groupBy(matches.columns[:-1]).agg(
            F.max("similarity").alias("similarity")
        )
    return _rank_matches(matches, size).select(
        "product_id",
        F.when(F.col("category") != "", F.substr("category", F.lit(2))).alias(
            "category"
        ),
        "rank",
        "compatible_id",
        "similarity",
        (F.col("similarity") == 0).alias("is_fallback"),
    )


def _build_term_vectors(products: DataFrame, size: int) -> DataFrame:
    """Return each product's hashed `terms` and TF-IDF `weights`, rarest first; null if it has no tokens.

    A term unique to one product contributes to the vector's norm, but can't match and is dropped.
    `wording` is a hash of the vector. `key_term` is the blocking key: the rarest term that occurs in
    enough products to fill a list.
    """
    tokens = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "title", "description")), F.lit(WORD), 0
    )
    term_counts = materialize(
        products.select("id", F.explode(tokens).alias("word"))
        .groupBy("id", F.xxhash64("word").alias("term"))
        .count()
    )
    doc_freqs = term_counts.groupBy("term").agg(
        F.count("*").alias("products"), F.count("*").alias("uses")
    )
    idf = F.ln((1 + products.count()) / (1 + F.col("products"))) + 1
    term = F.when(F.col("products") > 1, F.col("term")).alias("term")
    entries = F.collect_list(
        F.struct("products", term, ((1 + F.ln("count")) * idf).alias("weight"))
    )
    term_stats = Lookup(doc_freqs, "term", frequency="uses").join_to(term_counts)
    vectors = term_stats.groupBy("id").agg(F.sort_array(entries).alias("vector"))
    shared_entries = F.filter("vector", lambda entry: entry["term"].isNotNull())
    return products.join(vectors, "id", "left").select(
        "id",
        "category",
        "status",
        F.sha2(F.to_json("vector"), 256).alias("wording"),
        shared_entries["term"].alias("terms"),
        shared_entries["weight"].alias("weights"),
        F.get(F.filter("vector", lambda entry: entry["products"] > size), 0)[
            "term"
        ].alias("key_term"),
        F.coalesce(F.sqrt(dot("vector.weight", "vector.weight")), F.lit(1.0)).alias(
            "length"
        ),
    )


def _match_across_blocks(
    products: DataFrame,
    candidates: DataFrame,
    ranked_matches: DataFrame,
    size: int,
    tile_rows: int,
) -> DataFrame:
    """Return every match that could displace one of the `ranked_matches`."""
    thresholds = (
        ranked_matches.filter(F.col("rank") == size)
        .select("product_id", "similarity")
        .toDF("id", "bar")
    )
    products = materialize(products.join(thresholds, "id", "left").fillna({"bar": 0.0}))
    # A threshold of 0 requires no shared term, so the smallest ids pad the list.
    fallback_ids = (
        _first_ids_per_key(candidates, ["category"], size)
        .groupBy("category")
        .agg(F.collect_list("id").alias("fillers"))
    )
    with_fallback_ids = Lookup(fallback_ids, "category").join_to(
        products.filter(F.col("bar") == 0).select("id", "category")
    )
    fallback = with_fallback_ids.select(
        "id", "category", F.explode("fillers").alias("other"), F.lit(0.0)
    )
    return _contenders(products, candidates, size, tile_rows).union(
        fallback.filter(F.col("id") != F.col("other"))
    )


def _contenders(
    products: DataFrame, candidates: DataFrame, size: int, tile_rows: int
) -> DataFrame:
    """Return each product's top candidates per tile that share a term with it and meet its threshold (`bar`)."""
    columns = ["category", "id", "terms", "weights", "length"]
    max_rows = WIDER_TILES * tile_rows
    sides = products.select(*columns, "bar"), candidates.select(columns)
    tiles = tile_groups(
        *sides,
        ["category"],
        left_id=["id"],
        right_id=["id"],
        left_rows=max_rows,
        right_rows=max_rows,
    )

    def search(product_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(product_rows, candidate_rows.sort_by("id"), size)

    return tiles.cogroup().applyInArrow(search, MATCHES)


class _Postings(NamedTuple):
    """Product terms in CSR layout, each with its normalized weight and the norm of the suffix after it (`rests`)."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    rests: np.ndarray
    bounds: np.ndarray


def _build_postings(products: pa.Table, vocabulary: np.ndarray) -> _Postings:
    (terms, rows), (weights, _) = flatten_lists(products["terms"]), flatten_lists(
        products["weights"]
    )
    weights = weights / products["length"].to_numpy()[rows]
    offsets = rows.searchsorted(np.arange(len(products) + 1))
    # Round up to integers so that error in the cumulative sum can't underestimate a suffix norm.
    cumulative_squares = np.cumsum(np.ceil(weights**2 * 2**32).astype(np.int64))
    suffix_norms = np.sqrt(
        (cumulative_squares[offsets[rows + 1] - 1] - cumulative_squares) / 2**32
    )
    return _Postings(
        rows, vocabulary.searchsorted(terms), weights, suffix_norms, offsets
    )


def _search_tile(products: pa.Table, candidates: pa.Table, size: int) -> pa.Table:
    ids = products["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    thresholds = products["bar"].to_numpy()
    vocabulary = np.union1d(
        flatten_lists(products["terms"])[0], flatten_lists(candidates["terms"])[0]
    )
    own = _build_postings(products, vocabulary)
    others = _build_postings(candidates, vocabulary)
    num_candidates = len(candidates)
    term_order = np.argsort(others.terms, kind="stable")
    doc_freqs = np.bincount(others.terms, minlength=len(vocabulary))
    term_offsets = np.cumsum(doc_freqs) - doc_freqs
    min_scores = thresholds - 10**-DECIMALS
    pair_counts = doc_freqs[own.terms] * (
        np.hypot(own.weights, own.rests) >= min_scores[own.rows]
    )
    batch_ids = (
        np.cumsum(num_candidates + np.bincount(own.rows, pair_counts, len(products)))
        // BATCH_PAIRS
    )

    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start, end in pairwise(
        [*np.unique(batch_ids, return_index=True)[1], len(products)]
        if num_candidates
        else []
    ):
        probes = np.arange(own.bounds[start], own.bounds[end])
        left = np.repeat(probes, pair_counts[probes])
        right = term_order[
            concat_ranges(term_offsets[own.terms[probes]], pair_counts[probes])
        ]
        term_scores = own.weights[left] * others.weights[right]
        suffix_bounds = own.rests[left] * others.rests[right]
        unpruned = np.flatnonzero(
            term_scores + suffix_bounds >= min_scores[own.rows[left]]
        )
        flat_indices = (
            own.rows[left[unpruned]] - start
        ) * num_candidates + others.rows[right[unpruned]]
        scores = np.full((end - start, num_candidates), -np.inf)
        upper_bounds = np.full(scores.size, -np.inf)
        upper_bounds[flat_indices] = suffix_bounds[unpruned]
        np.minimum.at(upper_bounds, flat_indices, suffix_bounds[unpruned])
        np.add.at(upper_bounds, flat_indices, term_scores[unpruned])
        rows, columns = np.nonzero(
            upper_bounds.reshape(scores.shape) >= min_scores[start:end, None]
        )
        cosines = _cosines(own, others, start + rows, columns, len(vocabulary))
        is_match = (cosines >= thresholds[start + rows]) & (
            ids[start + rows] != candidate_ids[columns]
        )
        scores[rows[is_match], columns[is_match]] = cosines[is_match]
        rows, _, columns = top_k_per_row(scores, size)
        matches.append((start + rows, columns, scores[rows, columns]))
    return _build_match_table(products, candidates, *map(np.concatenate, zip(*matches)))


def _cosines(
    own: _Postings, others: _Postings, rows: np.ndarray, columns: np.ndarray, terms: int
) -> np.ndarray:
    """Return the cosine similarity of each product (`rows`, sorted ascending) and candidate (`columns`) pair."""
    cosines = np.empty(len(rows))
    vector = np.zeros(terms)
    offsets = others.bounds[columns]
    lengths = others.bounds[columns + 1] - others.bounds[columns]
    for start, end in pairwise([*np.flatnonzero(np.diff(rows, prepend=-1)), len(rows)]):
        term_slice = slice(own.bounds[rows[start]], own.bounds[rows[start] + 1])
        counts = lengths[start:end]
        indices = concat_ranges(offsets[start:end], counts)
        vector[own.terms[term_slice]] = own.weights[term_slice]
        term_scores = vector[others.terms[indices]] * others.weights[indices]
        cosines[start:end] = np.add.reduceat(term_scores, np.cumsum(counts) - counts)
        vector[own.terms[term_slice]] = 0
    return cosines.round(DECIMALS)


def _first_ids_per_key(products: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Keep the `size + 1` smallest ids per key, enough to fill a list after excluding a self-match."""
    return top_per_key(products, keys, ["id"], size + 1).drop("rank")


def _rank_matches(matches: DataFrame, size: int) -> DataFrame:
    return top_per_key(
        matches, ["product_id"], [F.desc("similarity"), "compatible_id"], size
    )


def _match_on_shelves(
    products: DataFrame, candidates: DataFrame, size: int, tile_rows: int
) -> DataFrame:
    """Return each product's top candidates in every tile of its block (`category` and `shelf`)."""
    block_keys = ["category", "shelf"]
    sides = (
        df.select(*block_keys, "id", "terms", "weights", "length")
        for df in (products, candidates)
    )
    tiles = tile_groups(
        *sides,
        block_keys,
        left_id=["id"],
        right_id=["id"],
        left_rows=tile_rows,
        right_rows=2 * tile_rows,
    )

    def match(product_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _match_tile(product_rows, candidate_rows.sort_by("id"), size)

    return tiles.cogroup().applyInArrow(match, MATCHES)


def _match_tile(products: pa.Table, candidates: pa.Table, size: int) -> pa.Table:
    ids = products["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    shared_terms = np.intersect1d(
        flatten_lists(products["terms"])[0], flatten_lists(candidates["terms"])[0]
    )
    scores = np.zeros((len(products), len(candidates)))
    for start in range(0, len(shared_terms), TERMS_PER_PASS):
        terms = shared_terms[start : start + TERMS_PER_PASS]
        scores += (
            _to_dense_matrix(products, terms) @ _to_dense_matrix(candidates, terms).T
        )
    scores = scores.round(DECIMALS)
    scores[ids[:, None] == candidate_ids] = -np.inf
    rows, _, columns = top_k_per_row(scores, size)
    return _build_match_table(
        products, candidates, rows, columns, scores[rows, columns]
    )


def _build_match_table(
    products: pa.Table,
    candidates: pa.Table,
    rows: np.ndarray,
    columns: np.ndarray,
    similarities: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "product_id": products["id"].take(rows),
            "category": products["category"].take(rows),
            "compatible_id": candidates["id"].take(columns),
            "similarity": similarities,
        }
    )


def _to_dense_matrix(products: pa.Table, sorted_terms: np.ndarray) -> np.ndarray:
    """Return the `sorted_terms` components of the L2-normalized product vectors as a dense matrix."""
    (terms, rows), (weights, _) = flatten_lists(products["terms"]), flatten_lists(
        products["weights"]
    )
    columns = np.searchsorted(sorted_terms, terms).clip(max=len(sorted_terms) - 1)
    mask = sorted_terms[columns] == terms
    matrix = np.zeros((len(products), len(sorted_terms)))
    matrix[rows[mask], columns[mask]] = (weights / products["length"].to_numpy()[rows])[
        mask
    ]
    return matrix
