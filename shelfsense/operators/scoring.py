"""Exact top-k product scoring per user for a latent factor model.

Users are partitioned into blocks and products into shards. Each task holds one shard in memory, streams
one block of users and keeps the top k per user, so the cross join is never materialized and neither side
has to fit on one machine. Multiple shards are ordered by descending vector norm. The first shard gives each
user an initial top k, shards that cannot reach the k-th score are pruned, and the per-shard results are merged.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.functions.top_dots import Shard
from shelfsense.functions.vectors import as_matrix, as_native_matrix, dot, flatten_lists
from shelfsense.operators.joins import Lookup
from shelfsense.operators.ranking import top_per_key, top_rows
from shelfsense.operators.tiles import Tiles
from shelfsense.session import (
    materialize_and_clean_shuffle,
    materialize_with_metrics,
    get_parallelism,
)

RANKED = "user_uid string, rank int, product_id bigint, score double"
RANKED_ROWS = pa.schema(
    {
        "user_uid": pa.string(),
        "rank": pa.int32(),
        "product_id": pa.int64(),
        "score": pa.float64(),
    }
)
PLAN = "best_ids array<bigint>, best_scores array<double>, floor double, last int"

# Vector elements per product shard (16 MB) and per user block, and the min and max multiplications per task.
TILE_VALUES = 2**22
BLOCK_VALUES = 2**25
MIN_TILE_WORK = 2**25
MAX_TILE_WORK = 2**41

# Number of users that a task scores per batch.
BATCH_USERS = 1_024

Batches = Iterator[pa.RecordBatch]

# Takes a batch of users, a shard's product ids in ascending order, and the corresponding vectors.
ShardFunction = Callable[[pa.RecordBatch, np.ndarray, Shard], pa.RecordBatch]


def top_products(
    users: DataFrame,
    products: DataFrame,
    size: int,
    exclude: DataFrame | None = None,
    tile_values: int = TILE_VALUES,
    decimals: int | None = None,
) -> DataFrame:
    """Return `(user_uid, rank, product_id, score)` for each user's top `size` products by dot product.

    `users` and `products` must have a `features` column. The `(user_uid, product_id)` pairs in `exclude`
    are removed before top-k selection. If `decimals` is set, scores are rounded before comparison.
    Ties are broken by ascending product id.
    """
    products, metrics = materialize_with_metrics(
        products, count=F.count("*"), factors=F.max(F.size("features"))
    )
    user_count = users.count()
    factor_count = metrics["factors"] or 0
    product_values = metrics["count"] * factor_count
    shards = max(1, ceil(product_values / tile_values))
    ops_per_shard = user_count * product_values / shards
    cores = users.sparkSession.sparkContext.defaultParallelism
    min_blocks = max(
        user_count * factor_count / BLOCK_VALUES,
        ops_per_shard / MAX_TILE_WORK,
        min(cores, ops_per_shard / MIN_TILE_WORK),
    )
    blocks = max(1, ceil(min_blocks))

    users = users.select("user_uid", "features")
    products = products.select("product_id", "features")
    if shards > 1:
        products, max_norms = _shard_by_norm(products, shards)
    else:
        products = products.withColumn("shard", F.lit(0))
    if exclude is not None:
        exclude = _excluded_by_shard(exclude, products, shards)

    user_shards = users.withColumn("shard", F.lit(0))
    if shards > 1:
        first_shard_tiles = _deal(
            user_shards, products.filter(F.col("shard") == 0), exclude, blocks, 1
        )
        plan_scans = partial(_plan_shard_scans, size=size, reaches=max_norms)
        schema = f"user_uid string, features {dict(first_shard_tiles.dtypes)['features']}, {PLAN}"
        scan_plan = materialize_and_clean_shuffle(
            first_shard_tiles.mapInArrow(
                _make_tile_mapper(plan_scans, decimals), schema
            )
        )
        remaining_shards = F.explode(F.sequence(F.lit(1), "last")).alias("shard")
        user_shards = scan_plan.filter(F.col("last") > 0).select(
            "user_uid", "features", "floor", remaining_shards
        )
        products = products.filter(F.col("shard") > 0)

    # Products are replicated to every block. Spread the replication across tasks, even for a small catalogue.
    replication_tasks = min(
        get_parallelism(users.sparkSession), blocks * product_values // tile_values
    )
    if replication_tasks > shards:
        products = products.repartition(replication_tasks, "product_id")
    tiles = _deal(user_shards, products, exclude, blocks, shards)
    ranked = tiles.mapInArrow(
        _make_tile_mapper(partial(_rank_batch, size=size), decimals), RANKED
    )
    return (
        merge_lists(ranked.union(_first_shard_rankings(scan_plan)), size)
        if shards > 1
        else ranked
    )


def similar_products(
    products: DataFrame, candidates: DataFrame, size: int
) -> DataFrame:
    """Return `(product_id, rank, similar_id, similarity)` for each product's top candidates by cosine similarity.

    Self-matches are excluded. Similarity is rounded to nine decimals so that parallel vectors tie,
    and is 0 if either vector is all zeros.
    """

    def normalize(vectors: DataFrame) -> DataFrame:
        norm = F.nullif(F.sqrt(dot("features", "features")), F.lit(0.0))
        unit_vector = F.transform(
            "features", lambda value: F.coalesce(value / F.col("length"), F.lit(0.0))
        )
        with_norm = vectors.withColumn(
            "length", F.explode(F.array(norm))
        )  # Explode so the norm is computed once per row.
        return with_norm.select("product_id", unit_vector.alias("features"))

    queries = normalize(products).withColumn(
        "user_uid", F.col("product_id").cast("string")
    )
    self_pairs = queries.select("user_uid", "product_id")
    ranked = top_products(
        queries.drop("product_id"),
        normalize(candidates),
        size,
        exclude=self_pairs,
        decimals=9,
    )
    with_numeric_ids = ranked.withColumn("user_uid", F.col("user_uid").cast("bigint"))
    return with_numeric_ids.toDF("product_id", "rank", "similar_id", "similarity")


def rank_in_tiles(tiles: Tiles, size: int, decimals: int | None = None) -> DataFrame:
    """Return the top `size` products (right side) for each user (left side) within each tile."""

    def rank_tile(user_rows: pa.Table, product_rows: pa.Table) -> pa.Table:
        ranked = _map_user_batches(
            partial(_rank_batch, size=size),
            user_rows.to_batches(),
            product_rows.to_batches(),
            decimals,
        )
        return pa.Table.from_batches(ranked, RANKED_ROWS)

    return tiles.cogroup().applyInArrow(rank_tile, RANKED)


def merge_lists(ranked: DataFrame, size: int) -> DataFrame:
    """Merge rankings over disjoint product sets into one top-`size` list per user."""
    merged = top_per_key(
        ranked.drop("rank"), ["user_uid"], [F.desc("score"), "product_id"], size
    )
    return merged.select(ranked.columns)


def most_recommended(ranked: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequently recommended products, as an indicator of the model's popularity bias."""
    product_stats = ranked.groupBy("product_id").agg(
        F.count("*").alias("times_recommended"), F.avg("score").alias("avg_score")
    )
    return top_rows(product_stats, [F.desc("times_recommended"), "product_id"], limit)


def _shard_by_norm(products: DataFrame, shards: int) -> tuple[DataFrame, np.ndarray]:
    """Return products sharded by descending vector norm, and the maximum norm over each shard and all later ones."""
    with_norm = products.withColumn("length", F.sqrt(dot("features", "features")))
    partitioned = with_norm.repartitionByRange(shards, F.desc("length"), "product_id")
    sharded = materialize_and_clean_shuffle(
        partitioned.withColumn("shard", F.spark_partition_id())
    )
    max_norm_by_shard = dict(sharded.groupBy("shard").agg(F.max("length")).collect())
    max_norms = np.fmax.accumulate(
        [max_norm_by_shard.get(shard) or 0.0 for shard in reversed(range(shards))]
    )[::-1]
    return sharded.drop("length"), max_norms


def _first_shard_rankings(scan_plan: DataFrame) -> DataFrame:
    """Explode the first-shard top-k arrays from `_plan_shard_scans` into ranked rows."""
    exploded = scan_plan.select(
        "user_uid",
        F.posexplode(F.arrays_zip("best_ids", "best_scores")).alias("place", "entry"),
    )
    return exploded.select("user_uid", F.col("place") + 1, "entry.*")


def _excluded_by_shard(pairs: DataFrame, products: DataFrame, shards: int) -> DataFrame:
    """Group exclusions into `(user_uid, shard, excluded)` rows so that each array is bounded by the shard size."""
    pairs = pairs.select("user_uid", "product_id")
    if shards > 1:
        pairs = Lookup(products.select("product_id", "shard"), "product_id").join_to(
            pairs
        )
    else:
        pairs = pairs.withColumn("shard", F.lit(0))
    return pairs.groupBy("user_uid", "shard").agg(
        F.collect_list("product_id").alias("excluded")
    )


def _deal(
    visits: DataFrame,
    products: DataFrame,
    excluded: DataFrame | None,
    blocks: int,
    shards: int,
) -> DataFrame:
    """Build one partition per (block, shard) tile, with product rows sorted before user rows.

    `visits` has one row for each user and shard to be scored.
    """
    if excluded is not None:
        visits = visits.join(excluded, ["user_uid", "shard"], "left")
    first_tile = F.col("shard") * blocks
    users = visits.withColumns(
        {
            "tile": first_tile + F.pmod(F.hash("user_uid"), F.lit(blocks)),
            "is_user": F.lit(True),
        }
    )
    replicated_products = products.withColumn(
        "tile", F.explode(F.sequence(first_tile, first_tile + blocks - 1))
    )
    combined = users.unionByName(
        replicated_products.withColumn("is_user", F.lit(False)),
        allowMissingColumns=True,
    ).drop("shard")
    return combined.repartitionById(blocks * shards, "tile").sortWithinPartitions(
        "is_user"
    )


def _make_tile_mapper(
    shard_fn: ShardFunction, decimals: int | None
) -> Callable[[Batches], Batches]:
    """Return a `mapInArrow` function that applies `shard_fn` to one partition produced by `_deal`."""

    def map_partition(batches: Batches) -> Batches:
        batches, products = iter(batches), []
        for batch in batches:
            user_offset = batch["is_user"].false_count
            products.append(
                batch.slice(0, user_offset).select(["product_id", "features"])
            )
            if user_offset < len(batch):
                yield from _map_user_batches(
                    shard_fn,
                    chain([batch.slice(user_offset)], batches),
                    products,
                    decimals,
                )

    return map_partition


def _map_user_batches(
    shard_fn: ShardFunction,
    users: Iterable[pa.RecordBatch],
    products: list[pa.RecordBatch],
    decimals: int | None,
) -> Batches:
    """Apply `shard_fn` to batches of up to `BATCH_USERS` users. Clears `products` in place to free memory."""
    if not sum(map(len, products)):
        return
    ids = np.concatenate(
        [batch["product_id"].to_numpy(zero_copy_only=False) for batch in products]
    )
    vectors = np.concatenate(
        [as_native_matrix(batch["features"]) for batch in products if len(batch)]
    )
    products.clear()
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    shard = None
    for batch in users:
        for offset in range(0, len(batch), BATCH_USERS):
            user_batch = batch.slice(offset, BATCH_USERS)
            shard = shard or Shard(vectors, decimals, as_matrix(user_batch["features"]))
            yield shard_fn(user_batch, ids, shard)


def _top_k_in_shard(
    users: pa.RecordBatch, ids: np.ndarray, shard: Shard, size: int
) -> tuple[np.ndarray, np.ndarray]:
    excluded = np.empty(0, int), np.empty(0, int)
    if "excluded" in users.schema.names:
        excluded_ids, rows = flatten_lists(users["excluded"])
        columns = np.searchsorted(ids, excluded_ids).clip(max=len(ids) - 1)
        is_in_shard = ids[columns] == excluded_ids
        excluded = rows[is_in_shard], columns[is_in_shard]
    thresholds = (
        users["floor"].to_numpy()
        if "floor" in users.schema.names
        else np.full(len(users), -np.inf)
    )
    return shard.best(as_matrix(users["features"]), size, excluded, thresholds)


def _rank_batch(
    users: pa.RecordBatch, ids: np.ndarray, shard: Shard, size: int
) -> pa.RecordBatch:
    product_indices, scores = _top_k_in_shard(users, ids, shard, min(size, len(ids)))
    rows, positions = valid = np.nonzero(product_indices >= 0)
    columns = (
        users["user_uid"].take(rows),
        (positions + 1).astype(np.int32),
        ids[product_indices[valid]],
        scores[valid],
    )
    return pa.record_batch(list(columns), schema=RANKED_ROWS)


def _plan_shard_scans(
    users: pa.RecordBatch, ids: np.ndarray, shard: Shard, size: int, reaches: np.ndarray
) -> pa.RecordBatch:
    """Return each user's first-shard top k, the resulting score threshold (`floor`) and the `last` shard to scan.

    `reaches[i]` is the maximum product norm from shard `i` onward, used to prune shards that cannot meet the threshold.
    """
    product_indices, scores = _top_k_in_shard(
        users, ids, shard, min(size, len(ids) + 1)
    )
    thresholds, min_norms = shard.prospects(as_matrix(users["features"]), scores[:, -1])
    last_shards = np.searchsorted(-reaches[1:], -min_norms, side="right").astype(
        np.int32
    )
    is_valid = product_indices >= 0
    offsets = np.append(0, np.cumsum(is_valid.sum(axis=1))).astype(np.int32)
    columns = {
        "user_uid": users["user_uid"],
        "features": users["features"],
        "best_ids": pa.ListArray.from_arrays(
            offsets, pa.array(ids[product_indices[is_valid]], pa.int64())
        ),
        "best_scores": pa.ListArray.from_arrays(offsets, scores[is_valid]),
        "floor": thresholds,
        "last": last_shards,
    }
    return pa.RecordBatch.from_pydict(columns)
