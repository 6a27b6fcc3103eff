"""Approximate top-k products per user, for catalogues too large to score exhaustively.

Users with similar vector directions prefer the same products. All users are clustered, and each is
scored only against their cluster's candidate shortlist. A product is shortlisted if its mean score across
the cluster, plus a multiple of that score's standard deviation, reaches the k-th highest score for the
cluster centroid. Shortlist size therefore grows with within-cluster variance; for vectors with no
cluster structure, it grows to the whole catalogue.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.functions.vectors import as_matrix
from shelfsense.operators import scoring
from shelfsense.operators.tiles import tile_groups
from shelfsense.session import materialize, materialize_with_metrics, get_parallelism
from shelfsense.sources.tables import records_to_df

SHORTLIST_BATCH = 256


def approximate_top_products(
    users: DataFrame,
    products: DataFrame,
    size: int,
    *,
    deviations: float = 2.0,
    clusters: int | None = None,
    iterations: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Approximate `scoring.top_products`. Some top products may be missed, but lists are full-length and scores exact.

    Increasing `deviations` improves recall at the cost of longer shortlists. K-means makes up to `iterations`
    passes over all users. `clusters` defaults to the square root of the user count. Each cluster's mean and
    variance vectors are collected to the driver and sent to every task.
    """
    # Repartition because comparing each user with every centroid is expensive relative to the row size.
    users, user_metrics = materialize_with_metrics(
        users.repartition(get_parallelism(users.sparkSession), "user_uid"),
        count=F.count("*"),
    )
    products, product_metrics = materialize_with_metrics(products, count=F.count("*"))
    if not (user_metrics["count"] and product_metrics["count"]):
        return records_to_df(users.sparkSession, [], scoring.RANKED)

    clustered_users = _cluster_users(
        users, max(2, clusters or ceil(sqrt(user_metrics["count"]))), iterations, seed
    )
    shortlists = materialize(
        _build_shortlists(
            products,
            _compute_cluster_stats(clustered_users, products, size),
            deviations,
        )
    )
    tile_rows = scoring.TILE_VALUES // (len(products.first()["features"]) + 4 * size)
    tiles = tile_groups(
        clustered_users.drop("direction"),
        shortlists,
        ["cluster"],
        left_id=["user_uid"],
        right_id=["product_id"],
        left_rows=tile_rows,
        right_rows=tile_rows,
    )
    ranked = scoring.rank_in_tiles(tiles, size)
    return scoring.merge_lists(ranked, size) if "tile" in tiles.keys else ranked


def _cluster_users(
    users: DataFrame, clusters: int, iterations: int, seed: int
) -> DataFrame:
    """Add each user's unit vector (`direction`) and k-means `cluster`. A user's norm does not affect their ranking."""
    vectors = users.withColumn("vector", array_to_vector("features"))
    normalized = Normalizer(inputCol="vector", outputCol="direction").transform(vectors)
    k_means = KMeans(
        k=clusters,
        featuresCol="direction",
        predictionCol="cluster",
        initMode="random",
        maxIter=iterations,
        seed=seed,
    )
    clustered_users = k_means.fit(normalized).transform(normalized)
    return materialize(
        clustered_users.select("user_uid", "features", "direction", "cluster")
    )


def _compute_cluster_stats(
    clustered_users: DataFrame, products: DataFrame, size: int
) -> pa.Table:
    """Collect each cluster's `mean`, `variance` and threshold (`bar`), the lowest score in its centroid's top k."""
    moments = (
        Summarizer.metrics("mean", "variance")
        .summary(F.col("direction"))
        .alias("moments")
    )
    moment_cols = (
        vector_to_array(F.col(f"moments.{name}")).alias(name)
        for name in ("mean", "variance")
    )
    cluster_stats = materialize(
        clustered_users.groupBy("cluster").agg(moments).select("cluster", *moment_cols)
    )
    centroids = cluster_stats.select(F.col("cluster").cast("string"), "mean").toDF(
        "user_uid", "features"
    )
    ranked = scoring.top_products(centroids, products, size)
    thresholds = ranked.groupBy(F.col("user_uid").cast("int").alias("cluster")).agg(
        F.min("score").alias("bar")
    )
    return cluster_stats.join(thresholds, "cluster").toArrow()


def _build_shortlists(
    products: DataFrame, cluster_stats: pa.Table, deviations: float
) -> DataFrame:
    cluster_ids = cluster_stats["cluster"].to_numpy()
    thresholds = cluster_stats["bar"].to_numpy()
    means = as_matrix(cluster_stats["mean"]).T
    variances = as_matrix(cluster_stats["variance"]).T
    relaxed_thresholds = thresholds - 1e-9 * (np.abs(thresholds).max() + 1e-9)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), SHORTLIST_BATCH):
                product_batch = batch.slice(offset, SHORTLIST_BATCH)
                features = as_matrix(product_batch["features"])
                rows, columns = np.nonzero(
                    features @ means + deviations * np.sqrt(features**2 @ variances)
                    >= relaxed_thresholds
                )
                list_offsets = np.searchsorted(
                    rows, np.arange(len(product_batch) + 1)
                ).astype(np.int32)
                yield product_batch.append_column(
                    "clusters",
                    pa.ListArray.from_arrays(list_offsets, cluster_ids[columns]),
                )

    vectors = products.select("product_id", "features")
    assigned = vectors.mapInArrow(
        assign_clusters, f"{vectors.schema.toDDL()}, clusters array<int>"
    )
    return assigned.select(
        "product_id", "features", F.explode("clusters").alias("cluster")
    )
