"""Compute the connected components of an edge list by alternating star contraction and pointer jumping."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.llm.frames import lookup_from_counts
from shelfsense.operators.joins import Lookup
from shelfsense.session import materialize_with_metrics

EDGES_PER_TASK = 250_000


def connected_components(
    edge_list: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `id` and `component`, the smallest reachable id, for every node connected to a smaller id.

    `edge_list` has two integer id columns. Each iteration hash-partitions the edges by their larger
    endpoint into buckets of about `links_per_task`, contracts each bucket's components to stars, and
    then redirects every edge to the smallest parent of its smaller endpoint. The edge count never
    grows, the number of iterations is logarithmic, and a very large star stays spread across all buckets.
    """
    endpoints = edge_list.toDF("one", "other")
    edges = endpoints.select(
        F.greatest("one", "other").alias("id"),
        F.least("one", "other").alias("component"),
    )
    edges, metrics = materialize_with_metrics(edges, links=F.count("*"))
    # Initially one id may be the larger endpoint of many edges, so hash both endpoints to avoid skew.
    bucket_keys = ["id", "component"]
    while metrics["links"]:
        bucket = F.pmod(
            F.xxhash64(*bucket_keys),
            F.lit(math.ceil(metrics["links"] / links_per_task)),
        )
        contracted = (
            edges.withColumn("share", bucket)
            .groupBy("share")
            .applyInArrow(_contract_to_stars, "id long, component long")
        )
        stars, metrics = materialize_with_metrics(contracted, links=F.count("*"))
        unresolved = _find_unresolved_nodes(stars)
        if not unresolved.count:
            return stars
        edges = unresolved.join_to(stars, "left").select(
            "id", F.coalesce("parent", "component").alias("component")
        )
        bucket_keys = ["id"]
    return edges


def _find_unresolved_nodes(stars: DataFrame) -> Lookup:
    """Return nodes with multiple parents, or a parent and children, as `component` with their smallest `parent`."""
    endpoints = stars.toDF("component", "parent").union(
        stars.select("component", F.lit(None))
    )
    node_stats = endpoints.groupBy("component").agg(
        F.min("parent").alias("parent"), F.count("*").alias("members")
    )
    return lookup_from_counts(
        node_stats.filter(F.col("parent").isNotNull() & (F.col("members") > 1)),
        "component",
    )


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Link every non-root node to the smallest id in its connected component within `edges`."""
    ids, endpoints = np.unique(
        np.append(edges["id"].to_numpy(), edges["component"].to_numpy()),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(ids))
    return pa.table({"id": ids[has_parent], "component": ids[roots[has_parent]]})
