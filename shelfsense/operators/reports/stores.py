"""Coverage and staleness reports for published recommendation lists."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.functions.measures import percent
from shelfsense.operators import catalog
from shelfsense.operators.joins import Lookup


def homepage_coverage(
    interactions: DataFrame, store: DataFrame, as_of: int
) -> DataFrame:
    """Count users and interactions by personalized list `state`: 'current', 'expired' or 'none'.

    Users without a current list fall back to the global list. The unpartitioned window covers at most three rows.
    """
    user_counts = interactions.groupBy(F.col("user_uid").alias("list_key")).count()
    expiry = F.col("expires_at")
    state = (
        F.when(expiry > as_of, "current")
        .when(expiry <= as_of, "expired")
        .otherwise("none")
    )
    state_counts = (
        user_counts.join(store, "list_key", "left")
        .groupBy(state.alias("state"))
        .agg(
            F.count("*").alias("user_count"), F.sum("count").alias("total_interactions")
        )
    )
    return state_counts.withColumn(
        "user_pct",
        percent("user_count", F.sum("user_count").over(Window.partitionBy())),
    )


def stale_lists(stores: Mapping[str, DataFrame], products: DataFrame) -> DataFrame:
    """Return lists containing unavailable products, with the number of such products and the rank of the first.

    The first column of each store must be its key. A large result indicates that the lists need republishing.
    """
    product_ids = F.from_json("list_json", "array<bigint>")
    entries = [
        store.select(
            F.lit(name).alias("store"),
            F.col(store.columns[0]).cast("string").alias("list_key"),
            F.posexplode(product_ids).alias("place", "product_id"),
        )
        for name, store in stores.items()
    ]
    available_products = Lookup(
        catalog.available(products).select("product_id"), "product_id"
    )
    return (
        available_products.join_to(reduce(DataFrame.union, entries), "left_anti")
        .groupBy("store", "list_key")
        .agg(
            F.count("*").alias("unavailable_products"),
            (F.min("place") + 1).alias("first_rank"),
        )
    )
