"""Top-N queries, deduplication and global indexing without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.operators.joins import Lookup
from shelfsense.session import materialize

Order = Sequence[Column | str]


def by_score(score_col: str, tiebreak_col: str) -> Order:
    """Order by descending score, rounded so floating-point noise in distributed sums can't break ties."""
    return [F.round(score_col, 9).desc(), F.asc(tiebreak_col)]


def top_rows(
    df: DataFrame, order: Order, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `limit` rows, ranked from 1. The limit is applied before the unpartitioned window."""
    top_n = df.orderBy(*order).limit(limit)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def most_frequent_keys(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the `limit` most frequent non-null values of `key`, breaking ties by ascending key."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    return counts.orderBy(F.desc("count"), key).limit(limit).select(key)


def filter_to_top_keys(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Filter to the `most_frequent_keys`, so expensive metrics are computed for those keys only."""
    return df.join(F.broadcast(most_frequent_keys(df, key, limit)), key, "left_semi")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `limit` rows per key, ranked from 1.

    Spark applies the limit in every task before the shuffle, so hot keys shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order`. Each task shuffles only one row per key."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def with_preceding_total(
    df: DataFrame, order: Column, amount: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of `amount` over `order`, which must have no ties.

    Rows are range-partitioned. Each partition computes a local running sum, offset by the total
    of the preceding partitions, so only one value per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(order).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offsets = F.from_json(
        F.lit(str(list(accumulate(ordered_totals, initial=0)))), "array<bigint>"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum(amount).over(window), F.lit(0))
    return partitioned.withColumn(
        output_col, F.get(offsets, F.col("_range")) + local_sum
    ).drop("_range")


def dense_index(df: DataFrame, key: str, output_col: str) -> Lookup:
    """Build a lookup that maps the distinct values of `key` to zero-based indexes in ascending order."""
    indexed = with_preceding_total(
        df.groupBy(key).count(), F.asc(key), F.lit(1), output_col
    )
    return Lookup(indexed, key, frequency="count")
