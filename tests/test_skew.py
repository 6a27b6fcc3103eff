"""Tests for the skew-handling operators that distribute hot keys across tasks."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsense.operators import cross_sell, joins, ranking, tiles
from shelfsense.operators.factors import FactorModel
from shelfsense.sources import schemas
from tests.samples import table, tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("key")
    return spark.range(0, 6_000, 1, 6).select("id", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_plain_join(
    spark, skewed, large_tables, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    lookup_df = spark.range(0, 600, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("fact")
    )
    lookup = joins.Lookup(lookup_df, "key")
    joined_df = lookup.join_to(skewed, how)
    assert not lookup.is_small
    assert tuples(joined_df) == tuples(
        skewed.join(lookup_df, "key", how), *joined_df.columns
    )


@pytest.mark.parametrize("frequency", [None, "count"])
def test_large_lookup_keeps_hot_key_spread_across_partitions(
    skewed, large_tables, monkeypatch, frequency
):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    lookup = joins.Lookup(skewed.groupBy("key").count(), "key", frequency=frequency)
    hot_key_df = (
        lookup.join_to(skewed)
        .select("key", F.spark_partition_id().alias("task"))
        .filter("key = 0")
    )
    assert max(Counter(tuples(hot_key_df)).values()) < 400


def test_large_lookups_compute_their_input_once(spark, large_tables):
    def with_row_counter(df):
        def count_rows(batches):
            for batch in batches:
                row_counter.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    row_counter = spark.sparkContext.accumulator(0)
    ids_df = spark.range(1_000)
    products_df = ids_df.selectExpr(
        "id", "1 AS stock", "'Published' AS status", "'' AS title"
    )
    pairs_df = ids_df.selectExpr("id", "id % 3", "1D").toDF(
        schemas.SOURCE_PRODUCT_COL, schemas.TARGET_PRODUCT_COL, "interaction_weight"
    )
    assert (
        cross_sell.top_offers(with_row_counter(pairs_df), products_df).count() == 997
        and row_counter.value == 1_000
    )

    factors_df = ids_df.selectExpr(
        "id AS product_id", "string(id) AS user_uid", "array(2F) AS features"
    )
    model = FactorModel(factors_df.drop("product_id"), factors_df.drop("user_uid"))
    predictions_df = model.predict(
        with_row_counter(
            ids_df.selectExpr("string(id) AS user_uid", "id % 3 AS product_id", "id")
        )
    )
    assert (
        tuples(predictions_df.agg(F.sum("prediction"))) == [(4_000,)]
        and row_counter.value == 2_000
    )
    scans = re.findall(
        r"Scan ExistingRDD\[.*",
        predictions_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert sum(",id#" in scan for scan in scans) == 1


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    left_df = table(
        spark,
        [("big", n) for n in range(90)] + [("small", 1), ("lonely", 1)],
        "group string, a int",
    )
    right_rows = (
        [("big", n) for n in range(50)]
        + [("small", 2)]
        + [("idle", n) for n in range(30)]
    )
    right_df = table(spark, right_rows, "group string, b int")
    tiled = tiles.tile_groups(
        left_df,
        right_df,
        ["group"],
        left_id=["a"],
        right_id=["b"],
        left_rows=10,
        right_rows=10,
    )
    pairs = tuples(tiled.left.join(tiled.right, tiled.keys), "group", "a", "b", "tile")
    assert [row[:3] for row in pairs] == [
        ("big", a, b) for a in range(90) for b in range(50)
    ] + [("small", 1, 2)]
    assert max(Counter(row[3] for row in pairs).values()) < 400


def test_dense_index_is_contiguous_across_partitions_in_byte_order(spark, large_tables):
    keys = ["", "A", "a", "é", "😀", "～", *(f"k{n}" for n in range(200))]
    df = table(spark, [(key,) for key in keys * 2], "key string")
    expected = list(enumerate(sorted(keys, key=str.encode)))
    assert (
        tuples(ranking.dense_index(df, "key", "index").rows, "index", "key") == expected
    )


def test_top_per_key_applies_partial_limit_before_shuffle(skewed, capsys):
    ranking.top_per_key(skewed, ["key"], ["id"], 3).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("3, Partial")
