"""Skew handling for joins and cogroups: split large groups into tiles that run as separate tasks.

A large group's left rows are hashed to the rows of a grid and its right rows to the columns. Each
left-right pair lands in exactly one tile of the grid, so the work is distributed without losing pairs.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from shelfsense.operators.joins import Lookup, cogroup
from shelfsense.session import get_parallelism


class Tiles(NamedTuple):
    """Two DataFrames co-partitioned by the `keys` that identify a tile."""

    left: DataFrame
    right: DataFrame
    keys: list[str]

    def cogroup(self) -> PandasCogroupedOps:
        """Cogroup both sides by tile, for a function that takes them as two tables."""
        return cogroup(self.left, self.right, *self.keys)


def tile_groups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_id: Sequence[str],
    right_id: Sequence[str],
    left_rows: int,
    right_rows: int,
) -> Tiles:
    """Split the groups defined by `keys` into tiles of at most roughly `left_rows` by `right_rows` rows.

    `left_id` and `right_id` identify rows within a group. If any group is split, both DataFrames
    get a `tile` column. Both are scanned twice, first to compute the group sizes.
    """
    if left is right:
        side_flags = left.select(*keys, F.lit(1), F.lit(1))
    else:
        side_flags = left.select(*keys, F.lit(1), F.lit(0)).union(
            right.select(*keys, F.lit(0), F.lit(1))
        )
    grid_sizes = (
        side_flags.toDF(*keys, "is_left", "is_right")
        .groupBy(*keys)
        .agg(
            F.ceil(F.sum("is_left") / left_rows).alias("left_parts"),
            F.ceil(F.sum("is_right") / right_rows).alias("right_parts"),
            F.count("*").alias("members"),
        )
    )
    large_groups = Lookup(
        grid_sizes.where(F.greatest("left_parts", "right_parts") > 1),
        *keys,
        frequency="members",
    )
    if large_groups.count:
        left_parts = F.greatest("left_parts", F.lit(1))
        right_parts = F.greatest("right_parts", F.lit(1))
        row_start = F.pmod(F.xxhash64(*left_id), left_parts) * right_parts
        grid_column = F.pmod(F.xxhash64(*right_id), right_parts)
        row_tiles = F.sequence(row_start, row_start + right_parts - 1)
        column_tiles = F.sequence(
            grid_column, grid_column + (left_parts - 1) * right_parts, right_parts
        )
        left = large_groups.join_to(left, "left").select(
            *left.columns, F.explode(row_tiles).alias("tile")
        )
        right = large_groups.join_to(right, "left").select(
            *right.columns, F.explode(column_tiles).alias("tile")
        )
        keys = [*keys, "tile"]

    # Work per tile is quadratic in its rows, so use full parallelism even for small inputs.
    num_partitions = get_parallelism(left.sparkSession)
    return Tiles(
        left.repartition(num_partitions, *keys),
        right.repartition(num_partitions, *keys),
        list(keys),
    )


def tiled_self_join(
    df: DataFrame, keys: Sequence[str], row_id: Sequence[str], tile_rows: int
) -> DataFrame:
    """Self-join `df` on `keys`, aliased `l` and `r`. Both sides reuse one shuffle unless a group is split."""
    tiles = tile_groups(
        df,
        df,
        keys,
        left_id=row_id,
        right_id=row_id,
        left_rows=tile_rows,
        right_rows=tile_rows,
    )
    return tiles.left.alias("l").join(tiles.right.alias("r").hint("merge"), tiles.keys)
