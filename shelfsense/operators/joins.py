"""Skew-resistant joins using broadcasting and key salting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import ArrayType, StringType, StructField

from shelfsense.session import materialize, materialize_with_metrics

BROADCAST_LIMIT = "spark.shelfsense.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# A key is hot if it has more than 1/HOT_KEYS of the rows, so there are fewer than HOT_KEYS hot keys.
# Each gets one salt bucket per 1/SALTS of the rows. Keys with very few rows aren't worth salting.
HOT_KEYS = 10_000
SALTS = 20_000
MIN_HOT_ROWS = 100


class Lookup:
    """A materialized lookup table with one row per key that picks a join strategy by its size.

    It is broadcast if it fits `spark.shelfsense.broadcastBytes` and, if given, `broadcast_bytes`.
    Otherwise it uses a single shuffle join that salts the other side's hot keys and replicates
    only the lookup rows for those keys.

    If the table was aggregated from the other side, pass a `frequency` column to avoid recounting
    the keys; it is excluded from the join. Any `aggregates` are computed during materialization
    and stored in `figures`.
    """

    def __init__(
        self,
        rows: DataFrame,
        *keys: str,
        frequency: str | None = None,
        broadcast_bytes: int | None = None,
        **aggregates: Column,
    ):
        row_bytes = sum(
            (
                _estimate_field_bytes(field)
                for field in rows.schema
                if field.name != frequency
            ),
            F.lit(16),
        )
        size_metrics = {
            "rows_": F.count("*"),
            "bytes_": F.sum(row_bytes),
            "joined_": F.sum(frequency or F.lit(0)),
        }
        materialized, self.figures = materialize_with_metrics(
            rows, **size_metrics, **aggregates
        )
        self.count, size_bytes, self._joined_rows = (
            self.figures.pop(name) or 0 for name in size_metrics
        )
        self.rows = materialized.drop(frequency) if frequency else materialized
        self._frequencies = (
            materialized.select(*keys, F.col(frequency).alias("count"))
            if frequency
            else None
        )
        self.keys = list(keys)
        threshold = int(
            rows.sparkSession.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_BYTES))
        )
        self.is_small = size_bytes <= (
            threshold if broadcast_bytes is None else min(threshold, broadcast_bytes)
        )

    def join_to(
        self, rows: DataFrame, how: str = "inner", counted_in: DataFrame | None = None
    ) -> DataFrame:
        """Join `rows` to this table with an 'inner', 'left', 'left_semi' or 'left_anti' join.

        `rows` keeps its column order and is evaluated once. A large lookup without a `frequency`
        has to count the join keys, using `counted_in` (an upstream checkpoint of `rows`) if given
        and a new checkpoint otherwise.
        """
        if self.is_small:
            joined = rows.join(F.broadcast(self.rows), self.keys, how)
        elif self._frequencies is not None:
            joined = self._salted_join(rows, how, self._frequencies, self._joined_rows)
        else:
            if counted_in is None:
                rows = counted_in = materialize(rows)
            frequencies, metrics = materialize_with_metrics(
                counted_in.groupBy(self.keys).count(), joined=F.sum("count")
            )
            joined = self._salted_join(rows, how, frequencies, metrics["joined"] or 0)
        lookup_columns = [name for name in joined.columns if name not in rows.columns]
        return joined.select(*rows.columns, *lookup_columns)

    def _salted_join(
        self, rows: DataFrame, how: str, frequencies: DataFrame, total: int
    ) -> DataFrame:
        """Join with hot keys salted. They are broadcast as hashes to bound the broadcast size in bytes."""
        key_hash = F.xxhash64(*self.keys).alias("_key_hash")
        count = F.col("count")
        hot_keys = frequencies.where(
            count > max(total / HOT_KEYS, MIN_HOT_ROWS)
        ).groupBy(key_hash)
        hot_keys, metrics = materialize_with_metrics(
            hot_keys.agg(F.ceil(F.max(count) * SALTS / max(total, 1)).alias("_salts")),
            keys=F.count("*"),
        )
        if not metrics["keys"]:
            return rows.join(self.rows.hint("merge"), self.keys, how)

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            tagged = df.select("*", key_hash).join(
                F.broadcast(hot_keys), "_key_hash", "left"
            )
            return tagged.select(*df.columns, salt.alias("_salt"))

        num_salts = F.coalesce("_salts", F.lit(1))
        salted = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), num_salts))
        replicated = add_salt(self.rows, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def cogroup(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Cogroup two DataFrames by `keys`, re-aliasing `right` to avoid ambiguous columns if they share lineage."""
    return left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return 16 + F.coalesce(F.octet_length(field.name), F.lit(0)).cast("bigint")
    if isinstance(field.dataType, ArrayType):
        return 16 + 8 * F.coalesce(F.array_size(field.name), F.lit(0)).cast("bigint")
    return F.lit(8)
