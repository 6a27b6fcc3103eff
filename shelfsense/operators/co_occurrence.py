"""Product co-occurrence counts over each user's full interaction history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.operators.tiles import tiled_self_join
from shelfsense.session import materialize

TILE_ROWS = 1_000


def co_occurrence(interactions: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Count same-user interaction pairs for each pair of distinct products.

    Interactions are pre-aggregated by user and product and the counts multiplied, so a crawler's
    million visits to twelve products cost 66 multiplications. Users with many distinct products
    are split into tiles to limit skew in the self-join.
    """
    user_product_counts = materialize(
        interactions.filter(F.col("product_id").isNotNull())
        .groupBy("user_uid", "product_id")
        .count()
    )
    return (
        tiled_self_join(user_product_counts, ["user_uid"], ["product_id"], tile_rows)
        .filter(F.col("l.product_id") < F.col("r.product_id"))
        .groupBy(
            F.col("l.product_id").alias("product_l"),
            F.col("r.product_id").alias("product_r"),
        )
        .agg(F.sum(F.col("l.count") * F.col("r.count")).alias("co_count"))
    )
