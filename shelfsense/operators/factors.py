"""Latent factor model that scores a pair by the dot product of its user and product vectors."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.functions.vectors import dot, zeros
from shelfsense.operators.joins import Lookup
from shelfsense.session import materialize


@dataclass(frozen=True)
class FactorModel:
    """Trained factors: `users` is `(user_uid, features)` and `products` is `(product_id, features)`.

    `losses` holds the training loss after each iteration, if the trainer reports it.
    """

    users: DataFrame
    products: DataFrame
    losses: tuple[float, ...] = ()

    def covering(self, matrix: DataFrame, num_factors: int) -> "FactorModel":
        """Return a copy with zero vectors for users and products in `matrix` that the model lacks."""

        def fill_missing(vectors: DataFrame, key: str) -> DataFrame:
            missing_keys = matrix.select(key).distinct().join(vectors, key, "left_anti")
            return vectors.unionByName(
                missing_keys.withColumn("features", zeros(num_factors))
            )

        return replace(
            self,
            users=fill_missing(self.users, "user_uid"),
            products=fill_missing(self.products, "product_id"),
        )

    def checkpointed(self) -> "FactorModel":
        """Return a materialized copy to avoid recomputing the factors on repeated reads."""
        return replace(
            self, users=materialize(self.users), products=materialize(self.products)
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `prediction` for each pair, or null if its user or product is missing from the model."""
        users = Lookup(self.users.withColumnRenamed("features", "taste"), "user_uid")
        products = Lookup(self.products, "product_id")
        if not (users.is_small and products.is_small):
            pairs = materialize(pairs)
        joined = products.join_to(
            users.join_to(pairs, "left"), "left", counted_in=pairs
        )
        return joined.select(
            *pairs.columns, dot("taste", "features").alias("prediction")
        )

    def as_table(self) -> DataFrame:
        """Combine the user and product factors into one `(side, entity, features)` table."""
        users = self.users.select(F.lit("user"), "user_uid", "features")
        products = self.products.select(
            F.lit("product"), F.col("product_id").cast("string"), "features"
        )
        return users.union(products).toDF("side", "entity", "features")

    @classmethod
    def from_table(cls, df: DataFrame) -> "FactorModel":
        """Build a model from the output of `as_table`."""
        users, products = (
            df.filter(F.col("side") == side) for side in ("user", "product")
        )
        return cls(
            users.select(F.col("entity").alias("user_uid"), "features"),
            products.select(
                F.col("entity").try_cast("bigint").alias("product_id"), "features"
            ),
        )
