"""Weighting, indexing, profiling and splitting of the sparse user-product matrix in long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.operators.distributions import exact_percentiles
from shelfsense.operators.joins import Lookup
from shelfsense.operators.ranking import dense_index
from shelfsense.session import materialize
from shelfsense.settings import BM25_B, BM25_K1

QUARTILES = (0, 25, 50, 75, 100)
PROFILE_SCHEMA = (
    "users bigint, products bigint, entries bigint, density double, "
    + ", ".join(f"p{pct} double" for pct in QUARTILES)
)


def bm25(matrix: DataFrame, k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """Add a BM25 `weight` to each rating, with products as documents and users as terms.

    This downweights very active users and very popular products. Users who interacted with at
    least half of all products carry no signal and get weight 0. Bots are expected to have been
    removed, which bounds the number of entries per user.
    """
    matrix = matrix.select("user_uid", "product_id", "rating")
    totals = matrix.groupBy("product_id").agg(
        F.sum("rating").alias("length"), F.count("*").alias("entries")
    )
    doc_lengths = Lookup(
        totals, "product_id", frequency="entries", mean_length=F.avg("length")
    )
    mean_length = doc_lengths.figures["mean_length"] or 1.0

    rating = F.col("rating")
    doc_freq = F.col("breadth")
    idf = F.greatest(
        F.ln((doc_lengths.count - doc_freq + 0.5) / (doc_freq + 0.5)), F.lit(0.0)
    )
    length_norm = 1 - b + b * F.col("length") / mean_length
    weight = F.when(
        rating > 0, idf * rating * (k1 + 1) / (k1 * length_norm + rating)
    ).otherwise(0.0)
    with_stats = doc_lengths.join_to(matrix).withColumn(
        "breadth", F.count("*").over(Window.partitionBy("user_uid"))
    )
    return with_stats.select(*matrix.columns, weight.alias("weight"))


def with_indexes(matrix: DataFrame) -> DataFrame:
    """Add zero-based `user_index` and `product_index` columns, assigned in ascending key order."""
    matrix = materialize(matrix)
    users = dense_index(matrix, "user_uid", "user_index")
    products = dense_index(matrix, "product_id", "product_index")
    return users.join_to(products.join_to(matrix))


def shape(matrix: DataFrame) -> dict[str, int]:
    """Count the `users`, `products` and `entries` in the matrix."""
    counts = matrix.agg(
        F.countDistinct("user_uid").alias("users"),
        F.countDistinct("product_id").alias("products"),
        F.count("*").alias("entries"),
    )
    return counts.first().asDict()


def profile(weights: DataFrame) -> dict[str, float | None]:
    """Return the shape, density and exact weight quartiles, keyed as in `PROFILE_SCHEMA`."""
    weights = materialize(weights)
    counts = shape(weights)
    num_cells = counts["users"] * counts["products"]
    quartiles = exact_percentiles(weights, "weight", [pct / 100 for pct in QUARTILES])
    return {
        **counts,
        "density": counts["entries"] / num_cells if num_cells else None,
        **{f"p{pct}": value for pct, value in zip(QUARTILES, quartiles)},
    }


def approximate_percentiles(
    weights: DataFrame, percentiles: Sequence[int] = QUARTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate weight percentiles in one pass, with a rank error of at most `entries / accuracy`.

    The minimum and maximum weights are exact.
    """
    stats = weights.agg(
        F.count("*").alias("entries"),
        F.min("weight").alias("least"),
        F.max("weight").alias("greatest"),
        F.percentile_approx(
            "weight", [pct / 100 for pct in percentiles], accuracy
        ).alias("estimates"),
    )
    pct = F.col("pct")
    weight = F.when(pct == 0, F.col("least")).when(pct == 100, F.col("greatest"))
    return stats.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    ).select(
        "pct", "entries", weight.otherwise(F.get("estimates", "place")).alias("weight")
    )


def with_split(
    matrix: DataFrame, test_share: float = 0.2, seed: int = 123
) -> DataFrame:
    """Add a `split` column that assigns each entry to 'train' or 'test'.

    The assignment hashes the entry's keys, so unlike `randomSplit` it is deterministic across
    repartitioning and task retries.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(seed), "user_uid", "product_id"), F.lit(2**32)) / 2**32
    )
    return matrix.withColumn(
        "split", F.when(hash_fraction < test_share, "test").otherwise("train")
    )


def train_split(matrix: DataFrame) -> DataFrame:
    """Return the entries that `with_split` assigned to the training set."""
    return matrix.filter(F.col("split") == "train")


def heldout_split(matrix: DataFrame) -> DataFrame:
    """Return the entries that `with_split` assigned to the test set."""
    return matrix.filter(F.col("split") == "test")
