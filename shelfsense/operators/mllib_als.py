"""Wrapper around MLlib's implicit-feedback ALS, for results comparable with other MLlib models.

MLlib keeps all entries of a product in one block, so prefer `als` when the data is skewed by product.
"""

import logging
from math import ceil

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.operators.factors import FactorModel
from shelfsense.operators.ranking import dense_index
from shelfsense.session import materialize, materialize_with_metrics
from shelfsense.settings import STUDY_MODEL, AlsSettings

log = logging.getLogger(__name__)

BLOCK_ENTRIES = 1_000_000


def fit(
    ratings: DataFrame, settings: AlsSettings = STUDY_MODEL, least_rating: float = 1e-30
) -> FactorModel:
    """Train on `(user_uid, product_id, rating)`. Keys without a positive rating get zero vectors.

    MLlib scales the regularization of each vector by its number of ratings. It stores ratings as
    32-bit floats, where tiny values would underflow to "no preference", so positive ratings are
    clamped to at least `least_rating`. Their confidence remains 1 within floating-point precision.
    """
    ratings = materialize(ratings)
    clamped_rating = F.greatest("rating", F.lit(least_rating)).alias("rating")
    positive = ratings.filter(F.col("rating") > 0).select(
        "user_uid", "product_id", clamped_rating
    )
    # MLlib only accepts 32-bit ids, so map users and products to dense indexes.
    users = dense_index(positive, "user_uid", "user")
    products = dense_index(positive, "product_id", "item")
    indexed = users.join_to(products.join_to(positive)).select("user", "item", "rating")
    entries, metrics = materialize_with_metrics(indexed, count=F.count("*"))

    num_entries = metrics["count"]
    log.info("training %s with MLlib on %d entries", settings, num_entries)
    if num_entries:
        parallelism = ratings.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(parallelism, ceil(num_entries / BLOCK_ENTRIES))
        als_model = ALS(
            rank=settings.factors,
            maxIter=settings.iterations,
            alpha=float(settings.alpha),
            regParam=settings.regularization,
            seed=settings.seed,
            implicitPrefs=True,
            nonnegative=settings.nonnegative,
            numUserBlocks=num_blocks,
            numItemBlocks=num_blocks,
        ).fit(entries)
        user_vectors = als_model.userFactors
        product_vectors = als_model.itemFactors
    else:
        user_vectors = product_vectors = entries.select(
            "user", F.array().cast("array<float>")
        )

    model = FactorModel(
        users.rows.join(user_vectors.toDF("user", "features"), "user").drop("user"),
        products.rows.join(product_vectors.toDF("item", "features"), "item").drop(
            "item"
        ),
    )
    return model.covering(ratings, settings.factors)
