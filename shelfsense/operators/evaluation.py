"""Rating and ranking metrics for evaluating a model on held-out interactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.operators import scoring
from shelfsense.operators.factors import FactorModel
from shelfsense.operators.joins import Lookup
from shelfsense.operators.ranking import top_per_key
from shelfsense.session import materialize, materialize_with_metrics

CUTOFF = 10

# Weight of each metric in the composite score used to compare models.
COMPOSITE_WEIGHTS = {
    "precision_5": 0.20,
    "precision_10": 0.25,
    "auc_10": 0.20,
    "map_10": 0.20,
    "ndcg_10": 0.15,
}
METRICS_SCHEMA = ", ".join(
    f"{name} double" for name in [*COMPOSITE_WEIGHTS, "composite"]
)


def rating_errors(predictions: DataFrame) -> DataFrame:
    """Compute RMSE and MAE of `prediction` against `rating`, ignoring null predictions."""
    error = F.col("prediction") - F.col("rating")
    return predictions.agg(
        F.count("*").alias("heldout_pairs"),
        F.count("prediction").alias("scored_pairs"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def heldout_ranking(predictions: DataFrame) -> DataFrame:
    """Compute precision, MAP and NDCG, ranking only each user's held-out pairs.

    A pair with a positive `rating` is relevant. Nearly all ranked pairs are relevant, so these
    metrics are optimistic; use `CatalogRanking` for a stricter evaluation.
    """
    predictions = materialize(predictions)
    is_relevant = F.col("rating") > 0
    scored = predictions.filter(F.col("prediction").isNotNull())
    top_k = top_per_key(
        scored, ["user_uid"], [F.desc("prediction"), "product_id"], CUTOFF
    )
    relevant_counts = (
        predictions.filter(is_relevant)
        .groupBy("user_uid")
        .agg(F.count("*").alias("relevant"))
    )
    user_hits = top_k.groupBy("user_uid").agg(
        _hit_ranks(F.when(is_relevant, F.col("rank")))
    )
    return user_hits.join(relevant_counts, "user_uid").agg(
        F.count("*").alias("users"),
        F.avg(_precision(CUTOFF)).alias("precision_10"),
        F.avg(_average_precision()).alias("map_10"),
        F.avg(_ndcg()).alias("ndcg_10"),
    )


def build_evaluation_pairs(
    interactions: DataFrame, model: FactorModel, trained_at: int
) -> DataFrame:
    """Return the pairs the model can score, flagging those first seen after training as `is_relevant`."""
    pairs = materialize(
        interactions.filter(F.col("product_id").isNotNull())
        .groupBy("user_uid", "product_id")
        .agg((F.min("created") >= trained_at).alias("is_relevant"))
    )
    scorable = pairs
    for key, vectors in (("product_id", model.products), ("user_uid", model.users)):
        scorable = Lookup(vectors.select(key), key).join_to(
            scorable, "left_semi", counted_in=pairs
        )
    return scorable


class CatalogRanking:
    """Evaluates top-k recommendations by ranking all products a user hasn't interacted with yet.

    Built once from `(user_uid, product_id, is_relevant)` and reusable across models. Pairs that
    aren't relevant are those seen during training.
    """

    def __init__(self, pairs: DataFrame):
        self.pairs = materialize(pairs.select("user_uid", "product_id", "is_relevant"))
        counts = self.pairs.groupBy("user_uid").agg(
            F.count_if("is_relevant").alias("relevant"), F.count("*").alias("met")
        )
        self.users = materialize(counts.filter(F.col("relevant") > 0))

    def evaluate(self, model: FactorModel) -> DataFrame:
        """Return one row with the number of `users` evaluated, their mean metrics and the `composite`.

        The model must have a vector for every user and product in the pairs. Users who have
        interacted with every product are excluded.
        """
        products, catalog_metrics = materialize_with_metrics(
            model.products, size=F.count("*")
        )
        users = self.users.withColumn(
            "irrelevant", catalog_metrics["size"] - F.col("met")
        )
        users = users.filter(F.col("irrelevant") > 0)
        user_vectors = materialize(model.users.join(users, "user_uid", "left_semi"))
        train_pairs = self.pairs.filter(~F.col("is_relevant"))
        ranked = scoring.top_products(
            user_vectors, products, CUTOFF, exclude=train_pairs
        )
        hits = ranked.join(
            self.pairs.filter("is_relevant"), ["user_uid", "product_id"], "left_semi"
        )
        user_hits = users.join(
            hits.groupBy("user_uid").agg(_hit_ranks(F.col("rank"))), "user_uid", "left"
        )
        means = user_hits.withColumn(
            "places", F.coalesce("places", F.array().cast("array<int>"))
        ).agg(
            F.count("*").alias("users"),
            F.avg(_precision(5)).alias("precision_5"),
            F.avg(_precision(CUTOFF)).alias("precision_10"),
            F.avg(_auc()).alias("auc_10"),
            F.avg(_average_precision()).alias("map_10"),
            F.avg(_ndcg()).alias("ndcg_10"),
        )
        composite = sum(
            F.col(name) * weight for name, weight in COMPOSITE_WEIGHTS.items()
        )
        return means.withColumn("composite", composite)


def _hit_ranks(rank: Column) -> Column:
    """Collect a user's hit ranks into the sorted `places` array used by all metrics below."""
    return F.sort_array(F.collect_list(rank)).alias("places")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _max_hits() -> Column:
    return F.least("relevant", F.lit(CUTOFF))


def _precision(cutoff: int) -> Column:
    return F.size(F.filter("places", lambda rank: rank <= cutoff)) / cutoff


def _average_precision() -> Column:
    return (
        _array_sum(
            F.transform("places", lambda rank, prior_hits: (prior_hits + 1) / rank)
        )
        / _max_hits()
    )


def _ndcg() -> Column:
    def dcg(ranks: Column | str) -> Column:
        return _array_sum(F.transform(ranks, lambda rank: 1 / F.log2(rank + 1)))

    return dcg("places") / dcg(F.sequence(F.lit(1), _max_hits()))


def _auc() -> Column:
    """Return the fraction of correctly ordered (relevant, irrelevant) pairs; half credit if both miss the cutoff."""
    relevant = F.col("relevant")
    irrelevant = F.col("irrelevant")
    hits = F.size("places")
    concordant = _array_sum(
        F.transform(
            "places", lambda rank, prior_hits: irrelevant - (rank - 1 - prior_hits)
        )
    )
    false_positives = F.least(relevant + irrelevant, F.lit(CUTOFF)) - hits
    return (concordant + (relevant - hits) * (irrelevant - false_positives) / 2) / (
        relevant * irrelevant
    )
