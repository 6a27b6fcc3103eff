"""Scoring and evaluation queries for a previously trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.operators import catalog, evaluation, scoring, shortlists
from shelfsense.plans import homepage
from shelfsense.queries.common import (
    AVAILABLE_IDS,
    MODEL_TRAINED_AT,
    top_n_sql,
    load_model,
    build_study_matrix,
)
from shelfsense.queries.ratings import STUDY_PAIRS
from shelfsense.settings import LIST_SIZE
from shelfsense.sources.tables import read_table

_SCORE = "list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[])"
_RANK = "row_number() OVER (PARTITION BY user_uid ORDER BY score DESC, product_id)"
_ALL_SCORES_SQL = f"SELECT user_uid, product_id, {_SCORE} AS score FROM user_factors u, product_factors p"
_IDEAL_DCG = "list_sum([1 / log2(i + 1) FOR i IN range(1, least(relevant, 10) + 1)])"
_HELDOUT_SQL = f"""
    SELECT user_uid, product_id, rating,
        CASE WHEN u.features IS NOT NULL AND p.features IS NOT NULL THEN {_SCORE} END AS score
    FROM ({STUDY_PAIRS}) LEFT JOIN user_factors u USING (user_uid) LEFT JOIN product_factors p USING (product_id)
    WHERE first_seen >= {MODEL_TRAINED_AT}"""


def _predict_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    heldout_df = build_study_matrix(spark, data_dir).filter(
        F.col("first_seen") >= MODEL_TRAINED_AT
    )
    return load_model(spark, data_dir).predict(
        heldout_df.select("user_uid", "product_id", "rating")
    )


def model_top18(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 18 highest-scoring available products for each user."""
    return homepage.recommend(
        load_model(spark, data_dir), read_table(spark, data_dir, "products")
    )


MODEL_TOP18_SQL = f"""
    SELECT user_uid, {_RANK}::INT AS rank, product_id, score FROM ({_ALL_SCORES_SQL})
    WHERE product_id IN ({AVAILABLE_IDS}) QUALIFY rank <= 18"""


def approx_model_top18(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `model_top18` by scoring only a shortlist of candidates for each user."""
    model = load_model(spark, data_dir)
    candidates_df = catalog.filter_available(
        model.products, read_table(spark, data_dir, "products")
    )
    return shortlists.approximate_top_products(model.users, candidates_df, LIST_SIZE)


def model_most_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products that appear most often in users' top 10 recommendations."""
    model = load_model(spark, data_dir)
    return scoring.most_recommended(
        scoring.top_products(model.users, model.products, 10)
    )


MODEL_MOST_RECOMMENDED_SQL = top_n_sql(
    f"""SELECT product_id, count(*) AS times_recommended, avg(score) AS avg_score
    FROM (FROM ({_ALL_SCORES_SQL}) QUALIFY {_RANK} <= 10) GROUP BY 1""",
    "times_recommended DESC, product_id",
    20,
)


def model_rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE on held-out user-product pairs, first seen at or after the training cutoff."""
    return evaluation.rating_errors(_predict_heldout(spark, data_dir))


MODEL_RATING_ERRORS_SQL = f"""
    SELECT count(*) AS heldout_pairs, count(score) AS scored_pairs,
        sqrt(avg(pow(score - rating, 2))) AS rmse, avg(abs(score - rating)) AS mae
    FROM ({_HELDOUT_SQL})"""


def model_heldout_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10, MAP@10 and NDCG@10, ranking only the held-out pairs."""
    return evaluation.heldout_ranking(_predict_heldout(spark, data_dir))


MODEL_HELDOUT_RANKING_SQL = f"""
    WITH counted AS (SELECT *, count(*) FILTER (rating > 0) OVER (PARTITION BY user_uid) AS relevant
                     FROM ({_HELDOUT_SQL})),
    listed AS (SELECT *, {_RANK} AS place, (rating > 0)::INT AS hit FROM counted
               WHERE score IS NOT NULL AND relevant > 0 QUALIFY place <= 10),
    per_user AS (
        SELECT user_uid, sum(hit) / 10 AS precision, sum(hit * so_far / place) / least(relevant, 10) AS ap,
            sum(hit / log2(place + 1)) / {_IDEAL_DCG} AS ndcg
        FROM (SELECT *, sum(hit) OVER (PARTITION BY user_uid ORDER BY place) AS so_far FROM listed)
        GROUP BY user_uid, relevant)
    SELECT count(*) AS users, avg(precision) AS precision_10, avg(ap) AS map_10, avg(ndcg) AS ndcg_10
    FROM per_user"""


def model_catalog_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics and their composite score over all products a user had not seen at training time."""
    model = load_model(spark, data_dir)
    interactions_df = read_table(spark, data_dir, "interactions")
    pairs_df = evaluation.build_evaluation_pairs(
        interactions_df, model, MODEL_TRAINED_AT
    )
    return evaluation.CatalogRanking(pairs_df).evaluate(model)


MODEL_CATALOG_RANKING_SQL = f"""
    WITH met AS (SELECT user_uid, product_id, min(created) >= {MODEL_TRAINED_AT} AS is_later
                 FROM interactions GROUP BY ALL),
    ranked AS (
        SELECT user_uid, {_RANK} AS place, coalesce(is_later, false)::INT AS hit
        FROM ({_ALL_SCORES_SQL}) LEFT JOIN met USING (user_uid, product_id) WHERE is_later IS NOT false),
    running AS (
        SELECT *, sum(hit) OVER (PARTITION BY user_uid ORDER BY place) AS so_far,
            sum(hit) OVER (PARTITION BY user_uid)::BIGINT AS relevant,
            sum(1 - hit) OVER (PARTITION BY user_uid) AS irrelevant,
            coalesce(sum(1 - hit) FILTER (place > 10) OVER (PARTITION BY user_uid), 0) AS unlisted
        FROM ranked),
    per_user AS (
        SELECT user_uid, sum(hit) FILTER (place <= 5) / 5 AS p5, sum(hit) FILTER (place <= 10) / 10 AS p10,
            sum(hit * CASE WHEN place <= 10 THEN irrelevant - (place - so_far) ELSE unlisted / 2 END)
                / (relevant * irrelevant) AS auc,
            sum(hit * so_far / place) FILTER (place <= 10) / least(relevant, 10) AS ap,
            sum(hit / log2(place + 1)) FILTER (place <= 10) / {_IDEAL_DCG} AS ndcg
        FROM running WHERE relevant > 0 AND irrelevant > 0 GROUP BY user_uid, relevant, irrelevant)
    SELECT count(*) AS users, avg(p5) AS precision_5, avg(p10) AS precision_10, avg(auc) AS auc_10,
        avg(ap) AS map_10, avg(ndcg) AS ndcg_10,
        0.25 * precision_10 + 0.2 * (precision_5 + auc_10 + map_10) + 0.15 * ndcg_10 AS composite
    FROM per_user"""
