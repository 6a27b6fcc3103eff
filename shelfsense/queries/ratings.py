"""Queries that transform interactions into ratings and the weighted training matrix."""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators import matrix, ratings
from shelfsense.queries.bots import BOT_FREE_INTERACTIONS_SQL
from shelfsense.queries.common import (
    ACTION_WEIGHT,
    AS_OF,
    AVAILABLE_IDS,
    KNOWN_ACTIONS,
    top_n_sql,
    humans,
    build_production_matrix,
    build_study_matrix,
)
from shelfsense.sources.tables import read_table, records_to_df


def _decayed_ratings_sql(interactions_sql: str) -> str:
    return f"""
    SELECT *, {ACTION_WEIGHT} AS base_weight, ({AS_OF} - created) / 86400 AS days_ago,
        base_weight * exp(-days_ago / 25) AS rating
    FROM ({interactions_sql}) WHERE product_id IS NOT NULL"""


def _aggregate_ratings_sql(ratings_sql: str) -> str:
    return f"""
    SELECT user_uid, product_id, count(*) AS interaction_count, sum(rating) AS total_rating,
        sum(rating) * pow(0.8, count(*) - 1) AS rating, min(created) AS first_seen
    FROM ({ratings_sql}) GROUP BY 1, 2"""


def _zero_underflow_sql(pairs_sql: str) -> str:
    return f"SELECT * REPLACE (CASE WHEN rating < 1e-300 THEN 0 ELSE rating END AS rating) FROM ({pairs_sql})"


def _activity_filter_sql(pairs_sql: str) -> str:
    return f"""FROM ({pairs_sql}) QUALIFY sum(interaction_count) OVER (PARTITION BY user_uid) > 2
        AND sum(interaction_count) OVER (PARTITION BY product_id) > 4"""


_IS_VALID = f"created <= {AS_OF} AND action IN {KNOWN_ACTIONS}"
_ALL_RATINGS_SQL = _decayed_ratings_sql("FROM interactions")
STUDY_PAIRS = _activity_filter_sql(
    _zero_underflow_sql(_aggregate_ratings_sql(_ALL_RATINGS_SQL))
)
UNFILTERED_RATINGS = f"""
    SELECT * EXCLUDE (first_seen) FROM ({_zero_underflow_sql(_aggregate_ratings_sql(_decayed_ratings_sql(f"FROM interactions WHERE {_IS_VALID}")))})"""


def rating_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return rows with a future timestamp or an unknown action. If `strict`, raise when any are found."""
    interactions_df = read_table(spark, data_dir, "interactions")
    if strict:
        ratings.validate_history(interactions_df, AS_OF, strict)
    return ratings.find_violations(interactions_df, AS_OF)


RATING_VIOLATIONS_SQL = f"""
    SELECT *, created > {AS_OF} AS in_future, action NOT IN {KNOWN_ACTIONS} AS unknown_action
    FROM interactions WHERE NOT ({_IS_VALID})"""


def recency_ratings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute a time-decayed rating for each valid non-bot interaction, reporting validation failures."""
    interactions_df = humans(spark, data_dir)
    ratings.validate_history(interactions_df, AS_OF, strict)
    return ratings.compute_ratings(interactions_df, AS_OF)


RECENCY_RATINGS_SQL = _decayed_ratings_sql(
    f"FROM ({BOT_FREE_INTERACTIONS_SQL}) WHERE {_IS_VALID}"
)


def rating_matrix(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the rating matrix for active non-bot users and active products, reporting validation failures."""
    interactions_df = humans(spark, data_dir)
    ratings.validate_history(interactions_df, AS_OF, strict)
    return ratings.rating_matrix(interactions_df, AS_OF)


RATING_MATRIX_SQL = f"""
    SELECT user_uid, product_id, interaction_count, rating FROM ({_activity_filter_sql(_aggregate_ratings_sql(RECENCY_RATINGS_SQL))})"""


def study_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings for the model study, without filtering out bots or future timestamps."""
    return build_study_matrix(spark, data_dir).drop("first_seen")


STUDY_RATINGS_SQL = f"SELECT * EXCLUDE (first_seen) FROM ({STUDY_PAIRS})"


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, min and max at each stage of the model study's rating calculation."""
    interactions_df = read_table(spark, data_dir, "interactions")
    return ratings.stage_summary(
        ratings.compute_ratings_lenient(interactions_df, AS_OF)
    )


RATING_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, count({column}) AS value_count, avg({column}) AS mean_value,
        min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value FROM ({source_sql})"""
    for measure, column, source_sql in [
        ("base_weight", "base_weight", _ALL_RATINGS_SQL),
        ("days_since", "days_ago", _ALL_RATINGS_SQL),
        ("individual_rating", "rating", _ALL_RATINGS_SQL),
        ("total_rating", "total_rating", _aggregate_ratings_sql(_ALL_RATINGS_SQL)),
        (
            "interaction_count",
            "interaction_count",
            _aggregate_ratings_sql(_ALL_RATINGS_SQL),
        ),
        (
            "rating",
            "rating",
            _zero_underflow_sql(_aggregate_ratings_sql(_ALL_RATINGS_SQL)),
        ),
    ]
)


def top_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 18 available products by total rating."""
    return ratings.top_products_overall(
        build_production_matrix(spark, data_dir),
        read_table(spark, data_dir, "products"),
    )


TOP_OVERALL_SQL = top_n_sql(
    f"""SELECT product_id, coalesce(title, 'Unknown Title') AS title, sum(rating) AS score
    FROM ({RATING_MATRIX_SQL}) JOIN products ON id = product_id
    WHERE product_id IN ({AVAILABLE_IDS}) GROUP BY ALL""",
    "round(score, 9) DESC, product_id",
    18,
)


def top_rated_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated products, each with its five most recent interactions."""
    return ratings.explain_top_products(
        ratings.compute_ratings(humans(spark, data_dir), AS_OF)
    )


_PRODUCT_TOTALS_SQL = (
    "SELECT product_id, sum(rating) AS total_rating FROM rated GROUP BY 1"
)
TOP_RATED_EXPLAINED_SQL = f"""
    WITH rated AS ({RECENCY_RATINGS_SQL})
    SELECT product_rank, row_number() OVER (PARTITION BY product_id
            ORDER BY created DESC, id DESC, user_uid, action)::INT AS row_rank,
        product_id, total_rating, user_uid, action,
        strftime(make_timestamp(created * 1000000), '%Y-%m-%dT%H:%M:%S') AS created_iso,
        base_weight, days_ago, rating
    FROM rated
    JOIN ({top_n_sql(_PRODUCT_TOTALS_SQL, "round(total_rating, 9) DESC, product_id", 10, "product_rank")}) USING (product_id)
    QUALIFY row_rank <= 5"""


def matrix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix with contiguous, zero-based user and product indexes."""
    indexed_df = matrix.with_indexes(build_production_matrix(spark, data_dir))
    return indexed_df.select(
        "user_uid", "product_id", "user_index", "product_index", "rating"
    )


MATRIX_INDEX_SQL = f"""
    SELECT user_uid, product_id, dense_rank() OVER (ORDER BY user_uid) - 1 AS user_index,
        dense_rank() OVER (ORDER BY product_id) - 1 AS product_index, rating
    FROM ({RATING_MATRIX_SQL})"""


def bm25_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply BM25 to the rating matrix to downweight highly active users and popular products."""
    return matrix.bm25(build_production_matrix(spark, data_dir))


BM25_WEIGHTS_SQL = f"""
    SELECT user_uid, product_id, rating,
        CASE WHEN rating = 0 THEN 0 ELSE greatest(0, ln((n - df + 0.5) / (df + 0.5))) * rating * 2.2
            / (1.2 * (0.7 + 0.3 * length / (total / n)) + rating) END AS weight
    FROM (SELECT *, count(DISTINCT product_id) OVER () AS n, count(*) OVER (PARTITION BY user_uid) AS df,
            sum(rating) OVER (PARTITION BY product_id) AS length, sum(rating) OVER () AS total
          FROM ({RATING_MATRIX_SQL}))"""


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, density and exact weight quartiles of the training matrix."""
    return records_to_df(
        spark, [matrix.profile(bm25_weights(spark, data_dir))], matrix.PROFILE_SCHEMA
    )


MATRIX_PROFILE_SQL = f"""
    SELECT count(DISTINCT user_uid) AS users, count(DISTINCT product_id) AS products, count(*) AS entries,
        entries / nullif(users * products, 0) AS density, min(weight) AS p0,
        quantile_cont(weight, 0.25) AS p25, quantile_cont(weight, 0.5) AS p50,
        quantile_cont(weight, 0.75) AS p75, max(weight) AS p100
    FROM ({BM25_WEIGHTS_SQL})"""


def approx_weight_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weight quartiles with a quantile sketch to avoid sorting the matrix."""
    return matrix.approximate_percentiles(bm25_weights(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the weighted matrix entries with a deterministic 80/20 train/test split."""
    return matrix.with_split(bm25_weights(spark, data_dir).drop("rating"))
