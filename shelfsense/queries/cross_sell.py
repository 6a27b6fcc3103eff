"""Queries for cross-sell recommendations and related products."""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators import co_occurrence as co_occurrences
from shelfsense.operators import cross_sell, sessions, text_similarity
from shelfsense.operators.ranking import most_frequent_keys
from shelfsense.plans.cross_sell import backtest
from shelfsense.queries.bots import BOT_FREE_INTERACTIONS_SQL
from shelfsense.queries.common import (
    ACTION_WEIGHT,
    AVAILABLE_IDS,
    MODEL_TRAINED_AT,
    top_n_sql,
    humans,
)
from shelfsense.sources.schemas import SOURCE_PRODUCT_COL
from shelfsense.sources.tables import read_table


def _activity_filter_sql(events_sql: str) -> str:
    return f"""
    FROM ({events_sql}) WHERE product_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY user_uid) > 2 AND count(*) OVER (PARTITION BY product_id) > 4"""


def _pairs(events_sql: str) -> str:
    return f"""
    WITH events AS (SELECT *, {ACTION_WEIGHT} AS action_weight FROM ({events_sql}) WHERE product_id IS NOT NULL)
    SELECT l.user_uid, l.id AS left_id, r.id AS right_id, l.product_id AS left_product_id,
        r.product_id AS right_product_id, r.created - l.created AS gap_seconds,
        r.action_weight * exp(-pow(gap_seconds / 86400 / 25, 2)) AS weight
    FROM events l JOIN events r ON l.user_uid = r.user_uid AND r.created < l.created + 43200
        AND (r.created > l.created OR r.created = l.created AND l.product_id <> r.product_id)"""


def _sum_pair_weights_sql(pairs_sql: str) -> str:
    return f"""
    SELECT left_product_id AS product_to_recommend_id, right_product_id AS product_for_recommendation_id,
        sum(weight) AS interaction_weight
    FROM ({pairs_sql}) GROUP BY ALL"""


def offers(pairs_sql: str, sort_expr: str) -> str:
    """Build SQL for the top 18 available recommendations per product, by `sort_expr` descending."""
    return f"""
    SELECT product_to_recommend_id AS product_id,
        row_number() OVER (PARTITION BY product_to_recommend_id
            ORDER BY {sort_expr} DESC, product_for_recommendation_id)::INT AS rank,
        product_for_recommendation_id AS recommended_id, interaction_weight AS score
    FROM ({pairs_sql})
    WHERE interaction_weight > 0.1 AND product_to_recommend_id <> product_for_recommendation_id
        AND product_for_recommendation_id IN ({AVAILABLE_IDS})
    QUALIFY rank <= 18"""


def threshold_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-bot events whose user and product meet the cross-sell activity thresholds."""
    return sessions.active_events(humans(spark, data_dir))


THRESHOLD_INTERACTIONS_SQL = _activity_filter_sql(BOT_FREE_INTERACTIONS_SQL)


def session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each non-bot event with the same user's events in the following 12 hours."""
    return sessions.pair_events(humans(spark, data_dir), carry=["id"])


SESSION_PAIRS_SQL = _pairs(BOT_FREE_INTERACTIONS_SQL)


def cross_sell_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session-based interaction weight for each product pair."""
    return sessions.pair_weights(threshold_interactions(spark, data_dir))


CROSS_SELL_WEIGHTS_SQL = _sum_pair_weights_sql(_pairs(THRESHOLD_INTERACTIONS_SQL))


def cross_sell_top18(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 18 available cross-sell recommendations per product."""
    return cross_sell.top_offers(
        cross_sell_weights(spark, data_dir), read_table(spark, data_dir, "products")
    )


CROSS_SELL_TOP18_SQL = offers(CROSS_SELL_WEIGHTS_SQL, "round(interaction_weight, 9)")


def cross_sell_backtest(
    spark: SparkSession, data_dir: str, cutoff: int = MODEL_TRAINED_AT
) -> DataFrame:
    """Measure the hit rate of recommendations built from pre-cutoff events against later session pairs."""
    return backtest(
        humans(spark, data_dir), read_table(spark, data_dir, "products"), cutoff
    )


_PRE_CUTOFF_WEIGHTS_SQL = _sum_pair_weights_sql(
    _pairs(
        _activity_filter_sql(
            f"FROM ({BOT_FREE_INTERACTIONS_SQL}) WHERE created < {MODEL_TRAINED_AT}"
        )
    )
)
CROSS_SELL_BACKTEST_SQL = f"""
    WITH offers AS ({offers(_PRE_CUTOFF_WEIGHTS_SQL, "round(interaction_weight, 9)")})
    SELECT count(*) AS pairs, count(*) FILTER (left_product_id IN (SELECT product_id FROM offers)) AS covered_pairs,
        count(rank) AS hits, avg(coalesce(1 / rank, 0)) AS mean_reciprocal_rank,
        100 * avg((rank IS NOT NULL)::INT) AS hit_pct
    FROM ({_pairs(f"FROM ({BOT_FREE_INTERACTIONS_SQL}) WHERE created >= {MODEL_TRAINED_AT}")})
    LEFT JOIN offers ON product_id = left_product_id AND recommended_id = right_product_id
    WHERE left_product_id <> right_product_id"""


def order_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-sell weights from order lines, treating each line as a purchase event."""
    orders = read_table(spark, data_dir, "orders")
    line_items = read_table(spark, data_dir, "lineitem")
    return sessions.order_pair_weights(sessions.order_purchases(orders, line_items))


ORDER_CROSS_SELL_SQL = _sum_pair_weights_sql(
    _pairs("""SELECT o_orderkey AS id, 'purchase' AS action, o_custkey AS user_uid,
        epoch(o_orderdate) AS created, l_partkey AS product_id
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey""")
)


def co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two products co-occur in the same user's interactions, with no time window."""
    return co_occurrences.co_occurrence(read_table(spark, data_dir, "interactions"))


CO_OCCURRENCE_SQL = """
    WITH touched AS (SELECT user_uid, product_id, count(*) AS n FROM interactions GROUP BY ALL)
    SELECT l.product_id AS product_l, r.product_id AS product_r, sum(l.n * r.n)::BIGINT AS co_count
    FROM touched l JOIN touched r ON l.user_uid = r.user_uid AND l.product_id < r.product_id GROUP BY ALL"""


def related_products_lookup(
    spark: SparkSession, data_dir: str, product_id: int | None = None
) -> DataFrame:
    """Return a product's top 30 stored pairs by weight. Defaults to the product with the most pairs."""
    pairs = read_table(spark, data_dir, "product_pairs")
    if product_id is None:
        top_product = most_frequent_keys(pairs, SOURCE_PRODUCT_COL, 1).first()
        product_id = top_product and top_product[SOURCE_PRODUCT_COL]
    return cross_sell.related_products(pairs, product_id)


RELATED_PRODUCTS_LOOKUP_SQL = top_n_sql(
    """FROM product_pairs WHERE product_to_recommend_id =
    (SELECT product_to_recommend_id FROM product_pairs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)""",
    "interaction_weight DESC, product_for_recommendation_id",
    30,
)


def compatible_products_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return up to 18 published products in the same category, ranked by text similarity."""
    return text_similarity.find_compatible_products(
        read_table(spark, data_dir, "product_details")
    )
