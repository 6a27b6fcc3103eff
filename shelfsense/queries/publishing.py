"""Recommender jobs that publish to the shop's serving stores."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators import cross_sell as offers
from shelfsense.plans import alternatives, cross_sell, daily, homepage, owner_lists
from shelfsense.plans.warehouse import Warehouse
from shelfsense.queries import cross_sell as cross_sell_queries
from shelfsense.queries.bots import BOT_REMOVAL_REPORT_SQL
from shelfsense.queries.catalog import CATALOG_REFRESH_JOB_SQL
from shelfsense.queries.common import (
    AS_OF,
    AVAILABLE_IDS,
    QUICK_MODEL,
    RUN_SETTINGS,
    load_model,
    create_temp_warehouse,
    build_production_matrix,
    substitute_tables,
)
from shelfsense.queries.history import HISTORY_REFRESH_JOB_SQL
from shelfsense.queries.ratings import RATING_MATRIX_SQL, TOP_OVERALL_SQL
from shelfsense.queries.stored_model import MODEL_TOP18_SQL
from shelfsense.session import materialize, new_work_dir
from shelfsense.settings import AlsSettings, RunSettings
from shelfsense.sources import files
from shelfsense.sources.key_value import KeyValueSink
from shelfsense.sources.tables import read_table, records_to_df

log = logging.getLogger(__name__)

FEATURED_PRODUCT = 1001


def _list_json_sql(column: str) -> str:
    return (
        f"'[' || coalesce(string_agg({column}::VARCHAR, ', ' ORDER BY rank), '') || ']'"
    )


def _cross_sell_store_sql(pairs_sql: str, sort_expr: str) -> str:
    return f"""
    WITH pairs AS MATERIALIZED ({pairs_sql}),
    fresh AS (
        SELECT product_id, {_list_json_sql("recommended_id")} AS list_json, true AS refreshed
        FROM (SELECT DISTINCT product_to_recommend_id AS product_id FROM pairs)
        LEFT JOIN ({cross_sell_queries.offers("FROM pairs", sort_expr)}) USING (product_id) GROUP BY 1)
    FROM fresh UNION ALL SELECT *, false FROM cross_sell_store ANTI JOIN fresh USING (product_id)"""


def _with_refreshed_tables(query: str) -> str:
    return substitute_tables(
        query, interactions=HISTORY_REFRESH_JOB_SQL, products=CATALOG_REFRESH_JOB_SQL
    )


def cross_sell_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the cross-sell lists from stored pair weights and current product availability."""
    warehouse = Warehouse(spark, create_temp_warehouse(spark, data_dir))
    pairs_df = read_table(spark, data_dir, "product_pairs")
    top_offers_df = offers.top_offers(
        pairs_df, read_table(spark, data_dir, "products"), stored_weights=True
    )
    cross_sell.publish(warehouse, pairs_df, top_offers_df, RUN_SETTINGS)
    return warehouse.cross_sell_lists.read()


CROSS_SELL_PUBLISH_SQL = _cross_sell_store_sql(
    "FROM product_pairs", "interaction_weight"
)


def cross_sell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the history and catalog, compute session pair weights and publish the cross-sell lists."""
    return cross_sell.run_cross_sell(
        spark, create_temp_warehouse(spark, data_dir), RUN_SETTINGS
    )


_NEW_CROSS_SELL_STORE_SQL = _cross_sell_store_sql(
    cross_sell_queries.CROSS_SELL_WEIGHTS_SQL, "round(interaction_weight, 9)"
)
CROSS_SELL_JOB_SQL = _with_refreshed_tables(_NEW_CROSS_SELL_STORE_SQL)


def homepage_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the homepage lists from the stored model and current product availability."""
    warehouse = Warehouse(spark, create_temp_warehouse(spark, data_dir))
    model = load_model(spark, data_dir)
    products_df = read_table(spark, data_dir, "products")
    homepage.publish(
        warehouse,
        homepage.fresh_lists(
            model, build_production_matrix(spark, data_dir), products_df, RUN_SETTINGS
        ),
        RUN_SETTINGS,
    )
    return warehouse.homepage_lists.read()


HOMEPAGE_PUBLISH_SQL = f"""
    WITH fresh AS (
        SELECT user_uid AS list_key, {_list_json_sql("product_id")} AS list_json
        FROM user_factors LEFT JOIN ({MODEL_TOP18_SQL}) USING (user_uid) GROUP BY 1
        UNION ALL SELECT 'top_overall_recommendations', {_list_json_sql("product_id")} FROM ({TOP_OVERALL_SQL}))
    SELECT *, ({AS_OF} + 604800)::BIGINT AS expires_at, true AS refreshed FROM fresh
    UNION ALL SELECT *, false FROM homepage_store ANTI JOIN fresh USING (list_key) WHERE expires_at > {AS_OF}"""


def republish_job(
    spark: SparkSession, data_dir: str, sink: KeyValueSink | None = None
) -> DataFrame:
    """Refresh the catalog, rebuild both stores from the stored model and pair weights, and return their contents."""
    return daily.run_republish(
        spark, create_temp_warehouse(spark, data_dir), RUN_SETTINGS, sink
    )


REPUBLISH_JOB_SQL = substitute_tables(
    f"""
    SELECT 'homepage' AS store, * FROM ({HOMEPAGE_PUBLISH_SQL})
    UNION ALL SELECT 'cross_sell', product_id::VARCHAR, list_json, NULL, refreshed FROM ({CROSS_SELL_PUBLISH_SQL})""",
    products=CATALOG_REFRESH_JOB_SQL,
)


def similar_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top 18 available products by cosine similarity for each product in the stored model."""
    store = Warehouse(spark, create_temp_warehouse(spark, data_dir)).alternative_lists
    return alternatives.publish(
        store,
        load_model(spark, data_dir).products,
        read_table(spark, data_dir, "products"),
    )


SIMILAR_PRODUCTS_JOB_SQL = f"""
    WITH vectors AS (
        SELECT product_id, features::DOUBLE[] AS v, nullif(sqrt(list_dot_product(v, v)), 0) AS length
        FROM product_factors),
    cosines AS (
        SELECT a.product_id, b.product_id AS similar_id,
            coalesce(round(list_dot_product(a.v, b.v) / (a.length * b.length), 9), 0) AS similarity
        FROM vectors a JOIN vectors b ON a.product_id <> b.product_id WHERE b.product_id IN ({AVAILABLE_IDS}))
    SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_id)::INT AS rank,
        similar_id, similarity
    FROM cosines QUALIFY rank <= 18"""


def owner_lists_report(
    spark: SparkSession,
    data_dir: str,
    user_uid: str | None = None,
    product_id: int | None = FEATURED_PRODUCT,
) -> DataFrame:
    """Return the overall list and one sample list per recommender, with titles, and write them to a text file."""
    products_df = read_table(spark, data_dir, "products")
    pairs_df = materialize(cross_sell_queries.cross_sell_weights(spark, data_dir))
    rows = [
        *owner_lists.build_overall_section(
            build_production_matrix(spark, data_dir), products_df
        ),
        *owner_lists.build_homepage_section(
            load_model(spark, data_dir), products_df, user_uid
        ),
        *owner_lists.build_cross_sell_section(pairs_df, products_df, product_id),
    ]
    path = f"{new_work_dir(spark, 'owner_lists')}/lists.txt"
    files.create_text(spark, path, owner_lists.format_sections(rows))
    log.info("the lists are in %s", path)
    return records_to_df(spark, rows, owner_lists.SCHEMA)


OWNER_LISTS_REPORT_SQL = f"""
    WITH offers AS MATERIALIZED ({cross_sell_queries.CROSS_SELL_TOP18_SQL}),
    listed AS (
        SELECT 'overall' AS section, rank, 'top_overall_recommendations' AS list_key, product_id, score
        FROM ({TOP_OVERALL_SQL})
        UNION ALL SELECT 'homepage', rank, user_uid, product_id, score FROM ({MODEL_TOP18_SQL})
        WHERE user_uid = (SELECT min(user_uid) FROM user_factors)
        UNION ALL SELECT 'cross_sell', rank, product_id::VARCHAR, recommended_id, score FROM offers
        WHERE product_id = coalesce(
            (SELECT min(product_id) FROM offers WHERE product_id = {FEATURED_PRODUCT}),
            (SELECT min(product_to_recommend_id) FROM ({cross_sell_queries.CROSS_SELL_WEIGHTS_SQL}))))
    SELECT section, rank, list_key, product_id, coalesce(title, 'Unknown Title') AS title, score
    FROM listed JOIN products ON id = product_id"""


def homepage_job(
    spark: SparkSession, data_dir: str, settings: AlsSettings = QUICK_MODEL
) -> DataFrame:
    """Refresh the history and catalog, train an ALS model with `settings` and publish the homepage lists."""
    return homepage.run_homepage(
        spark, create_temp_warehouse(spark, data_dir), RunSettings(AS_OF, settings)
    )


def daily_run_job(
    spark: SparkSession, data_dir: str, settings: AlsSettings = QUICK_MODEL
) -> DataFrame:
    """Run the refresh and both recommenders with the given ALS `settings`, and return the shop owner's report."""
    return daily.run_daily(
        spark, create_temp_warehouse(spark, data_dir), RunSettings(AS_OF, settings)
    )


DAILY_RUN_JOB_SQL = _with_refreshed_tables(f"""
    WITH matrix AS MATERIALIZED ({RATING_MATRIX_SQL}), rated AS (SELECT DISTINCT product_id FROM matrix)
    SELECT original_rows AS history_rows, (SELECT count(*) FROM products) AS catalog_rows, bot_users,
        removed_rows, (SELECT count(*) FROM matrix) AS matrix_entries,
        (SELECT count(DISTINCT user_uid) FROM matrix) AS matrix_users,
        (SELECT count(*) FROM rated) AS matrix_products,
        (SELECT count(*) FROM rated WHERE product_id NOT IN (SELECT id FROM products)) AS missing_products,
        (SELECT count(*) FROM rated WHERE product_id NOT IN ({AVAILABLE_IDS})) AS unavailable_products,
        (SELECT count(*) FROM (SELECT user_uid FROM matrix UNION SELECT 'top_overall_recommendations'
            UNION SELECT list_key FROM homepage_store WHERE expires_at > {AS_OF})) AS homepage_keys,
        (SELECT count(*) FROM ({_NEW_CROSS_SELL_STORE_SQL})) AS cross_sell_keys
    FROM ({BOT_REMOVAL_REPORT_SQL})""")
