"""Constants and helpers shared by the queries and their reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators import bots, ratings
from shelfsense.operators.factors import FactorModel
from shelfsense.plans.warehouse import Locations
from shelfsense.session import new_work_dir
from shelfsense.settings import AlsSettings, RunSettings
from shelfsense.sources.tables import read_table, table_path
from shelfsense.sources.versioned import VersionedTable

# As-of time for the queries (2024-02-01 UTC) and training time of the stored model (2024-01-01 UTC).
AS_OF = 1_706_745_600
MODEL_TRAINED_AT = 1_704_067_200

# A smaller homepage model for interactive use; scheduled jobs default to the full-size model.
QUICK_MODEL = AlsSettings(factors=32, iterations=10)
RUN_SETTINGS = RunSettings(as_of=AS_OF)


def create_temp_table(
    spark: SparkSession, name: str, schema: str | None = None
) -> VersionedTable:
    """Create an empty table in the shared work directory, since queries must not modify the data directory."""
    return VersionedTable(spark, new_work_dir(spark, name), schema)


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> Locations:
    """Return locations for a temporary warehouse seeded with the history, model and stores in `data_dir`."""
    return Locations(
        activity_pages=table_path(data_dir, "activity_pages"),
        product_pages=table_path(data_dir, "product_pages"),
        warehouse=new_work_dir(spark, "warehouse"),
        initial_history=table_path(data_dir, "interactions"),
        initial_homepage_lists=table_path(data_dir, "homepage_store"),
        initial_cross_sell_lists=table_path(data_dir, "cross_sell_store"),
        initial_pair_weights=table_path(data_dir, "product_pairs"),
        initial_user_factors=table_path(data_dir, "user_factors"),
        initial_product_factors=table_path(data_dir, "product_factors"),
    )


def humans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the interactions in `data_dir` and filter out bot users."""
    return bots.remove_bots(read_table(spark, data_dir, "interactions"))


def build_production_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rating matrix used to train the homepage model."""
    return ratings.rating_matrix(humans(spark, data_dir), AS_OF)


def build_study_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rating matrix for the model study, which uses looser filtering."""
    return ratings.study_ratings(read_table(spark, data_dir, "interactions"), AS_OF)


def load_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the stored factor model from `data_dir`."""
    return FactorModel(
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "product_factors"),
    )


WINDOW_START = AS_OF - 100 * 86_400
UTC_DATE = "(DATE '1970-01-01' + CAST(floor(created / 86400) AS INT))"
KNOWN_ACTIONS = "('purchase', 'initiate_checkout', 'add_to_cart', 'add_to_wishlist', 'content_view')"
ACTION_WEIGHT = """
    CASE action WHEN 'purchase' THEN 1e0 WHEN 'initiate_checkout' THEN 7e-1
        WHEN 'add_to_cart' THEN 5e-1 WHEN 'add_to_wishlist' THEN 3e-1
        WHEN 'content_view' THEN 1e-1 ELSE 0e0 END"""
AVAILABLE_IDS = "SELECT id FROM products WHERE stock <> 0 AND status = 'Published'"


def action_count_sql(action: str) -> str:
    """Build a SQL expression that counts rows with the given action."""
    return f"count(*) FILTER (WHERE action = '{action}')"


def top_n_sql(query: str, order_by: str, limit: int, rank_col: str = "rank") -> str:
    """Build SQL that selects the top `limit` rows of a query, ranked from 1."""
    return f"""
    SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {order_by}) AS INT) AS {rank_col}, * FROM ({query}))
    WHERE {rank_col} <= {limit}"""


def substitute_tables(query: str, **replacements: str) -> str:
    """Wrap `query` in CTEs that shadow the named tables with their replacement queries."""
    materialized_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({sql})" for name, sql in replacements.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in replacements)
    return f"WITH {materialized_ctes} FROM (WITH {alias_ctes} FROM ({query}))"
