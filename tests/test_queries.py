"""Test every exact query against the reference SQL defined in the same module."""

import inspect

import pytest

from shelfsense import queries
from shelfsense.queries import analytics, pairs, products, users
from tests.compare import assert_matches_sql, assert_same_table, create_duckdb_views


def queries_with_sql():
    for name, query in queries.get_query_registry().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


# Together, these queries cover every lookup table that is broadcast when small enough.
QUERIES_WITH_SIDE_TABLES = (
    "activity_rank",
    "bm25_weights",
    "cross_sell_top18",
    "matrix_index",
    "model_catalog_ranking",
    "model_rating_errors",
    "stale_lists",
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in queries_with_sql() if case.id in QUERIES_WITH_SIDE_TABLES],
)
def test_query_matches_reference_sql_without_broadcasting_full_tables(
    spark, data_dir, large_tables, query, sql
):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(products.ACTION_COUNTS_SQL, id="actions"),
        pytest.param(users.TOP_USERS_SQL, id="top_users"),
        pytest.param(users.CONVERSION_FUNNEL_SQL, id="funnel"),
        pytest.param(users.ACTIVITY_SEGMENTS_SQL, id="segments"),
        pytest.param(users.SEGMENT_CONVERSION_SQL, id="segment_conversion"),
        pytest.param(pairs.WEIGHT_BUCKETS_OPEN_SQL, id="weights"),
    ],
)
def test_common_reports_also_run_as_spark_sql(spark, data_dir, sql):
    analytics.dataset_sizes(spark, data_dir)
    assert_same_table(
        spark.sql(sql).toArrow(),
        create_duckdb_views(data_dir).sql(sql).to_arrow_table(),
    )
