"""Tests that jobs return the same rows when shuffle output is lost and stages are recomputed."""

import pytest

from shelfsense.queries import cross_sell, history, ratings
from shelfsense.session import observe_row_count
from tests.compare import assert_matches_sql
from tests.losses import losing_shuffle_files


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            history.history_refresh_job,
            history.HISTORY_REFRESH_JOB_SQL,
            id="written table",
        ),
        pytest.param(
            ratings.matrix_index, ratings.MATRIX_INDEX_SQL, id="numbered rows"
        ),
        pytest.param(
            cross_sell.cross_sell_top18,
            cross_sell.CROSS_SELL_TOP18_SQL,
            id="salted joins",
        ),
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, data_dir, large_tables, query, sql
):
    with losing_shuffle_files(spark) as retried:
        assert_matches_sql(query(spark, data_dir), data_dir, sql)
    assert retried


@pytest.mark.parametrize("count", [0, 3, 200_000])
def test_retried_tasks_do_not_double_count_rows(spark, large_tables, count):
    observed_df, get_row_count = observe_row_count(spark.range(0, count, 1, 64))
    with losing_shuffle_files(spark):
        observed_df.repartition(64, "id").write.save(format="noop", mode="append")
    assert get_row_count() == count
