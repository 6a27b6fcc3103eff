"""Tests for the CLI commands, using input files like those a shop would export."""

import json

import pytest

from shelfsense import cli
from shelfsense.plans import load
from shelfsense.settings import HOUR
from shelfsense.streaming.running_totals import BotDetector
from tests.samples import NOW, interactions, tuples
from tests.shop import EVENTS, EDGE_CASE_EVENTS, make_export_csv_lines


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, with `@` replaced by `tmp_path`, and returns its stdout."""

    def run_command(command, *extra_args, status=0):
        assert (
            cli.main([*command.replace("@", str(tmp_path)).split(), *extra_args])
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_load_and_report(spark, run, tmp_path, capsys):
    (tmp_path / "lines.csv").write_text(
        "\n".join([*make_export_csv_lines(), f"9,purchase,u,{NOW - HOUR},"])
    )
    command = "load --interactions @/lines.csv --pairs @/pairs.csv --output @/out"
    run(command, status=1)
    run("report --tables @/out --output @/reports", status=1)
    assert not (tmp_path / "out").exists()

    (tmp_path / "pairs.csv").write_text("shown,offered,weight\n1,2,0.5\n1,3,2.5\n")
    run(command)
    run(command)
    loaded_df = load.interactions_table(spark, f"{tmp_path}/out").read()
    assert loaded_df.count() == len(EVENTS) + 1
    assert run("unused --table @/out/interactions").count("commit=") == 1
    pairs_df = load.pairs_table(spark, f"{tmp_path}/out").read()
    assert [tuple(row) for row in pairs_df.collect()] == [(1, 3, 2.5), (1, 2, 0.5)]
    last_day_df = loaded_df.filter("created_date = DATE '2024-01-31'")
    assert tuples(
        last_day_df, "created_hour", "created_day_of_week", "created_month"
    ) == [(23, 2, 1)]
    last_day_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(created_date" in capsys.readouterr().out

    assert f"{len(EVENTS) + 1}|add_to_cart|" in run(
        "report --tables @/out --output @/reports"
    )


def test_stream_resumes_after_restart(spark, run, tmp_path):
    for batch in (EDGE_CASE_EVENTS[:100], EDGE_CASE_EVENTS[100:]):
        interactions(spark, batch).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        run("stream bots --input @/landing --output @/watch")
    flagged_df = BotDetector(spark, f"{tmp_path}/watch").read().filter("over_limit")
    assert tuples(flagged_df, "user_uid", "daily_interactions") == [("bot", 151)]
    run("stream pairs --input @/landing --output @/pairs", status=1)


def test_named_queries_and_sql(spark, run, tmp_path):
    interactions(spark, EDGE_CASE_EVENTS).write.parquet(
        f"{tmp_path}/interactions.parquet"
    )
    run(
        "query user_history_lookup --data @ --output @/result --options",
        '{"user_uid": "u0"}',
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/result"), "id") == [
        (1_000,),
        (1_001,),
    ]
    assert "153|" in run("sql --data @", "SELECT count(*) FROM interactions")
