"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
import os
import time
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense import queries
from shelfsense.errors import DataError, MissingInputError
from shelfsense.operators import bots, fetches, lists, mllib_als
from shelfsense.plans import (
    alternatives,
    behaviour_report,
    cross_sell,
    daily,
    export,
    homepage,
    load,
    refresh,
    study,
    tuning,
)
from shelfsense.plans.warehouse import Locations, Warehouse
from shelfsense.session import build_session
from shelfsense.settings import STUDY_MODEL, AlsSettings, RunSettings
from shelfsense.sources import key_value, schemas
from shelfsense.sources.api_pages import read_pages
from shelfsense.sources.csv_files import read_export, read_lines
from shelfsense.sources.tables import register_all_tables
from shelfsense.sources.versioned import VersionedTable
from shelfsense.streaming.clean_activities import CleanInteractions
from shelfsense.streaming.history_refresh import LiveHistory
from shelfsense.streaming.running_totals import BotDetector, LiveRatings
from shelfsense.streaming.session_pairs import SessionPairs
from shelfsense.streaming.sink import AVAILABLE_NOW_TRIGGER, read_parquet_stream

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 30

# Environment variables holding each store's Redis URL, which may contain a password and so shouldn't be
# a CLI argument. Alternatives need a separate database because their keys collide with cross-sell keys.
REDIS_URLS = {
    "homepage": "SHELFSENSE_REDIS_URL",
    "cross_sell": "SHELFSENSE_REDIS_URL",
    "alternatives": "SHELFSENSE_ALTERNATIVES_REDIS_URL",
}

DAILY_STORES = ("homepage", "cross_sell")
RECOMMENDER_COMMANDS = {
    "daily": (
        daily.run_daily,
        DAILY_STORES,
        "refresh, run both recommenders and report",
    ),
    "homepage": (
        homepage.run_homepage,
        ["homepage"],
        "refresh, train and publish the homepage lists",
    ),
    "cross-sell": (
        cross_sell.run_cross_sell,
        ["cross_sell"],
        "refresh and publish the cross-sell lists",
    ),
    "republish": (
        daily.run_republish,
        DAILY_STORES,
        "refresh the catalogue and rebuild all lists without training",
    ),
    "alternatives": (
        alternatives.run_alternatives,
        ["alternatives"],
        "publish the products most like each product",
    ),
}
STREAM_SCHEMAS = {
    "clean": schemas.ACTIVITIES,
    "history": schemas.ACTIVITY_PAGES,
    "bots": schemas.INTERACTIONS,
    "ratings": schemas.INTERACTIONS,
    "pairs": schemas.INTERACTIONS,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and display its result. Return exit code 1 on a `DataError`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfsense").setLevel(logging.INFO)
    try:
        result = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
        if result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=150)
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfsense", description="Shop analytics and recommendations on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(
        name: str, run: Callable, summary: str, *paths: str, with_as_of: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, metavar="PATH")
        if with_as_of:
            sub.add_argument(
                "--as-of",
                type=int,
                default=int(time.time()),
                help="Unix seconds; by default now",
            )
        return sub

    _add_recommender_commands(add_command)
    _add_analysis_commands(add_command)
    return parser


def _add_recommender_commands(add_command: Callable) -> None:
    def add_job(name: str, run: Callable, summary: str) -> argparse.ArgumentParser:
        sub = add_command(name, run, summary, "warehouse", with_as_of=True)
        for location in fields(Locations)[1:]:
            sub.add_argument(f"--{location.name.replace('_', '-')}", metavar="PATH")
        sub.add_argument(
            "--run-id", help="a run with an id that was used before is continued"
        )
        sub.add_argument("--example-user", help="whose list the owner's report shows")
        sub.add_argument(
            "--example-product", type=int, help="whose offers the owner's report shows"
        )
        _add_settings_options(
            sub,
            RunSettings(0),
            leave_out=("as_of", "model", "run_id", "example_user", "example_product"),
        )
        _add_settings_options(sub, AlsSettings())
        return sub

    for name, (_, stores, summary) in RECOMMENDER_COMMANDS.items():
        push_help = (
            f"also send the new lists to the Redis server at ${REDIS_URLS[stores[0]]}"
        )
        add_job(name, _recommend, summary).add_argument(
            "--push", action="store_true", help=push_help
        )
    add_job(
        "refresh",
        _refresh,
        "merge the event pages that no earlier run took into the history",
    )
    add_job("train", _train, "train on the history as it stands and store the model")

    sub = add_command(
        "audit",
        _audit,
        "check that every paged fetch reached its end",
        "activity-pages",
        "product-pages",
    )
    sub.add_argument("--strict", action="store_true", help="fail if one didn't")

    sub = add_command(
        "show",
        _show,
        "show the list that a visitor or a product page gets",
        "warehouse",
        with_as_of=True,
    )
    target_group = sub.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--user")
    target_group.add_argument("--product", type=int)

    sub = add_command(
        "push",
        _push,
        "copy all published lists of a store to its Redis server",
        "warehouse",
    )
    sub.add_argument("lists", choices=["homepage", "cross-sell", "alternatives"])
    sub.add_argument("--connections", type=int, default=key_value.CONNECTIONS)

    sub = add_command(
        "unused",
        _list_unused_folders,
        "list the folders of a stored table that readers no longer need",
        "table",
    )
    sub.add_argument(
        "--keep-versions",
        type=int,
        default=0,
        help="how many replaced versions to leave out",
    )

    sub = add_command(
        "stream",
        _stream,
        "keep a table current from landing Parquet files",
        "input",
        "output",
        with_as_of=True,
    )
    sub.add_argument("table", choices=STREAM_SCHEMAS)
    sub.add_argument(
        "--history",
        metavar="PATH",
        help="Parquet interactions: the start of history, the bots of pairs",
    )
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "5 minutes"; by default stop when caught up',
    )
    sub.add_argument("--files-per-batch", type=int)


def _add_analysis_commands(add_command: Callable) -> None:
    add_command(
        "load",
        _load,
        "load the exports into the analytics tables",
        "interactions",
        "pairs",
        "output",
    )
    add_command(
        "report",
        _report,
        "write the behaviour report on the tables of a load",
        "tables",
        "output",
    )
    add_command(
        "export-catalog",
        _export_catalog,
        "export the published products as CSV",
        "details",
        "output",
    )

    sub = add_command(
        "study",
        _study,
        "run the model study",
        "interactions",
        "details",
        "pairs",
        "output",
        with_as_of=True,
    )
    sub.add_argument("--mllib", action="store_true", help="train with MLlib's ALS")
    _add_settings_options(sub, STUDY_MODEL)

    sub = add_command(
        "tune",
        _tune,
        "rank model settings on held-out data",
        "interactions",
        "output",
        with_as_of=True,
    )
    sub.add_argument(
        "--grid",
        type=json.loads,
        required=True,
        help='such as {"factors": [32, 64], "alpha": [40]}',
    )
    sub.add_argument("--test-share", type=float, default=0.2)
    sub.add_argument("--max-combinations", type=int, default=tuning.MAX_COMBINATIONS)

    sub = add_command("query", _query, "run a named query on a data folder", "data")
    sub.add_argument(
        "name",
        choices=sorted(queries.get_query_registry()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    sub.add_argument(
        "--options", type=json.loads, default={}, help='such as {"product_id": 1001}'
    )
    sub.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole result as Parquet"
    )

    add_command(
        "sql", _sql, "run Spark SQL on the tables of a data folder", "data"
    ).add_argument("statement")


def _add_settings_options(
    parser: argparse.ArgumentParser, defaults: object, leave_out: Sequence[str] = ()
) -> None:
    """Add a CLI option for each field of a settings dataclass, except those in `leave_out`."""
    for field in fields(defaults):
        if field.name not in leave_out:
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if field.type is bool
                else {"type": field.type}
            )
            option = f"--{field.name.replace('_', '-')}"
            default = getattr(defaults, field.name)
            parser.add_argument(
                option, default=default, help=f"default: {default}", **kwargs
            )


def _settings_from_args(settings_class: type, args: Arguments, **extra_fields):
    arg_values = {
        field.name: getattr(args, field.name)
        for field in fields(settings_class)
        if field.name in args
    }
    return settings_class(**arg_values, **extra_fields)


def _build_job_inputs(args: Arguments) -> tuple[Locations, RunSettings]:
    settings = _settings_from_args(
        RunSettings, args, model=_settings_from_args(AlsSettings, args)
    )
    log.info(
        "starting %s; to continue it after a stop, pass --as-of %d again",
        settings.label,
        args.as_of,
    )
    return _settings_from_args(Locations, args), settings


def _build_sink(
    stores: Sequence[str], connections: int = key_value.CONNECTIONS
) -> key_value.KeyValueSink:
    if missing_vars := {REDIS_URLS[store] for store in stores} - set(os.environ):
        raise MissingInputError(f"set {min(missing_vars)} to the server's URL")
    connectors = {
        store: key_value.redis_connector(os.environ[REDIS_URLS[store]])
        for store in stores
    }
    return key_value.KeyValueSink(connectors, connections)


def _recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    run, stores, _ = RECOMMENDER_COMMANDS[args.command]
    return run(
        spark, *_build_job_inputs(args), _build_sink(stores) if args.push else None
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    locations, settings = _build_job_inputs(args)
    print(
        json.dumps(
            refresh.refresh_history(Warehouse(spark, locations), settings), indent=2
        )
    )


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        homepage.run_training(spark, *_build_job_inputs(args))
        .groupBy("side", "final_loss")
        .count()
    )


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    events = read_pages(spark, args.activity_pages, schemas.ACTIVITY_PAGES)
    products = read_pages(spark, args.product_pages, schemas.PRODUCT_PAGES)
    return fetches.audit_fetches(events, products, args.strict).orderBy(
        "complete", "source", "first_page_id"
    )


def _show(spark: SparkSession, args: Arguments) -> DataFrame:
    warehouse = Warehouse(spark, Locations(args.warehouse))
    if args.user is not None:
        return lists.get_homepage_list(
            warehouse.homepage_lists.read_existing(), args.user, args.as_of
        )
    return warehouse.cross_sell_lists.read_existing().filter(
        F.col("product_id") == args.product
    )


def _push(spark: SparkSession, args: Arguments) -> DataFrame:
    name = args.lists.replace("-", "_")
    sink = _build_sink([name], args.connections)
    warehouse = Warehouse(spark, Locations(args.warehouse))
    lists_df = warehouse.stores[name].read_existing()
    sink.send(name, lists_df)
    return lists_df.agg(F.count("*").alias("sent_lists"))


def _list_unused_folders(spark: SparkSession, args: Arguments) -> None:
    for folder in VersionedTable(spark, args.table).unused_folders(args.keep_versions):
        print(folder)


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    stream = read_parquet_stream(
        spark, args.input, STREAM_SCHEMAS[args.table], args.files_per_batch
    )
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER

    def read_history() -> DataFrame:
        if args.history is None:
            raise MissingInputError(f"the {args.table} stream needs --history")
        return spark.read.schema(schemas.INTERACTIONS).parquet(args.history)

    match args.table:
        case "clean":
            table = CleanInteractions(spark, args.output)
        case "bots":
            table = BotDetector(spark, args.output)
        case "ratings":
            table = LiveRatings(spark, args.output, args.as_of)
        case "pairs":
            table = SessionPairs(spark, args.output, bots.bot_list(read_history()))
        case _:
            table = LiveHistory(spark, args.output)
            table.seed(read_history(), args.as_of)
    table.start(stream, trigger).awaitTermination()
    return table.read()


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    return load.run_analytics_load(spark, args.interactions, args.pairs, args.output)


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    interactions = (
        load.interactions_table(spark, args.tables)
        .read_existing()
        .select(*schemas.INTERACTION_COLUMNS)
    )
    pairs = load.pairs_table(spark, args.tables).read_existing()
    return behaviour_report.run_behaviour_report(interactions, pairs, args.output)


def _export_catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    details = read_export(spark, args.details, schemas.PRODUCT_DETAILS, multiline=True)
    return export.export_published_catalog(details, args.output)


def _study(spark: SparkSession, args: Arguments) -> DataFrame:
    lines = read_lines(spark, args.interactions)
    details = read_export(spark, args.details, schemas.PRODUCT_DETAILS, multiline=True)
    pairs = read_export(spark, args.pairs, schemas.PRODUCT_PAIRS)
    settings = _settings_from_args(AlsSettings, args)
    trainer = mllib_als.fit if args.mllib else study.train
    return study.run_model_study(
        lines, details, pairs, args.output, args.as_of, settings, trainer
    )


def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    lines = read_lines(spark, args.interactions)
    results = tuning.run_parameter_search(
        lines,
        args.output,
        args.as_of,
        args.grid,
        args.test_share,
        args.max_combinations,
    )
    return results.orderBy("rank")


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    result = queries.get_query_registry()[args.name](spark, args.data, **args.options)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    register_all_tables(spark, args.data)
    return spark.sql(args.statement)
