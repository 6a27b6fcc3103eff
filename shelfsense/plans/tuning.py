"""Compare ALS hyperparameters and weighting schemes using ranking metrics on held-out data."""

import logging
import random
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from shelfsense.errors import SearchError
from shelfsense.operators import als, bots, matrix, ratings
from shelfsense.operators.evaluation import METRICS_SCHEMA, CatalogRanking
from shelfsense.plans import ingest
from shelfsense.session import materialize
from shelfsense.settings import AlsSettings
from shelfsense.sources.tables import records_to_df
from shelfsense.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

MAX_COMBINATIONS = 30
LOGGED_RESULTS = 5

# Train models concurrently to keep the cluster busy while a fit waits between ALS half-steps.
CONCURRENT_FITS = 4

SEARCH_SCHEMA = (
    "factors int, alpha double, regularization double, iterations int, "
    f"matrix_users bigint, matrix_products bigint, {METRICS_SCHEMA}, rank int"
)
FAILURES_SCHEMA = "settings string, error string"
WEIGHTINGS_SCHEMA = f"weighting string, entries bigint, users bigint, {METRICS_SCHEMA}"


class Experiment:
    """A fixed train/test split of a BM25-weighted matrix, reused across model trials."""

    def __init__(self, weights: DataFrame, test_share: float = 0.2):
        self.entries = materialize(matrix.with_split(weights, test_share))
        self.shape = matrix.shape(self.entries)
        self.ranking = CatalogRanking(
            self.entries.withColumn("is_relevant", F.col("split") == "test")
        )

    def trial(self, settings: AlsSettings, weight_col: str = "weight") -> dict:
        """Fit a model on the training split and return its metrics on the test split."""
        model = als.fit(matrix.train_split(self.entries), settings, weight_col)
        return (
            self.ranking.evaluate(model.covering(self.entries, settings.factors))
            .first()
            .asDict()
        )

    def concurrently(self, func: Callable, items: Sequence) -> list:
        """Apply `func` to each item in a thread pool and return the results in input order."""
        with_spark_context = inheritable_thread_target(self.entries.sparkSession)
        with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
            futures = [pool.submit(with_spark_context(func), item) for item in items]
            return [future.result() for future in futures]


def run_parameter_search(
    lines: DataFrame,
    output_dir: str,
    as_of: int,
    param_grid: Mapping[str, Sequence],
    test_share: float = 0.2,
    max_combinations: int = MAX_COMBINATIONS,
) -> DataFrame:
    """Run a hyperparameter search on an interaction export and rank the results by composite score.

    `param_grid` maps `AlsSettings` fields to candidate values. Writes the `results`,
    `failed_combinations` and `rejected_lines` tables under `output_dir` and returns `results`.
    Raises `SearchError` only if every combination fails.
    """
    spark = lines.sparkSession
    combinations = sample_param_grid(param_grid, max_combinations)
    rejects_table = VersionedTable(spark, f"{output_dir}/rejected_lines")
    interactions = materialize(ingest.read_interaction_export(lines, rejects_table))
    weights = matrix.bm25(ratings.rating_matrix(bots.remove_bots(interactions), as_of))
    results, failures = search(Experiment(weights, test_share), combinations)

    best_result = results[0] if results and (results[0]["composite"] or 0) > 0 else None
    log.info("best settings: %s", best_result or "none scored above 0")
    for result in results[:LOGGED_RESULTS]:
        log.info("place %d: %s", result["rank"], result)
    VersionedTable(spark, f"{output_dir}/failed_combinations").replace(
        records_to_df(spark, failures, FAILURES_SCHEMA)
    )
    if failures and not results:
        raise SearchError(
            f"all {len(failures)} combinations failed, the first with: {failures[0]['error']}"
        )
    results_table = VersionedTable(spark, f"{output_dir}/results", SEARCH_SCHEMA)
    results_table.replace(records_to_df(spark, results, SEARCH_SCHEMA))
    return results_table.read()


def sample_param_grid(
    param_grid: Mapping[str, Sequence],
    max_combinations: int = MAX_COMBINATIONS,
    seed: int = 0,
) -> list[AlsSettings]:
    """Randomly sample up to `max_combinations` settings from the grid, without replacement."""
    combinations = [
        replace(AlsSettings(), **dict(zip(param_grid, values)))
        for values in product(*param_grid.values())
    ]
    return random.Random(seed).sample(
        combinations, min(max_combinations, len(combinations))
    )


def search(
    experiment: Experiment, combinations: Sequence[AlsSettings]
) -> tuple[list[dict], list[dict]]:
    """Return the trial results, best first, and the failures. A failed trial does not abort the others."""

    def run_trial(settings: AlsSettings) -> dict:
        try:
            return {**asdict(settings), **experiment.trial(settings)}
        except Exception as error:
            log.exception("%s failed", settings)
            return {"settings": str(settings), "error": str(error)}

    def sort_key(result: dict) -> tuple:
        tie_breakers = ("factors", "alpha", "regularization", "iterations")
        return -(result["composite"] or 0), *(result[name] for name in tie_breakers)

    outcomes = experiment.concurrently(run_trial, combinations)
    ranked = sorted(
        (outcome for outcome in outcomes if "error" not in outcome), key=sort_key
    )
    matrix_shape = {
        "matrix_users": experiment.shape["users"],
        "matrix_products": experiment.shape["products"],
    }
    results = [
        {**result, **matrix_shape, "rank": rank}
        for rank, result in enumerate(ranked, 1)
    ]
    return results, [outcome for outcome in outcomes if "error" in outcome]


def compare_weightings(
    weights: DataFrame, settings: AlsSettings, test_share: float = 0.2
) -> DataFrame:
    """Return metrics for BM25 weights and plain ratings, using the same settings and train/test split."""
    experiment = Experiment(weights, test_share)
    weight_cols = {"bm25": "weight", "plain": "rating"}

    def run_trial(weighting: str) -> dict:
        metrics = experiment.trial(settings, weight_cols[weighting])
        return {
            "weighting": weighting,
            "entries": experiment.shape["entries"],
            **metrics,
        }

    return records_to_df(
        weights.sparkSession,
        experiment.concurrently(run_trial, list(weight_cols)),
        WEIGHTINGS_SCHEMA,
    )
