"""Ingestion of landed data. Invalid records are quarantined and reported."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfsense.operators import cleaning
from shelfsense.session import (
    materialize,
    materialize_with_metrics,
    repartition_if_needed,
)
from shelfsense.sources import api_pages, csv_files
from shelfsense.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """Materialized parsed rows, with the total and rejected row counts."""

    parsed: DataFrame
    total: int
    rejected: int


def ingest_pages(
    pages: DataFrame, rejects_table: VersionedTable, label: str = "write"
) -> IngestResult:
    """Parse API pages, and append failed and unreadable ones to `rejects_table` unless already present."""
    result = _ingest_parsed(
        api_pages.parse(repartition_if_needed(pages)), rejects_table, "pages"
    )
    unreadable_pages = api_pages.find_unreadable_pages(result.parsed)
    if rejects_table.exists():
        unreadable_pages = unreadable_pages.subtract(rejects_table.read())
    rejects_table.append(unreadable_pages, label)
    return result


def ingest_lines(lines: DataFrame, rejects_table: VersionedTable) -> IngestResult:
    """Parse the lines of an interaction export, and overwrite `rejects_table` with the invalid ones."""
    result = _ingest_parsed(csv_files.parse_lines(lines), rejects_table, "lines")
    rejects_table.replace(csv_files.rejected_lines(result.parsed))
    return result


def read_interaction_export(
    lines: DataFrame, rejects_table: VersionedTable
) -> DataFrame:
    """Return the typed rows of an interaction export, quarantining its invalid lines."""
    return csv_files.select_valid_interactions(
        ingest_lines(lines, rejects_table).parsed
    )


def clean_activities(activities: DataFrame, rejects_table: VersionedTable) -> DataFrame:
    """Clean raw activity records, and write malformed product id tokens with their counts to `rejects_table`."""
    validated = materialize(cleaning.validate_activities(activities).drop("rejection"))
    observation = Observation()
    occurrences = F.col("occurrences")
    metric_exprs = (
        F.sum(occurrences).alias("dropped"),
        F.max_by("token", occurrences).alias("commonest"),
    )
    rejects_table.replace(
        cleaning.malformed_tokens(validated).observe(observation, *metric_exprs)
    )
    if dropped := observation.get["dropped"]:
        log.warning(
            "%d malformed product tokens, mostly %r, are in %s",
            dropped,
            observation.get["commonest"],
            rejects_table.path,
        )
    return cleaning.explode_products(validated)


def _ingest_parsed(
    parsed: DataFrame, rejects_table: VersionedTable, record_type: str
) -> IngestResult:
    parsed, counts = materialize_with_metrics(
        parsed, total=F.count("*"), rejected=F.count("reason")
    )
    if counts["rejected"]:
        log.warning(
            "setting aside %d of %d %s in %s",
            counts["rejected"],
            counts["total"],
            record_type,
            rejects_table.path,
        )
    return IngestResult(parsed, **counts)
