"""Completeness checks for paginated fetches from the shop's APIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.errors import IncompleteFetchError
from shelfsense.operators.ranking import with_preceding_total
from shelfsense.session import materialize, materialize_with_metrics
from shelfsense.sources import api_pages


def audit_fetches(
    activity_pages: DataFrame, product_pages: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one audit row per fetch.

    A fetch is the pages of one source and event type up to a successful empty page, which marks
    it `closed`. Any trailing pages form an open fetch. An offset is lost if the fetch has no
    successful page for it, and a closed fetch without lost offsets is `complete`. If `strict`,
    any incomplete fetch raises `IncompleteFetchError`.
    """
    product_pages = product_pages.withColumn("event_type", F.lit(None).cast("string"))
    pages = materialize(
        _summarize_pages(activity_pages, "activities").union(
            _summarize_pages(product_pages, "products")
        )
    )
    is_last_page = F.col("is_good") & (F.col("records") == 0)
    numbered = with_preceding_total(
        pages,
        F.struct("source", "event_type", "page_id"),
        is_last_page.cast("int"),
        "fetch",
    )

    fetch_keys = ["source", "event_type", "fetch"]
    offset_stats = numbered.groupBy(*fetch_keys, "page_offset").agg(
        F.min("page_id").alias("first_page_id"),
        F.max("page_id").alias("last_page_id"),
        F.count("*").alias("pages"),
        F.count_if(~F.col("is_good")).alias("failed_pages"),
        F.sum("records").alias("records"),
        F.max(is_last_page).alias("closed"),
    )
    fetch_stats = offset_stats.groupBy(fetch_keys).agg(
        F.min("first_page_id").alias("first_page_id"),
        F.max("last_page_id").alias("last_page_id"),
        *(F.sum(name).alias(name) for name in ("pages", "failed_pages", "records")),
        F.count_if(F.col("pages") == F.col("failed_pages")).alias("lost_offsets"),
        F.max("closed").alias("closed"),
    )
    audit = fetch_stats.drop("fetch").withColumn(
        "complete", F.col("closed") & (F.col("lost_offsets") == 0)
    )
    if strict:
        audit, metrics = materialize_with_metrics(
            audit, incomplete=F.count_if(~F.col("complete"))
        )
        if metrics["incomplete"]:
            raise IncompleteFetchError(
                f"{metrics['incomplete']} fetches were not closed or lost pages"
            )
    return audit


def _summarize_pages(pages: DataFrame, source: str) -> DataFrame:
    return api_pages.parse(pages).select(
        F.lit(source).alias("source"),
        "event_type",
        "page_id",
        "page_offset",
        F.col("reason").isNull().alias("is_good"),
        api_pages.record_count(source).alias("records"),
    )
