"""Count how often a job scans each stored table, based on Spark's executed plans."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_METADATA_LENGTH_KEY = "spark.sql.maxMetadataStringLength"


@contextmanager
def counting_scans(spark: SparkSession, warehouse: str) -> Iterator[Counter]:
    """Yield a counter populated on exit with the scan count of each table in `warehouse`, which must be new."""
    scan_counts = Counter()
    original_max_length = spark.conf.get(MAX_METADATA_LENGTH_KEY)
    spark.conf.set(MAX_METADATA_LENGTH_KEY, "1000")
    try:
        yield scan_counts
    finally:
        spark.conf.set(MAX_METADATA_LENGTH_KEY, original_max_length)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for execution in as_java(status_store.executionsList()):
        if warehouse in execution.physicalPlanDescription():
            for node in as_java(
                status_store.planGraph(execution.executionId()).allNodes()
            ):
                scan_counts.update(
                    re.findall(
                        rf"^FileScan .*{re.escape(warehouse)}/(\w+)/data", node.desc()
                    )
                )
