"""Approximate executor loss on a single machine by invalidating its shuffle output mid-job."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once in nearly every job. Yield a set populated with retried stage IDs on exit."""
    sc = spark.sparkContext
    status_tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()
    affected_jobs = set()
    retried_stages = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            active_jobs = status_tracker.getActiveJobsIds()
            if active_jobs and affected_jobs.isdisjoint(active_jobs):
                affected_jobs.update(active_jobs)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()
    stage_ids = {
        stage_id
        for job in filter(None, map(status_tracker.getJobInfo, affected_jobs))
        for stage_id in job.stageIds
    }
    retried_stages.update(
        info.stageId
        for info in filter(None, map(status_tracker.getStageInfo, stage_ids))
        if info.currentAttemptId
    )
