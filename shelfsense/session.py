"""SparkSession setup, checkpointing, and the shared directory for intermediate results."""

import tempfile
import uuid
import weakref
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfsense.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF
from shelfsense.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Optional: results don't depend on these settings, including the session time zone.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Jobs run many short queries, which would otherwise keep recompiling the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_checkpoints: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("shelfsense")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfsense-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss.

    A DataFrame already materialized by this function is returned unchanged, so an operator that
    reads its input twice can call it without knowing whether the caller already has.
    """
    if rows in _checkpoints:
        return rows
    if rows.sparkSession.sparkContext.getCheckpointDir() is None:
        get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _checkpoints.add(checkpointed_df)
    return checkpointed_df


def delete_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the files of checkpoints that the caller created and that are no longer in use.

    Spark would keep them until the next garbage collection, which is too late for a long-running loop.
    """
    for checkpointed_df in checkpoints:
        _checkpoints.remove(checkpointed_df)
        checkpoint_path = (
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        fs, hadoop_path = files.get_fs_and_path(
            checkpointed_df.sparkSession, checkpoint_path
        )
        fs.delete(hadoop_path, True)


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and delete the shuffle files produced while computing them.

    Shuffle files would otherwise stay on the executors' disks until the next garbage collection.
    """
    checkpointed_df = materialize(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute `aggregates` in a single pass, returning the DataFrame and the metrics."""
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if rows in _checkpoints:
        return rows, rows.agg(*metric_exprs).first().asDict()
    observation = Observation()
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return `rows` with an observation attached, and a function that gets the row count without another pass.

    Call the function only after an action has read every row. A task retried after executor loss
    reports its rows twice, in which case the function falls back to `count()`.
    """
    # Each partition's ids start at a multiple of 2**33, so a retried task shows up as a duplicate first id.
    first_id = F.when(F.col("_row") % 2**33 == 0, F.col("_row"))
    retry_count = F.count(first_id) - F.size(F.collect_set(first_id))
    indexed_df = rows.withColumn("_row", F.monotonically_increasing_id())
    observation = Observation()
    observed_df = indexed_df.observe(
        observation, F.count("*").alias("rows"), retry_count.alias("repeats")
    )
    return observed_df.drop("_row"), lambda: (
        rows.count() if observation.get["repeats"] else observation.get["rows"]
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost isn't reflected in its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file scan if it has too few partitions to use all cores.

    This is worthwhile before parsing, which costs far more than the shuffle. Large inputs are unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
