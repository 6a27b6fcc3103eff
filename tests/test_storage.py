"""Tests for versioned tables and the shared working directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfsense import session
from shelfsense.errors import MissingInputError, VerificationError
from shelfsense.sources.versioned import VersionedTable
from tests.samples import tuples


@pytest.fixture
def numbers(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "numbers"), "id bigint")


def test_read_returns_snapshot_of_last_replace_and_later_appends(spark, numbers):
    assert tuples(numbers.read()) == []
    numbers.append(spark.range(1))
    numbers.replace(numbers.read().select((F.col("id") + 5).alias("id")))
    snapshot_df = numbers.read()
    numbers.append(spark.range(7, 8))
    assert tuples(numbers.read()) == [(5,), (7,)]
    assert tuples(snapshot_df) == [(5,)]


def test_failed_or_rejected_write_leaves_table_unchanged(spark, numbers):
    def fail_verification(written_df):
        raise VerificationError(f"{written_df.count()} rows")

    numbers.replace(
        spark.range(2), "good", lambda written_df: {"rows": written_df.count()}
    )
    with pytest.raises(VerificationError, match="3 rows"):
        numbers.replace(spark.range(3), "rejected", fail_verification)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        numbers.replace(
            spark.range(0, 4, 1, 2).select(
                (1 / (F.col("id") - 3)).cast("bigint").alias("id")
            ),
            "failed",
        )
    assert tuples(numbers.read()) == [(0,), (1,)]
    assert [numbers.figures(label) for label in ("good", "rejected", "failed")] == [
        {"rows": 2},
        None,
        None,
    ]


def test_unused_folders_lists_only_replaced_and_abandoned_writes(spark, numbers):
    def fail_verification(_):
        assert numbers.unused_folders() == []
        raise VerificationError("abandoned")

    assert numbers.unused_folders() == []
    numbers.replace(spark.range(1), "replaced")
    with pytest.raises(VerificationError):
        numbers.replace(spark.range(1), "abandoned", fail_verification)
    numbers.replace(spark.range(1), "current")
    numbers.append(spark.range(1), "appended")
    assert [folder.split(".")[-2] for folder in numbers.unused_folders()] == [
        "replaced",
        "abandoned",
    ]
    assert [
        folder.split(".")[-2] for folder in numbers.unused_folders(keep_versions=1)
    ] == ["abandoned"]


def test_partitioned_table_supports_empty_write(spark, tmp_path):
    partitioned_table = VersionedTable(
        spark, str(tmp_path), "part int, id bigint", partition_by=["part"]
    )
    partitioned_table.replace(spark.range(0).withColumn("part", F.lit(1)))
    assert tuples(partitioned_table.read()) == []
    partitioned_table.append(spark.range(1).withColumn("part", F.lit(4)))
    assert tuples(partitioned_table.read()) == [(4, 0)]


def test_raises_on_invalid_label_or_missing_table(spark, numbers, tmp_path):
    with pytest.raises(ValueError, match="label"):
        numbers.replace(spark.range(1), "../elsewhere")
    with pytest.raises(MissingInputError):
        VersionedTable(spark, str(tmp_path / "unwritten")).read()


def test_materialize_with_metrics_handles_empty_input(spark):
    for df in (spark.range(0), spark.range(9).filter("id > 9").groupBy("id").count()):
        assert session.materialize_with_metrics(df, n=F.count("*"), top=F.max("id"))[
            1
        ] == {"n": 0, "top": None}


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_work_dir_is_under_shared_dir():
    spark = make_fake_cluster_session({session.CHECKPOINT_DIR: "hdfs:///shared/"})
    assert session.new_work_dir(spark, "job").startswith("hdfs:///shared/job-")


def test_raises_when_cluster_has_no_shared_dir():
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR):
        session.get_shared_dir(make_fake_cluster_session({}))
