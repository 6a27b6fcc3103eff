"""File utilities for any Hadoop-compatible file system (local, HDFS, object stores)."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from shelfsense.errors import MissingInputError


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches `path`, which may be a glob."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise `MissingInputError` if `path` doesn't exist."""
    if not exists(spark, path):
        raise MissingInputError(f"input not found: {path}")


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the file and directory names that match a glob, in descending order."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    (fs, source), (_, target) = get_fs_and_path(spark, path), get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a text file, failing rather than overwriting if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
