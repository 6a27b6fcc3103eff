"""Versioned tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job would lose the table. Instead,
each write goes to a new directory and is committed by an empty marker file, created last:

    <path>/data/commit=00000003.replace.run-17.5f2c9a1b/part-...parquet
    <path>/commits/00000003.replace.run-17.5f2c9a1b

Nothing is ever deleted; `unused_folders` lists what a retention job may remove. Concurrent writers
are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfsense.errors import MissingInputError
from shelfsense.sources import files
from shelfsense.sources.tables import records_to_df

Metrics = dict[str, object]
Validator = Callable[[DataFrame], Metrics]


class Commit(NamedTuple):
    """A single write. Its `token` distinguishes it from failed attempts at the same write."""

    number: str
    mode: str
    label: str
    token: str

    @property
    def name(self) -> str:
        """The name of the commit's marker file."""
        return ".".join(self)


class VersionedTable:
    """A table whose current snapshot is the latest `replace` plus every subsequent `append`.

    Each write has a `label`, which lets a restarted job detect work it has already committed, and
    an optional `review`: a validator called on the written rows before they become visible.
    It can abort the commit by raising, and the metrics it returns are stored with the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.options = dict(options or {})

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return sorted(self._newest_first())

    def live_commits(self, versions: int = 1) -> list[Commit]:
        """Return the commits in the last `versions` versions (by default the current one), oldest first."""
        commits = []
        for commit in self._newest_first():
            commits.append(commit)
            versions -= commit.mode == "replace"
            if not versions:
                break
        return commits[::-1]

    def unused_folders(self, keep_versions: int = 0) -> list[str]:
        """List the data directories of failed writes and of all replaced versions except the last `keep_versions`.

        In-progress writes are excluded.
        """
        retained = {commit.name for commit in self.live_commits(1 + keep_versions)}
        latest_number = max(retained, default="").partition(".")[0]
        dir_names = files.list_names_descending(
            self.spark, f"{self.path}/data/commit=*"
        )
        attempts = (
            Commit(*name.removeprefix("commit=").split(".")) for name in dir_names
        )
        return sorted(
            self.folder(c)
            for c in attempts
            if c.number <= latest_number and c.name not in retained
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return any(self._newest_first())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(self._newest_first(label))

    def figures(self, label: str) -> Metrics | None:
        """Return the metrics of the latest commit with this label, or None if there is no such commit."""
        commit = next(self._newest_first(label), None)
        if commit is None:
            return None
        path = f"{self.folder(commit)}/_figures.json"
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. A table with a declared schema is empty until its first write."""
        if self.schema is not None and not self.exists():
            return records_to_df(self.spark, [], self.schema)
        return self.read_existing()

    def read_existing(self) -> DataFrame:
        """Read the current snapshot, raising `MissingInputError` if the table has no commits."""
        commits = self.live_commits()
        if not commits:
            raise MissingInputError(f"no table has been written to {self.path}")
        return self.read_commits(commits)

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        return self._read([self.folder(commit) for commit in commits])

    def read_partitions(self, values: Iterable[int]) -> DataFrame:
        """Read the current rows whose first partition column is in `values`, pruning all other partitions."""
        commit_names = ",".join(c.name for c in self.live_commits())
        partition_values = ",".join(map(str, values))
        pattern = f"{self.path}/data/commit={{{commit_names}}}/{self.partition_by[0]}={{{partition_values}}}"
        has_matches = (
            commit_names and partition_values and files.exists(self.spark, pattern)
        )
        return (
            self._read([pattern])
            if has_matches
            else records_to_df(self.spark, [], self.schema)
        )

    def sources(self) -> DataFrame | None:
        """Return the lineage rows passed as `sources` to the latest `replace`, if any."""
        paths = [
            f"{self.folder(commit)}/_sources/rows" for commit in self.live_commits()[:1]
        ]
        return (
            self.spark.read.parquet(*paths)
            if paths and files.exists(self.spark, *paths)
            else None
        )

    def replace(
        self,
        rows: DataFrame,
        label: str = "write",
        review: Validator | None = None,
        sources: DataFrame | None = None,
    ) -> Metrics:
        """Overwrite the table with `rows`, and return the metrics from `review`.

        `sources` records the lineage of the rows and is committed atomically with them.
        """
        return self._write(rows, "replace", label, review, sources)

    def append(
        self, rows: DataFrame, label: str = "write", review: Validator | None = None
    ) -> Metrics:
        """Append `rows` to the table, and return the metrics from `review`."""
        return self._write(rows, "append", label, review, None)

    def folder(self, commit: Commit) -> str:
        """Return the data directory of a commit."""
        return f"{self.path}/data/commit={commit.name}"

    def size(self, commit: Commit) -> int:
        """Return the number of bytes written by a commit."""
        return files.size(self.spark, self.folder(commit))

    def _newest_first(self, label: str = "*") -> Iterator[Commit]:
        marker_names = files.list_names_descending(
            self.spark, f"{self.path}/commits/[0-9]*.*.{label}.*"
        )
        return (Commit(*name.split(".")) for name in marker_names)

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.options(**self.options)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        rows = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        return (
            rows.drop("commit") if self.schema is None else rows.select(self._columns())
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        label: str,
        review: Validator | None,
        sources: DataFrame | None,
    ) -> Metrics:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', not {label!r}"
            )
        commit_number = (
            next((int(commit.number) for commit in self._newest_first()), 0) + 1
        )
        commit = Commit(f"{commit_number:08d}", mode, label, uuid.uuid4().hex[:8])
        if self.schema is not None:
            rows = rows.select(self._columns())
        writer = rows.write.options(**self.options)
        writer.partitionBy(self.partition_by).parquet(self.folder(commit))
        if sources is not None:
            sources.write.parquet(f"{self.folder(commit)}/_sources/rows")

        metrics = review(self.read_commits([commit])) if review else {}
        if metrics:
            metrics_json = json.dumps(metrics)
            files.create_text(
                self.spark, f"{self.folder(commit)}/_figures.json", metrics_json
            )
        files.create_text(self.spark, f"{self.path}/commits/{commit.name}")
        return metrics
