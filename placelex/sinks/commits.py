"""A Parquet table with exactly-once commits that stays readable during writes.

Each commit writes only its changed rows to a separate folder, then creates an empty marker file.
Folders without a marker are never read, so an interrupted write has no effect. Commits are merged
on read. A full snapshot is written only once the changes reach half the size of the last one, so a
commit's amortised cost is proportional to its own rows. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelex import files

Merge = Callable[[DataFrame], DataFrame]


def merge_latest_by_key(*keys: str) -> Merge:
    """Return a merge function that keeps only the rows from each key's latest commit."""

    def merge(df: DataFrame) -> DataFrame:
        commit_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("commit")))
        return (
            df.withColumn("_age", commit_rank).filter("_age = 1").drop("_age", "commit")
        )

    return merge


def merge_sum_by_key(keys: Sequence[str], count_cols: Sequence[str]) -> Merge:
    """Return a merge function that sums deltas per key and drops keys whose counts are all 0."""

    def merge(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        return totals.filter(" OR ".join(f"{name} != 0" for name in count_cols))

    return merge


class Commit(NamedTuple):
    """Commit metadata encoded in a marker's file name."""

    number: str
    attempt: str
    kind: str
    label: str


@dataclass(frozen=True)
class CommitTable:
    spark: SparkSession
    path: str
    schema: str
    merge: Merge
    snapshot_every: int = 16

    def labels(self) -> list[str]:
        return [commit.label for commit in self._log()]

    def has(self, label: int | str) -> bool:
        """Return whether a commit with this label exists."""
        return str(label) in self.labels()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join with ``only``."""
        commits = self._live(self._log())
        df = self._scan(commits)
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        return self.merge(df) if len(commits) > 1 else df.drop("commit")

    def commit(self, changes: DataFrame, label: int | str | None = None) -> bool:
        """Commit ``changes`` and return True, or return False if ``label`` is already committed."""
        log = self._log()
        attempt_id = uuid.uuid4().hex
        label = attempt_id if label is None else str(label)
        if any(commit.label == label for commit in log):
            return False
        kind = "snapshot" if self._is_snapshot_due(self._live(log)) else "changes"
        if kind == "snapshot":
            versioned = changes.withColumn("commit", F.lit(len(log)))
            changes = self.merge(self._scan(self._live(log)).unionByName(versioned))
        commit = Commit(f"{len(log):09d}", attempt_id, kind, label)
        changes.write.parquet(self._folder(commit))
        files.create_marker(self.spark, f"{self.path}/_log/{'.'.join(commit)}")
        return True

    def superseded(self) -> list[str]:
        """List folders superseded by the latest snapshot, for the caller's retention policy."""
        log = self._log()
        return [
            self._folder(commit) for commit in log[: len(log) - len(self._live(log))]
        ]

    def _is_snapshot_due(self, live_commits: list[Commit]) -> bool:
        if len(live_commits) % self.snapshot_every:
            return False
        sizes = [
            files.get_directory_size(self.spark, self._folder(commit))
            for commit in live_commits
        ]
        return 2 * sum(sizes[1:]) >= sum(sizes[:1])

    def _log(self) -> list[Commit]:
        markers = files.list_directory(self.spark, f"{self.path}/_log")
        return [Commit(*name.split(".", 3)) for name in markers if name[0].isdigit()]

    @staticmethod
    def _live(log: list[Commit]) -> list[Commit]:
        snapshot_indices = [
            i for i, commit in enumerate(log) if commit.kind == "snapshot"
        ]
        return log[max(snapshot_indices, default=0) :]

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.number}/attempt={commit.attempt}"

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], f"{self.schema}, commit int").limit(0)
        reader = self.spark.read.schema(f"{self.schema}, commit int, attempt string")
        df = reader.option("basePath", self.path).parquet(*map(self._folder, commits))
        return df.drop("attempt")
