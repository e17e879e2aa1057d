"""Atomic commits on a plain file system.

Each commit is written to a new, numbered directory and becomes visible once a marker file is added.
A job that fails midway leaves a directory without a marker, which readers ignore. Published data is
never overwritten, moved or deleted, so no atomic rename is required and readers need no lock.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stowline.sources import files
from stowline.sources.scratch import write_and_read_back

COMMIT_MARKER = "_PUBLISHED"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed since this one read the log. Nothing was changed; rerun the job."""


@dataclass(frozen=True, order=True)
class Commit:
    """An output directory with one or more named parts. ``tag`` identifies the source input."""

    number: int
    kind: str
    tag: str
    folder: str

    def part(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a part as Parquet and return a DataFrame that reads it back."""
        return write_and_read_back(df, self.part(name))


class CommitLog:
    """The commits under a root directory, listed when opened. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = self._published()

    def refresh(self) -> None:
        """Reload the commits, but only if another writer has claimed the next commit number."""
        if files.exists(self.spark, self._claim(self._next_number())):
            self.commits = self._published()

    def draft(self, kind: str, tag: str = "") -> Commit:
        """Return the next commit, not yet published, with a unique directory name."""
        return self._named(
            f"{self._next_number():08d}_{kind}_{tag}_{uuid.uuid4().hex[:12]}"
        )

    def publish(self, commit: Commit) -> None:
        self.refresh()
        if commit.number != self._next_number():
            raise ConcurrentWriteError(f"{self.root} was changed by another writer")
        files.create_empty_file(self.spark, self._claim(commit.number), exist_ok=True)
        files.create_empty_file(self.spark, commit.part(COMMIT_MARKER))
        self.commits.append(commit)

    def _next_number(self) -> int:
        return self.commits[-1].number + 1 if self.commits else 1

    def _claim(self, number: int) -> str:
        return f"{self.root}/_numbers/{number:08d}"

    def _published(self) -> list[Commit]:
        return sorted(
            map(
                self._named, files.folders_holding(self.spark, self.root, COMMIT_MARKER)
            )
        )

    def _named(self, dir_name: str) -> Commit:
        number, kind, suffix = dir_name.split("_", 2)
        return Commit(
            int(number), kind, suffix.rpartition("_")[0], f"{self.root}/{dir_name}"
        )
