"""Keyed Parquet tables supporting appends and upserts at a cost proportional to the change."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from stowline.operators.concurrency import run_concurrently
from stowline.operators.joins import prefilter_by_keys
from stowline.operators.sizing import local_frame
from stowline.sources import files
from stowline.sources.commits import Commit, CommitLog
from stowline.sources.schemas import (
    LEDGER_REPORTS,
    LONG,
    SCHEMAS,
    TEXT,
    TIMESTAMP,
    schema_of,
)

SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"
FOLDED = "folded"
ROWS_PART = "rows"

# Above this many live commits, the newest are compacted into one to keep read plans simple.
MAX_LIVE_COMMITS = 50
# Compaction skips a commit while it is this many times larger than all later commits combined.
_MIN_PRUNING_RATIO = 4


class TableSpec(NamedTuple):
    """A table's primary key and schema, and the schemas of the reports a commit may include."""

    key: list[str]
    schema: StructType
    reports: Mapping[str, StructType] = {}


# Receipts, each with its source document and the update that last set its warehouse.
LEDGER = TableSpec(
    ["receipt_id"],
    StructType(
        [
            *SCHEMAS["receipts"],
            *schema_of(path=TEXT, update_id=LONG, issued_at=TIMESTAMP),
        ]
    ),
    LEDGER_REPORTS,
)


class VersionedTable:
    """A merge-on-read table: the latest snapshot plus the appends and upserts committed since."""

    def __init__(self, spark: SparkSession, root: str, layout: TableSpec):
        self.spark = spark
        self.root = root
        self.key, self.schema, self._report_schemas = layout
        self._log = CommitLog(spark, root)

    @property
    def commits(self) -> list[Commit]:
        return list(self._log.commits)

    def refresh(self) -> VersionedTable:
        """Load commits published by other jobs."""
        self._log.refresh()
        return self

    def holds(self, tag: str) -> bool:
        """Return whether the input with this tag, such as a micro-batch, has been committed."""
        return any(
            commit.tag == tag for commit in self.commits if commit.kind != FOLDED
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows. Later commits do not affect the returned DataFrame.

        ``among`` optionally lists values of an immutable column, to prune most non-matching rows.
        """
        return self._current(self._live(), among)

    def versions(self, among: DataFrame | None = None) -> DataFrame:
        """Return current rows along with older versions: a cheaper read for immutable columns."""
        return self._rows(self._live(), among)

    def latest_appends(self) -> Iterator[DataFrame]:
        """Yield the rows of each append since the last snapshot or compaction, newest first."""
        for commit in reversed(self.commits):
            if commit.kind in (SNAPSHOT, FOLDED):
                return
            if commit.kind == APPEND:
                yield self._rows([commit])

    def filed(self, report_name: str) -> list[Commit]:
        """Return the commits that include the named report."""
        dir_names = set(files.folders_holding(self.spark, self.root, report_name))
        return [
            commit
            for commit in self.commits
            if commit.folder.rpartition("/")[2] in dir_names
        ]

    def reports(
        self, report_name: str, commits: list[Commit] | None = None
    ) -> DataFrame:
        """Read the named report from ``commits``, or by default from all commits that include it."""
        report_commits = self.filed(report_name) if commits is None else commits
        return self._scan(
            report_commits, report_name, self._report_schemas[report_name]
        )

    def start_from(self, df: DataFrame) -> VersionedTable:
        """Initialize the table with a snapshot of ``df``, unless it already exists."""
        if not self.commits:
            self._commit(SNAPSHOT, df, "", {})
        return self

    def append(self, df: DataFrame, tag: str = "", **reports: DataFrame) -> DataFrame:
        """Append rows with new keys, along with any reports, and return the rows as written."""
        return self._commit(APPEND, df, tag, reports)

    def upsert(self, df: DataFrame, tag: str = "", **reports: DataFrame) -> DataFrame:
        """Like ``append``, but each row replaces any existing row with the same key."""
        return self._commit(UPSERT, df, tag, reports)

    def superseded(self) -> list[str]:
        """Return the directories that current reads no longer use, for retention cleanup."""
        live_commits = set(self._live())
        return [
            commit.part(ROWS_PART)
            for commit in self.commits
            if commit not in live_commits
        ]

    def _commit(
        self, kind: str, df: DataFrame, tag: str, reports: Mapping[str, DataFrame]
    ) -> DataFrame:
        if kind in (APPEND, UPSERT) and len(self._live()) > MAX_LIVE_COMMITS:
            self._fold()
        commit = self._log.draft(kind, tag)
        parts = {ROWS_PART: df.to(self.schema)}
        parts |= {
            name: report_df.to(self._report_schemas[name])
            for name, report_df in reports.items()
        }
        written_dfs = run_concurrently(
            self.spark, *(partial(commit.write, *part) for part in parts.items())
        )
        self._log.publish(commit)
        return written_dfs[0]

    def _fold(self) -> None:
        """Compact the newest commits into one, tagged with the first commit number it replaces."""
        live_commits = self._live()
        sizes = [
            files.size(self.spark, commit.part(ROWS_PART)) for commit in live_commits
        ]
        start = 0
        while start < len(live_commits) - 2 and sizes[start] > _MIN_PRUNING_RATIO * sum(
            sizes[start + 1 :]
        ):
            start += 1
        kind, tag = (
            (FOLDED, str(live_commits[start].number)) if start else (SNAPSHOT, "")
        )
        self._commit(kind, self._current(live_commits[start:]), tag, {})

    def _live(self) -> list[Commit]:
        live_commits = []
        for commit in self.commits:
            if commit.kind in (SNAPSHOT, FOLDED):
                live_commits = [
                    older
                    for older in live_commits
                    if older.number < int(commit.tag or 0)
                ]
            live_commits.append(commit)
        return live_commits

    def _current(
        self, commits: list[Commit], among: DataFrame | None = None
    ) -> DataFrame:
        upserts = [commit for commit in commits if commit.kind in (UPSERT, FOLDED)]
        base_df = self._rows(
            [commit for commit in commits if commit not in upserts], among
        )
        if not upserts:
            return base_df
        upserted_df = self._rows(upserts, among)
        unchanged_df = base_df.join(
            upserted_df.select(*self.key), self.key, "left_anti"
        )
        if len(upserts) > 1:
            versioned_dfs = (
                self._rows([c]).withColumn("version", lit(c.number)) for c in upserts
            )
            version_rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("version"))
            )
            ranked_df = _prune_by_keys(
                reduce(DataFrame.union, versioned_dfs), among
            ).withColumn("age", version_rank)
            upserted_df = ranked_df.where(col("age") == 1).select(*self.schema.names)
        return upserted_df.unionByName(unchanged_df)

    def _rows(self, commits: list[Commit], among: DataFrame | None = None) -> DataFrame:
        return _prune_by_keys(self._scan(commits, ROWS_PART, self.schema), among)

    def _scan(
        self, commits: list[Commit], part_name: str, schema: StructType
    ) -> DataFrame:
        if not commits:
            return local_frame(self.spark, [], schema)
        return files.read_parquet(
            self.spark, schema, *(commit.part(part_name) for commit in commits)
        )


def open_ledger(root: str, receipts: DataFrame) -> VersionedTable:
    """Open the receipts table that jobs write to, initializing it from ``receipts`` if it is new."""
    return VersionedTable(receipts.sparkSession, root, LEDGER).start_from(receipts)


def _prune_by_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Filter on the key range so the scan can skip row groups, then prefilter by the keys."""
    if keys is None:
        return df
    (key_column,) = keys.columns
    min_key, max_key = (
        keys.agg(agg_func(key_column)).scalar() for agg_func in (F.min, F.max)
    )
    return prefilter_by_keys(df.where(col(key_column).between(min_key, max_key)), keys)
