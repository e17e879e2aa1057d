"""Tests for versioned tables and scratch directories."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5, nullif, raise_error

from stowline.jobs.assign import apply_updates
from stowline.operators.joins import KeyBloomFilter
from stowline.operators.sizing import TooManyRowsError, collect_at_most, local_frame
from stowline.sources import files, written
from stowline.sources.commits import ConcurrentWriteError
from stowline.sources.schemas import LONG, TEXT, schema_of
from stowline.sources.scratch import create_scratch_dir, scratch_scope
from stowline.sources.written import TableSpec, VersionedTable, open_ledger
from tests.support import assert_rows_equal, stop

SCHEMA = schema_of(id=LONG, value=TEXT)
LAYOUT = TableSpec(["id"], SCHEMA, {"remarks": schema_of(why=TEXT)})


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path / "my table [1]"), LAYOUT)


@pytest.fixture
def rows(spark):
    return lambda *values: local_frame(spark, values, SCHEMA)


def test_read_returns_latest_version_per_key(reopen, rows):
    table = reopen()
    assert table.read().isEmpty()
    table.start_from(rows((1, "a"), (2, "b")))
    initial_df = table.read()
    table.upsert(rows((1, "changed"), (3, "new")))
    table.append(rows((4, "appended")))
    table.upsert(rows((1, None), (4, "changed")), tag="batch_7")

    reopened = reopen().start_from(rows((9, "ignored")))
    assert_rows_equal(
        reopened.read(), [(1, None), (2, "b"), (3, "new"), (4, "changed")]
    )
    assert_rows_equal(initial_df, [(1, "a"), (2, "b")])
    assert reopened.holds("batch_7") and not reopened.holds("batch")


def test_partially_failed_write_leaves_table_unchanged(reopen, rows):
    table = reopen().start_from(rows((1, "a")))
    failing_report = rows((1, "x")).select(
        raise_error("disk full").cast("string").alias("why")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(rows((1, "lost")), remarks=failing_report)
    assert_rows_equal(reopen().read(), [(1, "a")])
    reopen().upsert(rows((1, "retried")))
    assert_rows_equal(reopen().read(), [(1, "retried")])


def test_stale_writer_raises_concurrent_write_error(reopen, rows):
    first_writer, stale_writer = reopen(), reopen()
    first_writer.append(rows((1, "first")))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(rows((1, "second")))
    assert_rows_equal(reopen().read(), [(1, "first")])


def test_commits_are_compacted_into_snapshot(reopen, rows, monkeypatch):
    monkeypatch.setattr(written, "MAX_LIVE_COMMITS", 2)
    table = reopen()
    for step in range(5):
        table.upsert(rows((0, f"step {step}"), (step + 1, "kept")), tag=f"t{step}")
    assert_rows_equal(
        reopen().read(), [(0, "step 4"), *((key, "kept") for key in range(1, 6))]
    )
    assert reopen().holds("t0")
    assert len(table.superseded()) == 3
    assert all(Path(commit_dir).exists() for commit_dir in table.superseded())


def test_200_small_commits_do_not_rewrite_large_snapshot(spark, reopen, rows):
    table = reopen().start_from(
        spark.range(200_000).withColumn("value", md5(F.hex("id")))
    )
    for step in range(100):
        table.append(rows((-1 - step, "appended")))
        table.upsert(rows((step % 7, f"step {step}")))
    commit_counts = Counter(commit.kind for commit in reopen().commits)
    assert (commit_counts[written.SNAPSHOT], commit_counts[written.FOLDED]) == (1, 4)
    expected = [(n % 7, f"step {n}") for n in range(93, 100)]
    expected += [(-1 - n, "appended") for n in range(100)]
    assert_rows_equal(reopen().read().where("id < 7"), expected)
    assert reopen().read().count() == 200_100


def test_refresh_lists_commits_only_after_another_writer_commits(
    reopen, rows, monkeypatch
):
    table, other_table = reopen(), reopen()
    with monkeypatch.context() as patch:
        patch.setattr(files, "folders_holding", stop)
        table.refresh().append(rows((1, "a")), tag="first")
    assert other_table.refresh().holds("first")


@pytest.mark.parametrize("filter_rows", [2**21, 16])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, filter_rows
):
    monkeypatch.setattr("stowline.operators.joins._FILTER_ROWS", filter_rows)
    df = spark.range(100_000).select(nullif("id", lit(0)).alias("id"))
    keys_df = df.where("id IS NULL OR id % 100 = 1")
    bloom = KeyBloomFilter.fitted(keys_df)
    assert keys_df.exceptAll(bloom.possible(df, "id")).isEmpty()
    assert (
        100_000 - bloom.absent(df, "id").count()
        == bloom.possible(df, "id").count()
        < 2000
    )


def test_reapplying_same_updates_writes_nothing(odd, tmp_path):
    apply_updates(open_ledger(str(tmp_path), odd.receipts), odd.assignment_updates)
    files_before = sorted(tmp_path.rglob("*"))
    apply_updates(open_ledger(str(tmp_path), odd.receipts), odd.assignment_updates)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_scratch_scope_removes_only_its_own_dirs(spark):
    unscoped_dir = create_scratch_dir(spark, "outside")
    with scratch_scope(spark):
        scoped_dir = create_scratch_dir(spark, "inside")
        assert files.exists(spark, scoped_dir)
    assert files.exists(spark, unscoped_dir) and not files.exists(spark, scoped_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "things")) == 5
    with pytest.raises(TooManyRowsError, match="more than 4 things"):
        collect_at_most(spark.range(5), 4, "things")
