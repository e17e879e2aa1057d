"""Tests for consecutive row numbering across many partitions."""

import random

import pytest

from stowline.operators.numbering import number_rows, number_within_group
from stowline.operators.sizing import local_frame
from tests.support import assert_rows_equal


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_strings_are_numbered_in_code_point_order(spark):
    paths = ["", "Z", "a", "ñ", "～", "\U0001f4e6", *(f"scan {n}" for n in range(500))]
    numbered_df = number_rows(
        local_frame(spark, zip(paths), "path string"), "path", "id", after=2**40
    )
    assert_rows_equal(
        numbered_df,
        [(path, 2**40 + n) for n, path in enumerate(sorted(paths), start=1)],
    )


def test_group_spanning_partitions_is_numbered_consecutively(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([3, rng.randrange(40)]), n)
        for n in sorted(rng.sample(range(10**9), 900))
    ]
    numbered_df = number_within_group(
        local_frame(spark, rows, "key long, id long"), ["key"], "id", "turn"
    )
    keys = [key for key, _ in rows]
    assert_rows_equal(
        numbered_df, [(*row, keys[: i + 1].count(row[0])) for i, row in enumerate(rows)]
    )
