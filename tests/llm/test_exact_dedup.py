import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stowline.llm import exact_dedup, golomb
from stowline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from stowline.llm.queries import exact_copies
from stowline.llm.queries_sql import EXACT_COPY_GROUPS
from tests.llm.corpus import make_documents, collect_without_extra_columns, random_text
from tests.support import assert_matches_sql, assert_rows_equal

LONG_TEXT = random_text(100_000, "long")
ROWS = [
    *((n, random_text(8, n % 350)) for n in range(400)),
    *((n, "a third of all rows") for n in range(600, 400, -1)),
    *enumerate(
        ["a b", "a \t\r\n b", "a\vb", " a b", "A b", "a\xa0b", "", None, " ", "\n\n"],
        700,
    ),
    *enumerate([LONG_TEXT, LONG_TEXT + "!", LONG_TEXT], 800),
    *[(900, "repeated row")] * 2,
    *[(901, "one id"), (901, "two texts"), (None, "one id"), (-1, "two texts")],
    *[(None, "no id at all")] * 2,
]


def expected_rows() -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append((doc_id, text))
    return [
        (
            doc_id,
            group[0][0],
            len(group),
            n == 0,
            hashlib.sha256(normalized.encode()).hexdigest(),
            text,
        )
        for normalized, group in groups.items()
        for n, (doc_id, text) in enumerate(group)
    ]


@given(st.lists(st.integers(0, 2**60) | st.integers(0, 50)))
def test_golomb_encoding_round_trips(values):
    values = sorted(values)
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_encoded_size_is_close_to_gap_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 2**8 * 10_000, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 8 + 1.6


@pytest.mark.parametrize("spare_bits", [8, -7])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(spark, spare_bits):
    assert_rows_equal(
        find_exact_duplicates(make_documents(spark, ROWS), spare_bits),
        [x[:5] for x in expected_rows()],
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs = make_documents(spark, ROWS)
    expected = [(row[0], row[5]) for row in expected_rows() if row[3]]
    assert_rows_equal(
        collect_without_extra_columns(drop_exact_duplicates(docs), docs), expected
    )


def test_candidate_filter_has_few_false_positives(spark):
    docs = make_documents(spark, [(n, f"text {n % 4990}") for n in range(5000)])
    candidates = exact_dedup.build_candidate_filter(
        exact_dedup.compute_text_digests(docs)
    ).possible(docs, "doc_id")
    assert 20 <= candidates.count() <= 60


def test_empty_input_returns_empty_output(spark):
    docs = make_documents(spark, [])
    assert find_exact_duplicates(docs).isEmpty() and not collect_without_extra_columns(
        drop_exact_duplicates(docs), docs
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(exact_copies(spark, medium_dir), medium_dir, EXACT_COPY_GROUPS)
