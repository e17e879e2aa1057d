import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm import tiles
from stowline.llm.components import connected_components
from stowline.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from stowline.llm.pigeonhole import (
    SimilaritySettings,
    allocate_probe_budget,
    segment_sets,
)
from stowline.llm.queries import near_copies
from stowline.llm.queries_sql import NEAR_COPY_GROUPS
from stowline.llm.segment_index import plan_probes
from stowline.llm.segment_sieve import sieve
from stowline.llm.shingles import count_exact_overlaps
from stowline.operators.sizing import local_frame
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    collect_without_extra_columns,
    random_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows_equal

NUMBERED_WORDS = [f"w{n}" for n in range(400)]
NOTICE = random_text(60, "notice")
LONG = random_text(30_000, "long")
TEXTS = [
    *(
        apply_random_edits(random_text(n**2, n), edits, edits)
        for n in range(1, 21)
        for edits in range(n // 2 + 1)
    ),
    *(apply_random_edits(random_text(150, "hot"), n % 7, n) for n in range(150)),
    *(f"{random_text(n, -n)} {NOTICE}" for n in range(40)),
    # A transitive chain whose endpoints are disjoint, then sets at and just below 80% similarity.
    *(" ".join(NUMBERED_WORDS[start : start + 49]) for start in range(0, 200, 5)),
    *(" ".join(NUMBERED_WORDS[250:end]) for end in (333, 334, 354)),
    *[
        "Two Words",
        "two\twords ",
        "two words more",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ],
    *[None, "", " ", "", LONG, apply_random_edits(LONG, 300, 0)],
]
ROWS = [
    *zip(random.Random(0).sample(range(-50, 5000), len(TEXTS)), TEXTS, strict=True),
    *[(6000, "a repeated row")] * 2,
    *[(6001, None)] * 2,
    *[
        (6002, "one id"),
        (6002, "two texts"),
        (None, "ONE ID"),
        (None, "no id"),
        (None, "no id"),
    ],
]


def shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_clusters(
    rows: list[tuple], similarity: SimilaritySettings
) -> list[tuple]:
    """Return (id, set size, component id, degree, is representative, text) per row, by brute force."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    sets = [shingles(text, similarity.width) for _, text in rows]
    roots, degrees = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted([roots[a], roots[b]])
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(sets[n]), rows[roots[n]][0], degrees[n], roots[n] == n, text)
        for n, (doc_id, text) in enumerate(rows)
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.integers(1, 300), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_any_probe_allocation_finds_match_at_threshold(
    union_size, percent, query_fraction, seed
):
    rng = np.random.default_rng(seed)
    similarity = SimilaritySettings(percent)
    tokens = rng.integers(0, 2**64, union_size, np.uint64)
    num_differing = union_size * (100 - percent) // 100
    num_query_only = round(num_differing * query_fraction)
    query, candidate = (
        segment_sets(np.sort(subset), np.array([len(subset)]), similarity)
        for subset in (
            tokens[: union_size - num_differing + num_query_only],
            tokens[num_query_only:],
        )
    )
    # Use adversarial costs: the probes that would find the match are the most expensive.
    exact_matches = np.isin(query.whole_keys(), candidate.whole_keys())
    one_edit_matches = np.isin(query.whole_keys(), candidate.deletion_keys())
    deletion_hits = np.isin(query.deletion_keys(), candidate.whole_keys())
    one_edit_matches[
        np.repeat(np.arange(len(query.sizes)), query.sizes)[deletion_hits]
    ] = True
    allocation = allocate_probe_budget(query, 1 * exact_matches, 1 * one_edit_matches)
    assert allocation.sum() == query.units.sum()
    assert (
        exact_matches & (allocation > 0) | one_edit_matches & (allocation > 1)
    ).any()


def test_overlaps_are_exact_when_vocabulary_is_too_large_to_pack_shingles():
    texts = [" ".join(map(str, range(start, start + 20_000))) for start in (0, 5000)]
    sizes, overlaps = count_exact_overlaps(
        pa.chunked_array([texts]), np.array([0]), np.array([1]), 5
    )
    assert (sizes.tolist(), overlaps.tolist()) == ([19_996, 19_996], [[14_996]])


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [
        (SimilaritySettings(), 512),
        (SimilaritySettings(), 8),
        (SimilaritySettings(50, 2), 64),
        (SimilaritySettings(100, 1), 64),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, similarity, block_sets
):
    monkeypatch.setattr(tiles, "BLOCK_SETS", block_sets)
    actual = find_near_duplicates(
        make_documents(spark, ROWS), similarity, count_links=True
    )
    assert_rows_equal(actual, [row[:4] for row in reference_clusters(ROWS, similarity)])


@pytest.mark.parametrize("block_sets", [512, 4])
def test_keeps_one_full_row_per_component(spark, monkeypatch, block_sets):
    monkeypatch.setattr(tiles, "BLOCK_SETS", block_sets)
    docs = make_documents(spark, ROWS)
    expected = [
        (row[0], row[5])
        for row in reference_clusters(ROWS, SimilaritySettings())
        if row[4]
    ]
    assert_rows_equal(
        collect_without_extra_columns(drop_near_duplicates(docs), docs), expected
    )


def test_tile_rows_scale_linearly_with_near_duplicate_cluster_size(spark, monkeypatch):
    original_linked_stars = tiles.linked_stars
    shuffled_row_counts = []

    def spy_linked_stars(sets, tile_rows, similarity):
        shuffled_row_counts.append(tile_rows.count())
        return original_linked_stars(sets, tile_rows, similarity)

    monkeypatch.setattr(tiles, "linked_stars", spy_linked_stars)
    monkeypatch.setattr(tiles, "BLOCK_SETS", 32)
    rows = [
        (n, f"{apply_random_edits(random_text(200, 'hot'), 1, n)} page {n}")
        for n in range(4000)
    ]
    assert_rows_equal(
        find_near_duplicates(make_documents(spark, rows))
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    # An all-pairs comparison of the cluster's 125 blocks would shuffle each text 125 times.
    assert sum(shuffled_row_counts) < 12 * len(rows)


def test_similar_pairs_use_representatives_and_inclusive_threshold(spark):
    word_counts = {1: 83, 2: 84, 3: 104, 4: 104}
    docs = make_documents(
        spark, [(n, " ".join(NUMBERED_WORDS[:end])) for n, end in word_counts.items()]
    )
    assert_rows_equal(find_similar_pairs(docs), [(1, 2, 79 / 80), (2, 3, 0.8)])


def test_shared_boilerplate_produces_no_candidates(spark):
    rows = [(n, str(n), f"{random_text(120, n)} {NOTICE}", 1000) for n in range(300)]
    docs = local_frame(
        spark, rows, "doc_id long, row_key string, text string, text_bytes long"
    )
    assert sieve(docs, SimilaritySettings()).where("unsettled").count() < 60
    assert plan_probes(
        docs.withColumnRenamed("doc_id", "set_id"), SimilaritySettings()
    ).isEmpty()


def test_path_and_star_graphs_form_two_components(spark):
    edges = [(n, n + 1) for n in range(200)] + [(1500, n) for n in range(1000, 2000)]
    labels = connected_components(local_frame(spark, edges, "a long, b long"))
    assert sorted(row[1] for row in labels.groupBy("component").count().collect()) == [
        201,
        1000,
    ]


def test_empty_input_returns_empty_output(spark):
    docs = make_documents(spark, [])
    assert find_near_duplicates(docs).isEmpty() and not collect_without_extra_columns(
        drop_near_duplicates(docs), docs
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(near_copies(spark, medium_dir), medium_dir, NEAR_COPY_GROUPS)
