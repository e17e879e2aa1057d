import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stowline.llm.packing import (
    PackingSettings,
    DocumentChunk,
    balance_steps,
    fill_windows,
    pack,
)
from stowline.llm.queries import packed_pieces
from tests.llm.corpus import make_documents, random_text
from tests.support import read_table


@given(st.lists(st.integers(1, 80)))
def test_each_token_is_packed_once_with_at_most_one_partial_window(lengths):
    tiers = fill_windows(lengths, (4, 16, 32))
    chunks = [
        chunk
        for sequences in tiers.values()
        for chunks in sequences
        for chunk in chunks
    ]
    tokens = [(row, start + n) for length, row, start in chunks for n in range(length)]
    assert sorted(tokens) == [
        (row, n) for row, length in enumerate(lengths) for n in range(length)
    ]
    usage = [
        (size, sum(c.length for c in chunks))
        for size in tiers
        for chunks in tiers[size]
    ]
    assert [(size, used < size) for size, used in usage if used != size] in (
        [],
        [(4, True)],
    )


def test_long_windows_are_filled_from_shorter_tiers_without_splitting():
    tiers = fill_windows([6, 2, 3, 1, 5, 3], (4, 8))
    lengths = {
        size: [[c.length for c in chunks] for chunks in tiers[size]] for size in tiers
    }
    assert lengths == {8: [[6, 2], [5, 3]], 4: [[3, 1]]}


def test_steps_group_sequences_by_cost_and_balance_ranks():
    sequences = [[DocumentChunk(length, 0, 0)] for length in (1, 8, 2, 7, 3, 6, 4, 5)]
    steps = [
        [(rank, x[0].length) for rank, x in step]
        for step in balance_steps(sequences, 2, 2)
    ]
    assert steps == [[(0, 8), (1, 7), (1, 6), (0, 5)], [(0, 4), (1, 3), (1, 2), (0, 1)]]


def test_documents_can_be_reconstructed_from_packed_sequences(spark, encode):
    rows = [(n, random_text(n % 90, n)) for n in range(300)]
    rows += [
        (None, "no id"),
        (300, None),
        (301, "twice"),
        (301, "twice"),
        (302, random_text(60_000, 0)),
    ]
    sequences = pack(
        make_documents(spark, rows), PackingSettings((32, 128), ranks=2)
    ).collect()

    actual = Counter()
    for sequence in sequences:
        ids, end = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == end
            end += length
            actual.update(
                (doc_id, doc_tokens, *entry)
                for entry in enumerate(ids[offset:end], start)
            )
        assert end == len(ids) <= sequence.window
    encoded = [(doc_id, encode(text) + [1]) for doc_id, text in rows]
    assert actual == Counter(
        (n, len(ids), *entry) for n, ids in encoded for entry in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    batches = defaultdict(list)
    for sequence in sequences:
        batches[sequence.step_id, sequence.rank].append(sequence.window)
    assert all(
        len(set(windows)) == 1 and sum(windows) <= 128 for windows in batches.values()
    )


def test_query_returns_chunk_checksums_and_minimizes_padding(spark, medium_dir, encode):
    ids = {
        doc_id: encode(text) + [1]
        for doc_id, text, *_ in read_table(medium_dir, "documents")
    }
    token_counts = Counter()
    for chunk in packed_pieces(spark, medium_dir).collect():
        chunk_tokens = np.array(ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(chunk_tokens)
        token_counts[chunk.sequence_id] += chunk.length
    assert token_counts.total() == sum(map(len, ids.values()))
    assert sum(count not in (512, 1024, 2048) for count in token_counts.values()) <= 1


def test_empty_table_returns_no_sequences(spark):
    assert pack(make_documents(spark, [])).isEmpty()


def test_window_sizes_must_be_ascending():
    with pytest.raises(ValueError):
        PackingSettings((2048, 512))
