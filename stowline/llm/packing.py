"""Hierarchical multi-length packing of documents into training sequences.

Each document is assigned to the tier with the shortest window that fits it. Tiers are packed from
longest to shortest, and leftover space in a window is filled from the shorter tiers. Within a tier,
sequences with similar attention cost are grouped into a step and balanced across its ranks.

Each task packs its own input partition, millions of tokens at a time, so no tokens are shuffled and
a retried task does not depend on any other task.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.llm.arrays import configure_arrow_batch_size, iter_text_slices
from stowline.llm.tokens import Encoder, distribute_encoder
from stowline.llm.words import sanitize_text

ID_BYTES = 4
_SEQUENCE_SCHEMA = """sequence_id long, window int, step_id long, rank int, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_TOKENS_PER_POOL = 2**21
_SEQUENCES_PER_BATCH = 256
_IDS_PER_PARTITION = 2**36
# Parallel lists of doc_ids and token id arrays for documents that are packed together.
_Pool = tuple[list[int | None], list[np.ndarray]]


@dataclass(frozen=True)
class PackingSettings:
    """Window size per tier, end-of-document token id, and number of data-parallel ranks."""

    windows: tuple[int, ...] = (512, 1024, 2048)
    end_id: int = 1
    ranks: int = 8

    def __post_init__(self):
        is_ascending = list(self.windows) == sorted(set(self.windows))
        if not (
            self.windows and is_ascending and self.windows[0] > 0 and self.ranks > 0
        ):
            raise ValueError(
                "Windows must be positive and ascending, and ranks positive"
            )


class DocumentChunk(NamedTuple):
    """A slice of ``length`` tokens, beginning at ``start``, of the document at index ``row``."""

    length: int
    row: int
    start: int


def pack(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Output columns: ``sequence_id``, ``window``, ``step_id``, ``rank``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian unsigned 32-bit token ids, without padding. Each entry in ``pieces``
    maps the ``length`` tokens at ``offset`` in the sequence to position ``start`` in ``doc_id``,
    which has ``doc_tokens`` tokens including the end token. Every document token belongs to exactly
    one chunk. Sequences fill their windows exactly, except for one short remainder per pool of
    about two million tokens in each task.

    A null or empty text yields only the end token, and a text that exceeds the longest window is
    split. Every row is a separate document, even if its ``doc_id`` is null or duplicated. Ties are
    broken by row order, other columns are ignored, and empty input produces no sequences.
    """
    get_encoder = distribute_encoder(docs.sparkSession, vocabulary_path)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
        pools = _encode_into_pools(
            iter_text_slices(batches), get_encoder(), settings.end_id
        )
        for records in batched(
            _iter_sequence_records(pools, settings, first_id), _SEQUENCES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(records, schema)

    configure_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def fill_windows(
    lengths: Sequence[int], windows: Sequence[int]
) -> dict[int, list[list[DocumentChunk]]]:
    """Pack documents of the given lengths into sequences of chunks, keyed by window size."""
    max_window = windows[-1]
    queue = _TieredChunkQueue(windows)
    sequences: dict[int, list[list[DocumentChunk]]] = {window: [] for window in windows}
    for row, length in enumerate(lengths):
        tail_start = length - length % max_window
        sequences[max_window] += (
            [DocumentChunk(max_window, row, start)]
            for start in range(0, tail_start, max_window)
        )
        if tail_start < length:
            queue.route(DocumentChunk(length - tail_start, row, tail_start))
    while queue.tokens:
        window = remaining = queue.next_window()
        chunks = []
        while remaining and queue.tokens:
            chunks.append(queue.take(remaining))
            remaining -= chunks[-1].length
        sequences[window].append(chunks)
    return sequences


def balance_steps(
    sequences: Sequence[list[DocumentChunk]], num_ranks: int, sequences_per_rank: int
) -> Iterator[list[tuple[int, list[DocumentChunk]]]]:
    """Group sequences with similar attention cost into steps, assigning ranks in zigzag order."""
    sorted_by_cost = sorted(
        sequences, key=lambda chunks: -sum(chunk.length**2 for chunk in chunks)
    )
    rank_order = [*range(num_ranks), *reversed(range(num_ranks))]
    for step in batched(sorted_by_cost, num_ranks * sequences_per_rank):
        yield [
            (rank_order[i % len(rank_order)], chunks) for i, chunks in enumerate(step)
        ]


class _TieredChunkQueue:
    """Queue of pending chunks, each stored in the tier with the shortest window that fits it."""

    def __init__(self, windows: Sequence[int]):
        self.tokens = 0
        self._windows = windows
        self._waiting: list[list[DocumentChunk]] = [[] for _ in windows]

    def route(self, chunk: DocumentChunk) -> None:
        insort(self._waiting[bisect_left(self._windows, chunk.length)], chunk)
        self.tokens += chunk.length

    def next_window(self) -> int:
        """Return the longest non-empty tier's window, or a shorter one if too few tokens remain."""
        max_nonempty_tier = max(i for i, tier in enumerate(self._waiting) if tier)
        max_fillable_tier = max(bisect_right(self._windows, self.tokens) - 1, 0)
        return self._windows[min(max_nonempty_tier, max_fillable_tier)]

    def take(self, capacity: int) -> DocumentChunk:
        """Pop the longest chunk that fits. If none fits, split off the tail of the shortest."""
        for tier in reversed(self._waiting):
            if num_fitting := bisect_right(tier, capacity, key=attrgetter("length")):
                chunk = tier.pop(num_fitting - 1)
                self.tokens -= chunk.length
                return chunk
        length, row, start = next(tier for tier in self._waiting if tier).pop(0)
        self.tokens -= length
        self.route(DocumentChunk(length - capacity, row, start))
        return DocumentChunk(capacity, row, start + length - capacity)


def _encode_into_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_Pool]:
    """Tokenize documents and buffer them into pools large enough to pack tightly."""
    doc_ids, token_ids, num_tokens = [], [], 0
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        end_offsets = encoded.offsets.to_numpy()[1:]
        flat_ids = np.insert(encoded.values.to_numpy(), end_offsets, end_id).astype(
            "<u4", copy=False
        )
        doc_ids += batch["doc_id"].to_pylist()
        token_ids += np.split(
            flat_ids, end_offsets + np.arange(1, len(end_offsets) + 1)
        )[:-1]
        if (num_tokens := num_tokens + len(flat_ids)) >= _TOKENS_PER_POOL:
            yield doc_ids, token_ids
            doc_ids, token_ids, num_tokens = [], [], 0
    if num_tokens:
        yield doc_ids, token_ids


def _iter_sequence_records(
    pools: Iterator[_Pool], settings: PackingSettings, first_id: int
) -> Iterator[dict]:
    sequence_ids = count(first_id)
    step_ids = count(first_id)
    for doc_ids, token_ids in pools:
        for window, sequences in fill_windows(
            list(map(len, token_ids)), settings.windows
        ).items():
            for step in balance_steps(
                sequences, settings.ranks, settings.windows[-1] // window
            ):
                step_id = next(step_ids)
                for rank, chunks in step:
                    assignment = {"window": window, "step_id": step_id, "rank": rank}
                    content = _build_sequence_fields(chunks, doc_ids, token_ids)
                    yield {"sequence_id": next(sequence_ids), **assignment, **content}


def _build_sequence_fields(
    chunks: list[DocumentChunk], doc_ids: list[int | None], token_ids: list[np.ndarray]
) -> dict:
    offsets = accumulate((chunk.length for chunk in chunks), initial=0)
    return {
        "ids": b"".join(
            token_ids[row][start : start + length] for length, row, start in chunks
        ),
        "pieces": [
            (doc_ids[row], start, length, len(token_ids[row]), offset)
            for (length, row, start), offset in zip(chunks, offsets)
        ],
    }
