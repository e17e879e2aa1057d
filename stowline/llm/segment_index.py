"""Inverted index and per-set probe planning for the similarity join.

Each key has two posting lists: the sets that contain it as a whole segment, and the sets that have
it in a segment's one-deletion neighbourhood. Each group of sets (a sender) pre-aggregates its counts
per key and shuffles them to the key's shard (its owner) to be summed, so a hot segment costs one
entry per group. Each set then allocates its probe budget to the shortest posting lists.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from stowline.llm.arrays import (
    to_list_array,
    flatten_list_array,
    counts_to_offsets,
    run_boundaries,
    sum_runs,
)
from stowline.llm.pigeonhole import (
    Segments,
    SimilaritySettings,
    shorten_keys,
    allocate_probe_budget,
    segment_sets,
)
from stowline.llm.shingles import hash_shingle_sets, tokenize_for_shingling

_TEXT_BYTES_PER_GROUP = 3 * 2**19
_NO_SET = np.iinfo(np.int64).max
_COUNTS_SCHEMA = """sender long, owner long, keys array<int>, whole array<long>, deleted array<long>,
    leader array<long>"""
_PLAN_SCHEMA = (
    "set_id long, text_bytes long, anchor long, probes array<long>, entries array<long>"
)


class _Lists(NamedTuple):
    """Per-key lengths of both posting lists, and the lowest set id in the whole-segment list."""

    keys: np.ndarray
    whole: np.ndarray
    deleted: np.ndarray
    leader: np.ndarray

    def merged(self) -> "_Lists":
        """Aggregate to one entry per key, sorted by key."""
        order = np.argsort(self.keys)
        starts = run_boundaries(self.keys[order])[:-1]
        aggregations = zip((np.minimum, np.add, np.add, np.minimum), self, strict=True)
        return _Lists(
            *(ufunc.reduceat(values[order], starts) for ufunc, values in aggregations)
        )

    def lookup(self, keys: np.ndarray) -> "_Lists":
        """Look up keys in the merged entries. Missing keys get empty posting lists."""
        indices = np.searchsorted(self.keys, keys)
        indices[np.append(self.keys, -1)[indices] != keys] = len(self.keys)
        columns = zip(self[1:], (0, 0, _NO_SET), strict=True)
        return _Lists(
            keys, *(np.append(values, default)[indices] for values, default in columns)
        )


def plan_probes(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Choose the posting lists to probe for each row of ``set_id``, ``text`` and ``text_bytes``.

    For any similar pair, one set's ``probes`` share a posting list with the other's ``entries``.
    Sets whose probes would return no candidates are omitted. ``anchor`` is the lowest set id that a
    set's probes lead to, and is usually the same across a cluster of near duplicates.
    """
    text_bytes = sets.agg(F.sum("text_bytes")).first()[0] or 0
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    num_groups = max(text_bytes // _TEXT_BYTES_PER_GROUP, 2 * parallelism)
    sender = pmod(xxhash64("set_id"), lit(num_groups)).alias("sender")

    def group_by_sender() -> GroupedData:
        return sets.select("set_id", "text", "text_bytes", sender).groupBy("sender")

    count_fn, plan_fn = (
        partial(fn, similarity=similarity, owners=num_groups)
        for fn in (_count, _build_probe_plans)
    )
    counts = group_by_sender().applyInArrow(lambda rows: count_fn(rows), _COUNTS_SCHEMA)
    totals = (
        counts.groupBy("owner")
        .applyInArrow(_aggregate_key_counts, _COUNTS_SCHEMA)
        .groupBy("sender")
    )
    return (
        group_by_sender()
        .cogroup(totals)
        .applyInArrow(lambda rows, stats: plan_fn(rows, stats), _PLAN_SCHEMA)
    )


def _segment_texts(sets: pa.Table, similarity: SimilaritySettings) -> Segments:
    hashes, sizes = hash_shingle_sets(
        *tokenize_for_shingling(sets["text"]), similarity.width
    )
    return segment_sets(hashes, sizes, similarity)


def _count(sets: pa.Table, similarity: SimilaritySettings, owners: int) -> pa.Table:
    segments = _segment_texts(sets, similarity)
    keys = shorten_keys(
        np.concatenate([segments.whole_keys(), segments.deletion_keys()]), owners
    )
    set_ids = np.repeat(sets["set_id"].to_numpy()[segments.sets], segments.counts)
    padded_set_ids = np.pad(set_ids, (0, len(segments.tokens)), constant_values=_NO_SET)
    is_deletion = (padded_set_ids == _NO_SET).astype(np.int64)
    stats = _Lists(keys, 1 - is_deletion, is_deletion, padded_set_ids).merged()
    # Most keys are deletion-only and have identical stats, which compress very well when adjacent.
    order = np.argsort(2 * (stats.keys >> 32) + (stats.whole > 0), kind="stable")
    stats = _Lists(*(values[order] for values in stats))
    offsets = run_boundaries(stats.keys >> 32)
    senders = np.full(len(offsets) - 1, sets["sender"][0].as_py())
    return _pack_messages(senders, stats.keys[offsets[:-1]] >> 32, stats, offsets)


def _aggregate_key_counts(messages: pa.Table) -> pa.Table:
    """Return global totals for each message's keys, keeping only keys that can yield candidate pairs."""
    partial_stats = _unpack_messages(messages)
    totals = partial_stats.merged().lookup(partial_stats.keys)
    can_match = (totals.whole > 0) & (totals.whole + totals.deleted > 1)
    offsets = counts_to_offsets(can_match)[
        counts_to_offsets(pc.list_value_length(messages["keys"]).to_numpy())
    ]
    candidate_stats = _Lists(*(values[can_match] for values in totals))
    return _pack_messages(
        messages["sender"], messages["owner"], candidate_stats, offsets
    )


def _pack_messages(
    senders: np.ndarray, owners: np.ndarray, stats: _Lists, offsets: np.ndarray
) -> pa.Table:
    columns = stats._replace(keys=stats.keys.astype(np.int32))._asdict()
    packed = {name: to_list_array(values, offsets) for name, values in columns.items()}
    return pa.table({"sender": senders, "owner": owners, **packed})


def _unpack_messages(messages: pa.Table) -> _Lists:
    stats = _Lists(*(flatten_list_array(messages[name]) for name in _Lists._fields))
    lengths = pc.list_value_length(messages["keys"]).to_numpy()
    owners = np.repeat(messages["owner"].to_numpy(), lengths)
    return stats._replace(keys=owners << 32 | stats.keys.view(np.uint32))


def _build_probe_plans(
    sets: pa.Table, answers: pa.Table, similarity: SimilaritySettings, owners: int
) -> pa.Table:
    segments = _segment_texts(sets, similarity)
    totals = _unpack_messages(answers).merged()
    whole_keys = segments.whole_keys()
    deletion_keys = segments.deletion_keys()
    whole_stats, deletion_stats = (
        totals.lookup(shorten_keys(keys, owners))
        for keys in (whole_keys, deletion_keys)
    )
    one_edit_costs = whole_stats.deleted + sum_runs(
        deletion_stats.whole, counts_to_offsets(segments.sizes)
    )
    budget = allocate_probe_budget(
        segments, np.maximum(whole_stats.whole - 1, 0), one_edit_costs
    )

    # Each tuple is (set index, posting list key, list length, lowest set id). ~key is the deletion list.
    segment_rows = np.repeat(segments.sets, segments.counts)
    token_rows = np.repeat(segment_rows, segments.sizes)
    exact_match = (segment_rows, whole_keys, whole_stats.whole, whole_stats.leader)
    longer_by_one = (segment_rows, ~whole_keys, whole_stats.deleted, whole_stats.leader)
    shorter_by_one = (
        token_rows,
        deletion_keys,
        deletion_stats.whole,
        deletion_stats.leader,
    )
    neighbourhood = (
        token_rows,
        ~deletion_keys,
        deletion_stats.deleted,
        deletion_stats.leader,
    )
    probe_rows, probe_keys, lengths, min_set_ids = _concat_selected_rows(
        (exact_match, (budget > 0) & (whole_stats.whole > 1)),
        (longer_by_one, (budget > 1) & (whole_stats.deleted > 0)),
        (
            shorter_by_one,
            np.repeat(budget > 1, segments.sizes) & (deletion_stats.whole > 0),
        ),
    )
    max_lengths = np.zeros(len(sets), np.int64)
    anchors = sets["set_id"].to_numpy().copy()
    np.maximum.at(max_lengths, probe_rows, lengths)
    np.minimum.at(anchors, probe_rows, min_set_ids)

    # Either set of a similar pair can find the other, so only the one with shorter probes needs to.
    # A set is therefore not indexed in posting lists longer than any it probes (e.g. boilerplate).
    entry_rows, entry_keys, _, _ = _concat_selected_rows(
        (
            exact_match,
            (whole_stats.whole > 0) & (whole_stats.whole <= max_lengths[segment_rows]),
        ),
        (
            neighbourhood,
            (deletion_stats.whole > 0)
            & (deletion_stats.deleted <= max_lengths[token_rows]),
        ),
    )
    plans = {
        "set_id": sets["set_id"],
        "text_bytes": sets["text_bytes"],
        "anchor": anchors,
        "probes": _group_by_set(probe_rows, probe_keys, len(sets)),
        "entries": _group_by_set(entry_rows, entry_keys, len(sets)),
    }
    return pa.table(plans).filter(max_lengths > 0)


def _concat_selected_rows(
    *parts: tuple[tuple[np.ndarray, ...], np.ndarray]
) -> list[np.ndarray]:
    """Filter each tuple of columns by its mask and concatenate the results into one list of columns."""
    filtered = ([column[mask] for column in columns] for columns, mask in parts)
    return [np.concatenate(chunks) for chunks in zip(*filtered, strict=True)]


def _group_by_set(set_indices: np.ndarray, keys: np.ndarray, sets: int) -> pa.ListArray:
    grouped_keys = keys[np.argsort(set_indices, kind="stable")].view(np.int64)
    return to_list_array(
        grouped_keys, counts_to_offsets(np.bincount(set_indices, minlength=sets))
    )
