"""First pass of the similarity join: prefilter documents that could have a near duplicate.

Only whole segments are indexed here. A document whose unique segments cover its entire probe budget
needs no lookup, because those probes would return nothing. This rules out most of a corpus at a
cost of four key bytes per segment, without shuffling any text.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, octet_length

from stowline.llm.arrays import (
    to_list_array,
    flatten_list_array,
    counts_to_offsets,
    run_boundaries,
    run_indices,
    iter_text_slices,
)
from stowline.llm.pigeonhole import SimilaritySettings, shorten_keys, segment_sets
from stowline.llm.shingles import hash_shingle_sets, tokenize_for_shingling
from stowline.sources.scratch import materialize

_TEXT_BYTES_PER_OWNER = 16 * 2**20
_MULTIPLE_SEGMENTATIONS = -1
_OUTPUT_SCHEMA = """
    profile struct<serial: long, doc_id: long, row_key: string, digest: binary, n_shingles: long,
                   spare: array<long>>,
    message struct<owner: int, first_serial: long, keys: array<int>, cuts: array<int>>"""


def sieve(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Flag near-duplicate candidates among rows of ``doc_id``, ``row_key`` and ``text``.

    The text is replaced by ``n_shingles``, a ``digest`` of its words, and the candidate flag
    ``unsettled``. Every document that has a near duplicate is flagged.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    owners = max(text_bytes // _TEXT_BYTES_PER_OWNER, 2 * parallelism)
    profile_fn = partial(_profile_partition, similarity=similarity, owners=owners)
    output = materialize(docs.mapInArrow(profile_fn, _OUTPUT_SCHEMA), "segments")

    messages = output.where(isnotnull("message")).select("message.*")
    # Owners (key shards) are evenly sized, so hash partitioning them would only introduce skew.
    by_owner = messages.repartitionById(owners, "owner").groupBy("owner")
    answers = by_owner.applyInArrow(
        _find_shared_keys, "first_serial long, cuts array<int>"
    )
    by_slice = answers.groupBy("first_serial")
    shared_counts = by_slice.applyInArrow(
        _count_shared_segments, "serial long, own long, lower long"
    )
    profiles = output.where(isnotnull("profile")).select("profile.*")
    joined = profiles.join(shared_counts, "serial", "left").fillna(0, ["own", "lower"])
    is_candidate = (joined.own > joined.spare[0]) | (joined.lower > joined.spare[1])
    return joined.select(
        "doc_id", "row_key", "digest", "n_shingles", is_candidate.alias("unsettled")
    )


def _profile_partition(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings, owners: int
) -> Iterator[pa.RecordBatch]:
    first_serial = TaskContext.get().partitionId() << 33
    for rows in iter_text_slices(batches):
        profiles, messages = _profile_slice(rows, first_serial, similarity, owners)
        yield pa.record_batch(
            {"profile": profiles, "message": pa.nulls(len(rows), messages.type)}
        )
        yield pa.record_batch(
            {"profile": pa.nulls(len(messages), profiles.type), "message": messages}
        )
        first_serial += len(rows)


def _profile_slice(
    rows: pa.RecordBatch, first_serial: int, similarity: SimilaritySettings, owners: int
) -> tuple[pa.StructArray, pa.StructArray]:
    """Build the document profiles and one message of distinct keys per owner shard.

    ``spare`` holds how many segments of a document's own and lower segmentations can be shared
    before it becomes a candidate. A key repeated within the slice is already known to be shared, so
    it is sent once, with a sentinel in place of a segmentation id.
    """
    words, offsets = tokenize_for_shingling(rows["text"])
    hashes, sizes = hash_shingle_sets(words, offsets, similarity.width)
    segments = segment_sets(hashes, sizes, similarity)
    segmentation_ids = 2 * segments.sets + segments.lower
    non_empty = segments.sizes > 0
    keys = shorten_keys(segments.whole_keys()[non_empty], owners)
    order = np.argsort(keys)
    run_offsets = run_boundaries(keys[order])
    first_indices = order[run_offsets[:-1]]
    is_unique = np.diff(run_offsets) == 1
    keys = keys[first_indices]
    segmentations = segmentation_ids[
        run_indices(segments.counts)[non_empty][first_indices]
    ]

    slack = np.bincount(segmentations[is_unique], minlength=2 * len(rows))
    slack[segmentation_ids] -= segments.units
    profiles = {
        "serial": first_serial + np.arange(len(rows)),
        "doc_id": rows["doc_id"],
        "row_key": rows["row_key"],
        "digest": _compute_digests(words, offsets),
        "n_shingles": sizes,
        "spare": to_list_array(slack, 2 * np.arange(len(rows) + 1)),
    }
    owner_offsets = run_boundaries(keys >> 32)
    messages = {
        "owner": (keys[owner_offsets[:-1]] >> 32).astype(np.int32),
        "first_serial": np.full(len(owner_offsets) - 1, first_serial),
        "keys": to_list_array(keys.astype(np.int32), owner_offsets),
        "cuts": to_list_array(
            np.where(is_unique, segmentations, _MULTIPLE_SEGMENTATIONS).astype(
                np.int32
            ),
            owner_offsets,
        ),
    }
    return (
        pa.record_batch(profiles).to_struct_array(),
        pa.record_batch(messages).to_struct_array(),
    )


def _compute_digests(words: pa.Array, offsets: np.ndarray) -> list[bytes]:
    joined = pc.binary_join(to_list_array(words, offsets), pa.scalar(" ", words.type))
    return [hashlib.sha256(text.as_buffer()).digest() for text in joined]


def _find_shared_keys(messages: pa.Table) -> pa.Table:
    """For each message, return the segmentation ids of its keys that were received more than once."""
    keys = flatten_list_array(messages["keys"])
    segmentation_ids = flatten_list_array(messages["cuts"])
    order = np.argsort(keys)
    is_shared = segmentation_ids != _MULTIPLE_SEGMENTATIONS
    key_counts = np.diff(run_boundaries(keys[order]))
    is_shared[order] &= np.repeat(key_counts > 1, key_counts)
    offsets = counts_to_offsets(pc.list_value_length(messages["keys"]).to_numpy())
    shared_ids = to_list_array(
        segmentation_ids[is_shared], counts_to_offsets(is_shared)[offsets]
    )
    return pa.table({"first_serial": messages["first_serial"], "cuts": shared_ids})


def _count_shared_segments(answers: pa.Table) -> pa.Table:
    """Count the shared segments in the own and lower segmentations of each document in a slice."""
    row_indices, is_lower = np.divmod(flatten_list_array(answers["cuts"]), 2)
    totals = np.bincount(row_indices)
    lower_counts = np.bincount(row_indices[is_lower == 1], minlength=len(totals))
    serials = answers["first_serial"][0].as_py() + np.arange(len(totals))
    return pa.table(
        {"serial": serials, "own": totals - lower_counts, "lower": lower_counts}
    ).filter(totals > 0)
