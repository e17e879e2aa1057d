"""Exact deduplication by exchanging Golomb-coded fingerprints.

1. Each partition sorts the short fingerprints of its texts and sends one Golomb-coded message to
   the owner of each fingerprint range. Repeated fingerprints are sent once, which avoids hot keys.
2. The owner replies to each message with a bitmap of the fingerprints that other senders also sent.
3. Only the texts of these duplicate candidates are shuffled, and they are compared byte for byte.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring,
)

from stowline.llm import golomb
from stowline.llm.arrays import (
    to_list_array,
    flatten_list_array,
    counts_to_offsets,
    run_boundaries,
)
from stowline.llm.words import sanitize_text
from stowline.operators.joins import KeyBloomFilter, join_skewed
from stowline.sources.scratch import materialize, materialize_steps

# Single spaces are not matched, which avoids most replacements.
_WHITESPACE_TO_NORMALIZE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_FINGERPRINT_HEX_DIGITS = 15
_FINGERPRINTS_PER_SENDER = 2**20
_FINGERPRINTS_PER_OWNER = 2**22
_MESSAGE_SCHEMA = (
    "sender long, owner long, coded binary, repeats array<long>, doc_ids array<long>"
)


def find_exact_duplicates(docs: DataFrame, extra_bits: int = 8) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Exactly one row per group of equal texts is ``kept``, even if that row is itself duplicated: the
    one with the smallest id, nulls last. Null text equals the empty string, and long texts are
    compared in full. Other columns are not read, and empty input returns no rows.

    About one in ``2 ** extra_bits`` unique texts is a false-positive candidate, which does not
    affect the result.
    """
    digests = compute_text_digests(docs)
    candidate_filter = build_candidate_filter(digests, extra_bits)
    texts = candidate_filter.possible(
        docs.select("doc_id", _normalize_whitespace().alias("text")), "doc_id"
    )
    texts = materialize(
        texts.withColumn("serial", monotonically_increasing_id()), "suspects"
    )
    groups = texts.groupBy("text").agg(
        F.min(struct(*_dedup_sort_order(), "serial")).alias("first"),
        F.count("*").alias("group_size"),
    )
    verified = join_skewed(texts, groups, "text").select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("first.serial") == col("serial")).alias("kept"),
        sha2("text", 256).alias("text_sha256"),
    )
    singleton_columns = {
        "keep_id": col("doc_id"),
        "group_size": lit(1),
        "kept": lit(True),
    }
    return verified.unionByName(
        candidate_filter.absent(digests, "doc_id").withColumns(singleton_columns)
    )


def drop_exact_duplicates(docs: DataFrame, extra_bits: int = 8) -> DataFrame:
    """Return the rows ``find_exact_duplicates`` keeps, with all columns regardless of name."""
    candidate_filter = build_candidate_filter(compute_text_digests(docs), extra_bits)
    first_row = min_by(struct("*"), struct(*_dedup_sort_order())).alias("row")
    deduplicated = (
        candidate_filter.possible(docs, "doc_id")
        .groupBy(_normalize_whitespace())
        .agg(first_row)
    )
    return candidate_filter.absent(docs, "doc_id").union(deduplicated.select("row.*"))


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text_sha256``, whose leading bits are its fingerprint."""
    digest = sha2(_normalize_whitespace(), 256).alias("text_sha256")
    return materialize(docs.select("doc_id", digest), "digests")


def build_candidate_filter(digests: DataFrame, extra_bits: int = 8) -> KeyBloomFilter:
    """Build a Bloom filter of the ids whose fingerprint occurs more than once."""
    spark = digests.sparkSession
    num_rows = digests.count()
    num_bits = min(
        max(num_rows.bit_length() + extra_bits, 1), 4 * _FINGERPRINT_HEX_DIGITS
    )
    num_owners = max(
        num_rows // _FINGERPRINTS_PER_OWNER + 1, spark.sparkContext.defaultParallelism
    )
    prefix = conv(substring("text_sha256", 1, _FINGERPRINT_HEX_DIGITS), 16, 10).cast(
        "long"
    )
    fingerprint = shiftright(prefix, 4 * _FINGERPRINT_HEX_DIGITS - num_bits).alias(
        "fingerprint"
    )
    fingerprints = digests.select(col("doc_id").cast("long"), fingerprint)

    def exchange_fingerprints() -> DataFrame:
        build_messages = partial(
            _build_fingerprint_messages, owner_range=2**num_bits // num_owners + 1
        )
        outbox = materialize(
            fingerprints.mapInArrow(build_messages, _MESSAGE_SCHEMA), "outbox"
        )
        messages = outbox.select("sender", "owner", "coded").groupBy("owner")
        bitmaps = messages.applyInArrow(
            _flag_shared_fingerprints, "sender long, owner long, bitmap binary"
        )
        with_bitmaps = outbox.drop("coded").join(bitmaps, ["sender", "owner"])
        return with_bitmaps.mapInArrow(_collect_candidate_ids, "doc_id long")

    return KeyBloomFilter.fitted(
        materialize_steps(spark, "suspect-ids", exchange_fingerprints)
    )


def _normalize_whitespace() -> Column:
    return regexp_replace(sanitize_text(), _WHITESPACE_TO_NORMALIZE, " ")


def _dedup_sort_order() -> list[Column]:
    return [isnull("doc_id"), col("doc_id")]


def _build_fingerprint_messages(
    batches: Iterator[pa.RecordBatch], owner_range: int
) -> Iterator[pa.RecordBatch]:
    """Build one message per block and owner. The attached doc ids are never sent to the owner."""
    for block_index, block in enumerate(_blocks(batches)):
        block = block.sort_by("fingerprint")
        fingerprints = block["fingerprint"].to_numpy()
        run_offsets = run_boundaries(fingerprints)
        owners, local_values = np.divmod(fingerprints[run_offsets[:-1]], owner_range)
        owner_offsets = run_boundaries(owners)
        yield pa.record_batch(
            {
                "sender": np.full(
                    len(owner_offsets) - 1,
                    TaskContext.get().partitionId() << 32 | block_index,
                ),
                "owner": owners[owner_offsets[:-1]],
                "coded": [
                    golomb.encode(local_values[start:end])
                    for start, end in pairwise(owner_offsets)
                ],
                "repeats": to_list_array(np.diff(run_offsets), owner_offsets),
                "doc_ids": to_list_array(block["doc_id"], run_offsets[owner_offsets]),
            }
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into blocks: more fingerprints mean smaller gaps and shorter codes."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= _FINGERPRINTS_PER_SENDER:
            yield pa.concat_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffered)


def _flag_shared_fingerprints(messages: pa.Table) -> pa.Table:
    decoded = [golomb.decode(encoded) for encoded in messages["coded"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    shared_masks = np.split(
        sender_counts[inverse] > 1, counts_to_offsets(list(map(len, decoded)))[1:-1]
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in shared_masks])
    return messages.select(["sender", "owner"]).append_column("bitmap", bitmaps)


def _collect_candidate_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        counts = batch["repeats"].value_lengths().to_pylist()
        shared_masks = [
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count).astype(bool)
            for bitmap, count in zip(batch["bitmap"].to_pylist(), counts, strict=True)
        ]
        repeats = flatten_list_array(batch["repeats"])
        is_candidate = np.repeat(np.concatenate(shared_masks) | (repeats > 1), repeats)
        yield pa.record_batch(
            {"doc_id": batch["doc_ids"].flatten().filter(is_candidate)}
        )
