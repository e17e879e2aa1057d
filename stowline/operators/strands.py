"""Cheap prefilter for the similarity join, using three signature keys per target.

Each target text is split into twelve segments, assigned round-robin to three *signatures* (the
``strand`` column). Two edits affect at most two signatures, so the segments of the third appear
unchanged in any matching text, shifted by at most two positions. Texts that share no signature
therefore cannot match. A signature spans the whole text, so one common word is not enough to
share one.
"""

from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, length, when, xxhash64

from stowline.functions.numbers import integer_divide
from stowline.operators.sizing import repartition_if_small
from stowline.sources.scratch import materialize

MAX_EDITS = 2
_NUM_SIGNATURES = MAX_EDITS + 1
_SEGMENTS_PER_SIGNATURE = 4
_NUM_SEGMENTS = _NUM_SIGNATURES * _SEGMENTS_PER_SIGNATURE


def match_by_signature(
    probes: DataFrame, targets: DataFrame, most_pairs: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Resolve the probes whose signatures match at most ``most_pairs`` targets.

    Returns their candidate pairs of ``probe_id`` and ``target_id``, the unresolved probes that need
    finer blocking, and the targets those could match. Both inputs must have ``id`` and ``text``.
    """
    target_keys = materialize(_signature_keys(targets, edits=0), "strands")
    # Materialize the counts so they share no shuffle with the join and AQE can split a hot key.
    key_counts = materialize(target_keys.groupBy("key").count(), "strand-sizes")
    # Force a sort-merge join: Spark estimates the keys at the texts' size and might broadcast them.
    probe_keys = _signature_keys(repartition_if_small(probes), MAX_EDITS).hint("merge")
    within_limit = F.sum("count").over(Window.partitionBy("id")) <= most_pairs
    hits = materialize(
        probe_keys.join(key_counts, "key").withColumn("settled", within_limit),
        "strand-hits",
    )

    # Unresolved probes get a null id, so their lookups are deduplicated to one per key.
    lookups = hits.select(
        "key", when(col("settled"), col("id")).alias("probe_id")
    ).distinct()
    matches = materialize(target_keys.join(lookups, "key").drop("key"), "strand-mates")
    is_resolved = col("probe_id").isNotNull()
    return (
        matches.where(is_resolved).select("probe_id", col("id").alias("target_id")),
        _semi_join_texts(probes, hits.where("NOT settled")),
        _semi_join_texts(targets, matches.where(~is_resolved)),
    )


def _semi_join_texts(texts: DataFrame, matches: DataFrame) -> DataFrame:
    ids = materialize(matches.select("id").distinct(), "unsettled-ids")
    return materialize(texts.join(ids, "id", "left_semi"), "unsettled")


def _signature_keys(texts: DataFrame, edits: int) -> DataFrame:
    """Return a ``key`` per text for each signature alignment possible after ``edits`` edits."""
    alignment_rows = expr(
        f"inline(array({', '.join(f'struct{alignment}' for alignment in _signature_alignments(edits))}))"
    )
    shift_cols = [f"shift_{n}" for n in range(_SEGMENTS_PER_SIGNATURE)]
    target_length = col("length") - col("growth")
    # The remainder goes to the first segments, which keeps a short text's signatures balanced.
    width = integer_divide(target_length, _NUM_SEGMENTS).cast("int")
    remainder = target_length % _NUM_SEGMENTS

    def extract_segment(n: int) -> Column:
        segment = col("strand") + n * _NUM_SIGNATURES
        start = segment * width + least(segment, remainder) + col(shift_cols[n])
        return col("text").substr(start + 1, width + (segment < remainder).cast("int"))

    key = xxhash64(
        target_length, "strand", *map(extract_segment, range(_SEGMENTS_PER_SIGNATURE))
    )
    return (
        texts.withColumn("length", length("text"))
        .select("*", alignment_rows.alias("strand", *shift_cols, "growth"))
        .select("id", key.alias("key"))
    )


def _signature_alignments(edits: int) -> list[tuple[int, ...]]:
    """Enumerate each signature's possible alignments after ``edits`` edits to the other signatures.

    An alignment is the signature index, the shift of each of its segments, and the change in text
    length.
    """
    alignments = set()
    for signature in range(_NUM_SIGNATURES):
        signature_segments = range(signature, _NUM_SEGMENTS, _NUM_SIGNATURES)
        other_segments = [
            segment
            for segment in range(_NUM_SEGMENTS)
            if segment not in signature_segments
        ]
        for edit_ops in combinations_with_replacement(
            product(other_segments, [-1, 0, 1]), edits
        ):
            shifts = (
                sum(delta for pos, delta in edit_ops if pos < segment)
                for segment in (*signature_segments, _NUM_SEGMENTS)
            )
            alignments.add((signature, *shifts))
    return sorted(alignments)
