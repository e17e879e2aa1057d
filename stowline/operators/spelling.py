"""Exact similarity join for texts within edit distance two, using blocking to avoid a cross join.

Each target text is split into eight segments. Two edits affect at most two of them, so the other
six appear unchanged in any matching text, shifted by at most two positions. Each choice of two
segments to omit therefore yields a *blocking key*, and only texts that share a key are compared.

Texts that differ only in a short code all fall into one block. If comparing a block's pairs would
cost more than splitting it, the same blocking is applied recursively to the omitted segments. No
match is missed, and the number of comparisons grows linearly with the number of texts.

Each text has many blocking keys, so they are generated only for the texts that
``strands.match_by_signature`` leaves unresolved.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    xxhash64,
)

from stowline.functions.numbers import integer_divide
from stowline.operators.joins import join_skewed
from stowline.operators.sizing import repartition_if_small
from stowline.operators.strands import MAX_EDITS, match_by_signature
from stowline.sources.scratch import materialize

SEGMENTS = 8
# Cost of comparing one pair, relative to generating one blocking key.
PAIR_COST = 4

# A blocking scheme lists two segments to omit and the change in length of each in the probe.
_TARGET_BLOCKING_SCHEMES = [
    (first, second, 0, 0) for first, second in combinations(range(SEGMENTS), 2)
]
_PROBE_BLOCKING_SCHEMES = [
    (first, second, *length_deltas)
    for first, second, _, _ in _TARGET_BLOCKING_SCHEMES
    for length_deltas in (
        product(range(-2, 3), [0])
        if second == first + 1
        else product([-1, 0, 1], repeat=2)
    )
]


def find_similar_pairs(
    probes: DataFrame, targets: DataFrame, pair_cost: int = PAIR_COST
) -> DataFrame:
    """Return all matches as ``probe_id``, ``target_id``, their texts and their ``edit_distance``.

    Both inputs must have ``id`` and ``text`` columns, each unique and non-null. The inputs are
    scanned several times, and ``probes`` should be the smaller one.
    """
    distance = levenshtein("probe_text", "target_text", MAX_EDITS)
    candidates = find_candidate_pairs(probes, targets, pair_cost)
    for side, texts in (("probe", probes), ("target", targets)):
        prefixed = texts.select(
            col("id").alias(f"{side}_id"), col("text").alias(f"{side}_text")
        )
        candidates = join_skewed(candidates, prefixed, f"{side}_id")
    return candidates.withColumn("edit_distance", distance).where(
        col("edit_distance") >= 0
    )


def find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, pair_cost: int = PAIR_COST
) -> DataFrame:
    """Return the distinct candidate pairs of ``probe_id`` and ``target_id`` to compare."""
    # A probe is resolved if comparing its pairs costs no more than generating its blocking keys.
    resolved_pairs, *unresolved = match_by_signature(
        probes, targets, most_pairs=len(_PROBE_BLOCKING_SCHEMES) // pair_cost
    )
    probes, targets = (side.withColumn("block", lit(0)) for side in unresolved)
    return resolved_pairs.union(
        _pair_by_block(probes, targets, pair_cost).select(*resolved_pairs.columns)
    ).distinct()


def _pair_by_block(probes: DataFrame, targets: DataFrame, pair_cost: int) -> DataFrame:
    """Pair texts that share a blocking key. Each recursion level uses a quarter of the text."""
    probe_keys = materialize(_blocks(probes, _PROBE_BLOCKING_SCHEMES), "probe-keys")
    probe_counts = probe_keys.groupBy("block").agg(count("*").alias("probes"))
    target_keys = join_skewed(
        _blocks(targets, _TARGET_BLOCKING_SCHEMES), probe_counts, "block"
    )
    target_keys = materialize(target_keys, "target-keys")

    def join_probes(keys: DataFrame) -> DataFrame:
        probe_ids = probe_keys.select("block", col("id").alias("probe_id"))
        return join_skewed(
            keys.select("block", col("id").alias("target_id")), probe_ids, "block"
        )

    oversized_blocks = _find_oversized_blocks(target_keys, pair_cost)
    if oversized_blocks.isEmpty():
        return join_probes(target_keys)
    oversized_blocks = materialize(oversized_blocks, "crowded")
    omitted_texts = (
        materialize(
            join_skewed(keys, oversized_blocks, "block", "left_semi").distinct(),
            "left-out",
        )
        for keys in (probe_keys, target_keys)
    )
    small_block_keys = join_skewed(target_keys, oversized_blocks, "block", "left_anti")
    return join_probes(small_block_keys).union(
        _pair_by_block(*omitted_texts, pair_cost)
    )


def _find_oversized_blocks(target_keys: DataFrame, pair_cost: int) -> DataFrame:
    """Return the blocks that are cheaper to split again than to compare pairwise."""
    probe_count = col("probes")
    target_count = col("targets")
    split_cost = probe_count * len(_PROBE_BLOCKING_SCHEMES) + target_count * len(
        _TARGET_BLOCKING_SCHEMES
    )
    return (
        target_keys.where("divisible")
        .groupBy("block", "probes")
        .agg(count("*").alias("targets"))
        .where(probe_count.cast("double") * target_count * pair_cost > split_cost)
        .select("block")
    )


def _blocks(texts: DataFrame, schemes: list[tuple[int, int, int, int]]) -> DataFrame:
    """Return the ``block`` key of the kept segments and the omitted ``text``, per text and scheme."""

    def slice_text(start_col: str, end_col: str) -> Column:
        return col("text").substr(col(start_col) + 1, col(end_col) - col(start_col))

    with_length = texts.select("id", "block", "text", length("text").alias("length"))
    layouts = _segment_layouts(with_length.select("length").distinct(), schemes)
    head = left("text", "head_end")
    middle = slice_text("middle_start", "middle_end")
    omitted_segments = slice_text("head_end", "middle_start"), slice_text(
        "middle_end", "tail_start"
    )
    return join_skewed(repartition_if_small(with_length), layouts, "length").select(
        "id",
        xxhash64(
            "block", "shape", head, middle, slice_text("tail_start", "length")
        ).alias("block"),
        concat(*omitted_segments).alias("text"),
        "divisible",
    )


def _segment_layouts(
    lengths: DataFrame, schemes: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Compute the offsets of the kept head, middle and tail for each text ``length`` and scheme."""
    scheme_rows = expr(
        f"inline(array({', '.join(f'struct{scheme}' for scheme in schemes)}))"
    )
    first, second = col("first"), col("second")
    length_delta = col("first_growth") + col("second_growth")
    target_length = (col("length") - length_delta).cast("long")

    def segment_start(segment: Column) -> Column:
        return integer_divide(target_length * segment, SEGMENTS).cast("int")

    middle_start = greatest(
        segment_start(first), segment_start(first + 1) + col("first_growth")
    )
    return (
        lengths.select(
            "length",
            scheme_rows.alias("first", "second", "first_growth", "second_growth"),
        )
        .where(target_length >= 0)
        .select(
            "length",
            xxhash64(target_length, first, second).alias("shape"),
            segment_start(first).alias("head_end"),
            middle_start.alias("middle_start"),
            (middle_start + segment_start(second) - segment_start(first + 1)).alias(
                "middle_end"
            ),
            (segment_start(second + 1) + length_delta).alias("tail_start"),
            (target_length > SEGMENTS).alias("divisible"),
        )
        .where(col("tail_start") >= col("middle_end"))
    )
