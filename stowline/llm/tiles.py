"""Block-wise verification of similarity join candidates, without materializing candidate pairs.

Sets with the same anchor are grouped into blocks of bounded size, and the inverted lists are joined
at block level. Each matching pair of blocks is a tile, which one task verifies with a matrix
product. This spreads a large group of near-duplicates over many tasks.

A tiles DataFrame has one row per tile and set: ``left``, ``right``, ``side`` and ``set_id``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from stowline.llm.pigeonhole import SimilaritySettings
from stowline.llm.shingles import count_exact_overlaps
from stowline.operators.joins import join_skewed
from stowline.sources.scratch import materialize

BLOCK_SETS = 512
BLOCK_BYTES = 2**20
# An anchor with this many blocks is a large group; avoid comparing all of its blocks pairwise.
LARGE_GROUP_BLOCKS = 4
_SMALL_BLOCK_LOAD = 0.25
_SIDE_COLUMNS = ("left", "right")


def group_into_blocks(plans: DataFrame) -> DataFrame:
    """Group each ``anchor``'s sets into blocks, merging the lists of each block's ``members``."""
    merged_lists = (
        array_distinct(flatten(collect_list(x))).alias(x) for x in ("probes", "entries")
    )
    aggregations = (
        collect_list("set_id").alias("members"),
        F.sum("load").alias("load"),
        *merged_lists,
    )
    bundled = _assign_bundles(
        plans.withColumn("load", _block_load()), "anchor", "set_id", "block"
    )
    return bundled.groupBy("anchor", "bundles", "block").agg(*aggregations)


def with_known_components(plans: DataFrame, components: DataFrame) -> DataFrame:
    """Assign a unique negative anchor to each connected component that fills at least one block."""
    labelled = plans.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    large_components = (
        labelled.groupBy("component")
        .agg(F.sum(_block_load()).alias("load"))
        .where("load >= 1")
    )
    component_anchors = large_components.select(
        "component", (-1 - col("component")).alias("known")
    )
    anchor = coalesce("known", "anchor")
    return join_skewed(labelled, component_anchors, "component", "left").withColumn(
        "anchor", anchor
    )


def build_all_tiles(blocks: DataFrame) -> DataFrame:
    """Build tiles for all pairs of blocks that match on an inverted list.

    Sets that share a negative anchor are known to be connected and are not compared again.
    """
    probes = blocks.select("block", "anchor", explode("probes")).toDF(
        "left", "own", "list"
    )
    entries = blocks.select("block", "anchor", explode("entries")).toDF(
        "right", "other", "list"
    )
    matches = join_skewed(probes, entries, "list").where("own >= 0 or own != other")
    pairs = materialize(matches.select(*_SIDE_COLUMNS).distinct(), "meetings")
    sides = materialize(_assign_sides(blocks, pairs), "sides")
    for column in _SIDE_COLUMNS:
        pairs = join_skewed(
            pairs, sides.select(col("block").alias(column), "side"), column
        )
        pairs = pairs.drop(column).withColumnRenamed("side", column)
    return _join_side_members(
        pairs.select(least(*_SIDE_COLUMNS), greatest(*_SIDE_COLUMNS)).distinct(), sides
    )


def build_large_group_tiles(blocks: DataFrame) -> DataFrame:
    """Build a small number of tiles that connect most sets of the given large groups.

    Each group's first block is paired with its other blocks and with similar groups' first blocks.
    """
    first_blocks = blocks.groupBy("anchor").agg(F.min("block").alias("first"))
    with_first_block = join_skewed(blocks, first_blocks, "anchor")
    spokes = with_first_block.where("block != first").select("first", "block")
    hubs = with_first_block.where("block = first")
    return _join_side_members(spokes, blocks.withColumnRenamed("block", "side")).union(
        build_all_tiles(hubs)
    )


def find_linked_pairs(
    sets: DataFrame, tiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return document ids ``a`` and ``b`` and the ``jaccard`` similarity of all linked sets."""
    return _verify_tiles(
        sets, tiles, similarity, _build_pairs_table, "a long, b long, jaccard double"
    )


def linked_stars(
    sets: DataFrame, tiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each linked set ``a`` per tile, its component's minimum id ``b`` and its ``links``."""
    return _verify_tiles(sets, tiles, similarity, _stars, "a long, b long, links long")


def _block_load() -> Column:
    """Return a set's fraction of a block, as a decimal so sums are deterministic across retries."""
    fraction = greatest(lit(1 / BLOCK_SETS), col("text_bytes") / BLOCK_BYTES)
    return fraction.cast("decimal(12,6)")


def _assign_bundles(df: DataFrame, group_col: str, item: str, name: str) -> DataFrame:
    """Hash-partition each group's items into as many ``bundles`` as its total ``load`` requires."""
    bundle_counts = df.groupBy(group_col).agg(
        ceil(F.sum("load")).cast("long").alias("bundles")
    )
    bundle_id = xxhash64(group_col, pmod(xxhash64(item), "bundles"))
    return join_skewed(df, bundle_counts, group_col).withColumn(name, bundle_id)


def _assign_sides(blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Assign each block a ``side``, coalescing small blocks that have the same largest match.

    Otherwise a large block's texts would be shuffled again for each small block that it matches.
    """
    pairs = [
        struct(col(x).alias("block"), col(y).alias("hub"))
        for x in _SIDE_COLUMNS
        for y in _SIDE_COLUMNS
    ]
    loads = blocks.select(col("block").alias("hub"), "load")
    hub_candidates = join_skewed(
        block_pairs.select(inline(array(*pairs))), loads, "hub"
    )
    hubs = hub_candidates.groupBy("block").agg(
        F.max(struct("load", "hub")).hub.alias("hub")
    )
    group_key = when(col("load") < _SMALL_BLOCK_LOAD, col("hub")).otherwise(
        xxhash64("block")
    )
    grouped = blocks.drop("bundles").join(hubs, "block").withColumn("group", group_key)
    return _assign_bundles(grouped, "group", "block", "side").select(
        "block", "side", "members"
    )


def _join_side_members(pairs: DataFrame, sides: DataFrame) -> DataFrame:
    tile_sides = pairs.toDF(*_SIDE_COLUMNS).withColumn(
        "side", explode(array_distinct(array(*_SIDE_COLUMNS)))
    )
    members = sides.select("side", explode("members").alias("set_id"))
    return join_skewed(tile_sides, members, "side")


def _verify_tiles(
    sets: DataFrame,
    tiles: DataFrame,
    similarity: SimilaritySettings,
    build_output: Callable,
    schema: str,
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return build_output(tile, *_find_tile_links(tile, similarity))

    rows = join_skewed(
        tiles, sets.select("set_id", "doc_id", "copies", "text"), "set_id"
    )
    return rows.groupBy(*_SIDE_COLUMNS).applyInArrow(verify_tile, schema)


def _find_tile_links(
    tile: pa.Table, similarity: SimilaritySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of each distinct linked pair in a tile."""
    sides = tile["side"].to_numpy()
    left, right = (
        np.flatnonzero(sides == tile[column][0].as_py()) for column in _SIDE_COLUMNS
    )
    sizes, overlaps = count_exact_overlaps(tile["text"], left, right, similarity.width)
    is_linked = similarity.links(overlaps, sizes[left, None], sizes[right])
    rows, columns = np.nonzero(
        np.triu(is_linked, 1) if len(left) == len(tile) else is_linked
    )
    a = left[rows]
    b = right[columns]
    intersection = overlaps[rows, columns]
    return a, b, intersection / (sizes[a] + sizes[b] - intersection)


def _build_pairs_table(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    return pa.table(
        {"a": tile["doc_id"].take(a), "b": tile["doc_id"].take(b), "jaccard": jaccard}
    )


def _stars(tile: pa.Table, a: np.ndarray, b: np.ndarray, _: np.ndarray) -> pa.Table:
    set_ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    roots = set_ids.copy()
    link_counts = np.zeros_like(set_ids)
    np.add.at(link_counts, src, copies[dst])
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"a": set_ids, "b": roots, "links": link_counts}).filter(
        link_counts > 0
    )
