"""A k-nearest-neighbour join in the model's feature space that avoids a cross join.

The space is partitioned into cells with roughly equal point counts, using boundaries computed from
a bounded sample, as in range partitioning. Every point belongs to one cell. Each query first
searches its home cell, which gives an upper bound on the distance to its neighbours. It then
searches only the other cells whose bounding box is within that distance; most queries have none.

If the sample is too small for the number of points, oversized cells are hash-partitioned into parts
of bounded size. Parts after the first are searched like any other cell.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stowline.functions.numbers import LONG_MAX, LONG_MIN
from stowline.model.box_tree import UNSEEN, BoxTree
from stowline.model.preprocessor import ENCODED_COLUMNS
from stowline.operators.sizing import collect_at_most, local_frame, task_count
from stowline.sources.schemas import PAIR_KEYS
from stowline.sources.scratch import materialize

NUM_NEIGHBOURS = 5
POINTS_PER_CELL = 4096
POINTS_PER_PART = 1_000_000
QUERIES_PER_TASK = 50_000

_POINTS_PER_LEAF = 128
_SAMPLES_PER_CELL = 32
_MAX_SAMPLES = 500_000
_SAMPLING_BUCKETS = 256
_NEIGHBOUR_LIST_TYPE = (
    "array<struct<distance:double, product_id:long, warehouse_id:long>>"
)
_RESULT_SCHEMA = (
    f"product_id long, warehouse_id long, neighbours {_NEIGHBOUR_LIST_TYPE}"
)
_VECTOR_SCHEMA = ", ".join(f"{name} double" for name in ENCODED_COLUMNS)
_HOME_CELL_SCHEMA = (
    f"{_RESULT_SCHEMA}, {_VECTOR_SCHEMA}, radius double, cells array<long>"
)


def nearest_neighbours(
    queries_df: DataFrame,
    points_df: DataFrame,
    count: int = NUM_NEIGHBOURS,
    miss_share: float = 0.0,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return each query's keys and ``neighbours`` (distance and keys), nearest first.

    Both inputs must be encoded. Up to a ``miss_share`` fraction of the queries get approximate
    results from their home cell only, which usually avoids the second pass entirely. Results for
    all other queries are exact, as are all reported distances.
    """
    points_df = materialize(
        _limit_duplicate_vectors(_select_vectors(points_df), count), "points"
    )
    point_count = points_df.count()
    if point_count == 0:
        return queries_df.select(
            *PAIR_KEYS, array().cast(_NEIGHBOUR_LIST_TYPE).alias("neighbours")
        )

    cells = _build_cell_tree(points_df, point_count, points_per_cell)
    points_df = points_df.withColumn("cell", _cell_id(cells))
    cells, part_counts = _fit_cell_bounds(cells, points_df)
    points_df = _split_large_cells(points_df, part_counts)
    queries_df = materialize(
        _select_vectors(queries_df).withColumn("cell", _cell_id(cells)), "queries"
    )
    # Scale the task size with the cell size to limit how often points are replicated.
    cell_size = point_count * _SAMPLES_PER_CELL // len(cells.points)
    task_size = max(QUERIES_PER_TASK, min(cell_size, POINTS_PER_PART))

    def search_home_cell(asking: pa.Table, local: pa.Table) -> pa.Table:
        results, kth_sq_distances = _search(
            asking, local, count, np.full(len(asking), np.inf)
        )
        return _with_candidate_cells(
            results, asking, kth_sq_distances, cells, part_counts, count
        )

    def search_candidate_cell(asking: pa.Table, local: pa.Table) -> pa.Table:
        return _search(asking, local, count, asking["radius"].to_numpy())[0]

    home_df = materialize(
        _cogroup_by_cell(
            queries_df, points_df, task_size, search_home_cell, _HOME_CELL_SCHEMA
        ),
        "found",
    )
    if (is_cross_cell := _cross_cell_condition(home_df, count, miss_share)) is None:
        return home_df.select(*PAIR_KEYS, "neighbours")
    cross_cell_df = home_df.where(is_cross_cell)
    probes_df = cross_cell_df.select(
        *PAIR_KEYS, *ENCODED_COLUMNS, "radius", explode("cells").alias("cell")
    )
    top_k = F.slice(sort_array(flatten(collect_list("neighbours"))), 1, count)
    merged_df = (
        _cogroup_by_cell(
            probes_df, points_df, task_size, search_candidate_cell, _RESULT_SCHEMA
        )
        .union(cross_cell_df.select(*PAIR_KEYS, "neighbours"))
        .groupBy(*PAIR_KEYS)
        .agg(top_k.alias("neighbours"))
    )
    return merged_df.union(
        home_df.where(~is_cross_cell).select(*PAIR_KEYS, "neighbours")
    )


def count_votes(warehouse_id: Column) -> Column:
    """Count the row's ``neighbours`` that belong to the given warehouse."""
    return size(
        F.filter(
            "neighbours.warehouse_id", lambda neighbour_id: neighbour_id == warehouse_id
        )
    )


def majority() -> Column:
    """Return the most common warehouse among a row's ``neighbours``, breaking ties by lowest id."""
    candidates = transform(
        "neighbours.warehouse_id",
        lambda candidate_id: struct(
            (-count_votes(candidate_id)).alias("rank"),
            candidate_id.alias("warehouse_id"),
        ),
    )
    return array_min(candidates)["warehouse_id"]


def _select_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        *PAIR_KEYS,
        *(coalesce(c, lit(UNSEEN)).cast("double").alias(c) for c in ENCODED_COLUMNS),
    )


def _limit_duplicate_vectors(points_df: DataFrame, count: int) -> DataFrame:
    """Keep at most ``count`` points per distinct vector.

    No query needs more than that, and no cell boundary can separate identical vectors.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy(*ENCODED_COLUMNS).orderBy(*PAIR_KEYS)
    )
    return (
        points_df.withColumn("copy", duplicate_rank)
        .where(col("copy") <= count)
        .drop("copy")
    )


def _build_cell_tree(
    points_df: DataFrame, point_count: int, points_per_cell: int
) -> BoxTree:
    """Build a tree on a deterministic sample. Its leaves are the cells; it only affects speed."""
    sample_size = min(
        _SAMPLES_PER_CELL * (1 + point_count / points_per_cell), _MAX_SAMPLES
    )
    max_hash = min(LONG_MIN + math.ceil(2**64 * sample_size / point_count), LONG_MAX)
    sample_df = points_df.where(xxhash64(*PAIR_KEYS) <= max_hash).select(
        *ENCODED_COLUMNS
    )
    sample = collect_at_most(sample_df, 2 * _MAX_SAMPLES, "sampled points")
    sample = sample or points_df.orderBy(*PAIR_KEYS).select(*ENCODED_COLUMNS).take(1)
    return BoxTree.build(np.array(sorted(sample)), _SAMPLES_PER_CELL)


def _cell_id(cells: BoxTree) -> Column:
    @arrow_udf("long")
    def locate(*columns: pa.Array) -> pa.Array:
        return pa.array(cells.leaf_of(np.column_stack(columns)))

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in later joins' null filters.
    return locate.asNondeterministic()(*ENCODED_COLUMNS)


def _fit_cell_bounds(
    cells: BoxTree, points_df: DataFrame
) -> tuple[BoxTree, np.ndarray]:
    """Return the cells with bounding boxes covering all their points, and their part counts."""
    bounds = (array(*map(agg_fn, ENCODED_COLUMNS)) for agg_fn in (F.min, F.max))
    cell_stats_df = points_df.groupBy("cell").agg(
        *bounds, ceil(F.count("*") / POINTS_PER_PART)
    )
    cell_stats = collect_at_most(cell_stats_df, len(cells.points), "cells")
    leaves, lows, highs, leaf_part_counts = map(np.array, zip(*cell_stats, strict=True))
    part_counts = np.ones(len(cells.child), np.int64)
    part_counts[leaves] = leaf_part_counts
    return cells.widened(leaves, lows, highs), part_counts


def _split_large_cells(points_df: DataFrame, part_counts: np.ndarray) -> DataFrame:
    """Hash-partition oversized cells. Part n gets the id ``cell + n * (number of tree nodes)``."""
    if part_counts.max() == 1:
        return points_df
    part_counts_df = local_frame(
        points_df.sparkSession, enumerate(part_counts.tolist()), "cell long, parts long"
    )
    part_id = col("cell") + len(part_counts) * pmod(F.hash(*PAIR_KEYS), "parts")
    return (
        points_df.join(broadcast(part_counts_df), "cell")
        .withColumn("cell", part_id)
        .drop("parts")
    )


def _cross_cell_condition(
    home_df: DataFrame, count: int, miss_share: float
) -> Column | None:
    """Return a filter for the queries that search other cells, or ``None`` to skip that pass.

    The queries allowed to skip the search are sampled by hash bucket.
    """
    has_candidates = size("cells") > 0
    if not miss_share:
        return has_candidates
    # Bucket 0 has no candidate cells. The last bucket has too few neighbours, so is never skipped.
    hash_bucket = when(
        size("neighbours") == count,
        pmod(F.hash(*PAIR_KEYS), lit(_SAMPLING_BUCKETS - 1)) + 1,
    )
    bucket = when(has_candidates, hash_bucket.otherwise(_SAMPLING_BUCKETS)).otherwise(0)
    bucket_sizes = dict(
        collect_at_most(home_df.groupBy(bucket).count(), _SAMPLING_BUCKETS + 1, "lots")
    )
    cumulative_sizes = np.cumsum(
        [bucket_sizes.get(bucket_id, 0) for bucket_id in range(1, _SAMPLING_BUCKETS)]
    )
    last_skipped_bucket = int(
        (cumulative_sizes <= miss_share * sum(bucket_sizes.values())).sum()
    )
    return (
        bucket > last_skipped_bucket
        if max(bucket_sizes, default=0) > last_skipped_bucket
        else None
    )


def _cogroup_by_cell(
    queries_df: DataFrame,
    points_df: DataFrame,
    task_size: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup queries and points by cell and apply ``search_fn``, salting skewed cells."""
    salt_counts_df = queries_df.groupBy("cell").agg(
        ceil(F.count("*") / task_size).alias("salts")
    )
    num_partitions = task_count(queries_df, points_df)

    def group_with_salt(df: DataFrame, salt: Column) -> GroupedData:
        # Safe to broadcast: there is at most one row per sampled point, plus one per full part.
        df = (
            df.join(broadcast(salt_counts_df), "cell")
            .withColumn("salt", salt)
            .drop("salts")
        )
        return df.repartition(num_partitions, "cell", "salt").groupBy("cell", "salt")

    query_salt = pmod(F.hash(*PAIR_KEYS), "salts")
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    cogrouped = group_with_salt(queries_df, query_salt).cogroup(
        group_with_salt(points_df, all_salts)
    )
    return cogrouped.applyInArrow(search_fn, schema)


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[name] for name in ENCODED_COLUMNS])


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, lengths.cumsum()], pa.int32()), values
    )


def _search(
    asking: pa.Table, local: pa.Table, count: int, radii: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's neighbours within one cell, and the squared distance to the k-th."""
    local = local.sort_by([(name, "ascending") for name in PAIR_KEYS])
    tree = BoxTree.build(_to_feature_matrix(local), _POINTS_PER_LEAF)
    sq_distances, indices = tree.nearest(_to_feature_matrix(asking), count, radii)
    is_match = np.isfinite(sq_distances)
    fields = [
        np.sqrt(sq_distances[is_match]),
        *(local[name].to_numpy()[indices[is_match]] for name in PAIR_KEYS),
    ]
    neighbours = pa.StructArray.from_arrays(fields, ["distance", *PAIR_KEYS])
    results = asking.select(PAIR_KEYS).append_column(
        "neighbours", _to_list_array(is_match.sum(axis=1), neighbours)
    )
    return results, sq_distances[:, -1]


def _with_candidate_cells(
    results: pa.Table,
    asking: pa.Table,
    kth_sq_distances: np.ndarray,
    cells: BoxTree,
    part_counts: np.ndarray,
    count: int,
) -> pa.Table:
    """Add each query's vector, its search ``radius``, and the other ``cells`` within it."""
    vectors = _to_feature_matrix(asking)
    # The sampled points bound the radius when a query has no close match in its home cell.
    sample_radii = np.nextafter(
        cells.nearest(vectors, count, kth_sq_distances)[0][:, -1], np.inf
    )
    radii = np.minimum(kth_sq_distances, sample_radii)

    def get_part_ids(cell: int) -> range:
        return range(
            cell, cell + len(part_counts) * part_counts[cell], len(part_counts)
        )

    candidate_cells = [
        list(get_part_ids(home_cell)[1:]) for home_cell in cells.leaf_of(vectors)
    ]
    for cell, query_indices in cells.other_leaves_within(vectors, radii):
        for query_index in query_indices:
            candidate_cells[query_index] += get_part_ids(cell)
    for name in ENCODED_COLUMNS:
        results = results.append_column(name, asking[name])
    results = results.append_column("radius", pa.array(radii))
    return results.append_column(
        "cells", pa.array(candidate_cells, pa.list_(pa.int64()))
    )
