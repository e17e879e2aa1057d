"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so a heavily duplicated vector is
spread across all shards. Each query block searches every shard, and the results are merged.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from stowline.llm.arrays import (
    to_list_array,
    flatten_list_array,
    counts_to_offsets,
    run_indices,
    positions_within_runs,
)
from stowline.llm.hnsw import NO_NODE, HnswGraph
from stowline.operators.sizing import collect_at_most, local_frame
from stowline.sources.scratch import materialize

MAX_DIMENSIONALITIES = 10_000
# High-dimensional vectors get smaller shards and blocks to bound memory usage per task.
_MAX_VALUES_PER_PART = 2**23
_SHARD_SCHEMA = """dimensions int, shard int, shards int, links int, vectors array<double>,
    neighbours array<int>, id_offsets array<long>, vec_ids array<long>"""
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. ``links`` and ``beam`` are the HNSW M and efConstruction parameters.

    A larger ``shard_rows`` means fewer shards to search, but requires a wider beam in each.
    """

    shard_rows: int = 8192
    links: int = 16
    beam: int = 64
    seed: int = 0


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Build an index over the valid ``vec_id`` and ``embedding`` rows, with one row per shard.

    Each shard stores its distinct ``vectors`` and their ``neighbours`` as flat arrays.
    ``id_offsets`` locates each vector's ids in ``vec_ids``. The index can be persisted and reused.

    A row is skipped if its id is null, or its vector is null, all zeros, or contains a null or
    non-finite component. Duplicate rows are indexed once, and other columns are ignored.
    """
    if settings.links < 2:
        raise ValueError("A graph needs at least two links per node")
    sharded_df, shard_counts = _assign_partitions(
        _filter_valid_embeddings(embeddings), settings.shard_rows, "shard"
    )
    # Repartition explicitly so Spark does not coalesce shards: building a graph costs far more
    # than the input size suggests.
    shard_keys = ["dimensions", "shard"]
    grouped = sharded_df.repartition(
        _num_partitions_for_groups(shard_counts), *shard_keys
    ).groupBy(*shard_keys)
    return materialize(
        grouped.applyInArrow(
            lambda table: _build_shard(table, settings), _SHARD_SCHEMA
        ),
        "index",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 128,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Queries have ``vec_id`` and ``embedding`` columns and are filtered as in ``build_index``.
    Candidates are indexed rows with the same dimensionality and a different id; if there are fewer
    than ``k``, all are returned. The score is the double-precision distance, and ties go to the
    smaller id. An id with several vectors appears once, at its minimum distance. The result is
    empty if either input is empty.

    A wider ``beam`` (ef) improves recall at the cost of search time.
    """
    blocked_queries_df, block_counts = _assign_partitions(
        _filter_valid_embeddings(queries), block_rows, "block"
    )
    shard_counts_df = index.select("dimensions", "shards").distinct()
    shard_counts = dict(
        collect_at_most(shard_counts_df, MAX_DIMENSIONALITIES, "vector lengths")
    )
    group_counts = {
        dim: num_blocks * shard_counts.get(dim, 0)
        for dim, num_blocks in block_counts.items()
    }
    group_keys = ["dimensions", "shard", "block"]
    grouped_index, grouped_queries = (
        df.repartition(_num_partitions_for_groups(group_counts), *group_keys).groupBy(
            *group_keys
        )
        for df in (
            _replicate_to_partitions(index, block_counts, "block"),
            _replicate_to_partitions(blocked_queries_df, shard_counts, "shard"),
        )
    )
    search_fn = partial(_search_shard, k=k, beam=max(beam, k + 1))
    candidates_df = grouped_index.cogroup(grouped_queries).applyInArrow(
        lambda left, right: search_fn(left, right), _SEARCH_RESULT_SCHEMA
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(col("rank") <= k)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    df = embeddings.select(col("vec_id").cast("long"), "embedding")
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    return df.where(isnotnull("vec_id") & is_valid).withColumn(
        "dimensions", size("embedding")
    )


def _assign_partitions(
    df: DataFrame, target_rows: int, partition_col: str
) -> tuple[DataFrame, dict[int, int]]:
    """Hash rows into similarly sized partitions. Also return partition counts by dimensionality."""
    row_counts = collect_at_most(
        df.groupBy("dimensions").count(), MAX_DIMENSIONALITIES, "lengths"
    )
    partition_counts = {
        dim: math.ceil(
            max(num_rows / target_rows, num_rows * dim / _MAX_VALUES_PER_PART)
        )
        for dim, num_rows in row_counts
    }
    partition_id = pmod(xxhash64("vec_id"), col("parts")).cast("int")
    return (
        _with_partition_counts(df, partition_counts).withColumn(
            partition_col, partition_id
        ),
        partition_counts,
    )


def _replicate_to_partitions(
    df: DataFrame, partition_counts: dict[int, int], partition_col: str
) -> DataFrame:
    partition_id = explode(sequence(lit(0), col("parts") - 1))
    return _with_partition_counts(df.drop("parts"), partition_counts).withColumn(
        partition_col, partition_id
    )


def _with_partition_counts(
    df: DataFrame, partition_counts: dict[int, int]
) -> DataFrame:
    counts_df = local_frame(
        df.sparkSession, partition_counts.items(), "dimensions int, parts int"
    )
    return df.join(broadcast(counts_df), "dimensions")


def _num_partitions_for_groups(group_counts: dict[int, int]) -> int:
    """Return a partition count large enough that few groups hash to the same partition."""
    return min(4 * sum(group_counts.values()) + 1, 100_000)


def _to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return (
        flatten_list_array(table[column])
        .astype(np.float64)
        .reshape(-1, table["dimensions"][0].as_py())
    )


def _build_shard(table: pa.Table, settings: IndexSettings) -> pa.Table:
    unique_vectors, inverse = np.unique(
        _to_matrix(table, "embedding"), axis=0, return_inverse=True
    )
    vector_to_node = np.random.default_rng(settings.seed).permutation(
        len(unique_vectors)
    )
    graph = HnswGraph.build(
        unique_vectors[np.argsort(vector_to_node)], settings.links, settings.beam
    )
    nodes, vec_ids = np.unique(
        np.stack([vector_to_node[inverse], table["vec_id"].to_numpy()]), axis=1
    )
    arrays = {
        "vectors": graph.vectors.ravel(),
        "neighbours": graph.neighbours,
        "id_offsets": counts_to_offsets(np.bincount(nodes)),
        "vec_ids": vec_ids,
    }
    return pa.table(
        {
            "dimensions": table["dimensions"][:1],
            "shard": table["shard"][:1],
            "shards": table["parts"][:1],
            "links": pa.array([settings.links], pa.int32()),
            **{
                name: to_list_array(values, [0, len(values)])
                for name, values in arrays.items()
            },
        }
    )


def _search_shard(shard: pa.Table, queries: pa.Table, k: int, beam: int) -> pa.Table:
    if not len(shard) or not len(queries):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    links = shard["links"][0].as_py()
    id_offsets = flatten_list_array(shard["id_offsets"])
    graph = HnswGraph(
        _to_matrix(shard, "vectors"), links, flatten_list_array(shard["neighbours"])
    )
    nodes, distances = graph.search(_to_matrix(queries, "embedding"), beam)
    query_idx, result_idx = np.nonzero(nodes != NO_NODE)
    nodes = nodes[query_idx, result_idx]
    scores = np.sqrt(distances[query_idx, result_idx])
    # Only the smallest ids of a duplicated vector can reach the top k. Keep one extra, since one
    # of them may be the query's own id.
    candidate_counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
    hit_idx = run_indices(candidate_counts)
    vec_ids = flatten_list_array(shard["vec_ids"])[
        id_offsets[nodes][hit_idx] + positions_within_runs(candidate_counts)
    ]
    query_ids = queries["vec_id"].to_numpy()[query_idx[hit_idx]]
    candidates_pdf = pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores[hit_idx]}
    ).to_pandas()
    candidates_pdf = candidates_pdf[query_ids != vec_ids].sort_values(
        ["score", "vec_id"]
    )
    top_k_pdf = (
        candidates_pdf.drop_duplicates(["query_id", "vec_id"])
        .groupby("query_id")
        .head(k)
    )
    return pa.Table.from_pandas(top_k_pdf, preserve_index=False)
