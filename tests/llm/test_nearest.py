import math

import numpy as np

from stowline.llm.hnsw import NO_NODE, HnswGraph
from stowline.llm.nearest import IndexSettings, build_index, search
from stowline.llm.queries import nearest_vectors
from stowline.sources.scratch import write_and_read_back
from tests.llm.corpus import make_documents
from tests.support import assert_rows_equal, read_table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    rows: list[tuple], queries: list[tuple], k: int = 10
) -> list[tuple]:
    return [
        (query_id, rank, vec_id, distance)
        for query_id, query, *_ in queries
        for rank, (distance, vec_id) in enumerate(
            sorted((math.dist(query, x), n) for n, x, *_ in rows if n != query_id)[:k],
            1,
        )
    ]


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert len(actual) == len(expected)
    retrieved, relevant = (
        {(q, n, round(d, 9)) for q, _, n, d in rows} for rows in (actual, expected)
    )
    return len(retrieved & relevant) / len(relevant)


def test_hnsw_layers_shrink_and_links_stay_within_layer():
    graph = HnswGraph.build(
        np.random.default_rng(0).normal(size=(1000, 8)), links=4, beam=16
    )
    shapes = [layer.shape for layer in graph.layers]
    assert shapes == [(1000, 8), (250, 4), (62, 4), (15, 4), (3, 4)]
    for layer in graph.layers:
        assert layer.max() < len(layer) and (layer[:, 0] != NO_NODE).all()
        assert (layer != np.arange(len(layer))[:, None]).all()


def test_hnsw_search_reaches_distant_clusters():
    rng = np.random.default_rng(0)
    centroids = 50 * rng.normal(size=(30, 16))
    vectors = centroids[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16))
    nodes, _ = HnswGraph.build(vectors, links=16, beam=64).search(vectors, beam=16)
    assert (nodes[:, 0] == np.arange(3000)).mean() > 0.99


def test_persisted_sharded_index_meets_recall_target(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(6000, 64)).tolist()))
    embeddings = make_documents(spark, rows, VECTOR_SCHEMA)
    built_index = build_index(embeddings, IndexSettings(shard_rows=2000))
    index = write_and_read_back(built_index, f"{tmp_path}/index")
    assert sorted(n for shard in index.collect() for n in shard.vec_ids) == list(
        range(6000)
    )
    actual = search(index, embeddings.where("vec_id % 50 = 0"), block_rows=50).collect()
    assert (
        index.count() == 3 and recall(actual, brute_force_knn(rows, rows[::50])) >= 0.95
    )


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    rows = [(n, [1.0, 1.0] if n % 3 == 0 else [float(n), 0.5]) for n in range(600)]
    embeddings = make_documents(spark, rows, VECTOR_SCHEMA)
    actual = search(
        build_index(embeddings, IndexSettings(150)), embeddings.where("vec_id < 7")
    )
    assert_rows_equal(actual, brute_force_knn(rows, rows[:7]))


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows_2d = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [1e30, 1.0])]
    rows_3d = [(4, [1.0] * 3), (5, [2.0] * 3)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *rows_2d,
        *rows_3d,
        rows_2d[0],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = make_documents(spark, rows, VECTOR_SCHEMA)
    actual = search(build_index(embeddings), embeddings)
    assert_rows_equal(
        actual, brute_force_knn(rows_2d, rows_2d) + brute_force_knn(rows_3d, rows_3d)
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_documents(spark, [], VECTOR_SCHEMA)
    single_row_df = make_documents(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert search(build_index(empty_df), single_row_df).isEmpty()
    assert search(build_index(single_row_df), empty_df).isEmpty()


def test_query_meets_recall_target(spark, medium_dir):
    rows = read_table(medium_dir, "embeddings")
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 100 == 0])
    assert recall(nearest_vectors(spark, medium_dir).collect(), expected) >= 0.9
