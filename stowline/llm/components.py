"""Connected components by iterative graph contraction."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from stowline.operators.joins import join_skewed
from stowline.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges as integer columns ``a`` and ``b``.

    Each iteration merges every node into its lowest-ranked neighbour, itself included. Early
    iterations rank by id, which collapses star graphs immediately. Later ones rank by hash, so long
    chains shrink by a constant factor. A node's neighbours are never collected into a single task.
    """
    mappings = []
    for iteration in count():
        pairs = (
            struct(col(x).alias("node"), col(y).alias("to")) for x in "ab" for y in "ab"
        )
        sort_key = col("to") if iteration < 4 else xxhash64("to", lit(iteration // 2))
        neighbours = edges.select(inline(array(*pairs))).groupBy("node")
        mapping = materialize(
            neighbours.agg(min_by("to", sort_key).alias("component")), "merges"
        )
        mappings.append(mapping)
        cross_edges = _relabel(_relabel(edges, "a", mapping), "b", mapping).where(
            "a != b"
        )
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(cross_edges.select(*endpoints).distinct(), "edges")
        if edges.isEmpty():
            break
    return reduce(
        lambda acc, earlier: _relabel(earlier, "component", acc), reversed(mappings)
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(col("node").alias(column), col("component").alias("label"))
    joined = join_skewed(df, labels, column, "left")
    return joined.withColumn(column, coalesce("label", column)).drop("label")
