"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration merges every
vertex into the neighbour with the lowest hash, which removes a constant fraction of the vertices. The number of
iterations is therefore logarithmic in the graph's size, regardless of its diameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from dinertrail.operators.skew import look_up
from dinertrail.storage.scratch import materialize

# At or below this many edges, union-find in a single task is faster than further contraction.
SMALL_GRAPH_EDGES = 100_000


def connected_components(
    edges: DataFrame, small_graph_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Label each ``vertex`` of the undirected edges ``(a, b)`` with a representative vertex of its ``component``."""
    edges = materialize(_normalize_edges(edges))
    contractions: list[DataFrame] = []
    while edges.count() > small_graph_edges:
        contractions.append(materialize(_choose_targets(edges, seed=len(contractions))))
        a_relabelled = materialize(
            _relabel_vertices(edges, "a", contractions[-1], spread_by="b")
        )
        edges = materialize(
            _normalize_edges(
                _relabel_vertices(a_relabelled, "b", contractions[-1], spread_by="a")
            )
        )

    schema = edges.select(col("a").alias("vertex"), col("a").alias("target")).schema
    roots = materialize(edges.coalesce(1).mapInArrow(_union_find, schema))
    for contraction in reversed(contractions):
        roots = materialize(
            _relabel_vertices(contraction, "target", roots, spread_by="vertex")
        )
    return roots.withColumnRenamed("target", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the vertex with the lowest hash among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("id"))
        for name in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("vertex"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("vertex").agg(F.min("offer")["id"].alias("target"))


def _relabel_vertices(
    df: DataFrame, column: str, targets: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each vertex in ``column`` with its target, if any. High-degree vertices can skew the join key."""
    joined = look_up(df, targets.toDF(column, "_new"), [column], [spread_by])
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict = {}

    def find_root(vertex):
        parents.setdefault(vertex, vertex)
        while parents[vertex] != vertex:
            parents[vertex] = parents[parents[vertex]]
            vertex = parents[vertex]
        return vertex

    dtype = None
    for batch in batches:
        dtype = batch["a"].type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(b)] = find_root(a)
    if parents:
        vertices = list(parents)
        yield pa.record_batch(
            {
                "vertex": pa.array(vertices, dtype),
                "target": pa.array(map(find_root, vertices), dtype),
            }
        )
