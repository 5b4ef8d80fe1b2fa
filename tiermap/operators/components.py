"""Connected components of a graph of any size or depth."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.operators.joins import join_skewed
from tiermap.sources.scratch import materialize_scratch_table


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Reduce the edges to stars with the same connectivity, linking each node to the smallest in its component."""
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["target"].chunks)
    ).sort()
    src, dst = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    non_root_indices = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_root_indices), nodes.take(root[non_root_indices])],
        schema=edges.schema,
    )


def _contract_partitions(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Apply `_to_star_edges` within each partition, in chunks of bounded size."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                if sum(map(len, buffer)) >= chunk_size:
                    yield _to_star_edges(buffer)
                    buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    return edges.mapInArrow(contract_partition, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("target").alias("lowest"))
        .withColumnRenamed("node", "target")
    )
    return join_skewed(edges, min_neighbours, ["target"], "left").selectExpr(
        "node", "coalesce(lowest, target) AS target"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("target").alias("lowest"))
    joined = join_skewed(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(target = lowest, node, target) AS node", "lowest AS target"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars, meaning that no node with an outgoing edge has another edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, target, false) AS (node, points)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def connected_components(edges: DataFrame, chunk_size: int = 2_000_000) -> DataFrame:
    """Map each non-root `node` to its `component`, identified by its smallest node (the root).

    `edges` has two non-null columns of the same orderable type. Large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) need a logarithmic
    number of iterations and never collect a component in one task. Between iterations, each task
    contracts its own partition of the graph, which eliminates most of the iterations.
    """
    edge_cols = ", ".join(edges.columns)
    pending = edges.selectExpr(
        f"greatest({edge_cols}) AS node", f"least({edge_cols}) AS target"
    ).filter("node != target")
    while True:
        contracted = materialize_scratch_table(
            _contract_partitions(pending.distinct(), chunk_size), "components"
        )
        if _has_converged(contracted):
            return contracted.withColumnRenamed("target", "component")
        pending = _small_star(_large_star(contracted))


def with_groups(
    df: DataFrame, key: str, edges: DataFrame, group_col: str, size_col: str
) -> DataFrame:
    """Add the smallest key in each row's connected component as `group_col`, and its row count as `size_col`."""
    components = connected_components(edges).withColumnRenamed("node", key)
    labelled = df.join(components, key, "left").selectExpr(
        *df.columns, f"coalesce(component, {key}) AS {group_col}"
    )
    sizes = components.groupBy(F.col("component").alias(group_col)).agg(
        F.expr(f"count(*) + 1 AS {size_col}")
    )
    return join_skewed(labelled, sizes, [group_col], "left").selectExpr(
        *labelled.columns, f"coalesce({size_col}, 1) AS {size_col}"
    )
