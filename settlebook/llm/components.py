"""Connected components of a graph of integer ids, labelled by their minimum node id."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from settlebook.llm.hashing import mix64
from settlebook.operators.joins import lookup_join
from settlebook.sources.scratch import MaterializeFn

EDGES_PER_TASK = 250_000


def local_connected_components(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the minimum node id in each node's component, given zero-indexed edges (a, b)."""
    parents = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    return parents


def connected_components(edges: DataFrame, checkpoint: MaterializeFn) -> DataFrame:
    """Return each `node` in the edges (a, b) with its `component`, the minimum reachable node id.

    In each iteration, every task fully contracts a bounded partition of the edges, and each node
    is merged into the lowest-ranked node that any task connected it to. Ranks are random, so any
    graph shrinks by a constant factor. Edges are partitioned round-robin and joins are salted, so
    high-degree nodes do not cause skew.
    """
    node_roots = edges.toDF("node", "root").limit(0)
    for seed in count():
        edges = checkpoint(edges)
        n_partitions = math.ceil(edges.count() / EDGES_PER_TASK)
        if n_partitions:
            roots = checkpoint(
                _find_partition_roots(edges.repartition(n_partitions), seed)
            )
            node_roots = (
                checkpoint(_relabel_nodes(node_roots, "root", roots)) if seed else roots
            )
        if n_partitions <= 1:
            break
        edges = (
            _relabel_nodes(checkpoint(_relabel_nodes(edges, "a", roots)), "b", roots)
            .where(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
    component_ids = checkpoint(
        node_roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return checkpoint(
        lookup_join(node_roots, component_ids, ["root"], spread_by=["node"]).select(
            "node", "component"
        )
    )


def _find_partition_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked `root` reachable within any single partition."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if edge_arrays:
            endpoints = np.concatenate(edge_arrays).ravel()
            ranks, first_indices, inverse = np.unique(
                mix64(endpoints.view(np.uint64), seed).view(np.int64),
                return_index=True,
                return_inverse=True,
            )
            nodes = endpoints[first_indices]
            roots = local_connected_components(inverse[::2], inverse[1::2], len(ranks))
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
            )

    return (
        edges.mapInArrow(contract_partition, "node long, root long, rank long")
        .groupBy("node")
        .agg(min_by("root", "rank").alias("root"))
    )


def _relabel_nodes(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows, roots.toDF(column, "into"), [column], "left", spread_by=rows.columns
    )
    return joined.withColumn(column, coalesce("into", column)).select(*rows.columns)
