"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is checkpointed to shared storage, so query plans stay short and a lost executor
costs at most the current iteration. All joins use `lookup_join`, which salts high-degree nodes.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from settlebook.operators.frames import fits_broadcast
from settlebook.operators.joins import lookup_join
from settlebook.sources.scratch import materialize, scratch_tables

# Pointer jumps per iteration while the paths fit in a broadcast, when jumps need no shuffle.
_INITIAL_POINTER_JUMPS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with a representative node, `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour, itself included, with the lowest hash. This shrinks any graph by a constant
    factor in expectation. Nodes with only a self-loop are omitted.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        mappings = []
        for seed in count():
            edges = checkpoint(_normalize_edges(edges))
            if edges.isEmpty():
                break
            mapping = checkpoint(_min_hash_neighbours(edges, seed))
            edges = _merged(_merged(edges, "a", mapping), "b", mapping)
            mappings.append(mapping)

        components = mappings[0] if mappings else edges.toDF("node", "component")
        for mapping in mappings[1:]:
            components = _merged(components, "component", mapping)
            if not fits_broadcast(mapping):
                components = checkpoint(components)
        return materialize(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*ranked).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["name"].alias("component"))
    )


def _merged(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in `column` using `mapping`, leaving unmapped nodes unchanged."""
    joined = lookup_join(
        df, mapping.toDF(column, "into"), [column], "left", spread_by=df.columns
    )
    return joined.withColumn(column, coalesce("into", column)).select(*df.columns)


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow `successor` links from each `node` to its terminal node using pointer jumping.

    Returns `node`, `last` and `hops`; the last two are null if the path leads into a cycle. Each
    iteration at least doubles the distance covered. If an iteration resolves no new path, all
    remaining paths lead into cycles.
    """
    has_ended = col("has_ended")
    with scratch_tables(edges.sparkSession) as checkpoint:
        paths = checkpoint(
            edges.select(
                "node",
                coalesce("successor", "node").alias("last"),
                isnotnull("successor").cast("bigint").alias("hops"),
                isnull("successor").alias("has_ended"),
            )
        )
        prev_count, active_count = None, paths.where(~has_ended).count()
        while active_count not in (0, prev_count):
            paths = checkpoint(
                paths.where(has_ended).union(
                    _extend_paths(paths.where(~has_ended), paths)
                )
            )
            prev_count, active_count = active_count, paths.where(~has_ended).count()
        result_cols = (
            when(has_ended, col(column)).alias(column) for column in ("last", "hops")
        )
        return materialize(paths.select("node", *result_cols))


def _extend_paths(active_paths: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each active path with the path that starts at its last node."""
    next_paths = paths.toDF("last", "further", "more_hops", "ends")
    for _ in range(_INITIAL_POINTER_JUMPS if fits_broadcast(paths) else 1):
        active_paths = (
            lookup_join(active_paths, next_paths, ["last"], spread_by=["node"])
            .select("node", "further", col("hops") + col("more_hops"), "ends")
            .toDF(*paths.columns)
        )
    return active_paths
