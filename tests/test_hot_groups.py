"""Tests for skew-aware joins, running totals and graph traversals against brute-force results."""

from itertools import accumulate
from random import Random
from statistics import median

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from settlebook.operators import gathering, joins
from settlebook.operators.frames import fits_broadcast
from settlebook.operators.gathering import IS_HOT_COLUMN, flag_skewed_keys
from settlebook.operators.graphs import connected_components, resolve_terminal_nodes
from settlebook.operators.joins import lookup_join
from settlebook.operators.ordering import (
    BLOCK_COLUMN,
    assign_range_blocks,
    with_exact_median,
    with_running_total,
)
from tests.support.rows import collect_sorted_tuples


def create_dataframe(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where most rows have key 1 and many have a null key."""
    keys = [1] * 200 + [None] * 20 + [2, 3, 3]
    return create_dataframe(spark, key=keys, row=range(len(keys)))


def test_only_small_tables_fit_broadcast(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**10))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, skewed, how):
    lookup = create_dataframe(spark, key=[1, 1, 3, 4, None], floor=[0, 150, 0, 0, 0])
    lookup = lookup.withColumn("key", col("key").cast("int"))
    joined = lookup_join(skewed, lookup, ["key"], how, spread_by=["row"])
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        skewed.join(lookup, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large, skewed):
    joined = lookup_join(
        skewed, create_dataframe(spark, key=[1], value=[7]), ["key"], spread_by=["row"]
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 and max(partition_sizes) < 70


def test_lookup_join_distributes_hot_key_using_precomputed_counts(as_if_large, skewed):
    key_counts = skewed.groupBy("key").agg(count("*").alias("size"))
    duplicated_counts = key_counts.union(key_counts)
    joined = lookup_join(
        skewed, duplicated_counts, ["key"], spread_by=["row"], rows_per_key="size"
    )
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        skewed.join(duplicated_counts, "key")
    )
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 140
    )


def test_salt_bucket_size_scales_with_table_to_limit_hot_keys(
    spark, as_if_large, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_SLICE_SHARE", 0.4)
    joined = lookup_join(
        skewed, create_dataframe(spark, key=[1], value=[7]), ["key"], spread_by=["row"]
    )
    assert joined.count() == 200
    assert joined.select(spark_partition_id()).distinct().count() in (2, 3)


@pytest.mark.parametrize("max_buckets", [50, 100_000])
def test_all_rows_of_hot_keys_are_flagged(spark, monkeypatch, max_buckets):
    monkeypatch.setattr(gathering, "_MAX_BUCKETS", max_buckets)
    keys = [1] * 1_000 + [None] * 1_000 + [*range(2, 1_502)] * 2
    flagged = collect_sorted_tuples(
        flag_skewed_keys(create_dataframe(spark, key=keys), "key"), "key", IS_HOT_COLUMN
    )
    hot_keys = {key for key, is_hot in flagged if is_hot}
    assert len(flagged) == len(keys) and len(set(flagged)) == len(set(keys))
    assert {1, None} <= hot_keys and len(hot_keys) < 100


def test_running_totals_accumulate_across_blocks(as_if_large, skewed):
    blocks = assign_range_blocks(skewed.where("key = 1"), ["key"], ["row"])
    assert blocks.select(BLOCK_COLUMN).distinct().count() > 4
    totals = with_running_total(blocks, ["key"], ["row"], "row", "so_far")
    assert collect_sorted_tuples(totals, "row", "so_far") == list(
        enumerate(accumulate(range(200)))
    )


def test_median_is_exact_for_even_odd_and_tied_groups(spark, as_if_large):
    rng = Random(3)
    groups = {
        "one": [5.0],
        "two": [1.0, 2.0],
        "odd": [rng.random() for _ in range(101)],
        "tied": [1.0] * 100 + [4.0] * 100,
    }
    names, values = zip(
        *((name, value) for name, group in groups.items() for value in group)
    )
    df = create_dataframe(spark, name=names, value=values, row=range(len(values)))
    medians = with_exact_median(df, ["name"], "value", ["row"])
    assert set(collect_sorted_tuples(medians, "name", "group_size", "median")) == {
        (name, len(group), median(group)) for name, group in groups.items()
    }


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = range(150)
    star = range(1_000, 1_200)
    cycle = range(2_000, 2_009)
    edges = [
        *zip(path, path[1:]),
        *((node, star[-1]) for node in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
        (3_000, 3_000),
    ]
    src, dst = zip(*edges, *edges[:20])
    nodes_by_component = {}
    for node, component in connected_components(
        create_dataframe(spark, a=src, b=dst)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(path),
        list(star),
        list(cycle),
    ]


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(create_dataframe(spark, a=[1], b=[1])).isEmpty()


def test_resolves_terminal_nodes_and_detects_cycles(spark):
    rng = Random(5)
    successors = {node: node + 1 for node in range(70)} | {
        70: None,
        100: 101,
        101: 102,
        102: 100,
    }
    successors |= {
        node: rng.choice([*successors, *range(200, 260)]) for node in range(200, 260)
    }

    def find_terminal_node(node):
        for hops in range(len(successors)):
            if successors[node] is None:
                return node, hops
            node = successors[node]
        return None, None

    terminal_nodes = resolve_terminal_nodes(
        create_dataframe(spark, node=successors, successor=successors.values())
    )
    assert collect_sorted_tuples(terminal_nodes) == [
        (node, *find_terminal_node(node)) for node in sorted(successors)
    ]
