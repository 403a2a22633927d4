"""Tests for sketches, connected components and near-duplicate grouping, using an all-pairs reference."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from settlebook.llm import components, near_dedup, queries
from settlebook.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from settlebook.llm.similarity import SimilarityConfig
from settlebook.llm.sketches import (
    EMPTY_BIN,
    build_shingle_sets,
    compute_similarity_sketches,
)
from settlebook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    make_documents,
    random_text,
    words,
)
from tests.support.crosscheck import data_folder
from tests.support.rows import collect_sorted_tuples


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_dedup(texts):
    token_lists = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in token_lists
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]
    component_ids = reference_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingles), component_ids[n], component_ids[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for word in words(rng, num_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


@pytest.mark.parametrize("union", [4, 40, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(union):
    rng = Random(union)
    vocabularies = [words(rng, union) for _ in range(200)]
    left, right = (
        compute_similarity_sketches(
            build_shingle_sets(pa.array([" ".join(v[part]) for v in vocabularies]), 1),
            128,
        )
        for part in (slice(union * 3 // 4), slice(union // 4, None))
    )
    similarity = (left == right).mean(axis=1)
    assert (left != EMPTY_BIN).all()
    assert (
        similarity.mean() == pytest.approx(0.5, abs=0.02) and similarity.std() < 0.055
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    base_words = words(Random(1), 104)
    shingle_counts = [100, 75, 57, 42]
    texts = [" ".join(base_words[: count + 4]) for count in shingle_counts]
    actual = collect_sorted_tuples(group_near_duplicates(make_documents(spark, texts)))
    assert actual == [
        (0, 100, 0, True),
        (1, 75, 0, False),
        (2, 57, 0, False),
        (3, 42, 3, True),
    ]


def test_short_empty_and_very_long_texts(spark):
    long_text = random_text(Random(2), 80_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a B c",
        "A\tb  C",
        "a b c d",
        "É",
        "é",
    ]
    texts += [long_text, f"{long_text} z"]
    assert collect_sorted_tuples(
        group_near_duplicates(make_documents(spark, texts))
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force_when_candidates_span_many_tiles(
    spark, as_if_large, monkeypatch, seed
):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 1)
    monkeypatch.setattr(near_dedup, "_SHARED_DOCUMENTS", 0)
    rng = Random(seed)
    template = random_text(rng, 90)
    passage = random_text(rng, 60)
    texts = [apply_random_edits(rng, template, 2) for _ in range(100)]
    texts += [f"{passage} {random_text(rng, rng.randint(9, 30))}" for _ in range(60)]
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts, 30)]
    rng.shuffle(texts)
    expected = brute_force_dedup(texts)
    assert 20 < sum(row[-1] for row in expected) < 170
    coarse_lsh_config = SimilarityConfig(bands=12, band_size=1)
    assert (
        collect_sorted_tuples(
            group_near_duplicates(make_documents(spark, texts), coarse_lsh_config)
        )
        == expected
    )


def test_tile_assignments_are_bounded_for_large_cluster_and_shared_boilerplate(
    spark, monkeypatch
):
    assignment_counts = []
    original_verify = near_dedup.links_within_tiles

    def record_assignment_count(df, *args):
        assignment_counts.append(df.count())
        return original_verify(df, *args)

    monkeypatch.setattr(near_dedup, "links_within_tiles", record_assignment_count)
    rng = Random(3)
    template = random_text(rng, 120)
    passage = random_text(rng, 80)
    near_duplicates = [apply_random_edits(rng, template, 1) for _ in range(3000)]
    boilerplate_texts = [f"{passage} {random_text(rng, 25)}" for _ in range(3000)]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, near_duplicates + boilerplate_texts)
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (0,),
        *zip(range(3000, 6000)),
    ]
    assert assignment_counts[0] < 12 * 6000 and assignment_counts[1:] == [0]


def test_matches_brute_force_after_worker_crashes(spark, dying_workers):
    rng = Random(5)
    texts = [
        apply_random_edits(rng, text, 1)
        for text in [random_text(rng, 70) for _ in range(10)] * 4
    ]
    assert collect_sorted_tuples(
        group_near_duplicates(make_documents(spark, texts))
    ) == brute_force_dedup(texts)


def test_handles_duplicate_rows_null_ids_and_conflicting_column_names(spark):
    docs = make_documents(
        spark, ["same text"] * 5, [3, 3, 8, 8, None], kept=list("abcde")
    )
    assert collect_sorted_tuples(
        group_near_duplicates(docs), "doc_id", "component_id", "kept"
    ) == [
        *[(3, 3, True)] * 2,
        *[(8, 3, False)] * 2,
        (None, None, True),
    ]
    deduplicated_df = drop_near_duplicates(docs.select("kept", "text", "doc_id"))
    assert collect_sorted_tuples(deduplicated_df) == [
        (k, "same text", n) for k, n in zip("abe", (3, 3, None))
    ]
    assert group_near_duplicates(make_documents(spark, [])).isEmpty()


def test_finds_connected_components_across_many_tasks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 60)
    rng = Random(4)
    path = rng.sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *((spoke, 700) for spoke in range(500, 700))]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1300, 1600)) for _ in range(200)
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    components_df = components.connected_components(edges_df, materialize)
    assert dict(collect_sorted_tuples(components_df)) == reference_components(
        set(sum(edges, ())), edges
    )


def test_report_matches_reference_sql(spark):
    report = queries.near_duplicates(spark, data_folder("sf0.01"))
    assert_agrees_with_sql(report, queries.NEAR_DUPLICATES_SQL, data_folder("sf0.01"))
