"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The smallest id in each LSH bucket is its leader, and buckets with the same leader form a
   *candidate group*. Every candidate pair lies within a group, so pairs are never materialized.
3. A group that fits in one tile (a batch of documents compared together) is verified exactly.
   Larger groups are split into overlapping tiles, which is enough to connect a near-duplicate
   cluster of any size.
4. A large group that still spans multiple components, as when many documents share only a
   passage, is pruned by an exact prefix filter. Remaining documents outside its largest component
   are then compared, tile by tile, with all other remaining ones. No bucket is capped or skipped.

Every join on a digest, bucket, leader or shingle uses `lookup_join`, which salts hot keys.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from settlebook.llm.batches import map_texts, struct_array
from settlebook.llm.components import connected_components
from settlebook.llm.ragged import Ragged
from settlebook.llm.similarity import SimilarityConfig, links_within_tiles
from settlebook.llm.sketches import (
    compute_band_keys,
    build_shingle_sets,
    compute_similarity_sketches,
)
from settlebook.operators.joins import lookup_join
from settlebook.sources.scratch import MaterializeFn, materialize, scratch_tables

# A block holds about this many shingles, or four documents if those are longer.
SHINGLES_PER_BLOCK = 2**17
# Also limit the document count, so tasks stay balanced when documents are short.
_DOCUMENTS_PER_BLOCK = 48
# When pairing blocks, those beyond _FEW_BLOCKS are _GROWTH times larger to limit the pair count.
_FEW_BLOCKS, _GROWTH = 16, 8
# Each tile of a large candidate group replicates about this many documents to other tiles.
_SHARED_DOCUMENTS = 12


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row.

    component_id is the minimum doc_id in the row's connected component, and kept is true when it
    equals the row's doc_id. Rows with null text, no words or a null doc_id match nothing.
    Identical rows get the same result; an id that appears with different texts may merge their
    components. Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    with scratch_tables(docs.sparkSession) as checkpoint:
        sketches = checkpoint(
            docs.select("doc_id", _sketch_column(similarity)).select(
                "doc_id", "sketch.*"
            )
        )
        unique_sketches = checkpoint(
            sketches.where((col("size") > 0) & isnotnull("doc_id"))
            .groupBy("digest", "size", "buckets")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        components = _find_components(
            _find_lsh_candidate_groups(unique_sketches, checkpoint),
            docs,
            similarity,
            checkpoint,
        )
        duplicate_digests = checkpoint(
            unique_sketches.join(
                components.toDF("doc_id", "component"), "doc_id", "left"
            )
            .where(isnotnull("component") | (col("copies") > 1))
            .select("digest", coalesce("component", "doc_id").alias("component"))
        )
        component_id = when(isnotnull("doc_id"), coalesce("component", "doc_id"))
        return materialize(
            _join_lookup(sketches, duplicate_digests, "digest", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, preserving all columns.

    If an id appears with different texts and any is a near-duplicate, all its rows are dropped.
    """
    duplicate_ids = materialize(
        group_near_duplicates(docs, similarity).where(~col("kept")).select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(docs["*"])


def _join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    return lookup_join(
        rows, lookup_df, [key], how, spread_by=["doc_id"], rows_per_key=counts
    )


def _sketch_column(similarity: SimilarityConfig) -> Column:
    def sketch_texts(texts: pa.StringArray) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, similarity.words)
        n_bands = similarity.bands
        band_keys = compute_band_keys(
            compute_similarity_sketches(shingle_sets, n_bands * similarity.band_size),
            n_bands,
        )
        return struct_array(
            size=shingle_sets.lengths,
            digest=pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets.rows()), pa.binary()
            ),
            buckets=Ragged(
                band_keys.ravel(), n_bands * np.arange(len(shingle_sets) + 1)
            ).to_lists(),
        )

    schema = "struct<size: long, digest: binary, buckets: array<long>>"
    return map_texts(sketch_texts, schema).alias("sketch")


def _find_lsh_candidate_groups(
    unique_sketches: DataFrame, checkpoint: MaterializeFn
) -> DataFrame:
    """Return leader, doc_id and size for documents that share an LSH bucket with another."""
    doc_buckets = unique_sketches.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    leaders = checkpoint(
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("members"))
        .where(col("members") > 1)
    )
    candidates = _join_lookup(doc_buckets, leaders, "bucket", counts="members")
    return checkpoint(candidates.select("leader", "doc_id", "size").distinct())


def _find_components(
    members: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Return node and component for documents with a verified match in their candidate groups."""
    texts = checkpoint(
        docs.join(
            checkpoint(members.select("doc_id").distinct()), "doc_id", "left_semi"
        ).distinct()
    )
    n_blocks = ceil(F.sum(_block_weight())).alias("blocks")
    n_members = count("*").alias("members")
    large_groups = checkpoint(
        members.groupBy("leader").agg(n_blocks, n_members).where(col("blocks") > 1)
    )
    edges = links_within_tiles(
        _assign_overlapping_tiles(members, large_groups), texts, similarity
    )
    components = connected_components(edges, checkpoint)
    if large_groups.isEmpty():
        return components

    large_group_members = _join_lookup(
        members, large_groups, "leader", counts="members"
    )
    unresolved = _filter_multi_component_groups(
        large_group_members, components, checkpoint
    )
    candidates = _find_prefix_candidate_groups(
        unresolved.join(texts, "doc_id"), similarity, checkpoint
    )
    new_edges = checkpoint(
        links_within_tiles(
            _assign_cross_component_tiles(candidates, checkpoint), texts, similarity
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components), checkpoint)
    )


def _block_weight() -> Column:
    """Return the fraction of a block's capacity that a document uses."""
    size_fraction = col("size") / SHINGLES_PER_BLOCK
    return least(greatest(size_fraction, lit(1 / _DOCUMENTS_PER_BLOCK)), lit(1 / 4))


def _block(n_blocks: Column | str, draw: int = 0) -> Column:
    """Hash a document to one of `n_blocks` blocks; each `draw` gives an independent assignment."""
    return pmod(xxhash64("leader", "doc_id", lit(draw)), n_blocks)


def _assign_overlapping_tiles(members: DataFrame, large: DataFrame) -> DataFrame:
    """Assign each member to a tile, replicating a few members of large groups to a second tile."""
    n_blocks = coalesce("blocks", lit(1))
    is_replicated = (
        _block(lit(2**20), draw=1) / 2**20 < _SHARED_DOCUMENTS * _block_weight()
    )
    block_ids = array_compact(
        array(_block(n_blocks), when(is_replicated, _block(n_blocks, draw=2)))
    )
    return (
        _join_lookup(members, large, "leader", "left", counts="members")
        .withColumn("block", explode(array_distinct(block_ids)))
        .select(xxhash64("leader", "block").alias("tile"), "doc_id")
    )


def _spans_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("is_divided")


def _filter_multi_component_groups(
    members: DataFrame, components: DataFrame, checkpoint: MaterializeFn
) -> DataFrame:
    """Return doc_id, size and component for members of groups that span multiple components."""
    member_components = checkpoint(
        members.join(components.toDF("doc_id", "component"), "doc_id", "left").select(
            "leader",
            "doc_id",
            "size",
            coalesce("component", "doc_id").alias("component"),
        )
    )
    disconnected_groups = checkpoint(
        member_components.groupBy("leader")
        .agg(_spans_multiple_components())
        .where("is_divided")
    )
    return (
        _join_lookup(member_components, disconnected_groups, "leader", "left_semi")
        .drop("leader")
        .distinct()
    )


def _find_prefix_candidate_groups(
    docs: DataFrame, similarity: SimilarityConfig, checkpoint: MaterializeFn
) -> DataFrame:
    """Use prefix filtering to build smaller groups that preserve every cross-component match.

    Shingles are ordered from rare to common. The overlap of two sets is at most the number of
    shingles remaining in either (`left`), starting at their first shared shingle. A match at a
    threshold of p percent needs an overlap of at least p / (100 + p) of their combined size. Only
    rare shingles can therefore generate candidates, and a common passage generates none unless it
    makes up nearly all of the documents' content.
    """

    def extract_shingles(texts: pa.StringArray) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, similarity.words)
        return shingle_sets.with_values(shingle_sets.values.view(np.int64)).to_lists()

    def can_meet_threshold(other_size: Column) -> Column:
        percent = similarity.percent
        return (100 + percent) * col("left") >= percent * (col("size") + other_size)

    shingle = explode(map_texts(extract_shingles, "array<long>")).alias("shingle")
    doc_shingles = checkpoint(docs.select("doc_id", "size", "component", shingle))
    shared_shingles = checkpoint(
        doc_shingles.groupBy("shingle").count().where(col("count") > 1)
    )
    window_spec = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    prefixes = checkpoint(
        _join_lookup(doc_shingles, shared_shingles, "shingle", counts="count")
        .withColumn("left", row_number().over(window_spec).cast("long"))
        .where(100 * col("left") >= similarity.percent * col("size"))
    )
    can_match_as_smaller = can_meet_threshold(col("size"))
    leaders = checkpoint(
        prefixes.groupBy("shingle")
        .agg(
            F.min(when(can_match_as_smaller, col("doc_id"))).alias("leader"),
            F.min(when(can_match_as_smaller, col("size"))).alias("least_size"),
            _spans_multiple_components(),
        )
        .where(col("is_divided") & isnotnull("leader"))
    )
    return checkpoint(
        _join_lookup(prefixes, leaders, "shingle")
        .where(can_meet_threshold(col("least_size")))
        .select("leader", "doc_id", "size", "component")
        .distinct()
    )


def _assign_cross_component_tiles(
    members: DataFrame, checkpoint: MaterializeFn
) -> DataFrame:
    """Assign tiles covering all pairs in a group, except those within its largest component.

    Each tile is a pair of blocks. Blocks outside the largest (`main`) component are numbered first.
    """

    def compute_block_count(load: Column) -> Column:
        return ceil(least(load, _FEW_BLOCKS + load / _GROWTH))

    layouts = checkpoint(
        members.groupBy("leader", "component")
        .agg(F.sum(_block_weight()).alias("load"))
        .groupBy("leader")
        .agg(
            F.max(struct("load", "component"))["component"].alias("main"),
            compute_block_count(F.max("load")).alias("main_blocks"),
            compute_block_count(F.sum("load") - F.max("load")).alias("outer_blocks"),
        )
        .where(col("outer_blocks") > 0)
    )
    is_main = col("component") == col("main")
    n_outer_blocks = col("outer_blocks")
    block_id = when(is_main, n_outer_blocks + _block("main_blocks")).otherwise(
        _block(n_outer_blocks)
    )
    n_partners = when(is_main, n_outer_blocks).otherwise(
        n_outer_blocks + col("main_blocks")
    )
    tile_id = xxhash64(
        "leader", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return (
        _join_lookup(members, layouts, "leader")
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(tile_id.alias("tile"), "doc_id")
    )
