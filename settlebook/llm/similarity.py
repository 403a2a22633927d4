"""Exact Jaccard similarity of shingle sets within tiles (document groups that fit in one task)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from settlebook.llm.batches import iter_text_slices, sanitize_text
from settlebook.llm.components import local_connected_components
from settlebook.llm.sketches import build_shingle_sets
from settlebook.operators.frames import repartition_across_tasks

_MATRIX_CELLS = 2**22
_LINKS_PER_BATCH = 50_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Two texts match if their sets of `words`-word shingles have a Jaccard similarity s of at least
    `percent`%. With `bands` bands of `band_size` sketch values, the false negative rate (no shared
    band) is about (1 - s ** band_size) ** bands: by default 5e-6 at s = 0.75 and 5e-8 at s = 0.8.
    """

    words: int = 5
    percent: int = 75
    bands: int = 32
    band_size: int = 4

    def __post_init__(self):
        if (
            min(self.words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"not a usable similarity: {self}")


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary incidence matrices.

    Only off-diagonal entries are valid, since elements unique to one set are skipped.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    set_ids = set_ids[is_shared]
    columns = np.cumsum(counts > 1)[inverse[is_shared]] - 1
    n_columns = np.count_nonzero(counts > 1)
    block_width = max(1, min(n_columns, _MATRIX_CELLS // len(sets)))
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros((len(sets), block_width), np.float32)
        incidence[set_ids[in_block], columns[in_block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_spanning_edges(
    doc_ids: tuple, sets: tuple, min_percent: int
) -> list[tuple[int, int]]:
    sizes = np.array([len(members) for members in sets])
    overlaps = pairwise_intersection_sizes(sets)
    is_match = 100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
    roots = local_connected_components(*np.nonzero(np.triu(is_match, 1)), len(doc_ids))
    return [
        (doc_ids[root], node)
        for root, node in zip(roots, doc_ids)
        if doc_ids[root] != node
    ]


def links_within_tiles(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (a, b) that preserve the connected components of each tile's similarity graph.

    `seats` (tile, doc_id) assigns documents to tiles. Texts are shuffled instead of shingle sets
    because they are smaller. Each tile emits fewer edges than it has documents.
    """

    def iter_shingled_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            chunks = (
                build_shingle_sets(chunk, similarity.words)
                for chunk in iter_text_slices(batch["text"])
            )
            sets = (shingles for chunk in chunks for shingles in chunk.rows())
            yield from zip(batch["tile"].to_pylist(), batch["doc_id"].to_pylist(), sets)

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile_docs in groupby(iter_shingled_docs(batches), itemgetter(0)):
            _, doc_ids, sets = zip(*tile_docs)
            yield from _find_spanning_edges(doc_ids, sets, similarity.percent)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            a, b = np.array(edge_batch, np.int64).T
            yield pa.record_batch({"a": a, "b": b})

    candidates = seats.join(texts, "doc_id").select(
        "tile", "doc_id", sanitize_text().alias("text")
    )
    partitioned = repartition_across_tasks(candidates, "tile").sortWithinPartitions(
        "tile"
    )
    return partitioned.mapInArrow(verify_candidates, "a long, b long")
