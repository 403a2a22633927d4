"""Detect benchmark text in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each corpus and benchmark window is fingerprinted by its minimum word k-gram hash. Identical
windows have the same fingerprint, so the fingerprint join has no false negatives. Each match is
then expanded to the windows that selected it, which are verified against the benchmark text. This
rules out hash collisions and avoids join fan-out when a document merely shares a common phrase
with many items.

The benchmark can be any size. A bounded bitmap filters out nearly all corpus fingerprints before
the joins, which are salted when the benchmark is too large to broadcast.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from settlebook.llm.batches import map_texts, struct_array
from settlebook.llm.hashing import mix64, rolling_hashes
from settlebook.llm.ragged import Ragged
from settlebook.llm.words import split_lowercase_words
from settlebook.operators.joins import lookup_join
from settlebook.sources.scratch import materialize

WINDOW_WORDS = 10
NGRAM_WORDS = 7

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_BITMAP_CELLS_PER_WINDOW = 12
_MAX_BITMAP_CELLS = 2**22

_SCAN_SCHEMA = """struct<n_words: long,
    seeds: array<struct<fingerprint: long, window: long, start: long, words: string>>>"""


def winnow(
    words: Ragged, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the minimum `gram`-word n-gram hash in each sliding window of `window` words.

    Return each fingerprint with the start and end of the consecutive windows that selected it,
    as offsets into the flattened word hashes. Ties go to the rightmost n-gram.
    """
    hashes = mix64(rolling_hashes(words.values, gram), window)
    starts = Ragged.of_ranges(
        words.bounds[:-1], np.maximum(words.lengths - window + 1, 0)
    ).values
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int32)
    for shift in range(1, window - gram + 1):
        np.copyto(
            min_offsets[:-shift], shift, where=hashes[shift:] <= min_hashes[:-shift]
        )
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    selected = starts + min_offsets[starts]
    is_run_start = np.diff(selected, prepend=-1) > 0
    ends = starts[np.roll(is_run_start, -1)] + window
    return hashes[selected[is_run_start]].view(np.int64), starts[is_run_start], ends


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS
) -> DataFrame:
    """Return doc_id, n_words, n_hit, the matched word `spans` and sorted item_ids for each row.

    A word is a hit if it is part of a sequence that matches `window` consecutive words of a
    benchmark item (item_id, text), or all of a shorter item. Words consist of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. `gram` affects only performance.

    Null text has no words, and items without words match nothing. Items with a null item_id
    produce hits but are not listed. Each row gets its own result, even if its doc_id is null or
    duplicated. Other columns are ignored.
    """
    tests = _build_benchmark_windows(benchmark, window, gram)
    scanned = _scan_corpus(docs, tests, window, gram)
    # Windows in a passage usually match the same items. Hash each set of item ids so that a
    # document looks it up only once.
    phrase_items = materialize(
        tests.groupBy("phrase")
        .agg(_collect_item_ids())
        .withColumn("owners", unhex(sha2(to_json("item_ids"), 256)))
    )
    hits = materialize(
        _merge_into_spans(_quoted(scanned, tests, phrase_items.drop("item_ids")))
    )
    doc_item_sets = hits.select("key", explode("all_owners").alias("owners"))
    matched_items = (
        lookup_join(
            doc_item_sets,
            phrase_items.drop("phrase").distinct(),
            ["owners"],
            spread_by=["key"],
        )
        .select("key", explode("item_ids").alias("item_id"))
        .groupBy("key")
        .agg(_collect_item_ids())
    )
    return scanned.join(hits.join(matched_items, "key", "left"), "key", "left").select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS
) -> DataFrame:
    """Drop rows in which `compute_benchmark_overlap` finds a hit, preserving all columns."""
    tests = _build_benchmark_windows(benchmark, window, gram)
    scanned = _scan_corpus(docs, tests, window, gram)
    phrases = tests.select("phrase").distinct()
    contaminated_keys = materialize(
        _quoted(scanned, tests, phrases).select("key").distinct()
    )
    keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def _collect_item_ids() -> Column:
    return sort_array(collect_set("item_id")).alias("item_ids")


def _build_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return item_id, fingerprint, window and phrase per window; a short item is one window."""
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least one word")

    def scan_items(texts: pa.StringArray) -> pa.Array:
        window_sizes = np.clip(
            split_lowercase_words(texts, _SEPARATORS).codes.lengths, 1, window
        )
        scans = [
            _scan_texts(texts.filter(window_sizes == n), [n], gram)
            for n in np.unique(window_sizes).tolist()
        ]
        return pa.concat_arrays(scans).take(
            np.argsort(np.argsort(window_sizes, kind="stable"))
        )

    seeds = benchmark.select(
        "item_id", inline(map_texts(scan_items, _SCAN_SCHEMA)["seeds"])
    )
    return materialize(_explode_seed_windows(seeds).drop("start"))


def _scan_corpus(
    docs: DataFrame, tests: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return each row's key, n_words and the seeds that pass the bitmap filter."""
    window_sizes = sorted(
        row.window for row in tests.select("window").distinct().collect()
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_fingerprint_bitmap(tests))

    def may_match(hashes: np.ndarray) -> np.ndarray:
        cells = bitmap.value
        return (cells[(hashes >> 6) & (len(cells) - 1)] >> (hashes & 63) & 1).astype(
            bool
        )

    scan_col = map_texts(
        lambda texts: _scan_texts(texts, window_sizes or [window], gram, may_match),
        _SCAN_SCHEMA,
    )
    return materialize(
        docs.select(_row_key(), scan_col.alias("scan")).select("key", "scan.*")
    )


def _scan_texts(
    texts: pa.StringArray,
    window_sizes: list[int],
    gram: int,
    may_match: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.StructArray:
    """Return each text's word count and seeds (fingerprints with the words of their windows)."""
    words = split_lowercase_words(texts, _SEPARATORS)
    word_hashes = words.hashes()
    offsets = words.codes.bounds
    all_starts = []
    seeds = []
    for window in window_sizes:
        winnowed = winnow(word_hashes, window, min(gram, window))
        mask = may_match(winnowed[0]) if may_match else slice(None)
        hashes, starts, ends = (column[mask] for column in winnowed)
        all_starts.append(starts)
        seeds.append(
            struct_array(
                fingerprint=hashes,
                window=np.full(len(starts), window),
                start=starts
                - offsets[np.searchsorted(offsets, starts, side="right") - 1],
                words=words.phrases(starts, ends),
            )
        )
    starts = np.concatenate(all_starts)
    order = np.argsort(starts, kind="stable")
    seeds_by_text = Ragged(order, np.searchsorted(starts[order], offsets))
    return struct_array(
        n_words=words.codes.lengths,
        seeds=seeds_by_text.to_lists(pa.concat_arrays(seeds).take(order)),
    )


def _explode_seed_windows(seeds: DataFrame) -> DataFrame:
    """Explode seeds into one row per window, with its start offset and its words as `phrase`."""
    shift, window = col("shift"), col("window")
    phrase = array_join(F.slice("words", shift + 1, window), " ")
    return (
        seeds.withColumn("words", split("words", " "))
        .withColumn("shift", explode(sequence(lit(0), size("words") - window)))
        .withColumns({"start": col("start") + shift, "phrase": phrase})
        .drop("words", "shift")
    )


def _quoted(scanned: DataFrame, tests: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the corpus windows that match one of the distinct benchmark `phrases`."""
    seeds = scanned.select("key", inline("seeds"))
    salt_cols = ["key", "start"]
    fingerprints = tests.select("fingerprint").distinct()
    matches = lookup_join(
        seeds, fingerprints, ["fingerprint"], "left_semi", spread_by=salt_cols
    )
    return lookup_join(
        _explode_seed_windows(matches), phrases, ["phrase"], spread_by=salt_cols
    )


def _merge_into_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into `spans` per key, with n_hit and all_owners."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("end", col("start") + col("window"))
        .withColumn("opens_span", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens_span").over(window_spec))
        .groupBy("key", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("owners").alias("owners"),
        )
        .groupBy("key")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            array_distinct(flatten(collect_list("owners"))).alias("all_owners"),
        )
    )


def _build_fingerprint_bitmap(tests: DataFrame) -> np.ndarray:
    """Build a bitmap of at most _MAX_BITMAP_CELLS 64-bit cells, setting one bit per fingerprint."""
    n_cells = min(
        2 ** (tests.count() * _BITMAP_CELLS_PER_WINDOW).bit_length(), _MAX_BITMAP_CELLS
    )
    nonzero_cells = (
        tests.groupBy(
            shiftright("fingerprint", 6).bitwiseAND(n_cells - 1).alias("cell")
        )
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells
