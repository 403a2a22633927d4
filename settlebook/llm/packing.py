"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from settlebook.llm.batches import map_texts
from settlebook.llm.bpe import BytePairEncoder, resolve_tokenizer_path
from settlebook.llm.ragged import Ragged
from settlebook.operators.frames import get_shuffle_partitions
from settlebook.sources.scratch import materialize

SEQUENCE_TOKENS = 4096
# Token IDs are serialised as little-endian uint32 bytes.
TOKEN_ID_DTYPE = np.dtype("<u4")


class OpenBins:
    """Best-fit packing state: at most `limit` open bins, indexed by remaining capacity.

    Bit `f` of a bitmask is set if any bin has exactly `f` free slots, so finding either the
    best fit or the fullest bin is a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self._free_spaces = 0
        self._open = 0
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin and return the bin ID and the item's offset."""
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_bit(self._free_spaces))
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if remaining := free_space - length:
            self._by_free_space[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and split documents that exceed `max_tokens`.

    Returns doc_id, piece (zero-based), start (token offset in the document), length and token_ids
    (bytes, see TOKEN_ID_DTYPE). Null or empty text yields only `end_id`. All rows are processed,
    including duplicates and rows with a null doc_id. Other columns are ignored.
    """
    encoder = BytePairEncoder.from_file(resolve_tokenizer_path(tokenizer_path))

    def tokenize_batch(texts: pa.StringArray) -> pa.Array:
        end_tokens = Ragged(np.full(len(texts), end_id), np.arange(len(texts) + 1))
        token_ids = encoder.encode(texts).beside(end_tokens)
        pieces = [
            [
                row[start : start + max_tokens].tobytes()
                for start in range(0, len(row), max_tokens)
            ]
            for row in token_ids.with_values(
                token_ids.values.astype(TOKEN_ID_DTYPE)
            ).rows()
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces = posexplode(map_texts(tokenize_batch, "array<binary>")).alias(
        "piece", "token_ids"
    )
    return docs.select("doc_id", pieces).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_tokens).alias("start"),
        (octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("length"),
        "token_ids",
    )


def pack_pieces(
    pieces: DataFrame, *, max_tokens: int = SEQUENCE_TOKENS, open_bins: int = 1024
) -> DataFrame:
    """Assign each piece (doc_id, piece, length) a `sequence_id` and an `offset`, leaving no gaps.

    Pieces are hashed into buckets of about `open_bins` sequences each, so no single source or
    long document causes skew. Each task processes its buckets in order, longest pieces first,
    and keeps bins open across buckets. The order is deterministic, so retries pack identically.

    Other columns are preserved; existing `sequence_id` and `offset` columns are overwritten.
    Raises ValueError if a length is null or outside [1, `max_tokens`]. Empty input yields no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    is_valid_length = coalesce(col("length").between(1, max_tokens), lit(False))
    total_tokens, n_invalid = pieces.agg(
        F.sum("length"), count_if(~is_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces are not 1 to {max_tokens} tokens long")
    min_buckets = math.ceil((total_tokens or 1) / (open_bins * max_tokens))
    n_partitions = min(min_buckets, get_shuffle_partitions(pieces))
    n_buckets = n_partitions * math.ceil(min_buckets / n_partitions)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(max_tokens, open_bins)
        for batch in batches:
            placements = [
                bins.place(length) for length in batch["length"].to_numpy().tolist()
            ]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            batch_with_ids = batch.append_column("sequence_id", pa.array(bin_ids))
            yield batch_with_ids.append_column("offset", pa.array(offsets))

    bucket = pmod(xxhash64("doc_id", "piece"), lit(n_buckets)).cast("int")
    partition_id = bucket % n_partitions
    # Avoid the runtime partition ID: a downstream coalesce gives several partitions the same one.
    base_sequence_id = shiftleft(partition_id.cast("long"), 40)
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        pieces.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions(bucket, desc("length"), "doc_id", "piece")
        .mapInArrow(pack_partition, schema)
        .withColumn("sequence_id", base_sequence_id + col("sequence_id"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence with its length, token_ids and piece positions."""
    position_cols = ("offset", "length", "doc_id", "piece")
    sorted_pieces = sort_array(collect_list(struct(*position_cols, "token_ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(
            sorted_pieces["token_ids"], lit(b""), lambda acc, x: concat(acc, x)
        ).alias("token_ids"),
        sort_array(collect_list(struct(*position_cols))).alias("pieces"),
    )
