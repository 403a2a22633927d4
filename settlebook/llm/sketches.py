"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
import pyarrow as pa

from settlebook.llm.hashing import ngram_hashes, mix64
from settlebook.llm.ragged import Ragged
from settlebook.llm.words import split_lowercase_words

EMPTY_BIN = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.StringArray, shingle_size: int) -> Ragged:
    """Return the distinct `shingle_size`-word shingles of each text as sorted 64-bit hashes.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    `shingle_size` words yields a single shingle, and a text with no words yields none.
    """
    return ngram_hashes(split_lowercase_words(texts).hashes(), shingle_size).distinct()


def compute_similarity_sketches(sets: Ragged, size: int) -> np.ndarray:
    """Compute a sketch of `size` values for each set.

    Two sketches match at a given position with probability equal to the sets' Jaccard similarity.

    Each round assigns every element to a bin, which keeps the minimum value from the earliest
    round. The first `size` rounds choose bins by hash and the next `size` visit them sequentially,
    so every bin of a non-empty set is filled. A large set needs only one round.
    """
    sketches = np.full((len(sets), size), EMPTY_BIN, np.uint64)
    unfilled = np.flatnonzero(sets.lengths)
    sets = sets.take(unfilled)
    round_bits = (2 * size).bit_length()
    for round_idx in range(2 * size):
        hashes = mix64(sets.values, round_idx)
        bins = (
            ((hashes & 0xFFFFFFFF) * size >> 32).view(np.int64)
            if round_idx < size
            else round_idx - size
        )
        values = hashes >> round_bits | np.uint64(round_idx << 64 - round_bits)
        np.minimum.at(
            sketches.ravel(), np.repeat(unfilled * size, sets.lengths) + bins, values
        )
        remaining = np.flatnonzero((sketches[unfilled] == EMPTY_BIN).any(axis=1))
        if not len(remaining):
            break
        unfilled = unfilled[remaining]
        sets = sets.take(remaining)
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into `n_bands` equal LSH bands and hash each to a signed 64-bit key."""
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for values in np.moveaxis(sketches.reshape(len(sketches), n_bands, -1), 2, 0):
        keys = mix64(keys + values)
    return keys.view(np.int64)
