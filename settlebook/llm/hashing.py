"""64-bit string and n-gram hashes that are deterministic across machines."""

import numpy as np
import pyarrow as pa
import xxhash

from settlebook.llm.ragged import Ragged, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Mix uint64 values with SplitMix64; each seed gives a different pseudorandom bijection."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN_RATIO_64 % 2**64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def rolling_hashes(token_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of `size` tokens starting at each position, truncated at the array's end."""
    hashes = token_hashes.copy()
    for offset in range(1, size):
        hashes *= np.uint64(_GOLDEN_RATIO_64)
        hashes[:-offset] += token_hashes[offset:]
    return mix64(hashes, size)


def ngram_hashes(token_hashes: Ragged, size: int) -> Ragged:
    """Hash all n-grams of `size` tokens per row, padding shorter non-empty rows to one n-gram."""
    lengths = token_hashes.lengths
    padding = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    padded = token_hashes.beside(
        Ragged(np.zeros(padding.sum(), np.uint64), lengths_to_offsets(padding))
    )
    starts = Ragged.of_ranges(
        padded.bounds[:-1], np.maximum(padded.lengths - size + 1, 0)
    )
    return starts.with_values(rolling_hashes(padded.values, size)[starts.values])
