"""Tokenize and dictionary-encode text batches, so expensive work runs once per distinct word."""

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from settlebook.llm.hashing import hash_strings
from settlebook.llm.ragged import Ragged, lengths_to_offsets

_SPACE = ord(" ")


def to_utf8_bytes(texts: pa.StringArray) -> Ragged:
    """Return a zero-copy view of the UTF-8 bytes of each text."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(encoded: Ragged) -> pa.StringArray:
    """Build a string array from UTF-8 bytes; the inverse of `to_utf8_bytes`."""
    offsets = pa.py_buffer(encoded.bounds.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(encoded), offsets, pa.py_buffer(encoded.values)
    )


def to_code_points(texts: pa.StringArray) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32 = to_utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `codes` holds one row of indices into `vocabulary` per text."""

    vocabulary: pa.StringArray
    codes: Ragged

    @classmethod
    def encode(cls, words: pa.StringArray, offsets: np.ndarray) -> "Words":
        """Dictionary-encode the flattened words of all texts, dropping empty words."""
        indices = Ragged(np.arange(len(words)), offsets).where(
            to_utf8_bytes(words).lengths > 0
        )
        encoded = words.take(indices.values).dictionary_encode()
        return cls(encoded.dictionary, indices.with_values(encoded.indices.to_numpy()))

    def look_up(self, table: np.ndarray) -> Ragged:
        """Map each word to its value in a lookup table aligned with the vocabulary."""
        return self.codes.with_values(table[self.codes.values])

    def hashes(self) -> Ragged:
        """Return the word hashes of each text."""
        return self.look_up(hash_strings(self.vocabulary))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Join each range of words with spaces. Indices are relative to the whole batch."""
        indices = Ragged.of_ranges(starts, ends - starts)
        words = self.vocabulary.take(self.codes.values[indices.values])
        return pc.binary_join(indices.to_lists(words), " ")


def split_on_whitespace(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace without normalizing the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    return Words.encode(word_lists.values, word_lists.offsets.to_numpy())


def split_lowercase_words(texts: pa.StringArray, separators: bytes = b"") -> Words:
    """Lowercase A-Z and split texts on ASCII whitespace and any additional ASCII `separators`."""
    table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    encoded = to_utf8_bytes(texts)
    normalized = np.frombuffer(encoded.values.tobytes().translate(table), np.uint8)
    return split_on_whitespace(from_utf8_bytes(encoded.with_values(normalized)))


def split_unicode_words(texts: pa.StringArray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return lowercased runs of Unicode letters and marks, with their start and end offsets.

    Offsets are in code points, relative to the start of the text containing the word.
    """
    code_points = to_code_points(pc.binary_join_element_wise(texts, "", " "))
    is_letter = np.zeros(code_points.values.max(initial=0) + 1, bool)
    is_letter[code_points.values] = True
    unique_points = np.flatnonzero(is_letter)
    is_letter[unique_points] = [
        unicodedata.category(chr(point))[0] in "LM" for point in unique_points
    ]

    in_word = is_letter[code_points.values]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    masked_text = (
        np.where(in_word, code_points.values, _SPACE).tobytes().decode("utf-32-le")
    )
    batch_words = split_on_whitespace(pc.utf8_lower(pa.array([masked_text])))
    codes = Ragged(
        batch_words.codes.values, np.searchsorted(starts, code_points.bounds)
    )
    text_starts = np.repeat(code_points.bounds[:-1], codes.lengths)
    return (
        Words(batch_words.vocabulary, codes),
        starts - text_starts,
        ends - text_starts,
    )
