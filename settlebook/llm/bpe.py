"""Vectorized byte-pair encoding (BPE) of text batches using rank-synchronous merging.

All distinct pre-tokens in a batch are stored in one ragged array. Each round merges the
lowest-ranked pair of every pre-token at once, using array operations. Only normalization and
pre-tokenization are delegated to the `tokenizers` library, whose Unicode tables define them;
for plain words it is called once per letter instead of once per word.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from settlebook.llm.ragged import Ragged, lengths_to_offsets
from settlebook.llm.words import Words, to_utf8_bytes, to_code_points, from_utf8_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# In pre-tokens, code points below this value encode bytes; the rest represent added tokens.
_FIRST_ADDED_ID = 512
# No letter below this code point combines with the preceding one during normalization.
_PLAIN_LETTERS = 0x800
_NO_RANK = np.iinfo(np.int32).max
_PROBE_TEXT = "It's  12,345.67 naïve Wörter, isn't it?\n\n\tΣΟΦΟΣ 漢字 aaaaa... x.y ,z "


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return `path`, falling back to the default tokenizer file in $TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules by rank: each symbol pair packed into an integer, and its merged symbol."""

    pairs: pd.Index
    results: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or _NO_RANK if it has no rule."""
        indices = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(indices < 0, _NO_RANK, indices).astype(np.int32)

    def apply(self, symbols: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Merge within each sequence until no rule applies. Consumed symbols are set to -1."""
        merged = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.empty(len(symbols), np.int32)
        symbols, is_last, changed = (
            symbols.copy(),
            is_last.copy(),
            np.ones(len(symbols), bool),
        )
        while len(symbols):
            stale = np.flatnonzero(changed & ~is_last)
            ranks[stale] = self.ranks(symbols[stale], symbols[stale + 1])
            ends = np.flatnonzero(is_last)
            ranks[ends] = _NO_RANK
            lengths = np.diff(ends, prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, ends - lengths + 1), lengths
            )
            is_active = min_ranks != _NO_RANK
            finished = np.flatnonzero(~is_active)
            merged[positions[finished]] = symbols[finished]

            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left], is_last[left] = self.results[ranks[left]], is_last[left + 1]
            is_active[left + 1] = False
            changed[:] = False
            changed[left] = changed[left - 1] = True
            remaining = np.flatnonzero(is_active)
            symbols, positions, ranks, is_last, changed = (
                array[remaining]
                for array in (symbols, positions, ranks, is_last, changed)
            )
        return merged


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in `aaaa`), leftmost first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


@dataclass(frozen=True)
class BytePairEncoder:
    """BPE encoder that produces the same ids as `tokenizers` with add_special_tokens=False.

    The symbol tables map a pre-token's non-final and final characters to ids, and `can_join`
    records whether any merge rule spans the boundary between two characters.
    """

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    added_tokens: dict[str, str]
    spellings: Ragged
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    can_join: np.ndarray
    merges: MergeRules

    @classmethod
    def from_file(cls, path: str) -> "BytePairEncoder":
        """Read a byte-level BPE tokenizer in JSON form; any other kind raises ValueError."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        if not _is_supported(model, added_tokens):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        inner, final = np.zeros((2, _FIRST_ADDED_ID + len(added_tokens)), np.int32)
        for char in ByteLevel.alphabet():
            inner[ord(char)], final[ord(char)] = vocab[char], vocab[char + suffix]
        inner[_FIRST_ADDED_ID:] = final[_FIRST_ADDED_ID:] = [
            token["id"] for token in added_tokens
        ]
        can_join = np.zeros((len(inner), len(inner)), bool)
        rules = {}
        for left, right in model["merges"]:
            rules[vocab[left] << 32 | vocab[right]] = vocab[left + right]
            can_join[ord(left[-1]), ord(right[0])] = True

        encoder = cls(
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            {
                token["content"]: chr(_FIRST_ADDED_ID + i)
                for i, token in enumerate(added_tokens)
            },
            _build_char_encoding_table(
                _build_pre_tokenizer(tokenizer.normalizer, tokenizer.pre_tokenizer)
            ),
            inner,
            final,
            can_join,
            MergeRules(
                pd.Index(list(rules), np.int64),
                np.array(list(rules.values()), np.int32),
            ),
        )
        probe = _PROBE_TEXT + "".join(encoder.added_tokens)
        expected = tokenizer.encode(probe, add_special_tokens=False).ids
        if encoder.encode(pa.array([probe])).values.tolist() != expected:
            raise ValueError(
                f"the pre-tokens of {path} depend on the words around them"
            )
        return encoder

    def encode(self, texts: pa.StringArray) -> Ragged:
        """Return the token ids of each text."""
        chunks = _split_into_chunks(texts)
        return chunks.codes.expand(self._encode_chunks(chunks.vocabulary))

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks = _split_into_chunks(texts)
        return chunks.look_up(self._encode_chunks(chunks.vocabulary).lengths).reduce()

    def _encode_chunks(self, chunks: pa.StringArray) -> Ragged:
        """Encode chunks. Plain words with at most one leading space skip pre-tokenization."""
        code_points = to_code_points(chunks)
        code_points = code_points.with_values(
            np.minimum(code_points.values, _PLAIN_LETTERS)
        )
        is_space = code_points.values == ord(" ")
        is_letter = (self.spellings.lengths[code_points.values] > 0) & ~is_space
        n_letters = code_points.with_values(is_letter).reduce()
        is_word = (n_letters > 0) & (
            n_letters + is_space[code_points.bounds[:-1]] == code_points.lengths
        )
        words = code_points.where(np.repeat(is_word, code_points.lengths)).expand(
            self.spellings
        )
        non_words = self._pre_tokens(chunks, np.flatnonzero(~is_word))
        non_word_ids = non_words.codes.expand(
            self._merged(to_code_points(non_words.vocabulary))
        )
        return self._merged(words).beside(non_word_ids)

    def _merged(self, pre_tokens: Ragged) -> Ragged:
        """Apply the merge rules and return the token ids of each pre-token."""
        chars = pre_tokens.values
        ends = pre_tokens.bounds[1:][pre_tokens.lengths > 0] - 1
        symbols = self.inner_symbols[chars]
        symbols[ends] = self.final_symbols[chars[ends]]
        # Split where no rule spans two characters, so long words need only a few merge rounds.
        is_last = ~self.can_join[chars, np.roll(chars, -1)]
        is_last[ends] = True
        merged = self.merges.apply(symbols, is_last)
        return pre_tokens.with_values(merged).where(merged >= 0)

    def _pre_tokens(self, chunks: pa.StringArray, indices: np.ndarray) -> Words:
        """Pre-tokenize the chunks at `indices`, leaving empty rows for all other chunks."""
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        added_token_regex = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        pre_tokenize = _build_pre_tokenizer(self.normalizer, self.pre_tokenizer)
        pre_tokens, ends = [], []
        for chunk in chunks.take(indices).to_numpy(zero_copy_only=False):
            for part in added_token_regex.split(chunk):
                pre_tokens += (
                    [self.added_tokens[part]]
                    if part in self.added_tokens
                    else pre_tokenize(part)
                )
            ends.append(len(pre_tokens))
        counts = np.zeros(len(chunks), np.int64)
        counts[indices] = np.diff(ends, prepend=0)
        return Words.encode(
            pa.array(pre_tokens, pa.string()), lengths_to_offsets(counts)
        )


def _build_pre_tokenizer(
    normalizer: Normalizer | None, pre_tokenizer: PreTokenizer
) -> Callable:
    """Return a function that normalizes a text and splits it into pre-tokens."""
    normalize = str if normalizer is None else normalizer.normalize_str
    return lambda text: [
        token for token, _ in pre_tokenizer.pre_tokenize_str(normalize(text))
    ]


def _build_char_encoding_table(pre_tokenize: Callable) -> Ragged:
    """Map the code points of word-internal letters and a leading space to pre-token encodings.

    All other rows are empty, including the last, which represents all higher code points.
    """
    encodings = [""] * (_PLAIN_LETTERS + 1)
    for letter in filter(str.isalpha, map(chr, range(_PLAIN_LETTERS))):
        if len(pre_tokens := pre_tokenize(f"a{letter}a")) == 1:
            encodings[ord(letter)] = pre_tokens[0][1:-1]
    encodings[ord(" ")] = pre_tokenize(" a")[0][:-1]
    return to_code_points(pa.array(encodings))


def _is_supported(model: dict, added_tokens: list[dict]) -> bool:
    if model["type"] != "BPE":
        return False
    options = [
        model[name]
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in added_tokens:
        options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    suffixes = ("", model["end_of_word_suffix"] or "")
    base_tokens = {
        char + suffix for char in ByteLevel.alphabet() for suffix in suffixes
    }
    return not any(options) and base_tokens <= model["vocab"].keys()


def _split_into_chunks(texts: pa.StringArray) -> Words:
    """Split texts at guaranteed pre-token boundaries, so duplicate chunks are encoded only once.

    Splits occur before a space known not to follow whitespace, and between an ASCII letter and a
    comma or period.
    """
    encoded = to_utf8_bytes(texts)
    data = encoded.values
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    # UTF-8 lead bytes C3 to DF cover U+00C0 to U+07FF, a range that contains no whitespace.
    after_non_space = (prev > 0x20) & (prev < 0x7F) | (prev2 >= 0xC3) & (prev2 <= 0xDF)
    after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    is_punctuation = (current == ord(",")) | (current == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        after_non_space & (current == ord(" ")) | after_letter & is_punctuation
    )
    is_boundary[encoded.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.encode(
        from_utf8_bytes(Ragged(data, boundaries)),
        np.searchsorted(boundaries, encoded.bounds),
    )
