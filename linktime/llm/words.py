"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from linktime.llm.batches import lengths_to_offsets
from linktime.llm.scripts import FIRST_UNSPACED_SCRIPT, script_numbers

# Base for all polynomial hashes: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_WORDS_PER_BATCH = 16_384


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_multipliers(count: int) -> np.ndarray:
    """Return ``count`` deterministic, pseudorandom odd 64-bit integers."""
    return splitmix64_finalize(
        np.arange(1, count + 1, dtype=np.uint64) * HASH_BASE
    ) | np.uint64(1)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order. Text ``i`` has words ``first[i]:first[i + 1]``.

    ``chars`` holds the lowercased code points of all texts. ``origins`` holds each text's start
    offset in ``chars``, and ``starts`` and ``ends`` hold each word's offsets.
    """

    chars: np.ndarray
    origins: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    hashes: np.ndarray

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1


class Tokenizer:
    """Splits texts into runs of same-script characters, treating script 0 as a delimiter.

    ``scripts`` and ``lowercase_offsets`` are lookup tables indexed by code point. Code points
    beyond the end of a table use its last entry.
    """

    def __init__(self, scripts: np.ndarray, lowercase_offsets: np.ndarray):
        self._scripts = scripts
        self._to_lower = lowercase_offsets
        self._powers = self._inverses = np.empty(0, np.uint64)

    @classmethod
    def at_white_space(cls) -> Self:
        """Build a tokenizer that splits on ASCII whitespace and lowercases only A-Z."""
        characters = [bytes([code_point]) for code_point in range(129)]
        return cls(
            np.array([not character.isspace() for character in characters], np.uint8),
            np.array(
                [ord(character.lower()) - ord(character) for character in characters],
                "i4",
            ),
        )

    def split(self, texts: Sequence[str]) -> TokenizedTexts:
        """Tokenize the texts. Word hashes are stable across batches and processes."""
        joined = "\n".join(["", *texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        scripts = self._scripts.take(code_points, mode="clip")
        chars = code_points + self._to_lower.take(code_points, mode="clip")

        prev_scripts = scripts[:-1]
        next_scripts = scripts[1:]
        is_boundary = (prev_scripts != next_scripts) | (
            next_scripts >= FIRST_UNSPACED_SCRIPT
        )
        starts = np.flatnonzero(is_boundary & (next_scripts != 0)) + 1
        ends = np.flatnonzero(is_boundary & (prev_scripts != 0)) + 1

        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
            hashes[batch] = self._hash(chars, starts[batch], ends[batch])
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        first_word_indices = np.searchsorted(starts, text_offsets)
        return TokenizedTexts(
            chars,
            text_offsets,
            first_word_indices,
            starts,
            ends,
            scripts[starts],
            hashes,
        )

    def _hash(
        self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute polynomial word hashes as prefix sum differences, rescaled to start at power 0."""
        offset = starts[0] - 1
        terms = (chars[offset : ends[-1]] + 1).astype(np.uint64)
        if len(self._powers) < len(terms):
            inverse = np.uint64(pow(int(HASH_BASE), -1, 2**64))
            self._powers = np.cumprod(np.full(2 * len(terms), HASH_BASE))
            self._inverses = np.cumprod(np.full(2 * len(terms), inverse))
        prefix_sums = np.cumsum(terms * self._powers[: len(terms)])
        before_start = starts - offset - 1
        last = ends - offset - 1
        return splitmix64_finalize(
            (prefix_sums[last] - prefix_sums[before_start])
            * self._inverses[before_start]
        )


def build_letter_tokenizer(with_digits: bool = False) -> Tokenizer:
    """Build a tokenizer for lowercased runs of same-script letters. Punctuation is a delimiter."""
    lowercase_offsets = [
        ord(chr(code_point).lower()[0]) - code_point for code_point in range(0x2D00)
    ]
    return Tokenizer(
        script_numbers(with_digits), np.array([*lowercase_offsets, 0], np.int32)
    )
