"""b-bit MinHash signatures of word shingles (Li and König, 2010) and near-duplicate matching.

Two documents match if they pass three increasingly expensive checks: they share an LSH band, the
similarity estimated from their packed low bits is not clearly too low, and the exact Jaccard
similarity of their shingle sets meets the threshold. There are therefore no false positives. The
first two checks are tuned to a configured false negative rate for pairs exactly at the threshold,
and miss more similar pairs far less often.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linktime.llm.batches import (
    decode_texts,
    to_list_array,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from linktime.llm.documents import ROW_KEY_TYPE, row_key, text_or_empty
from linktime.llm.words import (
    HASH_BASE,
    Tokenizer,
    TokenizedTexts,
    splitmix64_finalize,
    odd_multipliers,
)

# Small enough for a batch's shingles to stay in the CPU cache across all permutations.
_BATCH_BYTES = 600_000


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate detection settings. ``percent`` is the Jaccard threshold for shingle sets.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    has a single shingle of all its words. A text without words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.permutations % 64
            or not 0 < self.percent <= 100
            or not 0 < self.bits <= 16
        ):
            raise ValueError(
                "need a multiple of 64 permutations, 1-100 percent and 1-16 bits"
            )

    @property
    def band_rows(self) -> int:
        """Largest LSH band size with a miss rate of at most ``miss_chance / 2`` at the threshold."""

        def miss_probability(rows: int) -> float:
            return (1 - (self.percent / 100) ** rows) ** (self.permutations // rows)

        band_sizes = range(1, self.permutations + 1)
        return max(
            (
                rows
                for rows in band_sizes
                if miss_probability(rows) <= self.miss_chance / 2
            ),
            default=1,
        )

    @property
    def lowest_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair.

        A pair at the threshold falls below this with probability at most ``miss_chance / 2``.
        """
        n = self.permutations
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(sum(prob <= self.miss_chance / 2 for prob in cdf))

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate a packed signature's Jaccard similarity to each candidate row using popcounts."""
        planes = (candidates ^ signature).reshape(
            len(candidates), self.bits, self.permutations // 64
        )
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(planes, axis=1).view(np.uint64)
        )
        return self._corrected(
            self.permutations - mismatches.sum(axis=1, dtype=np.int64)
        )

    def _corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a Jaccard estimate, correcting for low-bit collisions."""
        collision_prob = 2.0**-self.bits
        return (num_matches / self.permutations - collision_prob) / (1 - collision_prob)


def compute_signatures(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``row_key``, ``n_shingles``, ``node``, packed ``signature`` and ``bands`` per row.

    ``node`` is a 128-bit digest of the shingle set, so duplicates map to the same graph node.
    """
    tokenizer = Tokenizer.at_white_space()
    band_rows = config.band_rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            words = tokenizer.split(decode_texts(batch["text"]))
            shingle_sets = _hash_shingles(words, config.shingle_words)
            minhashes = _compute_minhashes(shingle_sets, config.permutations)
            columns = {
                "row_key": batch["row_key"].combine_chunks(),
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "node": [
                    hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets
                ],
                "signature": _matrix_to_list_array(
                    _pack_low_bits(minhashes, config.bits)
                ),
                "bands": _matrix_to_list_array(
                    _compute_band_keys(minhashes, band_rows)
                ),
            }
            yield pa.record_batch(columns)

    return docs.select(row_key(docs), text_or_empty(docs)).mapInArrow(
        sketch_batches,
        f"row_key {ROW_KEY_TYPE}, n_shingles bigint, node binary, "
        "signature array<bigint>, bands array<bigint>",
    )


def merge_labels(
    tile: pa.Table, config: MinHashConfig, min_estimate: float
) -> pa.Table:
    """Merge matching components in a tile, mapping each changed ``label`` to its ``merged`` label.

    A tile holds one or two ``block`` values; with two, only cross-block pairs are compared. Pairs
    that are already connected are skipped, so a block of near-duplicates needs one comparison per
    document.
    """
    encoded_labels = tile["label"].combine_chunks().dictionary_encode()
    initial_labels = encoded_labels.indices.to_numpy()
    labels = initial_labels.copy()
    blocks = tile["block"].to_numpy()
    bands = _list_array_to_matrix(tile["bands"])
    signatures = _list_array_to_matrix(tile["signature"])
    shingle_sets = _ShingleSets(
        tile["text"].cast(pa.large_binary()), config.shingle_words
    )

    other_block_rows = np.flatnonzero(blocks != blocks[0])
    for row in np.flatnonzero(blocks == blocks[0]).tolist():
        candidates = (
            other_block_rows if len(other_block_rows) else np.arange(row + 1, len(tile))
        )
        candidates = candidates[labels[candidates] != labels[row]]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        candidates = candidates[
            config.estimate(signatures[row], signatures[candidates]) >= min_estimate
        ]
        for candidate in candidates.tolist():
            if labels[candidate] != labels[row] and shingle_sets.reach(
                row, candidate, config.percent
            ):
                labels[labels == labels[candidate]] = labels[row]

    label_changes = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    return pa.table(
        [encoded_labels.dictionary.take(indices) for indices in label_changes],
        ["label", "merged"],
    )


class _ShingleSets:
    """Lazily built bitsets of each text's exact (unhashed) shingles."""

    def __init__(self, texts: pa.ChunkedArray, width: int):
        self._texts = texts
        self._width = width
        self._bit_of: dict[bytes, int] = {}
        self._sets: dict[int, int] = {}

    def reach(self, left_index: int, right_index: int, percent: int) -> bool:
        """Return whether two texts have a Jaccard similarity of at least ``percent``."""
        left = self._set(left_index)
        right = self._set(right_index)
        return 100 * (left & right).bit_count() >= percent * (left | right).bit_count()

    def _set(self, index: int) -> int:
        if index not in self._sets:
            words = self._texts[index].as_py().lower().split()
            shifted = (words[offset:] for offset in range(min(self._width, len(words))))
            shingles = map(b" ".join, zip(*shifted, strict=False))
            bits = [
                self._bit_of.setdefault(shingle, len(self._bit_of))
                for shingle in shingles
            ]
            flags = np.zeros(len(self._bit_of), bool)
            flags[bits] = True
            self._sets[index] = int.from_bytes(
                np.packbits(flags, bitorder="little"), "little"
            )
        return self._sets[index]


def _hash_shingles(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    num_words = len(words.hashes)
    lengths = np.diff(words.first)
    remaining = np.repeat(words.first[1:], lengths) - np.arange(num_words)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    rolling_hash = np.zeros(num_words, np.uint64)
    for offset in range(width):
        rolling_hash = rolling_hash * HASH_BASE + padded[
            offset : offset + num_words
        ] * (remaining > offset)
    rolling_hash = splitmix64_finalize(rolling_hash)

    shingle_sets = []
    for start, length in zip(words.first.tolist(), lengths.tolist(), strict=False):
        hashes = np.sort(
            rolling_hash[start : start + max(length - width + 1, min(length, 1))]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def _compute_minhashes(shingle_sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """Return one row of 32-bit MinHash values per set, with zeros for empty sets."""
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    nonempty = np.flatnonzero(sizes)
    values = np.concatenate(shingle_sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[nonempty]
    permuted = np.empty_like(values)
    minhashes = np.zeros((permutations, len(shingle_sets)), np.uint32)
    for row, multiplier in zip(
        minhashes, odd_multipliers(permutations).astype(np.uint32), strict=True
    ):
        row[nonempty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    # A product's low bits depend only on its factors' low bits, so XOR in the high bits.
    return np.ascontiguousarray((minhashes ^ (minhashes >> 16)).T)


def _pack_low_bits(minhashes: np.ndarray, bits: int) -> np.ndarray:
    """Pack each of the lowest ``bits`` bits into its own bit plane of 64-bit words."""
    planes = [np.packbits((minhashes >> bit) & 1, axis=1) for bit in range(bits)]
    return np.hstack(planes).view(np.uint64)


def _compute_band_keys(minhashes: np.ndarray, band_rows: int) -> np.ndarray:
    num_bands = minhashes.shape[1] // band_rows
    terms = (minhashes[:, : num_bands * band_rows] + np.uint64(1)) * odd_multipliers(
        num_bands * band_rows
    )
    return splitmix64_finalize(
        terms.reshape(len(minhashes), num_bands, band_rows).sum(axis=2)
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().view(np.int64)
    )


def _list_array_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)
