"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions, so it tolerates substitutions at the 0 positions.
Document seeds are joined with benchmark seeds, and each candidate is verified by comparing the
surrounding words. The masks are lossless (Kucherov, Noé and Roytberg, 2005): at least one matches
wherever the substitutions in an overlap fall, so the result equals an exhaustive comparison.

The corpus is scanned once and never shuffled. A bounded-size Bloom filter, which has no false
negatives, limits the join input to excerpts around candidate matches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from linktime.llm.batches import (
    decode_texts,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from linktime.llm.documents import (
    ROW_KEY_TYPE,
    filter_by_row_keys,
    row_key,
    text_or_empty,
)
from linktime.llm.words import TokenizedTexts, build_letter_tokenizer, odd_multipliers
from linktime.sources.scratch import WorkFolder, materialize

# Five masks of weight six. At least one matches any 13-word window with 3 substitutions.
MASKS = ("1110111", "11011011", "1101000111", "1110000111", "11100001011")

# The Bloom filter has up to 2**21 64-bit cells (16 MiB). Each seed sets six bits in one cell.
_MAX_CELL_BITS = 21
_CELLS_PER_SEED = 4
_BITS_PER_SEED = 6

_PORTION_BYTES = 250_000

SeedFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    Shorter benchmark items must appear in full, with fewer substitutions. Items with fewer than
    ``min_words`` words are ignored because they could match by chance.
    """

    window: int = 13
    substitutions: int = 3
    min_words: int = 8
    masks: tuple[str, ...] = MASKS

    def __post_init__(self) -> None:
        if not (
            self.covers(self.window, self.substitutions)
            and self.covers(self.min_words, 0)
        ):
            raise ValueError(
                "the masks can miss such an overlap; add masks or ask for less"
            )

    def covers(self, length: int, substitutions: int) -> bool:
        """Return whether some mask matches in ``length`` words wherever the substitutions fall."""
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        return all(
            any(placement.isdisjoint(substituted) for placement in placements)
            for substituted in combinations(range(length), substitutions)
        )

    def allowed(self, length: int) -> int:
        """Return the substitution limit scaled to ``length`` words and capped by mask coverage."""
        scaled_limit = length * self.substitutions // self.window
        return max(
            count for count in range(scaled_limit + 1) if self.covers(length, count)
        )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find all document spans that overlap a benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` in code points, ``n_words``,
    ``n_substituted`` and ``row_key``. Words are runs of letters and digits; case and punctuation
    are ignored. Overlapping windows with the same alignment merge into one span. Null texts and
    empty tables match nothing, null ids are kept, and duplicate rows on either side count once.
    """
    with WorkFolder(docs.sparkSession, "decontamination") as work:
        keyed_texts = benchmark.select(
            col("item_id").cast("bigint"), text_or_empty(benchmark)
        ).distinct()
        items = _extract_excerpts(
            keyed_texts, config, lambda seeds: np.arange(len(seeds))
        )
        items, seed_count = work.save_and_measure(
            items.filter(size("words") >= config.min_words), F.sum(size("seeds"))
        )
        keyed_texts = docs.select(row_key(docs), text_or_empty(docs))
        excerpts = work.save(
            _extract_excerpts(
                keyed_texts, config, _build_bloom_filter(items, seed_count or 0)
            )
        )

        item_seeds = _explode_seeds(items).toDF("item", "seed", "item_position")
        alignments = (
            _explode_seeds(excerpts)
            .join(item_seeds, "seed")
            .groupBy("excerpt", "item")
            .agg(collect_set(col("position") - col("item_position")).alias("shifts"))
        )
        item_words = items.select(
            col("excerpt").alias("item"), "item_id", col("words").alias("item_words")
        )
        candidates = alignments.join(excerpts, "excerpt").join(item_words, "item")
        overlaps = _verify_candidates(candidates, config).distinct()
        return materialize(overlaps.select("row_key.doc_id", "*"), "overlaps")


def summarize_contamination(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``longest_overlap``, ``spans`` per row."""
    span = struct("start", "end", "item_id", "n_words", "n_substituted")
    overlap_stats = overlaps.groupBy("row_key").agg(
        size(collect_set(struct("item_id"))).alias("n_items"),
        F.max("n_words").alias("longest_overlap"),
        sort_array(collect_list(span)).alias("spans"),
    )
    joined = docs.select(row_key(docs)).join(
        materialize(overlap_stats, "contaminated"), "row_key", "left"
    )
    return joined.select(
        "row_key.doc_id",
        col("spans").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).cast("bigint").alias("n_items"),
        coalesce("longest_overlap", lit(0)).alias("longest_overlap"),
        coalesce("spans", array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows with no benchmark overlap, unchanged and with all their columns."""
    return filter_by_row_keys(
        docs, find_benchmark_overlaps(docs, benchmark, config), "left_anti"
    )


def _extract_excerpts(
    keyed_texts: DataFrame, config: OverlapConfig, seed_filter: SeedFilter
) -> DataFrame:
    """Extract ``text`` spans within one window of a candidate seed, keyed by the first column."""
    tokenizer = build_letter_tokenizer(with_digits=True)
    key_field = keyed_texts.schema[0]

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _PORTION_BYTES):
            words = tokenizer.split(decode_texts(batch["text"]))
            positions, seeds = _find_candidate_seeds(words, config.masks, seed_filter)
            if len(positions):
                text_indices, columns = _merge_seed_windows(
                    words, positions, seeds, config.window
                )
                yield pa.record_batch(
                    {key_field.name: batch[0].take(text_indices).combine_chunks()}
                    | columns
                )

    array_columns = ("words", "starts", "ends", "seeds", "positions")
    schema = ", ".join(f"{name} array<bigint>" for name in array_columns)
    excerpts = keyed_texts.mapInArrow(
        extract_partition,
        f"{key_field.name} {key_field.dataType.simpleString()}, {schema}",
    )
    return excerpts.withColumn("excerpt", monotonically_increasing_id())


def _find_candidate_seeds(
    words: TokenizedTexts, masks: tuple[str, ...], seed_filter: SeedFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted positions and hashes of seeds that pass the filter and lie within one text."""
    num_words = len(words.hashes)
    max_mask_length = max(map(len, masks))
    padded = np.concatenate([words.hashes, np.zeros(max_mask_length, np.uint64)])
    terms = [
        padded[offset : offset + num_words] * factor
        for offset, factor in enumerate(odd_multipliers(max_mask_length))
    ]
    candidates = []
    for mask in masks:
        seeds = sum(term for term, bit in zip(terms, mask, strict=False) if bit == "1")
        positions = seed_filter(seeds)
        positions = positions[
            positions + len(mask) <= words.first[words.text_of(positions) + 1]
        ]
        candidates.append((positions, seeds[positions]))
    positions, seeds = map(np.concatenate, zip(*candidates, strict=True))
    order = np.argsort(positions, kind="stable")
    return positions[order], seeds[order]


def _merge_seed_windows(
    words: TokenizedTexts, positions: np.ndarray, seeds: np.ndarray, window: int
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Merge the windows around seeds into excerpts. Return their text indices and array columns."""
    seed_text_indices = words.text_of(positions)
    window_starts = np.maximum(positions - window, words.first[seed_text_indices])
    window_ends = np.minimum(positions + window, words.first[seed_text_indices + 1])
    boundaries = (
        np.flatnonzero(
            (window_starts[1:] > window_ends[:-1])
            | (seed_text_indices[1:] != seed_text_indices[:-1])
        )
        + 1
    )
    seed_offsets = np.concatenate([[0], boundaries, [len(positions)]])

    text_indices = seed_text_indices[seed_offsets[:-1]]
    excerpt_starts = window_starts[seed_offsets[:-1]]
    lengths = window_ends[seed_offsets[1:] - 1] - excerpt_starts
    word_indices = concat_ranges(excerpt_starts, lengths)
    word_offsets = lengths_to_offsets(lengths)
    text_starts = np.repeat(words.origins[text_indices], lengths)
    return text_indices, {
        "words": to_list_array(word_offsets, words.hashes[word_indices].view(np.int64)),
        "starts": to_list_array(word_offsets, words.starts[word_indices] - text_starts),
        "ends": to_list_array(word_offsets, words.ends[word_indices] - text_starts),
        "seeds": to_list_array(seed_offsets, seeds.view(np.int64)),
        "positions": to_list_array(
            seed_offsets, positions - np.repeat(excerpt_starts, np.diff(seed_offsets))
        ),
    }


def _explode_seeds(excerpts: DataFrame) -> DataFrame:
    exploded = excerpts.select("excerpt", inline(arrays_zip("seeds", "positions")))
    return exploded.toDF("excerpt", "seed", "position")


def _build_bloom_filter(items: DataFrame, seed_count: int) -> SeedFilter:
    """Build a Bloom filter function that returns the indices of seeds that may be in ``items``."""
    cell_bits = min(_MAX_CELL_BITS, (_CELLS_PER_SEED * seed_count + 1).bit_length())
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {6 * probe}) & 63))"
        for probe in range(_BITS_PER_SEED)
    )
    by_cell = _explode_seeds(items).groupBy(
        shiftrightunsigned("seed", 64 - cell_bits).alias("cell")
    )
    populated_cells = by_cell.agg(bit_or(expr(bitmask_sql)).alias("bits")).toArrow()
    cells = np.zeros(1 << cell_bits, np.int64)
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    broadcast_cells = items.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def filter_seeds(seeds: np.ndarray) -> np.ndarray:
        cell_values = broadcast_cells.value.take(
            (seeds >> np.uint64(64 - cell_bits)).view(np.int64)
        )
        indices = np.arange(len(seeds))
        for _ in range(_BITS_PER_SEED):
            matches = np.flatnonzero(
                ((cell_values >> (seeds & np.uint64(63))) & np.uint64(1)) != 0
            )
            indices = indices[matches]
            cell_values = cell_values[matches]
            seeds = seeds[matches] >> np.uint64(6)
        return indices

    return filter_seeds


def _verify_candidates(candidates: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compare each candidate excerpt and benchmark item at the alignments of their shared seeds."""
    lengths = range(config.min_words, config.window + 1)
    substitution_limits = {length: config.allowed(length) for length in lengths}
    array_columns = ("shifts", "words", "item_words", "starts", "ends")
    span_columns = ("start", "end", "n_words", "n_substituted")

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlaps = []
            rows = zip(
                *(batch[name].to_numpy(False) for name in array_columns), strict=True
            )
            for row_index, (shifts, words, item_words, starts, ends) in enumerate(rows):
                window = min(config.window, len(item_words))
                overlaps += [
                    (
                        row_index,
                        starts[first],
                        ends[last],
                        last - first + 1,
                        num_substituted,
                    )
                    for shift in shifts.tolist()
                    for first, last, num_substituted in _iter_overlap_spans(
                        words, item_words, shift, window, substitution_limits[window]
                    )
                ]
            if overlaps:
                row_indices, *values = np.array(overlaps).T
                item_ids = batch["item_id"].take(row_indices)
                keys = batch["row_key"].take(row_indices)
                yield pa.record_batch(
                    [item_ids, *values, keys], ["item_id", *span_columns, "row_key"]
                )

    schema = ", ".join(f"{name} bigint" for name in ("item_id", *span_columns))
    return candidates.select("row_key", "item_id", *array_columns).mapInArrow(
        verify_partition, f"{schema}, row_key {ROW_KEY_TYPE}"
    )


def _iter_overlap_spans(
    words: np.ndarray,
    item_words: np.ndarray,
    shift: int,
    window: int,
    max_substitutions: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (first match index, last match index, substitution count) per overlap at ``shift``."""
    low = max(0, shift)
    high = min(len(words), len(item_words) + shift)
    if high - low < window:
        return
    is_match = words[low:high] == item_words[low - shift : high - shift]
    kernel = np.ones(window, np.int64)
    in_overlap = (
        np.convolve(
            np.convolve(is_match, kernel, "valid") >= window - max_substitutions, kernel
        )
        > 0
    )
    for start, end in np.flatnonzero(
        np.diff(in_overlap, prepend=False, append=False)
    ).reshape(-1, 2):
        matches = low + start + np.flatnonzero(is_match[start:end])
        yield matches[0], matches[-1], matches[-1] - matches[0] + 1 - len(matches)
