"""Arrow batch helpers. Spark sizes batches mainly by row count, but memory use depends on bytes."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64


def rebatch_by_weight(
    batches: Iterable[pa.RecordBatch],
    weight_fn: Callable[[pa.RecordBatch], np.ndarray],
    target_weight: int,
) -> Iterator[pa.Table]:
    """Regroup rows in order, yielding a table once its total weight reaches ``target_weight``."""
    pending, remaining = [], target_weight
    for batch in batches:
        cumulative_weights = np.cumsum(weight_fn(batch), dtype=np.int64)
        start = consumed = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(cumulative_weights, consumed + remaining)) + 1,
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining -= cumulative_weights[stop - 1] - consumed
            start = stop
            consumed = cumulative_weights[stop - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining = [], target_weight
    if pending:
        yield pa.Table.from_batches(pending)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about ``target_bytes`` of ``text``, which must be non-null."""
    return rebatch_by_weight(
        batches,
        lambda batch: pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
        target_bytes,
    )


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode to Python strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
