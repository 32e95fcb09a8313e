"""Executor-side helpers for ``boosting``: bin samples and build per-node residual histograms.

A *block* stores a group of samples at about one byte per traffic feature. Features with few bins
are bit-packed into a shared *code*, so a single pass aggregates all of them. Attributes are
run-length encoded: consecutive samples with identical attributes (the windows of one link) form a
*run* that is stored and aggregated only once.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROOT = 1

_BATCHES_PER_BLOCK = 16

# Sized so that a code's histogram and the attributes aggregated in one pass fit in the CPU cache.
_CODE_BITS = 12
_RUNS_PER_PASS = 512

# Maps each internal node to (feature, highest bin that goes left). Node n has children 2n, 2n + 1.
Splits = dict[int, tuple[int, int]]

# A tree's splits and each leaf's contribution to the prediction.
BoostingStep = tuple[Splits, dict[int, float]]


class BinnedBlock(NamedTuple):
    """A block of binned samples. Identically binned traffic features share a code's bit field."""

    codes: list[np.ndarray]
    code_bits: list[int]
    # Bit field of each traffic feature: (code index, bit offset, bit width).
    traffic: list[tuple[int, int, int]]
    # One row of attribute bins per run.
    attributes: np.ndarray
    run_lengths: np.ndarray
    residuals: np.ndarray
    # For each leaf of the trees so far, the sum of the squared residuals that it was fitted to.
    squares: np.ndarray


def to_feature_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one row per feature."""
    return np.asarray(arrays.flatten()).reshape(len(arrays), -1).T


def compute_bin_edges(values: np.ndarray, bins: int) -> list[float]:
    """Return the midpoints between distinct values that best approximate equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] / 2 + distinct[1:] / 2).tolist()
    if len(distinct) <= bins:
        return midpoints
    edges, cum_counts = [], counts.cumsum().tolist()
    for midpoint, rank, next_rank in zip(
        midpoints, cum_counts, cum_counts[1:], strict=False
    ):
        target_rank = (len(edges) + 1) * len(values) / bins
        if abs(rank - target_rank) < abs(next_rank - target_rank):
            edges.append(midpoint)
    return edges


def bin_features(arrays: pa.ListArray, edges: Sequence[np.ndarray]) -> pa.BinaryArray:
    """Encode each value as a one-byte bin index: the number of its feature's edges below it."""
    bins = np.empty((len(arrays), len(edges)), np.uint8)
    for feature, values in enumerate(np.ascontiguousarray(to_feature_matrix(arrays))):
        bins[:, feature] = edges[feature].searchsorted(values)
    packed = pa.Array.from_buffers(
        pa.binary(len(edges)), len(bins), [None, pa.py_buffer(bins)]
    )
    return packed.cast(pa.binary())


def to_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, BinnedBlock]]:
    """Pack binned ``traffic`` and ``attributes``, yielding (remaining columns, block) pairs."""
    for batch_group in batched(filter(len, batches), _BATCHES_PER_BLOCK):
        rows = pa.Table.from_batches(batch_group)
        attributes = rows["attributes"]
        changes = pc.not_equal(attributes[1:], attributes[:-1]).to_numpy()
        run_starts = np.flatnonzero(np.append(True, changes))
        block = _build_block(
            np.hstack(
                [_to_bin_matrix(chunk).T.copy() for chunk in rows["traffic"].chunks]
            ),
            _to_bin_matrix(attributes.take(run_starts).combine_chunks()),
            np.diff(run_starts, append=len(rows)),
        )
        yield rows.drop_columns(["traffic", "attributes"]), block


def narrowed(
    block: BinnedBlock, row_mask: np.ndarray, bin_maps: dict[int, np.ndarray]
) -> BinnedBlock:
    """Select the samples in ``row_mask`` and the features in ``bin_maps``, remapping their bins."""
    rows = np.flatnonzero(row_mask)
    num_traffic = len(block.traffic)
    run_lengths = np.diff(rows.searchsorted(block.run_lengths.cumsum()), prepend=0)
    runs = np.flatnonzero(run_lengths)
    traffic = []
    attributes = []
    for feature, bins in bin_maps.items():
        feature_group, indices = (
            (traffic, rows) if feature < num_traffic else (attributes, runs)
        )
        feature_group.append(bins.take(_get_feature_bins(block, feature).take(indices)))
    return _build_block(traffic, np.stack(attributes, axis=1), run_lengths[runs])


def iter_tree_predictions(
    block: BinnedBlock, steps: Iterable[BoostingStep]
) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the predictions."""
    for splits, values in steps:
        yield np.array(list(values.values())).take(
            _get_leaf_indices(block, splits, list(values))
        )


def update_residuals(block: BinnedBlock, steps: Iterable[BoostingStep]) -> BinnedBlock:
    """Return the block with the given trees' predictions subtracted from its residuals."""
    residuals = block.residuals
    sum_squares = [block.squares]
    for splits, values in steps:
        leaf_indices = _get_leaf_indices(block, splits, list(values))
        sum_squares.append(np.bincount(leaf_indices, residuals**2, len(values)))
        residuals = residuals - np.array(list(values.values())).take(leaf_indices)
    return block._replace(residuals=residuals, squares=np.concatenate(sum_squares))


def build_histograms(
    blocks: Iterable[BinnedBlock],
    splits: Splits,
    nodes: Sequence[int],
    num_bins: np.ndarray,
    resolution: float,
    with_counts: bool = True,
) -> list[np.ndarray]:
    """Return optional sample counts and residual sums by node and bin, with features concatenated.

    Residuals are first quantized to integer units of ``resolution``, so the sums are exact
    regardless of summation order.
    """
    histograms = np.zeros((1 + with_counts, len(nodes), num_bins.sum()))
    for block in blocks:
        masks, num_traffic = _compute_leaf_masks(block, splits), len(block.traffic)
        rows_by_node = [
            np.flatnonzero(np.unpackbits(masks[node]).view(bool)) for node in nodes
        ]
        residuals = [
            np.rint(block.residuals.take(rows) / resolution) for rows in rows_by_node
        ]
        traffic, attributes = np.split(
            histograms, [num_bins[:num_traffic].sum()], axis=2
        )
        _accumulate_traffic_histograms(
            traffic,
            num_bins[:num_traffic],
            block,
            rows_by_node,
            np.concatenate(residuals),
        )
        for i, rows in enumerate(rows_by_node):
            _accumulate_attribute_histograms(
                attributes[:, i], num_bins[num_traffic:], block, rows, residuals[i]
            )
    counts = [
        hist.astype(np.min_scalar_type(int(hist.max()))) for hist in histograms[1:]
    ]
    return [*counts, histograms[0].astype(np.int64)]


def _accumulate_traffic_histograms(
    histograms: np.ndarray,
    num_bins: np.ndarray,
    block: BinnedBlock,
    rows_by_node: list,
    residuals: np.ndarray,
) -> None:
    """Accumulate per-feature sums and counts by marginalizing each code's joint histogram."""
    rows = np.concatenate(rows_by_node)
    joint_hists = []
    node_indices = np.repeat(np.arange(len(rows_by_node)), list(map(len, rows_by_node)))
    offsets = {bits: node_indices << bits for bits in set(block.code_bits)}
    for codes, bits in zip(block.codes, block.code_bits, strict=True):
        keys = codes if len(rows_by_node[0]) == len(codes) else codes.take(rows)
        keys = offsets[bits] + keys if len(rows_by_node) > 1 else keys.astype(np.intp)
        weights = (residuals, None)[: len(histograms)]
        joint_hists.append(
            np.stack([np.bincount(keys, w, len(rows_by_node) << bits) for w in weights])
        )
    hist_by_field = {}
    for code, shift, bits in set(block.traffic):
        marginal = (
            joint_hists[code].reshape(-1, 1 << shift) @ np.ones(1 << shift)
            if shift
            else joint_hists[code]
        )
        marginal = marginal.reshape(*histograms.shape[:2], -1, 1 << bits)
        hist_by_field[code, shift, bits] = np.ones(marginal.shape[2]) @ marginal
    for field, start, size in zip(
        block.traffic, num_bins.cumsum() - num_bins, num_bins, strict=True
    ):
        keys = hist_by_field[field][..., :size]
        histograms[..., start : start + keys.shape[2]] += keys


def _accumulate_attribute_histograms(
    histograms: np.ndarray,
    num_bins: np.ndarray,
    block: BinnedBlock,
    rows: np.ndarray,
    residuals: np.ndarray,
) -> None:
    """Accumulate a node's sums and counts, with one update per run that has samples in the node."""
    run_lengths = np.diff(rows.searchsorted(block.run_lengths.cumsum()), prepend=0)
    runs = np.flatnonzero(run_lengths)
    run_lengths = run_lengths[run_lengths > 0]
    weights = (
        np.add.reduceat(residuals, run_lengths.cumsum() - run_lengths),
        1.0 * run_lengths,
    )
    for start in range(0, len(runs), _RUNS_PER_PASS):
        chunk = slice(start, start + _RUNS_PER_PASS)
        bins = (block.attributes[runs[chunk]] + (num_bins.cumsum() - num_bins)).ravel()
        for hist, w in zip(histograms, weights, strict=False):
            hist += np.bincount(bins, w[chunk].repeat(len(num_bins)), len(hist))


def _to_bin_matrix(rows: pa.BinaryArray) -> np.ndarray:
    width = len(rows[0].as_py())
    packed = rows.cast(pa.binary(width))
    bins = np.frombuffer(
        packed.buffers()[1], np.uint8, len(rows) * width, packed.offset * width
    )
    return bins.reshape(-1, width)


def _build_block(
    traffic: Iterable[np.ndarray], attributes: np.ndarray, run_lengths: np.ndarray
) -> BinnedBlock:
    codes, code_bits, field_by_bins, fields = [], [], {}, []
    for bins in traffic:
        key = bins.tobytes()
        if key not in field_by_bins:
            bits = int(bins.max()).bit_length()
            code = next(
                (n for n, shift in enumerate(code_bits) if shift + bits <= _CODE_BITS),
                len(code_bits),
            )
            if code == len(code_bits):
                codes.append(np.zeros(len(bins), np.uint16))
                code_bits.append(0)
            field_by_bins[key] = code, code_bits[code], bits
            codes[code] |= bins.astype(np.uint16) << code_bits[code]
            code_bits[code] += bits
        fields.append(field_by_bins[key])
    codes = [
        packed if n > 8 else packed.astype(np.uint8)
        for packed, n in zip(codes, code_bits, strict=True)
    ]
    return BinnedBlock(
        codes, code_bits, fields, attributes, run_lengths, np.empty(0), np.empty(0)
    )


def _get_feature_bins(block: BinnedBlock, feature: int) -> np.ndarray:
    """Return bin indices: one per sample for a traffic feature, or one per run for an attribute."""
    if feature >= len(block.traffic):
        return block.attributes[:, feature - len(block.traffic)]
    code, shift, bits = block.traffic[feature]
    return (block.codes[code] >> shift) & ((1 << bits) - 1)


def _get_leaf_indices(
    block: BinnedBlock, splits: Splits, leaves: Sequence[int]
) -> np.ndarray:
    """Return the index in ``leaves`` of each sample's leaf, computed one bit at a time."""
    masks = _compute_leaf_masks(block, splits)
    leaf_indices = np.zeros(len(block.codes[0]), np.min_scalar_type(len(leaves)))
    for bit in range((len(leaves) - 1).bit_length()):
        masks_with_bit = [
            masks[node] for index, node in enumerate(leaves) if index >> bit & 1
        ]
        is_set = np.unpackbits(
            np.bitwise_or.reduce(masks_with_bit), count=len(leaf_indices)
        )
        leaf_indices += is_set * leaf_indices.dtype.type(1 << bit)
    return leaf_indices.astype(np.intp)


def _compute_leaf_masks(block: BinnedBlock, splits: Splits) -> dict[int, np.ndarray]:
    """Return a packed bitmask of the samples assigned to each leaf."""
    right_masks, run_masks = {}, {}
    for node, (feature, threshold) in splits.items():
        goes_right = _get_feature_bins(block, feature) > threshold
        if feature < len(block.traffic):
            right_masks[node] = np.packbits(goes_right)
        else:
            run_masks[node] = goes_right
    # Pack up to eight split decisions into one byte per run, then expand to the run's samples.
    for nodes in batched(run_masks, 8):
        goes_right = sum(
            run_masks[node].view(np.uint8) << bit for bit, node in enumerate(nodes)
        )
        goes_right = goes_right.repeat(block.run_lengths)
        right_masks |= {
            node: np.packbits(goes_right & (1 << bit)) for bit, node in enumerate(nodes)
        }

    masks = {ROOT: np.packbits(np.ones(len(block.codes[0]), bool))}
    for node in sorted(splits):
        parent_mask = masks.pop(node)
        masks[2 * node], masks[2 * node + 1] = (
            parent_mask & ~right_masks[node],
            parent_mask & right_masks[node],
        )
    return masks
