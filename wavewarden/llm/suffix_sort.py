"""In-memory routines for depth-limited suffix sorting.

A *window* is the first `depth` bytes of a suffix. A *run* represents consecutive windows of one
document. In a table of runs, `doc_rank` and `row_key` identify the document, `start` is the offset
of the first window, `n_windows` is the window count, and `bytes` holds the bytes that they cover.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wavewarden.llm.batches import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    run_start_mask,
    concat_ranges,
)

# A sort key packs the group id into the high 24 bits and text into the low 40 bits.
_DIGIT_BYTES = 5
_SLICE_WINDOWS = 2**18
_PLACE_MASK = np.uint64(2**24 - 1)
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def anchor_runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> Iterator[dict]:
    """Split the windows of the texts in `data` into runs with the same anchor, one slice at a time.

    A window's anchor is its minimizer: the minimum hash of its substrings of about a third of its
    length. Equal windows have equal anchors, and adjacent windows usually do too. Yields the
    columns `row` (text index), `at` (offset in `data`), `n_windows`, `anchor`, and `n_anchors`
    (occurrences of the anchor's substring). Two equal windows never get their anchor from the same
    occurrence.
    """
    width = max(1, depth // 24) * 8
    boundaries = np.concatenate([offsets, offsets - depth + 1])
    for base in range(0, len(data) - depth + 1, _SLICE_WINDOWS):
        hashes = _substring_hashes(
            data[base : base + _SLICE_WINDOWS + depth - 1], width
        )
        positions = np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_min(
            (hashes & ~_PLACE_MASK) | positions, depth - width + 1
        )
        is_boundary = np.zeros(len(minimizers), bool)
        is_boundary[
            boundaries[(base <= boundaries) & (boundaries < base + len(minimizers))]
            - base
        ] = True
        occurrences = np.flatnonzero(run_start_mask(minimizers) | is_boundary)
        anchors = hashes[minimizers[occurrences] & _PLACE_MASK].view(np.int64)
        first_indices = np.flatnonzero(
            run_start_mask(anchors) | is_boundary[occurrences]
        )
        starts = base + occurrences[first_indices]
        runs = {
            "row": np.searchsorted(offsets, starts, "right") - 1,
            "at": starts,
            "n_windows": np.diff(starts, append=base + len(minimizers)),
            "anchor": anchors[first_indices],
            "n_anchors": np.diff(first_indices, append=len(occurrences)),
        }
        within_text = starts + depth <= offsets[runs["row"] + 1]
        yield {name: column[within_text] for name, column in runs.items()}


def group_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort `suffixes` of `data` by their first `depth` bytes within each numbered bucket.

    Each pass sorts every group by its next digit, most significant first, and drops singleton
    groups. Returns the remaining suffixes in order, and the start index of each equal group.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    digits = np.ndarray(len(data), ">u8", padded, strides=1) >> np.uint64(
        64 - 8 * _DIGIT_BYTES
    )
    group_ids = buckets.astype(np.uint64)
    for offset in range(0, depth, _DIGIT_BYTES):
        keys = group_ids << np.uint64(8 * _DIGIT_BYTES)
        keys |= digits[min(offset, depth - _DIGIT_BYTES) :][suffixes]
        # After the first pass nearly all keys are in order, which the stable sort exploits.
        order = np.argsort(keys, stable=offset > 0)
        is_group_start = run_start_mask(keys[order])
        has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[order[has_duplicate]]
        is_group_start = is_group_start[has_duplicate]
        group_ids = np.cumsum(is_group_start, dtype=np.uint64)
    return suffixes, np.flatnonzero(is_group_start)


def first_and_repeat_masks(runs: pa.Table, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each window in `runs` and for its later duplicates.

    Both are masks over the runs' bytes, set at window starts. Only windows in the same `bucket` are
    compared. If a first occurrence is listed twice, its second entry is in neither mask.
    """
    data, offsets = get_run_bytes(runs)
    n_windows = runs["n_windows"].to_numpy()
    windows = concat_ranges(offsets[:-1], n_windows)
    buckets = np.unique(runs["bucket"].to_numpy(), return_inverse=True)[1]
    members, group_starts = group_equal_suffixes(
        data, windows, np.repeat(buckets, n_windows), depth
    )

    document_keys = np.column_stack(
        [runs["doc_rank"].to_numpy(), runs["row_key"].to_numpy()]
    )
    document_order = np.unique(document_keys, axis=0, return_inverse=True)[1].ravel()
    base_positions = (document_order << 32) + runs["start"].to_numpy() - offsets[:-1]
    positions = np.repeat(base_positions, np.diff(offsets))[members] + members
    group_ids = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(members))
    )
    is_repeat = positions > np.minimum.reduceat(positions, group_starts)[group_ids]

    first_mask, repeat_mask = np.zeros((2, len(data)), bool)
    first_mask[windows] = True
    first_mask[members] = False
    first_mask[members[~is_repeat][run_start_mask(group_ids[~is_repeat])]] = True
    repeat_mask[members[is_repeat]] = True
    return first_mask, repeat_mask


def get_run_bytes(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return get_bytes_and_offsets(runs["bytes"].combine_chunks())


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each span of consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def slice_runs(
    runs: pa.Table, at: np.ndarray, n_windows: np.ndarray, depth: int | None
) -> pa.Table:
    """Return the slices of `runs` starting at byte offsets `at`; `bytes` is null if no `depth`."""
    data, offsets = get_run_bytes(runs)
    parent_rows = np.searchsorted(offsets, at, "right") - 1
    run_bytes = (
        cut(data, at, n_windows + depth - 1)
        if depth
        else pa.nulls(len(at), pa.binary())
    )
    return pa.table(
        {
            name: runs[name].take(parent_rows)
            for name in ("bucket", "doc_rank", "row_key")
        }
        | {"start": runs["start"].to_numpy()[parent_rows] + at - offsets[parent_rows]}
        | {"n_windows": n_windows, "bytes": run_bytes}
    )


def cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Extract possibly overlapping byte ranges of `data` into a binary array."""
    buffers = (
        lengths_to_offsets(lengths).astype(np.int32),
        data[concat_ranges(starts, lengths)],
    )
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in range(0, width, 8):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[offset : offset + len(hashes)]
        hashes *= _MIXER
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
