"""Content-defined anchors: sliding-window fingerprints that depend only on the window's bytes.

A window's anchor is the minimum hash of its byte k-grams (winnowing; Schleimer et al., 2003), so consecutive windows
usually share an anchor.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from upswell.llm.batches import flatten_to_bytes, concat_ranges

SEGMENTS_TYPE = "array<struct<anchor:long,start:int,windows:int>>"

# Small enough for the hashes to fit in the CPU cache.
_WINDOWS_AT_ONCE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchored_segments(texts: pa.Array, window: int, anchor_bytes: int) -> pa.Array:
    """Group each text's windows into segments of at most ``window`` consecutive windows that share an anchor.

    The anchor of a duplicate window always has at least two segments, even if the occurrences overlap.
    """
    data, offsets = flatten_to_bytes(texts)
    change_points, anchors, tie_points = _scan_anchors(data, window, anchor_bytes)
    # The texts were scanned as one buffer, so split runs at text boundaries and drop windows that cross a boundary.
    splits = np.union1d(change_points, offsets[:-1])
    # Identical windows in one run have a tie point between them, so splitting at the run's first ensures two segments.
    next_tie_idx = np.searchsorted(tie_points, splits, "right")
    splits = np.union1d(
        splits, tie_points[next_tie_idx[next_tie_idx < len(tie_points)]]
    )
    text_idx = np.searchsorted(offsets[:-1], splits, "right") - 1
    stops = np.minimum(
        np.append(splits[1:], len(data)), offsets[text_idx + 1] - window + 1
    )
    segment_counts = np.maximum(-((splits - stops) // window), 0)
    run_idx = np.repeat(np.arange(len(splits)), segment_counts)
    starts = splits[run_idx] + window * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    fields = {
        "anchor": anchors[np.searchsorted(change_points, starts, "right") - 1].view(
            np.int64
        ),
        "start": (starts - offsets[text_idx[run_idx]]).astype(np.int32),
        "windows": np.minimum(stops[run_idx] - starts, window).astype(np.int32),
    }
    segment_offsets = np.searchsorted(
        text_idx[run_idx], np.arange(len(texts) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        segment_offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )


def _scan_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, the anchors at those positions, and the tie points.

    At a tie point, the k-gram with the minimum hash has left the window but another one in it has the same hash.
    """
    change_points = [np.zeros(0, np.int64)]
    values = [np.zeros(0, np.uint64)]
    tie_points = [np.zeros(0, np.int64)]
    for offset in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
        # Consecutive chunks overlap by one window.
        hashes = _string_hashes(
            data[offset : offset + _WINDOWS_AT_ONCE + window], anchor_bytes
        )
        anchors = _widen_windows(hashes, 1, window - anchor_bytes + 1, np.minimum)
        is_unchanged = anchors[1:] == anchors[:-1]
        change_idx = np.flatnonzero(np.append(offset == 0, ~is_unchanged))
        change_points.append(offset + change_idx)
        values.append(anchors[change_idx])
        tie_points.append(
            offset
            + 1
            + np.flatnonzero(
                is_unchanged & (hashes[: len(is_unchanged)] == anchors[:-1])
            )
        )
    return (
        np.concatenate(change_points),
        np.concatenate(values),
        np.concatenate(tie_points),
    )


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of ``length`` bytes at each position."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    return _widen_windows(words, width, length, _combine_hashes) * _HASH_MULTIPLIER


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
