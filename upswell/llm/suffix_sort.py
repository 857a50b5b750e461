"""Two-stage suffix sorting (Itoh and Tanaka, 1999) and longest common prefix (LCP) arrays for one block of text.

Suffixes are compared only up to a fixed ``depth``, which is enough to find duplicate substrings of that length.
"""

import numpy as np

from upswell.llm.batches import concat_ranges

_COMPARISON_BATCH_SIZE = 2048


def build_suffix_array(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffix positions ``starts``, given in ascending order, by the first ``depth`` bytes of each suffix.

    The text is treated as zero-padded. Only S-type suffixes (those smaller than their successor) are sorted directly.
    The order of the remaining, L-type suffixes is induced from them.
    """
    # The padding steps up from zeros to ones, so every L-type run in the text ends at an S-type suffix.
    padded = np.concatenate(
        [text, np.zeros(depth + 1, np.uint8), np.ones(depth + 1, np.uint8)]
    )
    is_s_type = _is_s_type(padded)
    is_requested = np.zeros(len(padded), bool)
    is_requested[starts] = True
    is_included = _include_successors(is_requested, is_s_type)
    s_suffixes = np.flatnonzero(is_included & is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(_get_prefix_view(padded, depth)[s_suffixes], kind="stable")
    ]
    suffix_array = _induced_sort(padded, s_suffixes, is_included & ~is_s_type)
    return suffix_array[is_requested[suffix_array]]


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length of each adjacent pair in ``suffix_array``, capped at ``depth`` bytes."""
    prefixes = _get_prefix_view(
        np.concatenate([text, np.zeros(depth, np.uint8)]), depth + 1
    )
    lcp = np.empty(max(len(suffix_array) - 1, 0), np.int64)
    for offset in range(0, len(lcp), _COMPARISON_BATCH_SIZE):
        rows = (
            prefixes[suffix_array[offset : offset + _COMPARISON_BATCH_SIZE + 1]]
            .view(np.uint8)
            .reshape(-1, depth + 1)
        )
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lcp[offset : offset + _COMPARISON_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp


def _get_prefix_view(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a sliding window view whose item ``i`` is the ``depth`` bytes starting at position ``i``."""
    return np.ndarray(len(text) - depth + 1, f"V{depth}", text, strides=(1,))


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag suffixes smaller than their successor. Runs of equal bytes are classified by the first byte after them."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    tie_positions = np.flatnonzero(text[:-1] == text[1:])
    run_ends = np.flatnonzero(np.diff(tie_positions, append=-1) != 1)
    is_s_type[tie_positions] = np.repeat(
        is_s_type[tie_positions[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _include_successors(is_requested: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the mask through the next S-type suffix, since each L-type suffix is induced from its successor."""
    l_type_tails = np.flatnonzero(
        is_requested[:-1] & ~is_requested[1:] & ~is_s_type[:-1]
    )
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    ends, first_indices = np.unique(
        lms_positions[np.searchsorted(lms_positions, l_type_tails)], return_index=True
    )
    is_included = is_requested.copy()
    is_included[
        concat_ranges(
            l_type_tails[first_indices] + 1, ends - l_type_tails[first_indices]
        )
    ] = True
    return is_included


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Scan first-byte buckets in ascending order, appending each suffix's L-type predecessor to its own bucket.

    Within a bucket, L-type suffixes come first and are ordered by their successors, which have already been
    scanned.
    """
    bucket_bounds = np.searchsorted(text[s_suffixes], np.arange(257))
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    sorted_chunks = [s_suffixes[:0]]
    in_run = is_l_type & np.append(text[:-1] == text[1:], False)
    is_descent = is_l_type & ~in_run
    run_starts = np.flatnonzero(in_run & ~np.roll(in_run, 1))

    def scan(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[is_descent[suffixes - 1]] - 1
        first_bytes = text[predecessors]
        predecessors = predecessors[np.argsort(first_bytes, kind="stable")]
        sizes = np.bincount(first_bytes)
        offset = 0
        for first_byte in np.flatnonzero(sizes).tolist():
            queues[first_byte].append(
                predecessors[offset : (offset := offset + sizes[first_byte])]
            )

    def expand_runs(suffixes: np.ndarray) -> np.ndarray:
        """Add predecessors from runs of the same byte to the current bucket, ordered by distance from the run's end."""
        lengths = np.ones_like(suffixes)
        is_run_end = in_run[suffixes - 1]
        run_ends = suffixes[is_run_end]
        lengths[is_run_end] += (
            run_ends - run_starts[np.searchsorted(run_starts, run_ends) - 1]
        )
        distances = concat_ranges(np.zeros_like(lengths), lengths)
        return (suffixes.repeat(lengths) - distances)[
            np.argsort(distances, kind="stable")
        ]

    for byte, queue in enumerate(queues):
        if queue:
            scan(expand_runs(np.concatenate(queue)))
        if bucket_bounds[byte] < bucket_bounds[byte + 1]:
            scan(s_suffixes[bucket_bounds[byte] : bucket_bounds[byte + 1]])
    return np.concatenate(sorted_chunks)
