"""Tests for suffix sorting and substring deduplication against brute-force references."""

import os
import re
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    random_text,
    collect_results,
)
from upswell.llm.anchors import anchored_segments
from upswell.llm.repeats import remove_duplicate_substrings
from upswell.llm.suffix_sort import build_lcp_array, build_suffix_array

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00\x01ab\xff"), max_size=60).map(
    bytes
)
periodic_bytes = st.builds(
    lambda pattern, size: (pattern * size)[:size],
    st.binary(max_size=4),
    st.integers(0, 30),
)


def brute_force_repeats(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    counts = Counter(
        text[pos : pos + window]
        for _, text in texts
        for pos in range(len(text) - window + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                removal_mask[pos : pos + window] = b"\x01" * window
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), window, **options
    )
    assert_rows(
        collect_results(result_df, "doc_id", "removed_spans", "kept_bytes"),
        brute_force_repeats(rows, window),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(small_alphabet_bytes | periodic_bytes, max_size=4)
    .map(b"".join)
    .filter(len),
    st.integers(1, 12),
    st.randoms(),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth, rng):
    starts = np.array(sorted(rng.sample(range(len(text)), rng.randint(1, len(text)))))
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), starts, depth)
    prefixes = [text[pos : pos + depth].ljust(depth, b"\x00") for pos in suffix_array]
    assert sorted(suffix_array) == starts.tolist() and prefixes == sorted(prefixes)
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert (
        build_lcp_array(np.frombuffer(text, np.uint8), suffix_array, depth).tolist()
        == expected_lcp
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(small_alphabet_bytes | periodic_bytes, min_size=1, max_size=5),
    st.integers(2, 14),
    st.integers(1, 14),
)
def test_duplicate_windows_share_an_anchor_with_multiple_segments(
    texts, window, anchor_bytes
):
    with patch("upswell.llm.anchors._WINDOWS_AT_ONCE", 7):
        segments_per_text = anchored_segments(
            pa.array(texts), window, min(anchor_bytes, window)
        ).to_pylist()
    anchors_by_window = defaultdict(list)
    segment_counts = Counter(
        segment["anchor"] for segments in segments_per_text for segment in segments
    )
    for text, segments in zip(texts, segments_per_text, strict=True):
        covered_windows = [
            (pos, segment["anchor"])
            for segment in segments
            for pos in range(segment["start"], segment["start"] + segment["windows"])
        ]
        assert [pos for pos, _ in covered_windows] == list(
            range(len(text) - window + 1)
        )
        for pos, anchor in covered_windows:
            anchors_by_window[text[pos : pos + window]].append(anchor)
    for first_anchor, *other_anchors in anchors_by_window.values():
        assert not other_anchors or (
            set(other_anchors) == {first_anchor} and segment_counts[first_anchor] > 1
        )


def test_removes_only_duplicates_of_at_least_200_bytes(spark):
    exact_passage, short_passage, split_passage = (
        random_text(seed, 80).encode("ascii", "ignore").decode()[:200] for seed in "abc"
    )
    texts = [
        *[
            f"{random_text(delimiter, 50)}{delimiter}{passage}{delimiter}"
            for delimiter in "12"
            for passage in [exact_passage]
        ],
        *[f"{delimiter}{short_passage[:199]}{delimiter}" for delimiter in "34"],
        *[split_passage[:100], split_passage[100:], split_passage],
        f"{random_text('twice', 40)} between {random_text('twice', 40)}",
        # These contain only self-overlapping repeats. The first two are one byte short of the threshold.
        *[
            "q" * 200,
            ("xyz" * 99)[:202],
            "r" * 201,
            ("uvw" * 99)[:203],
            f"{random_text('around', 9)}{' again' * 40} end",
        ],
        # The final characters share a UTF-8 lead byte, so the removed span ends mid-character.
        *[random_text("cut", 40) + last_char for last_char in "éè"],
        random_text("long", 30_000)[50_000:150_000],
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS + make_document_rows(texts), 200)


def test_detects_skewed_duplicates_split_across_tasks(cramped_spark):
    rng = Random(1)
    passage = random_text("hot", 4)[:22]
    contexts = ["".join(rng.choices("abc", k=14)) for _ in range(300)]
    texts = (
        [f"{context[:7]}{passage}{context[7:]}" for context in contexts]
        + [random_text("copy", 12)] * 40
        + ["ab" * 500]
    )
    assert_matches_brute_force(
        cramped_spark,
        make_document_rows(texts) + [(5, random_text("row", 9), "a")] * 30,
        30,
        segments_per_task=8,
    )


def test_empty_input_returns_no_rows_and_invalid_min_bytes_raises(spark):
    assert_matches_brute_force(spark, [], 200)
    with pytest.raises(ValueError):
        remove_duplicate_substrings(make_documents_df(spark, []), min_bytes=0)
