"""Exact substring deduplication across a corpus using suffix arrays.

A suffix array of the whole corpus does not fit in one task, so suffixes are partitioned by the anchor of their window
(their first ``min_bytes`` bytes). Identical windows share an anchor and land in the same partition. Consecutive windows
with the same anchor are shuffled as one text segment, and segments with a unique anchor are filtered out beforehand.
Each task sorts the suffixes of a block of segments and reports adjacent suffixes whose common prefix is a full window.

Skewed anchors are salted across several tasks. Each of those tasks forwards one copy of every distinct window to
another pass with longer anchors. This finds all duplicates while keeping task size independent of corpus size.
"""

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upswell.llm.anchors import SEGMENTS_TYPE, anchored_segments
from upswell.llm.batches import (
    Batches,
    flatten_to_bytes,
    map_batches,
    concat_ranges,
    make_text_udf,
)
from upswell.llm.columns import evaluate_once, row_key, utf8
from upswell.llm.frames import (
    left_join_lookup,
    materialize_to_scratch,
    materialize_and_count,
)
from upswell.llm.suffix_sort import build_lcp_array, build_suffix_array
from upswell.operators.skew import salted_join

_WINDOWS_PER_BLOCK = 1 << 16


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, segments_per_task: int = 2000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``removed_spans``, the merged ``start`` and ``stop`` UTF-8 byte offsets of the removed ranges, and
    ``kept_bytes``, the remaining content. ``kept_bytes`` is binary because a span may end mid-character.

    Duplicates are detected on the original input and all occurrences are removed, including overlapping ones. Matches
    never cross document boundaries. Nothing is removed from null or short texts, and duplicate rows match each other.
    ``segments_per_task`` does not affect the results.
    """
    if min_bytes < 2 or segments_per_task < 8:
        raise ValueError(
            "min_bytes must be at least 2, and segments_per_task at least 8"
        )
    # A shuffle hash join avoids sorting the texts and gives the same plan at any input size.
    spans = materialize_to_scratch(
        _merge_spans(_find_duplicate_ranges(docs, min_bytes, segments_per_task))
    ).hint("shuffle_hash")
    removed_spans = F.coalesce("removed_spans", F.array())
    return left_join_lookup(docs, row_key(), spans).withColumns(
        {"removed_spans": removed_spans, "kept_bytes": _remove_spans(removed_spans)}
    )


def _find_duplicate_ranges(
    docs: DataFrame, window: int, segments_per_task: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover the duplicate windows of each row ``key``."""
    pieces = docs.select(
        row_key().alias("key"), F.lit(0).alias("start"), utf8().alias("bytes")
    )
    anchor_bytes = max(window // 3, 1)
    duplicate_dfs = []
    while True:
        segments = _find_candidate_segments(
            pieces, window, anchor_bytes, segments_per_task
        )
        partitioned = (
            segments.repartition("anchor", "salt")
            .sortWithinPartitions("anchor")
            .drop("salt")
        )
        schema = segments.select(
            "key", "start", F.col("start").alias("stop"), "bytes"
        ).schema.toNullable()
        ranges, pending_count = materialize_and_count(
            map_batches(
                partitioned, partial(_find_duplicate_windows, window=window), schema
            ),
            F.isnotnull("bytes"),
        )
        duplicate_dfs.append(ranges.filter(F.isnull("bytes")).drop("bytes"))
        if not pending_count:
            return reduce(DataFrame.unionByName, duplicate_dfs)
        pieces = ranges.filter(F.isnotnull("bytes")).drop("stop")
        anchor_bytes = window - (window - anchor_bytes) // 6


def _find_candidate_segments(
    pieces: DataFrame, window: int, anchor_bytes: int, segments_per_task: int
) -> DataFrame:
    """Return segments that may contain duplicate windows, with their ``bytes``. ``spread`` flags salted anchors."""
    piece_id = F.struct(
        "key.doc_id",
        F.xxhash64("key.text_hash", "start", F.length("bytes")).alias("hash"),
    )
    pieces = pieces.filter(F.length("bytes") >= window).withColumn("piece", piece_id)
    split_segments = partial(
        anchored_segments, window=window, anchor_bytes=anchor_bytes
    )
    segments = materialize_to_scratch(
        pieces.select(
            "piece",
            F.inline(
                make_text_udf(pieces.sparkSession, split_segments, SEGMENTS_TYPE)(
                    "bytes"
                )
            ),
        )
    )
    shared_anchors = segments.groupBy("anchor").count().filter("count > 1")
    task_counts = shared_anchors.select(
        "anchor", F.ceil(F.col("count") / segments_per_task).alias("tasks")
    )
    by_piece = salted_join(segments, task_counts, ["anchor"]).groupBy("piece")
    candidates = materialize_to_scratch(
        by_piece.agg(
            F.collect_set(F.struct("anchor", "start", "windows", "tasks")).alias(
                "segments"
            )
        )
    )

    def attach_bytes(text: Column, segment: Column) -> Column:
        segment_bytes = F.substring(
            text, segment.start + 1, segment.windows + (window - 1)
        )
        return segment.withField("bytes", segment_bytes).withField(
            "start", segment.start + F.col("start")
        )

    segments_with_bytes = evaluate_once(
        F.col("bytes"),
        lambda text: F.transform(
            "segments", lambda segment: attach_bytes(text, segment)
        ),
    )
    exploded = pieces.join(candidates, "piece").select(
        "key", F.inline(segments_with_bytes)
    )
    # The partition ID distinguishes duplicate rows and, unlike a random salt, is stable across task retries.
    salt = F.pmod(F.xxhash64("key", "start", F.spark_partition_id()), F.col("tasks"))
    return exploded.select(
        "key",
        "start",
        "bytes",
        "anchor",
        salt.alias("salt"),
        (F.col("tasks") > 1).alias("spread"),
    )


def _find_duplicate_windows(batches: Batches, window: int) -> Batches:
    """Yield duplicate ranges (null ``bytes``) and ranges to recheck in the next pass (populated ``bytes``)."""
    for block in _rebatch_by_anchor(batches, window):
        text, offsets = flatten_to_bytes(block["bytes"])
        sizes = np.diff(offsets)
        suffix_array = build_suffix_array(
            text, concat_ranges(offsets[:-1], sizes - window + 1), window
        )
        matches_next = build_lcp_array(text, suffix_array, window) == window
        matches_previous = np.append(False, matches_next)
        is_salted = np.repeat(block["spread"].to_numpy(zero_copy_only=False), sizes)
        yield _positions_to_ranges(
            block,
            suffix_array[matches_previous | np.append(matches_next, False)],
            window,
            with_bytes=False,
        )
        yield _positions_to_ranges(
            block,
            suffix_array[~matches_previous & is_salted[suffix_array]],
            window,
            with_bytes=True,
        )


def _rebatch_by_anchor(batches: Batches, window: int) -> Batches:
    """Rebatch anchor-sorted segments into similarly sized blocks. Only salted anchors may be split across blocks."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        anchors = rows["anchor"].to_numpy()
        is_salted = rows["spread"].to_numpy(zero_copy_only=False)
        split_points = np.flatnonzero((anchors[1:] != anchors[:-1]) | is_salted[1:]) + 1
        window_offsets = flatten_to_bytes(rows["bytes"])[1][
            split_points
        ] - split_points * (window - 1)
        boundaries = [
            0,
            *split_points[
                np.diff(window_offsets // _WINDOWS_PER_BLOCK, prepend=0) > 0
            ].tolist(),
        ]
        yield from (rows[start:stop] for start, stop in pairwise(boundaries))
        remainder = [rows[boundaries[-1] :]]
    yield from remainder


def _positions_to_ranges(
    block: pa.RecordBatch, positions: np.ndarray, window: int, with_bytes: bool
) -> pa.RecordBatch:
    """Merge consecutive window start positions in a block into document-relative byte ranges."""
    text, offsets = flatten_to_bytes(block["bytes"])
    position_mask = np.zeros(len(text) + 1, bool)
    position_mask[positions + 1] = True
    boundaries = np.flatnonzero(position_mask[1:] != position_mask[:-1])
    starts = boundaries[0::2]
    stops = boundaries[1::2] + (window - 1)
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = block["start"].to_numpy()[segment_indices] - offsets[segment_indices]
    contents = [
        text[start:stop].tobytes() if with_bytes else None
        for start, stop in zip(starts, stops)
    ]
    columns = {
        "key": block["key"].take(segment_indices),
        "start": pa.array(starts + shift, pa.int32()),
        "stop": pa.array(stops + shift, pa.int32()),
        "bytes": pa.array(contents, pa.binary()),
    }
    return pa.record_batch(columns)


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges into a sorted ``removed_spans`` array per row key."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.distinct().withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_stop, F.lit(True))
    )
    numbered = flagged.withColumn("span", F.count_if("opens").over(window_spec))
    spans = numbered.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed_spans")
    )


def _remove_spans(spans: Column) -> Column:
    def concat_gaps(text: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = F.zeroifnull(F.get(spans, index - 1).stop)
            stop = F.coalesce(F.get(spans, index).start, F.length(text))
            return F.substring(text, start + 1, stop - start).cast("string")

        # concat_ws only accepts strings; casting between binary and string is lossless.
        return F.concat_ws(
            "", F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap)
        ).cast("binary")

    return evaluate_once(utf8(), concat_gaps)
