"""Tests for exact deduplication and the extendible hash index, using a dict-based reference implementation."""

import hashlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    random_text,
    collect_results,
)
from upswell.llm.exact_dedup import TextIndex, drop_exact_duplicates, exact_duplicates
from upswell.llm.hash_directory import Bucket, Directory, lookup_buckets

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
ROWS = [
    *EDGE_CASE_ROWS,
    (30, "one two", "a"),
    (31, "É", "a"),
    (32, "é", "a"),
    (33, "one  two", "a"),
]


def lowercase_ascii(text):
    return (text or "").encode().lower()


def brute_force_duplicates(rows):
    ids_by_content = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_content[lowercase_ascii(text)].append(doc_id)
    for content, ids in ids_by_content.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                content
            ).hexdigest()


def test_duplicate_groups_match_brute_force(any_spark):
    rows = ROWS + make_document_rows(["a hot text"] * 100)
    assert_rows(
        collect_results(exact_duplicates(make_documents_df(any_spark, rows)), *COLUMNS),
        brute_force_duplicates(rows),
    )


def test_keeps_exactly_one_row_per_group(spark):
    deduped_rows = collect_results(
        drop_exact_duplicates(make_documents_df(spark, ROWS)), "doc_id", "text"
    )
    digests = [
        (doc_id, hashlib.sha256(lowercase_ascii(text)).hexdigest())
        for doc_id, text in deduped_rows
    ]
    assert_rows(
        digests,
        {(keep_id, digest) for _, keep_id, *_, digest in brute_force_duplicates(ROWS)},
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = Directory()
    directory.split(0)
    directory.split(1)
    assert (directory.depth, directory.slots.tolist()) == (2, [0, 0, 1, 2])
    assert directory.bucket_around(Bucket(3, 0b011)) == Bucket(1, 0)
    directory.split(0)
    assert (directory.depth, directory.slots.tolist()) == (2, [0, 3, 1, 2])
    assert lookup_buckets(
        directory.slots, np.array([0, 2**62, -(2**63), -1])
    ).tolist() == [0, 3, 1, 2]
    assert lookup_buckets(Directory().slots, np.array([5, -5])).tolist() == [0, 0]


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    rows = make_document_rows([random_text(i % 40, 10) for i in range(100)])
    index = TextIndex(spark, str(tmp_path), bucket_bytes=500, key_bits=2)
    index.insert(make_documents_df(spark, rows))
    assert len(set(collect_rows(index.entries(), "key"))) == 4
    assert_rows(
        collect_results(index.lookup(make_documents_df(spark, rows)), *COLUMNS),
        brute_force_duplicates(rows),
    )


def test_insert_splits_full_buckets_and_rewrites_only_affected_buckets(spark, tmp_path):
    rows = make_document_rows([random_text(i % 150, 10) for i in range(200)])
    index = TextIndex(spark, str(tmp_path), bucket_bytes=5000)
    bucket_snapshots = []
    for batch in (rows[:20], rows[20:-1], rows[-1:]):
        index.insert(make_documents_df(spark, batch))
        bucket_snapshots.append(index.buckets())
    assert (
        len(bucket_snapshots[0]) < len(bucket_snapshots[1]) == len(bucket_snapshots[2])
    )
    assert len(bucket_snapshots[2].items() - bucket_snapshots[1].items()) == 1
    assert (
        index.entries()
        .groupBy("_metadata.file_path")
        .count()
        .agg({"count": "max"})
        .first()[0]
        <= 5000 // 300
    )
    unmatched_row = (None, None, 0, False, hashlib.sha256(b"never seen").hexdigest())
    result_df = index.lookup(
        make_documents_df(spark, [*rows, (None, "never seen", "a")])
    )
    assert_rows(
        collect_results(result_df, *COLUMNS),
        [*brute_force_duplicates(rows), unmatched_row],
    )


def test_failed_insert_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    index = TextIndex(spark, str(tmp_path))
    docs = make_documents_df(spark, make_document_rows(["text"]))
    index.insert(docs)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(type(spark), "createDataFrame", None)
        index.insert(docs)
    Path(tmp_path, "directory/2/_temporary").mkdir(parents=True)
    assert collect_rows(index.entries(), "group_size") == [(1,)]
    index.insert(docs)
    assert collect_rows(index.entries(), "group_size") == [(2,)]
