"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate groups against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.builders import make_df
from tests.compare import assert_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    collect_results,
)
from upswell.llm.gray_index import GrayIndex, gray_rank
from upswell.llm.simhash import (
    build_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (100 + n, random_text("near", 2000) + " " + random_text(n, n * 3), "a")
        for n in range(12)
    ],
]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(codes, max_distance):
    return {
        frozenset(pair)
        for pair in combinations(set(codes), 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    }


def reference_components(codes, edges):
    components = {code: frozenset([code]) for code in codes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def clustered_codes(seed, n_clusters, cluster_size):
    rng = Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)] * cluster_size
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in centres
    ]
    return sorted({centre ^ mask for centre, mask in zip(centres, flip_masks)})


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_index_finds_each_pair_within_hamming_distance_once_per_cell(distance):
    cells = [
        clustered_codes(seed, 3, cluster_size)
        for seed, cluster_size in enumerate([1, 300, 2, 20])
    ] + [[5], [4, 5]]
    index = GrayIndex(
        np.array(sum(cells, []), np.uint64), np.array([len(cell) for cell in cells])
    )
    actual_pairs = [
        frozenset(index.codes[[*pair]].tolist())
        for batch in index.links(distance)
        for pair in zip(*batch)
    ]
    assert len(actual_pairs) == len(set(actual_pairs))
    assert set(actual_pairs) == set().union(
        *(close_pairs(cell, distance) for cell in cells)
    )


def test_splitting_oversized_cells_preserves_connected_components(cramped_spark):
    codes = clustered_codes("crowd", 1, 250) + clustered_codes("others", 40, 3)
    signed_codes_df = make_df(
        cramped_spark,
        "fingerprint bigint",
        [(code - (code >> 63 << 64),) for code in codes],
    )
    edges = [
        (high % 2**64, low % 2**64)
        for high, low in collect_rows(
            build_similarity_edges(signed_codes_df, 4, cell_size=32)
        )
    ]
    assert reference_components(codes, edges) == reference_components(
        codes, close_pairs(codes, 4)
    )


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, _ in ROWS
    ]
    codes = [code for _, code in doc_fingerprints]
    components = reference_components(codes, close_pairs(codes, 4))
    member_ids = {
        code: [
            doc_id
            for doc_id, doc_code in doc_fingerprints
            if doc_code in components[code]
        ]
        for code in codes
    }
    assert any(len(component) > 1 for component in components.values())
    min_doc_ids = {
        code: min(set(ids) - {None}, default=None) for code, ids in member_ids.items()
    }
    return [
        (doc_id, code, min_doc_ids[code], len(member_ids[code]), components[code])
        for doc_id, code in doc_fingerprints
    ]


def test_groups_match_brute_force(any_spark, expected):
    actual = collect_results(
        find_near_duplicates(make_documents_df(any_spark, ROWS)),
        "doc_id",
        "fingerprint",
        "component_id",
        "group_size",
    )
    assert_rows(
        [(doc_id, code % 2**64, *rest) for doc_id, code, *rest in actual],
        [row[:4] for row in expected],
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    representatives = {
        component: (min_doc_id,) for _, _, min_doc_id, _, component in expected
    }
    assert_rows(
        collect_results(drop_near_duplicates(make_documents_df(spark, ROWS)), "doc_id"),
        representatives.values(),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
