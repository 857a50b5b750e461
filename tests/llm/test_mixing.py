"""Tests for source mixing, using hand-computed targets and statistical checks on the samples."""

from collections import Counter

import pytest

from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    collect_results,
)
from upswell.llm.mixing import Mixture, mix_sources, plan_mix, compute_sampling_rates


def make_sized_documents(spark, sizes):
    return make_documents_df(
        spark, [(0, "word " * size, source) for source, size in sizes.items()]
    )


def test_assigns_weights_in_code_point_order_and_redistributes_excess(any_spark):
    # Of 1500 words, "Z" is capped immediately and "é" after the first redistribution, leaving 900 for a total weight of 5.
    docs = make_sized_documents(
        any_spark, {"Z": 10, "a": 200, "b": 300, "é": 290, None: 200}
    )
    rates = compute_sampling_rates(
        docs, Mixture((5, 2, 1), budget=1.5, max_rate=2)
    ).select("source", "weight", "target", "rate")
    assert_rows(
        rates,
        [
            ("Z", 5, 20, 2),
            ("a", 2, 360, 1.8),
            ("b", 1, 180, 0.6),
            ("é", 5, 580, 2),
            (None, 2, 360, 1.8),
        ],
    )


def test_named_weights_respect_max_rate_when_budget_exceeds_caps(spark):
    docs = make_sized_documents(spark, {"a": 10, None: 30, "unnamed": 50, "empty": 0})
    rates = compute_sampling_rates(
        docs, Mixture({"a": 1, None: 3, "empty": 9}, budget=10, max_rate=3)
    )
    expected = [("a", 30, 3), (None, 90, 3), ("unnamed", 0, 0), ("empty", 0, 0)]
    assert_rows(rates.select("source", "target", "rate"), expected)


def test_sampling_approximates_target_and_is_deterministic(spark):
    rows = make_document_rows(["same words"] * 3000, "few") + make_document_rows(
        ["same words"] * 3000, "many"
    )
    config = Mixture({"few": 3, "many": 17})
    plan_rows = collect_results(
        plan_mix(make_documents_df(spark, rows), config), "doc_id", "source", "copies"
    )
    counts = Counter((source, copies) for _, source, copies in plan_rows)
    assert counts.keys() == {("few", 0), ("few", 1), ("many", 1), ("many", 2)}
    assert counts["few", 1] == pytest.approx(900, abs=90) and counts[
        "many", 2
    ] == pytest.approx(2100, abs=90)
    mixed_df = mix_sources(make_documents_df(spark, rows[::-1]).repartition(5), config)
    expected = [
        (doc_id, source, copy_index)
        for doc_id, source, copies in plan_rows
        for copy_index in range(copies)
    ]
    assert_rows(collect_results(mixed_df, "doc_id", "source", "copy"), expected)


def test_resamples_only_sources_outside_tolerance(spark):
    texts = ["word " * (i % 7) ** 2 for i in range(40)]
    docs = make_documents_df(
        spark,
        [
            (100 * n + i, text, f"s{n}")
            for n in range(20)
            for i, text in enumerate(texts)
        ],
    )

    def compute_relative_errors(**options):
        plan_df = plan_mix(docs, Mixture([1], budget=0.5, **options))
        target_ratios = Counter()
        for source, size, copies, target in collect_results(
            plan_df, "source", "size", "copies", "target"
        ):
            target_ratios[source] += size * copies / target
        return {source: abs(ratio - 1) for source, ratio in target_ratios.items()}

    single_draw_errors = compute_relative_errors(draws=1)
    resampled_errors = compute_relative_errors(tolerance=0.1)
    assert (
        max(resampled_errors.values()) <= 0.1 < 0.2 < max(single_draw_errors.values())
    )
    within_tolerance = [
        source for source, error in single_draw_errors.items() if error <= 0.1
    ]
    assert within_tolerance and all(
        resampled_errors[source] == pytest.approx(single_draw_errors[source])
        for source in within_tolerance
    )


def test_plan_includes_all_edge_case_rows(any_spark):
    plan_rows = collect_results(
        plan_mix(
            make_documents_df(any_spark, EDGE_CASE_ROWS), Mixture([1], max_rate=2)
        ),
        "doc_id",
        "size",
        "copies",
    )
    expected_sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows([row[:2] for row in plan_rows], expected_sizes)
    assert all(0 <= copies <= 2 for *_, copies in plan_rows)


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert mix_sources(make_documents_df(spark, []), Mixture([1])).isEmpty()
    for weights in ([], [-1]):
        with pytest.raises(ValueError):
            Mixture(weights)
