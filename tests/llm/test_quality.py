"""Tests for quality signals against a Python reference, and for boilerplate removal against hand-written cases."""

from collections import Counter
from random import Random

from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    random_text,
    collect_results,
)
from upswell.llm.quality import QualityRules, apply_quality_rules

SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_signals(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(char in "#*$%&|<>" for char in text), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_signals_match_python_reference(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices("ab é#\n\t ", k=size)) for size in range(0, 400, 7)
    ]
    boundary_texts = [
        random_text(1, 49),
        random_text(2, 50),
        f"{random_text(3, 30)} {'x ' * 30}",
        f"{random_text(4, 30)} {'x ' * 31}",
        "a a a",
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(random_texts + boundary_texts)
    actual = collect_results(
        apply_quality_rules(make_documents_df(spark, rows)), "doc_id", *SIGNAL_COLUMNS
    )
    assert_rows(
        actual, [(doc_id, *reference_signals(text or "")) for doc_id, text, _ in rows]
    )


def test_removes_boilerplate_and_rejects_documents_with_too_little_remaining_text(
    any_spark,
):
    rules = QualityRules(max_line_documents=3, min_line_documents=99)
    bodies = [random_text(i, 60) for i in range(8)]
    boilerplate = random_text("terms", 60)
    cases = [
        # Line frequency is counted per host, ignoring case, whitespace and numbers.
        (f"Page 1 of 9\n{bodies[0]}\n\nPage 2 of 9", None, f"{bodies[0]}\n", True),
        (f"{bodies[1]}\n page  22\tOF 3", None, bodies[1], True),
        (f"{bodies[2]}\nPage 3 of 9\nrare", None, f"{bodies[2]}\nrare", True),
        (
            f"{bodies[3]}\nPage 4 of 9\nrare\nrare\nrare",
            None,
            f"{bodies[3]}\nrare\nrare\nrare",
            True,
        ),
        (f"{bodies[4]}\nPage 5 of 9", "b", f"{bodies[4]}\nPage 5 of 9", True),
        *[(f"{boilerplate}\n{text}", "b", text, True) for text in bodies[5:7]],
        (f"{boilerplate}\nlittle else", "b", "little else", False),
        (boilerplate, "b", "", False),
        # Exact duplicates count as a single document.
        *[(bodies[7], "b", bodies[7], True)] * 30,
    ]
    docs = make_documents_df(any_spark, [(7, text, host) for text, host, *_ in cases])
    assert_rows(
        collect_results(
            apply_quality_rules(docs, rules), "text", "source", "clean_text", "kept"
        ),
        cases,
    )


def test_small_hosts_use_relative_line_frequency(spark):
    def make_host_rows(host, n_docs):
        return make_document_rows(
            [random_text((host, i), 5) + "\nfooter" * (i < 5) for i in range(n_docs)],
            host,
        )

    result_df = apply_quality_rules(
        make_documents_df(
            spark, make_host_rows("small", 49) + make_host_rows("large", 50)
        )
    )
    assert_rows(
        result_df.groupBy("source").sum("n_removed_lines"), [("small", 5), ("large", 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_results(apply_quality_rules(make_documents_df(spark, [])), "kept") == []
    )
