"""End-to-end tests for the corpus pipeline and the predefined queries."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.faults import losing_the_executor
from tests.llm.samples import EDGE_CASE_ROWS, random_text
from upswell.llm import queries, queries_sql
from upswell.llm.frames import materialize_to_scratch
from upswell.llm.recipe import SCHEMAS, read_table

ARTICLE = random_text("article", 3000)
SYNTHETIC_ROWS = [
    *[(100 + i, f"{random_text(i, 60)}\nFollow us!", "a") for i in range(25)],
    (200, ARTICLE, "c"),
    (201, f"{ARTICLE} thanks", "c"),
    (202, "spam " * 80, "c"),
]


def write_documents(output_dir, rows):
    full_rows = [
        (doc_id, text, "en", source, len(text or "")) for doc_id, text, source in rows
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], full_rows),
        output_dir / "documents.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_documents(
        tmp_path_factory.mktemp("corpus"), EDGE_CASE_ROWS + SYNTHETIC_ROWS
    )


@pytest.fixture(scope="module")
def after(spark, corpus_dir):
    """Return each stage's output. The input has extra columns whose names collide with operator output columns."""
    extra_columns = {name: F.lit("mine") for name in ("kept", "size", "copy", "key")}
    docs = read_table(spark, corpus_dir, "documents").withColumns(extra_columns)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs := materialize_to_scratch(stage(spark, docs, corpus_dir)))
    return outputs


def test_each_stage_outputs_expected_documents(after):
    filtered, exact_deduped, near_deduped, mixed, encoded = (
        collect_rows(docs, "doc_id") for docs in after
    )
    common_ids = [
        (doc_id,) for doc_id in (4, 8, 9, 9, None, None, 200, *range(100, 125))
    ]
    assert_rows(filtered, [*common_ids, (5,), (6,), (7,), (8,), (None,), (201,)])
    assert_rows(exact_deduped, [*common_ids, (6,), (7,), (201,)])
    assert_rows(near_deduped, [*common_ids, (6,), (7,)])
    assert set(mixed) <= set(near_deduped) and mixed.count((100,)) == 2
    assert_rows(encoded, mixed)
    assert set(collect_rows(after[-1], "round_trip_ok")) == {(True,)}
    assert collect_rows(after[0].filter("doc_id = 100"), "text", "n_chars") == [
        (random_text(0, 60), len(random_text(0, 60)))
    ]


def test_stages_preserve_input_columns(spark, corpus_dir, after):
    for docs in after[:-1]:
        assert docs.dtypes[:5] == read_table(spark, corpus_dir, "documents").dtypes
        assert set(collect_rows(docs, *docs.columns[5:])) == {("mine",) * 4}


def test_executor_loss_does_not_change_tokens(spark, corpus_dir, after):
    with losing_the_executor(spark, every_seconds=1.5, times=8):
        tokens = collect_rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids")
    assert_rows(tokens, collect_rows(after[-1], "doc_id", "ids"))


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.exact_copies])
@pytest.mark.parametrize("data", ["sample_dir", "corpus_dir"])
def test_query_matches_reference_sql(request, spark, data, query):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        query(spark, data_dir), getattr(queries_sql, query.__name__.upper()), data_dir
    )


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.source_mix])
def test_native_operators_avoid_python_udfs_and_text_shuffles(
    spark, corpus_dir, capsys, query
):
    query(spark, corpus_dir).explain("formatted")
    assert not re.search(
        r"Python|Arrow|Cartesian|Exchange\nInput.*\btext#", capsys.readouterr().out
    )


def test_reports_are_mutually_consistent(spark, corpus_dir):
    round_trip_df = queries.token_round_trip(spark, corpus_dir).withColumn(
        "with_end", F.col("n_tokens") + 1
    )
    stored_df = queries.stored_tokens(spark, corpus_dir)
    assert_rows(
        stored_df.select("doc_id", "n_tokens"),
        round_trip_df.select("doc_id", "with_end"),
    )
    unchanged_df = queries.repeated_passages(spark, corpus_dir).filter(
        "n_removed = 0 AND n_spans = 0"
    )
    full_text_hashes = set(collect_rows(round_trip_df, "doc_id", "decoded_sha256"))
    assert (
        set()
        < set(collect_rows(unchanged_df, "doc_id", "kept_sha256"))
        < full_text_hashes
    )
    assert (2, "0" * 16, 1, 3) in collect_rows(
        queries.near_duplicate_groups(spark, corpus_dir)
    )
