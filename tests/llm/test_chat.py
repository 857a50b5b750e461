"""Tests for chat layout detection and formatting. All turns are synthetic."""

import json
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows, collect_rows
from upswell.llm.chat_format import ChatTemplate, format_conversations, format_segments
from upswell.llm.chat_layouts import (
    LAYOUTS,
    FixedTurn,
    Layout,
    Messages,
    canonical_turns,
    detect_layouts,
)
from upswell.llm.queries import chat_digests

RECORDS_SCHEMA = "conv_id bigint, part bigint, record string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records_df(spark, *records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return make_df(
        spark,
        RECORDS_SCHEMA,
        [(conv_id, 0, text) for conv_id, text in enumerate(texts)],
    )


def test_all_layouts_normalize_to_same_turns(spark):
    records_by_layout = {
        "prompt_completion": {
            "completion": "A",
            "prompt": "Q",
            "meta": {"stars": [1, 2]},
        },
        "prompt_response": {"system": None, "prompt": "Q", "response": "A"},
        "question_answer": {"question": "Q", "answer": "A"},
        "instruction": {"instruction": "Q", "input": "", "output": "A"},
        "messages": {
            "messages": [{"role": role, "content": text} for role, text in EXCHANGE]
        },
        "message_parts": {
            "messages": [
                {"role": role, "content": [{"text": text}]} for role, text in EXCHANGE
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
    }
    detected_df = detect_layouts(make_records_df(spark, *records_by_layout.values()))
    assert_rows(
        detected_df.select("layout", "turns"),
        [(name, EXCHANGE) for name in records_by_layout],
    )


def test_fingerprint_depends_on_fields_not_values_or_order(spark):
    detected_df = detect_layouts(
        make_records_df(
            spark,
            {"instruction": "Add", "input": "1 2", "output": 3, "system": "Be brief"},
            {"system": "", "output": "", "input": "", "instruction": "", "id": 7},
            {"instruction": "Add", "output": "3"},
        )
    )
    (first, turns), (second, _), (third, _) = collect_rows(
        detected_df.orderBy("conv_id"), "fingerprint", "turns"
    )
    assert first == second != third
    assert turns == [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")]


def test_malformed_records_are_kept_with_null_layout(spark):
    malformed = [
        None,
        "",
        "{cut",
        "[1]",
        {"prompt": "alone"},
        {"prompt": {"deep": "Q"}, "completion": "A"},
        {"messages": []},
    ]
    turns_df = canonical_turns(
        make_records_df(spark, *malformed).withColumn("layout", F.lit("mine"))
    )
    assert_rows(
        turns_df.select("conv_id", "layout", "role"),
        [(conv_id, None, None) for conv_id in range(len(malformed))],
    )


def test_custom_layouts_are_supported_but_require_distinct_fields(spark):
    nested_layout = Layout(
        "thread",
        (
            FixedTurn("user", ("post.body",)),
            Messages("post.replies", "by.kind", "body"),
        ),
        (),
    )
    post = {
        "post": {"body": "Q", "replies": [{"by": {"kind": "assistant"}, "body": "A"}]}
    }
    assert collect_rows(
        detect_layouts(make_records_df(spark, post), [*LAYOUTS, nested_layout]), "turns"
    ) == [(EXCHANGE,)]
    with pytest.raises(ValueError, match="same fields"):
        detect_layouts(
            make_records_df(spark),
            [nested_layout, Layout("twin", nested_layout.parts, ())],
        )


def test_formats_turns_in_order_with_loss_spans(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", "é\\"),
        (1, 1, None, None),
        (1, 2, "assistant", "é\\"),
    ]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [*rows, (None, 0, "user", "</turn>")]
    ).withColumn("span", F.lit("mine"))
    answer = "<turn>assistant\né\\0</turn>\n"
    assert_rows(
        format_conversations(turns_df),
        [
            (
                1,
                f"<turn>\n</turn>\n{answer}{answer}<turn>user\nlast</turn>\n",
                [(31, 35), (59, 63)],
            ),
            (None, "<turn>user\n\\2</turn>\n", []),
        ],
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("### ", "<|end|>", reserved=("</turn>",))]
)
def test_adversarial_texts_round_trip(spark, template):
    fragments = [
        "",
        "\\",
        "0",
        "1",
        "n",
        "\n",
        "<",
        "#",
        "😀",
        "</turn",
        template.opening,
        template.closing,
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)] + [
        "x" * 1_000_000
    ]
    turns = [
        ("assistant" if i % 2 else text[:20], text) for i, text in enumerate(texts)
    ]
    formatted_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)]),
        template,
    )
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_df = formatted_df.select(
        text, template.read_turns(text), template.read_masked(text, spans)
    )
    [(formatted_text, parsed_turns, masked_text)] = collect_rows(parsed_df)
    assert parsed_turns == turns
    assert masked_text == "".join(text for role, text in turns if role == "assistant")
    assert formatted_text.count(template.closing) == len(turns)


def test_oversized_conversation_splits_losslessly_into_bounded_segments(cramped_spark):
    hot_key_rows = [
        (None, i // 2, ("user", "assistant")[i % 2], "é</turn>" * (i % 5))
        for i in range(600)
    ]
    edge_case_rows = [
        (None, None, "assistant", "last"),
        (None, 7, None, None),
        *[(1, 0, "assistant", "twice")] * 2,
    ]
    turns_df = make_df(
        cramped_spark, TURNS_SCHEMA, hot_key_rows + edge_case_rows
    ).withColumn("size", F.lit("mine"))
    template = ChatTemplate()
    text_columns = [
        "formatted",
        template.read_masked(F.col("formatted"), F.col("loss_spans")),
    ]
    segments = sorted(
        collect_rows(
            format_segments(turns_df, 500), "segment", "conv_id", *text_columns
        ),
        key=lambda row: row[0],
    )
    assert max(len(formatted.encode()) for _, _, formatted, _ in segments) < 550
    for conv_id, *expected in collect_rows(
        format_conversations(turns_df), "conv_id", *text_columns
    ):
        assert [
            "".join(parts)
            for parts in zip(*[row[2:] for row in segments if row[1] == conv_id])
        ] == expected
    assert format_segments(make_df(cramped_spark, TURNS_SCHEMA, []), 500).isEmpty()


@pytest.mark.parametrize(
    "markers", [("", "</t>"), ("<t>", "\\end"), ("1:", "</t>"), ("<t>", "##")]
)
def test_rejects_ambiguous_template_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_conversation_records_are_concatenated_in_part_order(spark):
    rows = [
        (5, None, {"role": "assistant", "text": "!"}),
        (5, 1, {"prompt": "Q", "completion": "A"}),
    ]
    records_df = make_df(
        spark, RECORDS_SCHEMA, [(*keys, json.dumps(record)) for *keys, record in rows]
    )
    [(formatted,)] = collect_rows(
        format_conversations(canonical_turns(records_df)), "formatted"
    )
    assert (
        formatted
        == "<turn>user\nQ</turn>\n<turn>assistant\nA</turn>\n<turn>assistant\n!</turn>\n"
    )
    assert collect_rows(
        chat_digests(records_df), "n_turns", "loss_chars", "formatted_chars"
    ) == [(3, 2, len(formatted))]
    assert chat_digests(make_records_df(spark)).isEmpty()
