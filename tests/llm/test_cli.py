"""End-to-end tests for the text CLI, chaining each command's output into the next. All pages and turns are synthetic."""

from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.samples import random_text
from upswell.llm import cli
from upswell.llm.recipe import RANK_FILE, TOKENIZER_FILE
from upswell.llm.token_files import read_documents
from upswell.llm.vocabulary import resolve_tokenizer_path


def test_html_to_token_files_end_to_end(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rows = [
        (doc_id, f"<article><p>{random_text(doc_id % 2, 60)}.</article>", "xx", "web")
        for doc_id in range(3)
    ]
    make_df(
        spark, "doc_id bigint, html string, lang string, source string", rows
    ).write.parquet(f"{tmp_path}/0")
    commands = [
        ["extract-html"],
        ["identify-language"],
        ["drop-copies"],
        ["mix", "--weight", "web=1", "--budget", "2"],
        ["encode", "--ranks", resolve_tokenizer_path(RANK_FILE)],
        [
            "write-tokens",
            "--tokenizer",
            resolve_tokenizer_path(TOKENIZER_FILE),
            "--end-id",
            "50256",
        ],
    ]
    for step, (name, *options) in enumerate(commands):
        cli.main([name, f"{tmp_path}/{step}", f"{tmp_path}/{step + 1}", *options])
    encoded_df = spark.read.parquet(f"{tmp_path}/5")
    assert_rows(encoded_df.select("doc_id", "lang_pred"), [(1, "xx"), (2, "xx")] * 2)
    stored_df = read_documents(spark, f"{tmp_path}/6")
    assert_rows(
        stored_df.select("doc_id", "n_tokens"),
        encoded_df.selectExpr("doc_id", "size(ids) + 1"),
    )


def test_chat_records_are_formatted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    records_df = make_df(
        spark,
        "conv_id bigint, part int, record string",
        [(1, 0, '{"role": "assistant", "text": "Hi"}')],
    )
    records_df.write.parquet(f"{tmp_path}/in")
    cli.main(["format-chats", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [(1, "<turn>assistant\nHi</turn>\n", [(16, 18)])],
    )
