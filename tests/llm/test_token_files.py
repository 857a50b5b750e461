"""Lossless round-trip tests for grammar compression and token files."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    random_text,
)
from upswell.llm.grammar import compress
from upswell.llm.recipe import TOKENIZER_FILE
from upswell.llm.token_files import read_documents, read_range, write_tokens
from upswell.llm.vocabulary import resolve_tokenizer_path

repetitive_ids = st.lists(
    st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 80)), max_size=12
).map(
    lambda runs: np.array(
        [
            token_id * 20_000
            for pattern, n_repeats in runs
            for token_id in pattern * n_repeats
        ],
        np.int32,
    )
)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(repetitive_ids, st.randoms())
def test_grammar_round_trips_any_token_range(ids, rng):
    grammar = compress(ids)
    start, stop = sorted(rng.randint(0, len(ids)) for _ in range(2))
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_repeated_sequences_compress_to_nested_rules():
    ids = np.tile(np.random.default_rng(0).integers(0, 50_000, 300), 100)
    grammar = compress(ids)
    assert len(grammar.sequence) < len(ids) / 50 and grammar.lengths.max() > 50
    assert len(compress(np.zeros(10_000, np.int32)).sequence) < 30


def test_large_alphabet_uses_32_bit_symbols():
    ids = np.append(np.arange(70_000), np.tile([3, 69_999, 5], 5000))
    grammar = compress(ids)
    assert grammar.sequence.itemsize == 4 and len(grammar.sequence) < 75_000
    assert (grammar.expand() == ids).all() and (
        grammar.extract(69_000, 80_001) == ids[69_000:80_001]
    ).all()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_stored_tokens_match_reference_tokenizer_in_doc_id_order(
    cramped_spark, tmp_path, name
):
    rows = [
        *EDGE_CASE_ROWS,
        *make_document_rows(random_text(i, 30) for i in range(60)),
    ][::-1]
    path = str(tmp_path)
    write_tokens(
        make_documents_df(cramped_spark, rows),
        path,
        resolve_tokenizer_path(name),
        end_id=0,
        shard_bytes=2000,
    )
    stored_rows = collect_rows(read_documents(cramped_spark, path).orderBy("start"))
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, *_, ids in stored_rows
    ]
    expected = reference_token_ids(name, [text or "" for _, text, _ in rows])
    assert_rows(actual, [(row[0], [*ids, 0]) for row, ids in zip(rows, expected)])

    sort_keys = [(doc_id is None, doc_id or 0) for doc_id, _ in actual]
    assert sort_keys == sorted(sort_keys)
    assert [start for _, start, *_ in stored_rows] == np.cumsum(
        [0, *(size for *_, size, _ in stored_rows)]
    )[:-1].tolist()
    token_stream = [token_id for _, ids in actual for token_id in ids]
    for start, stop in [
        (7, 9),
        (100, len(token_stream) - 3000),
        (len(token_stream) - 5, len(token_stream) + 99),
        (50, 50),
    ]:
        chunks = sorted(collect_rows(read_range(cramped_spark, path, start, stop)))
        assert [token_id for _, ids in chunks for token_id in ids] == token_stream[
            start:stop
        ]


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_tokens(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=0,
    )
    assert read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_tokens(
            make_documents_df(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(TOKENIZER_FILE),
            end_id=0,
        )
