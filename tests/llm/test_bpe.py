"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import unicodedata
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import assert_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, collect_results
from upswell.llm import bpe
from upswell.llm.bpe_tree import TreeBpe
from upswell.llm.pieces import IDS_TYPE, SPLIT_PATTERN, PieceEncoder
from upswell.llm.recipe import RANK_FILE
from upswell.llm.vocabulary import resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    "a",
    "the",
    "Z",
    "é",
    "à",
    "日",
    "7",
    "'",
    "'s",
    "'ll",
    ".",
    "_",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "\x1c",
]
texts = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)


def make_reference_encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_rank_file(tokens: list[bytes]) -> bytes:
    return b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def both(request):
    rank_file = Path(resolve_tokenizer_path(request.param)).read_bytes()
    return TreeBpe(rank_file), make_reference_encoding(rank_file)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(texts, min_size=1, max_size=4))
def test_ids_match_tiktoken_with_and_without_piece_cache(both, batch):
    tokenizer, reference = both
    expected = [reference.encode_ordinary(text) for text in batch]
    utf8_texts = [text.encode() for text in batch]
    assert [tokenizer.encode(text) for text in utf8_texts] == expected
    assert [tokenizer.decode(np.array(ids, int)) for ids in expected] == utf8_texts
    small_cache_encoder = PieceEncoder(
        lambda pieces: pa.array(map(tokenizer.encode, pieces.to_pylist()), IDS_TYPE),
        memory_bytes=200,
    )
    for _ in range(2):
        assert small_cache_encoder.encode(pa.array(utf8_texts)).to_pylist() == expected


def test_character_classes_match_tiktoken():
    """These ranks expose character classes: ``'s`` merges only after a letter or digit, a last byte only within its class."""
    byte_tokens = [bytes([byte]) for byte in range(256)]
    rank_file = make_rank_file(
        [*byte_tokens, b"'s", *(byte + b"1" for byte in byte_tokens)]
    )
    tokenizer = TreeBpe(rank_file)
    reference = make_reference_encoding(rank_file)
    chars = [
        char for char in map(chr, range(0x40000)) if unicodedata.category(char) != "Cs"
    ]
    text = "".join(f"{char}'s{char}1." for char in chars)
    assert np.array_equal(
        tokenizer.encode(text.encode()), reference.encode_ordinary(text)
    )


@pytest.mark.parametrize(
    "text", ["a" * 20_001, "ab" * 4999 + "a", "=" * 7777, " " * 3000, "1234567" * 999]
)
def test_long_runs_with_cascading_merges_match_tiktoken(both, text):
    tokenizer, reference = both
    assert tokenizer.encode(text.encode()) == reference.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_join_is_associative_for_random_ranks(seed):
    rng = Random(seed)
    merged_tokens = rng.sample(
        [bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)],
        30,
    )
    rank_file = make_rank_file([bytes([byte]) for byte in range(256)] + merged_tokens)
    tokenizer = TreeBpe(rank_file)
    reference = make_reference_encoding(rank_file)
    for _ in range(100):
        parts = [
            bytes(rng.choices(b"ab", k=size))
            for size in (rng.randint(0, 20), rng.randint(0, 9), 6)
        ]
        a, b, c = map(tokenizer.reduce, parts)
        expected = tuple(reference.encode_ordinary(b"".join(parts).decode()))
        assert (
            tokenizer.join(tokenizer.join(a, b), c)
            == tokenizer.join(a, tokenizer.join(b, c))
            == expected
        )


def test_dataframe_encode_decode_round_trip(spark):
    path = resolve_tokenizer_path(RANK_FILE)
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    reference = make_reference_encoding(Path(path).read_bytes())
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(
        collect_results(
            bpe.decode(bpe.encode(docs, path), path), "doc_id", "ids", "decoded"
        ),
        expected,
    )
    assert_rows(
        collect_results(bpe.round_trip(docs, path), "doc_id", "ids", "decoded"),
        expected,
    )
    assert bpe.round_trip(make_documents_df(spark, []), path).isEmpty()


def test_decode_returns_null_for_invalid_ids(spark):
    cases = [
        (None, b""),
        ([], b""),
        ([0, 0], b"!!"),
        ([0, None], None),
        ([-1], None),
        ([50_256], None),
    ]
    ids_df = make_df(spark, "ids array<int>", [(ids,) for ids, _ in cases])
    assert_rows(
        collect_rows(bpe.decode(ids_df, resolve_tokenizer_path(RANK_FILE))), cases
    )
