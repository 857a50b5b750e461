"""Read and write training token IDs as grammar-compressed shards with random access.

A token directory holds two Parquet tables. ``shards`` has one row per shard, with its document IDs and lengths and its
``Grammar`` arrays as little-endian bytes. ``parts`` is written last and has one row per write task, with the global
offset of its first token. Both use Spark's commit protocol, so task retries never produce duplicate shards.
"""

import json
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from upswell.llm.batches import (
    SLICE_BYTES,
    Batches,
    to_binary_array,
    flatten_to_bytes,
    map_batches,
    sizes_to_offsets,
    text_slices,
)
from upswell.llm.columns import or_empty, row_key
from upswell.llm.frames import shuffle_cleanup
from upswell.llm.grammar import Grammar, compress
from upswell.llm.pieces import IDS_TYPE, PieceEncoder, concat_pieces
from upswell.llm.vocabulary import broadcast_file

_SHARD_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, symbol_bytes int,"
    " terminals binary, rules binary, lengths binary, sequence binary, marks binary"
)
_PIECES_PER_TEXT = 64
_PART_SCHEMA = "part int, part_start long"
# Shard rows are few and large, so check the row group size starting from the first row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a new directory in ascending ``doc_id`` order.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` format. No special tokens are added, and special token
    strings in the input are encoded as plain text. Each shard covers about ``shard_bytes`` of text, and documents are
    never split across shards. Null or empty text produces only ``end_id``. Null document IDs sort last, ties are broken
    by text hash, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    text = F.make_valid_utf8(or_empty()).cast("binary")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        row_key().text_hash.alias("hash"),
        text.alias("text"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "hash"]
    to_shards = partial(
        _encode_shards,
        tokenizer=broadcast_file(spark, tokenizer_file),
        end_id=end_id,
        size=shard_bytes,
    )
    # Adding the partition ID to the range key lets duplicate rows be split across partitions.
    sorted_texts = texts.repartitionByRange(
        *sort_keys, F.spark_partition_id()
    ).sortWithinPartitions(*sort_keys)
    shards = map_batches(sorted_texts, to_shards, _SHARD_SCHEMA)
    with shuffle_cleanup(spark):
        shards.withColumn("part", F.spark_partition_id()).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{path}/shards")

    part_sizes = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    return map_batches(
        _read_shards_with_offsets(spark, path),
        _decode_documents,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping shard."""
    overlapping_shards = _read_shards_with_offsets(spark, path).filter(
        F.greatest("start", F.lit(start))
        < F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    )
    return map_batches(
        overlapping_shards,
        partial(_decode_range, start=start, stop=stop),
        "start long, ids array<int>",
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read shards with their ``start``. ``parts`` is safe to broadcast, with at most one row per shuffle partition."""
    parts = F.broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"))
    return (
        _read_shards(spark, path)
        .join(parts, "part")
        .withColumn("start", F.col("part_start") + F.col("offset"))
    )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: bytes) -> Callable[[pa.Array], pa.Array]:
    """Return an encoder, cached per Python worker. Standard byte-level tokenizers encode each distinct word once."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            texts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array((encoding.ids for encoding in encodings), IDS_TYPE)

    if not _uses_byte_level_pattern(json.loads(tokenizer_json)):
        return encode
    # Byte-level tokens use one character per byte, so string length equals byte length.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        ids = encode(concat_pieces(pieces, _PIECES_PER_TEXT)).flatten()
        piece_offsets = np.searchsorted(
            sizes_to_offsets(token_lengths[ids.to_numpy()]), flatten_to_bytes(pieces)[1]
        )
        return pa.ListArray.from_arrays(piece_offsets.astype(np.int32), ids)

    return PieceEncoder(encode_pieces).encode


def _uses_byte_level_pattern(config: dict) -> bool:
    expected_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    adds_only_special = all(
        token["special"] for token in config.get("added_tokens", [])
    )
    uses_standard_split = expected_config.items() <= (
        config.get("pre_tokenizer") or {}
    ).items() and not config.get("normalizer")
    return (
        uses_standard_split
        and adds_only_special
        and all(char in config["model"]["vocab"] for char in ByteLevel.alphabet())
    )


def _encode_shards(
    batches: Batches, tokenizer: Broadcast, end_id: int, size: int
) -> Batches:
    offset = 0
    for batch in batches:
        for shard_slice in text_slices(batch["text"], size):
            token_lists = _get_encoder(tokenizer.value)(batch["text"][shard_slice])
            token_counts = token_lists.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                token_lists.flatten().to_numpy(), np.cumsum(token_counts), end_id
            )
            grammar = compress(ids)
            columns = {
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(token_counts)], batch["doc_id"][shard_slice]
                ),
                "doc_tokens": [token_counts + 1],
                "symbol_bytes": pa.array([grammar.sequence.itemsize], pa.int32()),
            }
            yield pa.record_batch(
                columns
                | {name: [array.tobytes()] for name, array in vars(grammar).items()}
            )
            offset += len(ids)


def _deserialize_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        terminals=np.frombuffer(shard["terminals"], "<u4"),
        rules=np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        lengths=np.frombuffer(shard["lengths"], "<u4"),
        sequence=np.frombuffer(shard["sequence"], symbol_dtype),
        marks=np.frombuffer(shard["marks"], "<u4"),
    )


def _decode_documents(batches: Batches) -> Batches:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        ids = _deserialize_grammar(shard).expand()
        offsets = sizes_to_offsets(shard["doc_tokens"])
        columns = {
            "doc_id": pa.array(shard["doc_ids"], pa.int64()),
            "start": shard["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets * ids.itemsize),
        }
        yield pa.record_batch(columns)


def _decode_range(batches: Batches, start: int, stop: int) -> Batches:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        local_start = max(start - shard["start"], 0)
        local_stop = min(stop - shard["start"], shard["n_tokens"])
        ids = (
            _deserialize_grammar(shard)
            .extract(local_start, local_stop)
            .astype(np.int32)
        )
        yield pa.record_batch({"start": [shard["start"] + local_start], "ids": [ids]})
