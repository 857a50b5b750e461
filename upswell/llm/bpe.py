"""Byte-level BPE encoding and decoding. No shuffle is needed, and each task holds a few megabytes at a time."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.llm.batches import make_importable, make_text_udf
from upswell.llm.bpe_tree import TreeBpe
from upswell.llm.columns import utf8
from upswell.llm.frames import with_struct_fields
from upswell.llm.pieces import IDS_TYPE, PieceEncoder
from upswell.llm.vocabulary import broadcast_file


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``ids``, the tiktoken-compatible token ids of each full text. Null or empty text yields an empty array.

    Special tokens are encoded as ordinary text. Letters and digits are classified according to Unicode 16.
    """
    ranks = broadcast_file(docs.sparkSession, rank_file)
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _get_codec(ranks.value).encode(texts),
        "array<int>",
    )
    return docs.withColumn("ids", encode_udf(utf8()))


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column: empty for a null array, null if any id is null or unknown."""
    make_importable(df.sparkSession)
    ranks = broadcast_file(df.sparkSession, rank_file)

    def decode_batch(batch: pa.Array) -> pa.Array:
        bpe = _get_codec(ranks.value).bpe
        return pa.array(
            [
                bpe.decode(ids) if bpe.knows(ids) else None
                for ids in _split_list_array(batch)
            ],
            pa.binary(),
        )

    return df.withColumn(
        "decoded", F.arrow_udf(decode_batch, "binary")(F.coalesce("ids", F.array()))
    )


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Run the equivalent of ``encode`` followed by ``decode`` in one Python worker instead of two."""
    ranks = broadcast_file(docs.sparkSession, rank_file)

    def encode_decode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(ranks.value)
        ids = codec.encode(texts)
        decoded = pa.array(map(codec.bpe.decode, _split_list_array(ids)), pa.binary())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return with_struct_fields(
        docs,
        make_text_udf(
            docs.sparkSession, encode_decode, "ids array<int>, decoded binary"
        )(utf8()),
    )


class _Codec:
    def __init__(self, rank_file: bytes) -> None:
        self.bpe = bpe = TreeBpe(rank_file)
        self.encode = PieceEncoder(
            lambda pieces: pa.array(map(bpe.encode, pieces.to_pylist()), IDS_TYPE)
        ).encode


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> _Codec:
    """Return this Python worker's shared codec, so that its caches are reused across tasks."""
    return _Codec(rank_file)


def _split_list_array(list_array: pa.Array) -> list[np.ndarray]:
    values = list_array.flatten().fill_null(-1).to_numpy()
    return np.split(values, np.cumsum(list_array.value_lengths().to_numpy()))[:-1]
