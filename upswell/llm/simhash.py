"""Near-duplicate detection using SimHash (Charikar, 2002) and an exact Hamming distance search.

Two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint sets of bits. Each
distinct fingerprint is therefore assigned to ``d + 1`` buckets, keyed by a mask and the masked bits. Oversized buckets
are split the same way, on the bits that still vary within them, until all buckets fit the size limit. Tasks search the
buckets with a Gray-order index and emit only enough edges to preserve the connected components.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.graphs.components import connected_components
from upswell.llm.batches import Batches, map_batches, slice_by_size, make_text_udf
from upswell.llm.columns import row_key, utf8
from upswell.llm.frames import (
    left_join_lookup,
    select_one_per_key,
    materialize_to_scratch,
    materialize_and_count,
)
from upswell.llm.gray_index import GrayIndex
from upswell.operators.skew import choose_join_strategy, salted_join

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 1 << 16
_BUCKET_KEY = ["mask", "pattern"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = 4096,
) -> DataFrame:
    """Add each document's signed 64-bit ``fingerprint`` and the ``component_id`` and ``group_size`` of its group.

    Groups are the connected components of documents whose fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the group's smallest document ID, or null if all its IDs are null. Texts with no words,
    including nulls, get fingerprint 0 and are matched as usual. Duplicate rows each count towards ``group_size``.
    ``cell_size`` is the maximum bucket size and does not affect the results.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, cell_size)
    group_lookup = members.select(
        "key", "fingerprint", F.col("keeper.doc_id").alias("component_id"), "group_size"
    )
    return left_join_lookup(docs, row_key(), group_lookup)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = 4096,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicates`` group, choosing one with the smallest ID."""
    return select_one_per_key(
        docs,
        _assign_duplicate_groups(docs, shingle_words, max_distance, cell_size).filter(
            "key = keeper"
        ),
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of a text: the bits set in over half of its shingle hashes, after lowercasing A-Z."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(shingle_size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return (``high``, ``low``) edges giving the same components as all fingerprint pairs within ``max_distance``."""
    if max_distance < 0 or cell_size < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and cell_size must be at least 2 ** max_distance"
        )
    buckets = _build_candidate_buckets(
        fingerprints.select("fingerprint").distinct(), max_distance + 1, cell_size
    )
    return map_batches(
        buckets,
        partial(_search_buckets, max_distance=max_distance),
        "high long, low long",
    ).distinct()


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each row ``key`` with its ``fingerprint``, its group's canonical key (``keeper``) and ``group_size``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_simhash_batch, shingle_words=shingle_words),
        "long",
    )
    hashed = docs.select(
        row_key().alias("key"), simhash_udf(utf8()).alias("fingerprint")
    )
    fingerprints, row_count = materialize_and_count(
        hashed.groupBy("key", "fingerprint").count()
    )
    join = choose_join_strategy(docs.sparkSession, row_count)
    components = connected_components(
        materialize_to_scratch(
            build_similarity_edges(fingerprints, max_distance, cell_size)
        )
    )
    joined = join(
        fingerprints,
        materialize_to_scratch(components.withColumnRenamed("node", "fingerprint")),
        ["fingerprint"],
        "left",
    )
    members = materialize_to_scratch(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_key = F.min(F.struct(F.isnull("key.doc_id"), "key")).key
    groups = members.groupBy("component").agg(
        canonical_key.alias("keeper"), F.sum("count").alias("group_size")
    )
    return join(members, materialize_to_scratch(groups), ["component"])


def _compute_simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [compute_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, num_bands: int, cell_size: int
) -> DataFrame:
    """Build buckets of 2 to ``cell_size`` fingerprints so that every near-duplicate pair shares at least one."""
    initial_masks = (
        np.packbits(
            np.arange(_FINGERPRINT_BITS) % num_bands == np.arange(num_bands)[:, None]
        )
        .view(">i8")
        .tolist()
    )
    entries = materialize_to_scratch(
        _assign_buckets(
            fingerprints, F.array(*[F.lit(mask).cast("long") for mask in initial_masks])
        )
    )
    finalized_dfs = []
    while True:
        varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = entries.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("size"), varying_mask.alias("varying")
        )
        oversized_buckets, oversized_count = materialize_and_count(
            bucket_stats.filter(F.col("size") > cell_size).select(
                *_BUCKET_KEY, _refine_masks(num_bands).alias("masks")
            )
        )
        if not oversized_count:
            break
        entries_with_masks = materialize_to_scratch(
            salted_join(entries, oversized_buckets, _BUCKET_KEY, "left")
        )
        finalized_dfs.append(entries_with_masks.filter(F.isnull("masks")))
        entries = materialize_to_scratch(
            _assign_buckets(entries_with_masks, F.col("masks")).distinct()
        )
    bucket_dfs = [
        df.groupBy(*_BUCKET_KEY).agg(F.collect_list("fingerprint").alias("codes"))
        for df in [*finalized_dfs, entries]
    ]
    return (
        reduce(DataFrame.unionByName, bucket_dfs)
        .filter(F.size("codes") > 1)
        .select("codes")
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn(
        "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _refine_masks(num_bands: int) -> Column:
    """Build one mask per band from a bucket's constant bits plus every ``num_bands``-th bit set in ``varying``."""
    varying_mask = F.col("varying")
    varying_bits = F.expr(
        f"filter(transform(sequence(0, {_FINGERPRINT_BITS - 1}), i -> shiftleft(1L, i)), bit -> (varying & bit) != 0)"
    )

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(varying_bits, lambda _, index: index % num_bands == band)
        return F.aggregate(
            band_bits, F.bitwise_not(varying_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_mask)


def _search_buckets(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        buckets = batch["codes"]
        sizes = buckets.value_lengths().to_numpy()
        for chunk in slice_by_size(sizes, _FINGERPRINT_BATCH_SIZE):
            index = GrayIndex(
                buckets[chunk].flatten().to_numpy().view(np.uint64), sizes[chunk]
            )
            src, dst = (
                codes.view(np.int64) for codes in index.spanning_links(max_distance)
            )
            yield pa.record_batch(
                {"high": np.maximum(src, dst), "low": np.minimum(src, dst)}
            )
