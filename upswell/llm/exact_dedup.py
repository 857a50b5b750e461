"""Exact deduplication using an extendible hash index on shared storage.

The index has one entry per distinct text. A directory maps hash key ranges to buckets, each a folder of Parquet files
that fits in one task's memory. An insert splits any bucket that would overflow and partitions the texts by bucket.
Each task resolves hash collisions by chaining entries and comparing their bytes.

Unaffected buckets are not rewritten. Files are immutable: an insert writes new buckets and then commits a new directory
version, so a failed insert leaves the index unchanged. Concurrent inserts are not supported.
"""

import hashlib
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upswell.files import resolve_hadoop_path
from upswell.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    make_text_udf,
    text_slices,
)
from upswell.llm.columns import row_key, utf8
from upswell.llm.frames import (
    left_join_lookup,
    select_one_per_key,
    shuffle_cleanup,
    materialize_to_scratch,
)
from upswell.llm.hash_directory import MAX_DEPTH, Bucket, Directory, lookup_buckets
from upswell.operators.skew import salted_join
from upswell.scratch import passing_folder, scratch_path

_ENTRY_SCHEMA = (
    "key long, content binary, group_size long, keep_id long, keep_hash long"
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"key": pa.int64(), "content": pa.binary()}
    | dict.fromkeys(("group_size", "keep_id", "keep_hash"), pa.int64())
)
_DIRECTORY_SCHEMA = "depth int, prefix int, folder string"
_ENTRY_OVERHEAD_BYTES = 300


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing, and mark each group's largest id as kept.

    Adds ``keep_id``, ``group_size``, ``text_sha256`` (of the lowercased text) and ``kept``. Null and empty texts form
    one group. A null id is kept only if its group has no non-null id. Repeated rows each count towards ``group_size``,
    and all copies of the retained row are marked ``kept``; ``drop_exact_duplicates`` returns only one of them.
    """
    return _build_index(docs, scratch_path(docs.sparkSession, "text-index")).lookup(
        docs
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one unmodified row per ``exact_duplicates`` group."""
    with passing_folder(docs.sparkSession, "text-index") as path:
        survivor_keys = materialize_to_scratch(
            _build_index(docs, path).entries().select(_survivor_key().alias("key"))
        )
    return select_one_per_key(docs, survivor_keys)


@dataclass(frozen=True)
class TextIndex:
    """An index of distinct document texts, stored under ``path`` on any file system that Spark supports.

    A bucket is split when it would exceed ``bucket_bytes``. Texts are keyed by the top ``key_bits`` bits of a hash;
    fewer bits cause more collisions but give the same results. Always open an index with the same ``key_bits``.
    """

    spark: SparkSession
    path: str
    bucket_bytes: int = 32 << 20
    key_bits: int = 64

    def insert(self, docs: DataFrame) -> None:
        """Upsert the documents' texts, updating each duplicate group's size and retained id."""
        version, folders = self._latest()
        old_directory = Directory(folders)
        directory = Directory(folders)
        if len(folders) == 1:
            directory.split(
                0, math.ceil(math.log2(self.spark.sparkContext.defaultParallelism))
            )
        texts = docs.select(
            utf8().alias("content"),
            F.col("doc_id").cast("long"),
            row_key().text_hash.alias("hash"),
        )
        combine = partial(_combine, key_bits=self.key_bits)
        occupied = self._make_room(
            directory, map_batches(texts, combine, _ENTRY_SCHEMA), self._read(folders)
        )

        # Rewrite each affected bucket in full, including all buckets split from it.
        stale_buckets = {
            old_directory.bucket_around(bucket)
            for bucket, has_inserts in occupied.items()
            if has_inserts
        }
        stale_buckets |= folders.keys() - set(directory.buckets)
        existing = self._read(
            {stale: folders[stale] for stale in stale_buckets}
        ).select(*_ENTRY_ARROW_SCHEMA.names)
        bucketed = _assign_buckets(
            texts, directory, _ENTRY_SCHEMA, combine
        ).unionByName(_assign_buckets(existing, directory, _ENTRY_SCHEMA))
        output_folder = self._write_buckets(bucketed, len(directory.buckets))
        for bucket_id, bucket in enumerate(directory.buckets):
            if (
                bucket in occupied
                and old_directory.bucket_around(bucket) in stale_buckets
            ):
                folders[bucket] = f"{output_folder}/owner={bucket_id}"
        rows = [(*bucket, folders.get(bucket)) for bucket in directory.buckets]
        table = pa.table(dict(zip(("depth", "prefix", "folder"), zip(*rows))))
        self.spark.createDataFrame(table, _DIRECTORY_SCHEMA).coalesce(1).write.parquet(
            f"{self.path}/directory/{version + 1}"
        )

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Add the ``exact_duplicates`` columns. Texts missing from the index get a ``group_size`` of 0."""
        sha256_udf = make_text_udf(self.spark, _sha256_digests, "string")
        probes = materialize_to_scratch(
            docs.select(
                row_key().alias("key"), sha256_udf(utf8()).alias("text_sha256")
            ).distinct()
        )
        groups = self.entries().select(
            "text_sha256", "keep_id", "keep_hash", "group_size"
        )
        lookup_df = salted_join(probes, groups, ["text_sha256"], "left").select(
            "key",
            "keep_id",
            F.zeroifnull("group_size").alias("group_size"),
            (F.col("key") == _survivor_key()).alias("kept"),
            "text_sha256",
        )
        return left_join_lookup(docs, row_key(), lookup_df)

    def entries(self) -> DataFrame:
        """Return one row per distinct text, with its lowercased ``content``, ``group_size`` and ``keep_id``."""
        return self._read(self.buckets())

    def buckets(self) -> dict[Bucket, str | None]:
        """Map each bucket to its folder relative to ``path``, or to None if the bucket is empty."""
        return self._latest()[1]

    def _latest(self) -> tuple[int, dict[Bucket, str | None]]:
        """Return the highest version number, committed or not, and the buckets of the latest committed version."""
        last_started = max(
            (int(folder.getName()) for folder in self._matching("directory/*")),
            default=0,
        )
        last_committed = max(
            (
                int(file.getParent().getName())
                for file in self._matching("directory/*/part-*")
            ),
            default=0,
        )
        if not last_committed:
            return last_started, {Bucket(0, 0): None}
        rows = (
            self.spark.read.schema(_DIRECTORY_SCHEMA)
            .parquet(f"{self.path}/directory/{last_committed}")
            .collect()
        )
        return last_started, {Bucket(row.depth, row.prefix): row.folder for row in rows}

    def _matching(self, pattern: str) -> list[JavaObject]:
        file_system, glob_path = resolve_hadoop_path(
            self.spark, f"{self.path}/{pattern}"
        )
        return [status.getPath() for status in file_system.globStatus(glob_path) or []]

    def _read(self, folders: dict[Bucket, str | None]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders.values() if folder]
        return self.spark.read.schema(
            f"{_ENTRY_SCHEMA}, n_bytes int, text_sha256 string"
        ).parquet(*paths)

    def _make_room(
        self, directory: Directory, incoming: DataFrame, existing: DataFrame
    ) -> dict[Bucket, bool]:
        """Split buckets until each fits in ``bucket_bytes``, holds a single key or reaches ``MAX_DEPTH``.

        Returns a mapping from each non-empty bucket to whether it receives incoming entries.
        """
        incoming_sizes = incoming.select(
            "key", F.length("content").alias("n_bytes"), F.lit(True).alias("new")
        )
        all_sizes = incoming_sizes.unionByName(
            existing.select("key", "n_bytes", F.lit(False).alias("new"))
        )
        entry_sizes = materialize_to_scratch(
            all_sizes.groupBy("key", "n_bytes").agg(F.max("new").alias("new"))
        )
        while True:
            by_bucket = _assign_buckets(
                entry_sizes, directory, entry_sizes.schema.toDDL()
            ).groupBy("owner")
            bucket_stats = by_bucket.agg(
                (
                    F.sum(F.col("n_bytes") + _ENTRY_OVERHEAD_BYTES) / self.bucket_bytes
                ).alias("fill"),
                (F.min("key") < F.max("key")).alias("divisible"),
                F.max("new").alias("new"),
            ).collect()
            oversized = [
                x
                for x in bucket_stats
                if x.fill > 1
                and x.divisible
                and directory.buckets[x.owner].depth < MAX_DEPTH
            ]
            if not oversized:
                return {
                    directory.buckets[stats.owner]: stats.new for stats in bucket_stats
                }
            for stats in oversized:
                directory.split(stats.owner, math.ceil(math.log2(stats.fill)))

    def _write_buckets(self, bucketed: DataFrame, num_buckets: int) -> str:
        """Merge and write the entries with one task per bucket, and return the parent folder of the new buckets."""
        partitioned = bucketed.repartitionById(num_buckets, "owner").drop("owner")
        merged = map_batches(partitioned, _merge, _ENTRY_SCHEMA).withColumns(
            {
                "n_bytes": F.length("content"),
                "text_sha256": F.sha2("content", 256),
                "owner": F.spark_partition_id(),
            }
        )
        folder = f"buckets/{uuid.uuid4().hex}"
        with shuffle_cleanup(self.spark):
            merged.write.partitionBy("owner").parquet(
                f"{self.path}/{folder}", compression="zstd"
            )
        return folder


def _assign_buckets(
    df: DataFrame,
    directory: Directory,
    schema: str,
    preprocess: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Add the bucket id of each ``key`` as the ``owner`` column.

    ``preprocess`` runs first, in the same Python worker, to convert the batches to ``schema``.
    """
    slots = df.sparkSession.sparkContext.broadcast(directory.slots)

    def add_bucket_ids(batches: Batches) -> Batches:
        for batch in preprocess(batches):
            yield batch.append_column(
                "owner", pa.array(lookup_buckets(slots.value, batch["key"].to_numpy()))
            )

    return map_batches(df, add_bucket_ids, f"{schema}, owner int")


def _build_index(docs: DataFrame, path: str) -> TextIndex:
    index = TextIndex(docs.sparkSession, path)
    index.insert(docs)
    return index


def _survivor_key() -> Column:
    return F.struct(
        F.col("keep_id").alias("doc_id"), F.col("keep_hash").alias("text_hash")
    )


@dataclass(slots=True)
class _Entry:
    key: int
    content: bytes
    group_size: int
    keep_id: int | None
    keep_hash: int

    def precedence(self) -> tuple[bool, int, int]:
        return self.keep_id is not None, self.keep_id or 0, self.keep_hash


class _ChainedHashTable:
    """A hash table that merges entries with identical content and resolves key collisions by separate chaining."""

    def __init__(self) -> None:
        self._chains: dict[int, list[_Entry]] = defaultdict(list)

    def add(self, entry: _Entry) -> None:
        chain = self._chains[entry.key]
        for existing in chain:
            if existing.content == entry.content:
                existing.group_size += entry.group_size
                if entry.precedence() > existing.precedence():
                    existing.keep_id, existing.keep_hash = (
                        entry.keep_id,
                        entry.keep_hash,
                    )
                return
        chain.append(entry)

    def batches(self) -> Batches:
        for entries in self._portions():
            columns = [
                [getattr(entry, name) for entry in entries]
                for name in _ENTRY_ARROW_SCHEMA.names
            ]
            yield pa.record_batch(columns, schema=_ENTRY_ARROW_SCHEMA)

    def _portions(self) -> Iterator[list[_Entry]]:
        chunk, chunk_bytes = [], 0
        for key in sorted(self._chains):
            chunk += self._chains[key]
            chunk_bytes += sum(len(entry.content) for entry in self._chains[key])
            if chunk_bytes >= SLICE_BYTES:
                yield chunk
                chunk, chunk_bytes = [], 0
        if chunk:
            yield chunk


def _combine(batches: Batches, key_bits: int) -> Batches:
    """Combine duplicates map-side, so that a frequent text is shuffled only once per input batch."""
    mask = -1 << (64 - key_bits)
    for batch in batches:
        table = _ChainedHashTable()
        for row_slice in text_slices(batch["content"]):
            for text, doc_id, text_hash in zip(*batch[row_slice].to_pydict().values()):
                content = text.lower()
                key = int.from_bytes(xxhash.xxh3_64_digest(content), signed=True) & mask
                table.add(_Entry(key, content, 1, doc_id, text_hash))
        yield from table.batches()


def _merge(batches: Batches) -> Batches:
    table = _ChainedHashTable()
    for batch in batches:
        for fields in zip(*batch.to_pydict().values()):
            table.add(_Entry(*fields))
    yield from table.batches()


def _sha256_digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text.lower()).hexdigest() for text in texts.to_pylist()],
        pa.string(),
    )
