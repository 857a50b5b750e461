"""An extendible hashing directory that maps ranges of 64-bit keys to buckets."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Caps the directory at 16 million four-byte slots.
MAX_DEPTH = 24


class Bucket(NamedTuple):
    """The range of keys whose top ``depth`` bits equal ``prefix``."""

    depth: int
    prefix: int


class Directory:
    """A table with one slot per ``depth``-bit key prefix. Buckets with a lower local depth span adjacent slots."""

    def __init__(self, buckets: Iterable[Bucket] = (Bucket(0, 0),)) -> None:
        self.buckets = list(buckets)
        self.depth = max(bucket.depth for bucket in self.buckets)
        self.slots = np.zeros(1 << self.depth, np.int32)
        for bucket_id, bucket in enumerate(self.buckets):
            self.slots[self._slots_of(bucket)] = bucket_id

    def split(self, bucket_id: int, levels: int = 1) -> None:
        """Recursively split the bucket at index ``bucket_id`` by the given number of levels, up to ``MAX_DEPTH``.

        The directory doubles whenever the local depth of the bucket being split equals the global depth.
        """
        depth, prefix = self.buckets[bucket_id]
        if levels < 1 or depth == MAX_DEPTH:
            return
        if depth == self.depth:
            self.slots, self.depth = self.slots.repeat(2), depth + 1
        sibling_id = len(self.buckets)
        self.buckets[bucket_id] = Bucket(depth + 1, 2 * prefix)
        self.buckets.append(Bucket(depth + 1, 2 * prefix + 1))
        self.slots[self._slots_of(self.buckets[sibling_id])] = sibling_id
        self.split(bucket_id, levels - 1)
        self.split(sibling_id, levels - 1)

    def bucket_around(self, bucket: Bucket) -> Bucket:
        """Return the bucket containing ``bucket``, which must equal or be split from a bucket in this directory."""
        return self.buckets[self.slots[bucket.prefix << self.depth >> bucket.depth]]

    def _slots_of(self, bucket: Bucket) -> slice:
        suffix_bits = self.depth - bucket.depth
        return slice(bucket.prefix << suffix_bits, (bucket.prefix + 1) << suffix_bits)


def lookup_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the bucket id of each signed 64-bit key in a directory's ``slots``."""
    depth = len(slots).bit_length() - 1
    return slots[(keys >> min(64 - depth, 63)) & (len(slots) - 1)]
