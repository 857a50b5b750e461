"""Encode batches of texts, tokenizing each distinct word only once.

Byte-level BPE splits text with ``SPLIT_PATTERN`` and encodes each match independently. Some match boundaries can be
detected from the adjacent bytes alone. Texts are pre-tokenized at these boundaries into pieces (mostly single words),
whose concatenated token IDs are identical to those of the full text.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from upswell.llm.batches import to_binary_array, flatten_to_bytes

# Pre-tokenization regex used by common byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

IDS_TYPE = pa.list_(pa.int32())

_MAX_WHITESPACE_CODE_POINT = 0x3000
_ENCODE_BATCH_SIZE = 1 << 14


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that are guaranteed to span a match boundary.

    A boundary occurs where ASCII whitespace follows non-whitespace, and where ASCII punctuation follows an ASCII letter
    or digit. Splitting there is safe because the pattern has no lookbehind and only uses lookahead after whitespace.
    """
    ascii_chars = [bytes([code]) for code in range(128)]
    whitespace = [ord(char) for char in ascii_chars if char.isspace()]
    alphanumeric = [ord(char) for char in ascii_chars if char.isalnum()]
    whitespace_end_bytes = [
        chr(code).encode()[-1]
        for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
        if chr(code).isspace()
    ]
    table = np.zeros((256, 256), bool)
    table[np.ix_(np.setdiff1d(range(256), whitespace_end_bytes), whitespace)] = True
    table[np.ix_(alphanumeric, np.setdiff1d(range(128), alphanumeric))] = True
    return table.T.ravel()


_BOUNDARY_TABLE = _build_boundary_table()


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces in order, and the index of each text's first piece followed by a final end offset."""
    data, offsets = flatten_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        is_boundary[1:-1] = _BOUNDARY_TABLE.take(
            np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
        )
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, piece_offsets), np.searchsorted(piece_offsets, offsets)


def concat_pieces(pieces: pa.Array, max_pieces: int) -> pa.Array:
    """Concatenate runs of up to ``max_pieces`` pieces, preserving token IDs, to reduce per-text tokenizer overhead."""
    data, offsets = flatten_to_bytes(pieces)
    boundaries = offsets[1:-1]
    can_merge = _BOUNDARY_TABLE[
        data[boundaries - 1] + 256 * data[boundaries].astype(np.int32)
    ]
    can_merge[max_pieces - 1 :: max_pieces] = False
    return to_binary_array(
        data, np.concatenate([[0], boundaries[~can_merge], offsets[-1:]])
    )


class PieceEncoder:
    """Text encoder that wraps ``encode_pieces`` with an LRU cache of approximately ``memory_bytes`` bytes."""

    def __init__(
        self,
        encode_pieces: Callable[[pa.Array], pa.Array],
        memory_bytes: int = 48 << 20,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._memory_bytes = memory_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], IDS_TYPE)
        self._idle = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token IDs for each text."""
        pieces, text_offsets = pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        # The cache arrays were just replaced with larger ones; Arrow's pool would otherwise retain the old memory.
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        cache_misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )

        batches = [
            cache_misses[i : i + _ENCODE_BATCH_SIZE]
            for i in range(0, len(cache_misses), _ENCODE_BATCH_SIZE)
        ]
        all_ids = pa.concat_arrays([self._ids, *map(self._encode_pieces, batches)])
        ages = np.append(self._idle + 1, np.zeros(len(cache_misses), np.int32))
        ages[hit_indices] = 0
        self._remember(pa.concat_arrays([self._pieces, cache_misses]), all_ids, ages)
        return all_ids.take(cache_indices)

    def _remember(self, pieces: pa.Array, ids: pa.Array, ages: np.ndarray) -> None:
        while pieces.nbytes + ids.nbytes > self._memory_bytes and len(pieces):
            recent_indices = np.sort(
                np.argsort(ages, kind="stable")[: len(ages) * 3 // 4]
            )
            pieces = pieces.take(recent_indices)
            ids = ids.take(recent_indices)
            ages = ages[recent_indices]
        self._pieces, self._ids, self._idle = pieces, ids, ages
