"""Byte-level BPE implemented as a tree reduction over a monoid.

Encodings form a monoid: the empty encoding is the identity, and ``join(encode(a), encode(b)) == encode(a + b)``. A
string can therefore be encoded by recursively splitting it into single bytes and joining the results bottom-up.

A join only needs to re-encode a window around the boundary, because a token sequence is the encoding of its bytes if
and only if the same holds for every adjacent pair. Until a merge crosses a token boundary, each adjacent pair undergoes
the same merges as it would in isolation, so the first merge to cross a boundary would also cross it in that pair alone.
"""

import base64
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex

from upswell.llm.pieces import SPLIT_PATTERN

Ids = tuple[int, ...]

# Letter and digit code points assigned after Unicode 16, which tiktoken does not classify as letters or digits.
_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
# Only short substrings and windows tend to repeat, and skipping longer ones bounds cache memory.
_MAX_CACHED_LENGTH = 16
_CACHE_ENTRIES = 1 << 16
_DECODE_BATCH_SIZE = 1024


def _compile_for_unicode_16(pattern: str) -> regex.Pattern:
    excluded = "".join(
        "-".join(chr(int(code, 16)) for code in span.split("-"))
        for span in _AFTER_UNICODE_16
    )
    for char_class in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(char_class, f"[{char_class}--[{excluded}]]")
    return regex.compile(pattern, regex.VERSION1)


_SPLIT_REGEX = _compile_for_unicode_16(SPLIT_PATTERN)


class TreeBpe:
    """A BPE tokenizer built from the contents of a rank file, with one base64-encoded token and its rank per line."""

    def __init__(self, rank_file: bytes) -> None:
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if not all(bytes([byte]) in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._tokens: list[bytes | None] = [None] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            self._tokens[rank] = token
        self._token_array = np.array(self._tokens, object)
        self._cached_reduce = lru_cache(_CACHE_ENTRIES)(self.reduce)
        self._cached_reencode = lru_cache(_CACHE_ENTRIES)(self._reencode)

    def encode(self, text: bytes) -> list[int]:
        """Encode text to token ids, handling each split pattern match separately. Invalid UTF-8 bytes are preserved."""
        ids = []
        for match in _SPLIT_REGEX.findall(text.decode(errors="surrogateescape")):
            data = match.encode(errors="surrogateescape")
            ids += (self._ranks[data],) if data in self._ranks else self.reduce(data)
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes. Tokens decode independently, so long inputs are split and the results appended."""
        if len(ids) <= _DECODE_BATCH_SIZE:
            return b"".join(self._token_array[ids].tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def knows(self, ids: np.ndarray) -> bool:
        """Return whether every id is in the vocabulary."""
        return bool(
            ((ids >= 0) & (ids < len(self._tokens))).all()
            and self._token_array[ids].all()
        )

    def reduce(self, data: bytes) -> Ids:
        """Encode bytes by recursively encoding each half and joining the results."""
        if len(data) < 2:
            return (self._ranks[data],) if data else ()
        middle = len(data) // 2
        encode_half = (
            self._cached_reduce if middle <= _MAX_CACHED_LENGTH else self.reduce
        )
        return self.join(encode_half(data[:middle]), encode_half(data[middle:]))

    def join(self, left: Ids, right: Ids) -> Ids:
        """Combine two encodings into the encoding of their concatenated bytes.

        Each side of the window doubles until its outermost token and the adjacent token re-encode to the same pair.
        """
        if not left or not right:
            return left + right
        cached = self._cached_reencode
        n_left = 1
        n_right = 1
        while True:
            reencode = (
                cached if n_left + n_right <= _MAX_CACHED_LENGTH else self._reencode
            )
            window = reencode(*left[-n_left:], *right[:n_right])
            left_stable = (
                n_left >= len(left)
                or cached(*(pair := (left[-n_left - 1], window[0]))) == pair
            )
            right_stable = (
                n_right >= len(right)
                or cached(*(pair := (window[-1], right[n_right]))) == pair
            )
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def _reencode(self, *window: int) -> Ids:
        """Split tokens into bytes, then merge the lowest-rank adjacent pair, leftmost first, until no merge applies."""
        data = b"".join([self._tokens[token] for token in window])
        get_rank = self._ranks.get
        size = len(data)
        # ends[i] is the end offset of the token starting at byte i, or 0 if no token starts there.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = ends[start]
            if not 0 < middle < stop or ends[middle] != stop:
                continue
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(data[prev_starts[start] : stop])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], stop))
            if stop < size and (rank := get_rank(data[start : ends[stop]])) is not None:
                heappush(heap, (rank, start, ends[stop]))
        return tuple(
            [get_rank(data[start:stop]) for start, stop in enumerate(ends) if stop]
        )
