"""Re-Pair compression (Larsson and Moffat, 2000) of one shard of token ids, with random access.

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass replaces a batch of the most
frequent pairs; where two overlap, the more frequent one takes precedence.
"""

from dataclasses import dataclass

import numpy as np

from upswell.llm.batches import sizes_to_offsets, concat_ranges

# Storing a rule and its length costs as much as four symbols.
_MIN_USES = 5
_FIRST_PASS_PAIRS = 1024
_MIN_PASS_GAIN = 0.02
_MIN_RULE_ROOM = 1 << 13
_INDEX_INTERVAL = 256
_SLOTS_PER_PAIR = 16


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbol ``s`` maps to the id ``terminals[s]`` or, if it is a nonterminal, to a pair of earlier symbols in ``rules``.
    ``lengths`` holds each rule's expanded length, and ``marks`` the token offset of every 256th symbol in ``sequence``.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def expand(self) -> np.ndarray:
        """Decompress all ids by expanding each symbol once and copying the result to its occurrences."""
        lengths = self._symbol_lengths()
        offsets = sizes_to_offsets(lengths)
        expansions = self._descend(np.arange(len(lengths)), offsets[:-1], offsets[-1])
        return expansions[concat_ranges(offsets[self.sequence], lengths[self.sequence])]

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress only the ids in ``[start, stop)``. The range must be within bounds."""
        if start >= stop:
            return self.terminals[:0]
        first, last = np.searchsorted(self.marks, [start, stop - 1], "right")
        symbols = self.sequence[(first - 1) * _INDEX_INTERVAL : last * _INDEX_INTERVAL]
        offsets = sizes_to_offsets(self._symbol_lengths()[symbols])[:-1] + (
            int(self.marks[first - 1]) - start
        )
        return self._descend(symbols, offsets, stop - start)

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])

    def _descend(
        self, symbols: np.ndarray, offsets: np.ndarray, size: int
    ) -> np.ndarray:
        """Expand ``symbols`` at the given ``offsets`` into an array of ``size`` ids, skipping any out of range."""
        ids = np.empty(size, self.terminals.dtype)
        lengths = self._symbol_lengths()
        first_rule = len(self.terminals)
        while len(symbols):
            in_range = (offsets < size) & (offsets + lengths[symbols] > 0)
            is_terminal = in_range & (symbols < first_rule)
            is_rule = in_range & (symbols >= first_rule)
            ids[offsets[is_terminal]] = self.terminals[symbols[is_terminal]]
            left, right = self.rules[symbols[is_rule] - first_rule].T
            symbols = np.append(left, right)
            offsets = np.append(offsets[is_rule], offsets[is_rule] + lengths[left])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs until the symbol space is exhausted or a pass saves less than ``_MIN_PASS_GAIN``.

    Uses 16-bit symbols if the vocabulary is small enough.
    """
    is_used = np.zeros(ids.max(initial=0) + 1, bool)
    is_used[ids] = True
    terminals = np.flatnonzero(is_used).astype("<u4")
    symbol_type = np.dtype(
        "<u2" if len(terminals) + _MIN_RULE_ROOM <= 1 << 16 else "<u4"
    )
    sequence = (np.cumsum(is_used) - 1).astype(symbol_type)[ids]
    rules = np.zeros((0, 2), symbol_type)
    lengths = np.ones(len(terminals), "<u4")
    max_pairs = _FIRST_PASS_PAIRS
    while len(sequence) > _MIN_USES and (
        free_symbols := np.iinfo(symbol_type).max - len(lengths)
    ):
        previous_length = len(sequence)
        sequence, new_rules = _replace_pairs(
            sequence, min(max_pairs, free_symbols), first_symbol=len(lengths)
        )
        rules = np.vstack([rules, new_rules])
        lengths = np.append(lengths, lengths[new_rules].sum(axis=1, dtype="<u4"))
        if len(sequence) > (1 - _MIN_PASS_GAIN) * previous_length:
            break
        max_pairs *= 8
    block_lengths = np.add.reduceat(
        lengths[sequence], np.arange(0, len(sequence), _INDEX_INTERVAL), dtype=np.int64
    )
    return Grammar(
        terminals,
        rules,
        lengths[len(terminals) :],
        sequence,
        sizes_to_offsets(block_lengths)[:-1].astype("<u4"),
    )


def _replace_pairs(
    sequence: np.ndarray, max_pairs: int, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the compressed sequence and the new rules."""
    width = sequence.itemsize
    pairs = np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=(width,)
    ).copy()
    top_pairs = _most_frequent_pairs(pairs, max_pairs)
    ranks = _ranks(pairs, top_pairs)
    positions = _select_replacement_positions(ranks, len(top_pairs))
    selected_ranks = ranks[positions]
    is_frequent = np.bincount(selected_ranks, minlength=len(top_pairs)) >= _MIN_USES
    positions, selected_ranks = (
        positions[replace_mask := is_frequent[selected_ranks]],
        selected_ranks[replace_mask],
    )

    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions] = (first_symbol - 1 + np.cumsum(is_frequent)).astype(
        sequence.dtype
    )[selected_ranks]
    keep_mask[1:][positions] = False
    return replaced.compress(keep_mask), top_pairs[is_frequent].view(
        sequence.dtype
    ).reshape(-1, 2)


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - 8 * pairs.itemsize))


def _most_frequent_pairs(pairs: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return up to ``max_pairs`` pairs that occur at least ``_MIN_USES`` times, most frequent first.

    Ties are broken by hash so that replacements are spread throughout a long repeated passage.
    """
    sorted_pairs = np.sort(pairs)
    lag = _MIN_USES - 1
    frequent, excess_counts = np.unique(
        sorted_pairs[lag:].compress(sorted_pairs[lag:] == sorted_pairs[:-lag]),
        return_counts=True,
    )
    return frequent[np.lexsort((_hash_pairs(frequent), -excess_counts))[:max_pairs]]


def _ranks(pairs: np.ndarray, top_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``top_pairs``, or ``len(top_pairs)`` if it is absent.

    A pair whose hash slot is taken by a higher-priority pair is treated as absent and deferred to the next pass.
    """
    bits = (_SLOTS_PER_PAIR * len(top_pairs) + 1).bit_length()
    shift = pairs.dtype.type(8 * pairs.itemsize - bits)
    table = np.full(1 << bits, len(top_pairs), np.int32)
    np.minimum.at(
        table,
        _hash_pairs(top_pairs) >> shift,
        np.arange(len(top_pairs), dtype=np.int32),
    )
    ranks = table.take(_hash_pairs(pairs) >> shift)
    is_mismatch = np.append(top_pairs, pairs[:1]).take(ranks) != pairs
    return np.maximum(ranks, is_mismatch * np.int32(len(top_pairs)))


def _select_replacement_positions(ranks: np.ndarray, unranked: int) -> np.ndarray:
    """Return the positions of ranked pairs that take precedence over every overlapping pair.

    In a run of identical symbols, only every second pair is eligible.
    """
    tied_positions = np.flatnonzero((ranks[1:] == ranks[:-1]) & (ranks[1:] < unranked))
    ranks = ranks.copy()
    ranks[tied_positions | 1] = unranked
    is_selected = ranks < unranked
    is_selected[1:] &= ranks[1:] < ranks[:-1]
    is_selected[:-1] &= ranks[:-1] < ranks[1:]
    return np.flatnonzero(is_selected)
