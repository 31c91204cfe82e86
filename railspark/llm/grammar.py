"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based
compression", 2000), replacing many frequent pairs in each round."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

# Storing a rule costs as much as four symbols, so replacing a rarer pair saves no space.
MIN_PAIR_COUNT = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grammar:
    """A compressed `sequence` of symbols that expands to token ids.

    The lowest symbols are terminals that map to the ids in `alphabet`. Each remaining symbol is a
    nonterminal that maps to a pair of lower symbols in `rules`, with its expanded length stored in
    `rule_lengths`.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Self:
        """Replace pairs until none has `MIN_PAIR_COUNT` non-overlapping occurrences.

        Ties between equally frequent pairs are broken deterministically by hash. Only new or
        previously frequent pairs are recounted, which keeps the many late rounds cheap.
        """
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used) - 1).astype(np.uint32)[ids]
        rules = [np.empty((0, 2), np.uint32)]
        lengths = np.ones(len(alphabet), np.int64)
        is_candidate = np.ones(len(sequence), bool)
        while is_candidate[:-1].any():
            sequence, is_candidate, pairs = _replace_pairs(
                sequence, is_candidate, len(lengths)
            )
            rules.append(pairs)
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        dtype = _symbol_dtype(len(lengths))
        pairs = np.concatenate(rules).astype(dtype)
        return cls(alphabet, pairs, lengths[len(alphabet) :], sequence.astype(dtype))

    def to_bytes(self) -> tuple[bytes, ...]:
        """Serialize the four arrays as little-endian bytes.

        Ids and lengths use 32 bits. Symbols use 16 bits if they fit, otherwise 32.
        """
        return (
            self.alphabet.astype("<u4").tobytes(),
            self.rules.tobytes(),
            self.rule_lengths.astype("<u4").tobytes(),
            self.sequence.tobytes(),
        )

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> Self:
        ids = np.frombuffer(alphabet, "<u4")
        rule_lengths = np.frombuffer(lengths, "<u4")
        dtype = _symbol_dtype(len(ids) + len(rule_lengths))
        pairs = np.frombuffer(rules, dtype).reshape(-1, 2)
        return cls(ids, pairs, rule_lengths, np.frombuffer(sequence, dtype))

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in `[start, stop)`, expanding only the rules that overlap that range."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = np.searchsorted(self._bounds, [start, stop - 1], "right") - 1
        symbols = self.sequence[first : last + 1]
        offsets = self._bounds[first : last + 1] - start
        num_terminals = len(self.alphabet)
        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            is_terminal = symbols < num_terminals
            ids[offsets[is_terminal]] = self.alphabet[symbols[is_terminal]]
            nonterminal_indices = np.flatnonzero(~is_terminal)
            left, right = self.rules[
                symbols[nonterminal_indices] - np.intp(num_terminals)
            ].T
            offsets = offsets[nonterminal_indices]
            right_offsets = offsets + self._lengths[left]
            has_left = right_offsets > 0
            has_right = right_offsets < len(ids)
            symbols = np.concatenate([left[has_left], right[has_right]])
            offsets = np.concatenate([offsets[has_left], right_offsets[has_right]])
        return ids

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths]
        )

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self._lengths[self.sequence])])


def _symbol_dtype(num_symbols: int) -> str:
    return "<u2" if num_symbols <= 1 << 16 else "<u4"


def _replace_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one replacement round and return the new sequence, candidate mask and added rules.

    `is_candidate` marks the positions where a frequent pair may start. When two frequent pairs
    overlap, the more frequent one takes priority, as if it had been replaced first.
    """
    positions, pairs = _sorted_pairs(
        sequence, np.flatnonzero(is_candidate[:-1]), next_symbol
    )
    starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    counts = np.diff(starts, append=len(pairs))
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    hashes = pairs[starts[frequent]].view(np.uint64) * _HASH_MULTIPLIER
    frequent = frequent[
        np.lexsort(((hashes ^ hashes >> 29) * _HASH_MULTIPLIER, counts[frequent]))
    ]
    pair_ranks = np.zeros(len(starts), np.uint32)
    pair_ranks[frequent] = np.arange(1, len(frequent) + 1)
    padded_ranks = np.zeros(len(sequence) + 2, np.uint32)
    ranks = padded_ranks[1:-1]
    ranks[positions] = np.repeat(pair_ranks, counts)
    is_candidate = ranks > 0
    selected = _drop_overlapping_positions(
        np.flatnonzero(
            is_candidate & (ranks >= padded_ranks[:-2]) & (ranks >= padded_ranks[2:])
        )
    )

    meets_min_count = (
        np.bincount(ranks[selected], minlength=len(frequent) + 1) >= MIN_PAIR_COUNT
    )
    if not meets_min_count[-1]:
        # No pair outranks the top one, so it only reached the threshold through self-overlaps.
        is_candidate[_frequent_by_overlap(sequence, ranks)] = False
    selected = selected[meets_min_count[ranks[selected]]]
    rule_positions = positions[starts[frequent[meets_min_count[1:]]]]
    rules = np.column_stack([sequence[rule_positions], sequence[rule_positions + 1]])
    sequence[selected] = (np.cumsum(meets_min_count) + (next_symbol - 1))[
        ranks[selected]
    ]
    is_candidate[selected[selected > 0] - 1] = True
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[selected + 1] = False
    return sequence[keep_mask], is_candidate[keep_mask], rules


def _frequent_by_overlap(sequence: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return positions of ranked same-symbol pairs with too few non-overlapping occurrences."""
    repeat_positions = np.flatnonzero(
        (sequence[:-1] == sequence[1:]) & (ranks[:-1] > 0)
    )
    counts = np.bincount(ranks[_drop_overlapping_positions(repeat_positions)])
    return repeat_positions[counts[ranks[repeat_positions]] < MIN_PAIR_COUNT]


def _sorted_pairs(
    sequence: np.ndarray, positions: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and the integer-encoded pairs starting at them, sorted by pair."""
    pairs = sequence[positions].astype(np.int64) * num_symbols + sequence[1:][positions]
    position_bits = len(sequence).bit_length()
    if (num_symbols**2).bit_length() + position_bits > 63:
        order = np.argsort(pairs)
        return positions[order], pairs[order]
    # Sorting pair and position packed into one integer is several times faster than argsort.
    packed = np.sort(pairs << position_bits | positions)
    return packed & (1 << position_bits) - 1, packed >> position_bits


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of a repeated symbol so that no pairs overlap."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]
