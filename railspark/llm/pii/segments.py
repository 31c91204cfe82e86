"""Tokenisation, candidate segment generation and segment-level feature extraction.

A segment's *outline* is its sequence of token types and whitespace, such as "capitalised word,
space, capitalised word". The model scores only outlines seen on entities in training and assigns
zero probability to the rest. Candidates are therefore the segments with a known outline, regardless
of position or script, and a single Aho-Corasick pass over the text finds them.
"""

import re
from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np
from xxhash import xxh64_intdigest as _hash

from railspark.llm.pii.lexicon import WORD_CLASSES
from railspark.llm.pii.patterns import match_patterns

MAX_TOKENS = 16
CUE_TOKENS = 4
FEATURE_BITS = 17
MAX_CACHED_TOKENS = 1 << 18

# A token and its leading whitespace. Words may contain accents and Indic or Thai vowel signs.
_TOKEN_PATTERN = re.compile(
    r"\s*+(?:[^\W_]+(?:[\u0300-\u036f\u0900-\u0e4e]+[^\W_]*)*|\S)"
)
# Outlines encode each token as three characters: cue flag, leading whitespace and token type.
_CUE, _NO_CUE = "\v", "\f"
_SHAPES = [
    ("a", str.islower),
    ("A", str.isupper),
    ("Aa", lambda word: word[0].isupper()),
]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Candidate token ranges [`starts`, `ends`) and their feature indices, sorted by end."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Tokens:
    """A tokenised text. A token is an alphanumeric run or any other non-whitespace character."""

    def __init__(self, text: str):
        self._text = text
        self._pieces = _TOKEN_PATTERN.findall(text.rstrip())
        encoded = "".join(map(_TOKEN_CODE_CACHE.__getitem__, self._pieces))
        cue_indices = (match.start() // 3 for match in re.finditer(_CUE, encoded))
        self.cued = {
            index + offset + 1 for index in cue_indices for offset in range(CUE_TOKENS)
        }
        self.coded = encoded.replace(_CUE, _NO_CUE)

    def __len__(self) -> int:
        return len(self._pieces)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The start (inclusive) and end (exclusive) code point offsets of each token."""
        ends = np.cumsum(np.fromiter(map(len, self._pieces), np.int64))
        lengths = np.fromiter(map(len, map(str.lstrip, self._pieces)), np.int64)
        return np.column_stack([ends - lengths, ends])

    def outline(self, start: int, end: int) -> str:
        return self.coded[3 * start + 2 : 3 * end]

    def segments(self, candidates: list[tuple[int, int]]) -> Segments:
        """Extract features for a non-empty list of (end, start) candidates."""
        ends, starts = np.array(candidates).T
        offset = max(0, starts.min() - CUE_TOKENS)
        extractor = _TokenFeatures(self._text, self.bounds[offset : ends.max() + 2])
        spans = zip(
            self.bounds[starts, 0].tolist(),
            self.bounds[ends - 1, 1].tolist(),
            strict=True,
        )
        pattern_ids = np.array(
            [self._checked.get(span, 0) for span in spans], np.uint64
        )
        return Segments(
            starts,
            ends,
            extractor.features(starts - offset, ends - offset, pattern_ids),
        )

    @cached_property
    def _checked(self) -> dict[tuple[int, int], int]:
        return {
            (start, end): _hash(kind) for kind, start, end in match_patterns(self._text)
        }


class EntityShapes:
    """Known entity outlines, each flagged with whether it followed a cue such as "password"."""

    def __init__(self, seen: Iterable[tuple[str, bool]]):
        self.seen = frozenset(seen)
        self._anywhere = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for outline, follows_cue in sorted(self.seen):
            if not follows_cue:
                self._anywhere.add_word(outline)
        self._anywhere.make_automaton()

    def candidates(self, tokens: Tokens) -> list[tuple[int, int]]:
        """Return the sorted (end, start) candidates. Some outlines match only after a cue."""
        matches = self._anywhere.iter(tokens.coded) if len(self._anywhere) else ()
        candidates = {(last // 3 + 1, (last - length) // 3) for last, length in matches}
        for start in tokens.cued:
            for end in range(start + 1, min(start + MAX_TOKENS, len(tokens)) + 1):
                if (tokens.outline(start, end), True) in self.seen:
                    candidates.add((end, start))
        return sorted(candidates)


class _TokenCodeCache(dict[str, str]):
    """A bounded cache of three-character token codes. Only short tokens are cached."""

    def __missing__(self, raw_token: str) -> str:
        token = raw_token.lstrip()
        if not token[0].isalnum():
            token_type = token
        elif not token.isalpha() and any(map(str.isdigit, token)):
            token_type = "9"
        else:
            token_type = (
                "a" if token[0].islower() else "A" if token[0].isupper() else "x"
            )
        is_cue = WORD_CLASSES.get(token.lower(), "").startswith(("cue:", "honorific"))
        separator = (
            "\n" if "\n" in raw_token else " " if len(raw_token) > len(token) else "\t"
        )
        code = f"{_CUE if is_cue else _NO_CUE}{separator}{token_type}"
        if len(self) == MAX_CACHED_TOKENS:
            self.clear()
        if len(raw_token) <= 32:
            self[raw_token] = code
        return code


_TOKEN_CODE_CACHE = _TokenCodeCache()


class _TokenFeatures:
    """Arrays of hashed token-level features, used to derive segment-level features."""

    def __init__(self, text: str, bounds: np.ndarray):
        rows = [
            _extract_token_features(text[start:end], text[start - 1 : start])
            for start, end in bounds.tolist()
        ]
        columns = np.array(rows, np.uint64).T
        self._digits, self._spaced, self._coarse, self._fine, self._cue = columns

    def features(
        self, starts: np.ndarray, ends: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        """Return the hashed feature indices of each segment.

        `pattern_ids` identifies the pattern with an exact, valid match on each segment (0 if none).
        """
        has_space = np.concatenate([self._spaced, np.ones(2, np.uint64)])
        coarse = np.concatenate([self._coarse, np.full(2, _hash("a"), np.uint64)])
        left = coarse[starts - 1] + has_space[starts]
        right = coarse[ends] + has_space[ends]
        coarse_hash, fine_hash = (
            self._shapes(shape, starts, ends) for shape in (self._coarse, self._fine)
        )
        n_digits = _prefix_sums(self._digits)[ends] - _prefix_sums(self._digits)[starts]
        cue = self._latest_cues()[starts]
        length = (ends - starts).astype(np.uint64)
        templates = [
            (length,),
            (coarse_hash,),
            (fine_hash,),
            (n_digits,),
            (pattern_ids,),
            (pattern_ids, coarse_hash),
            (cue, left),
            (cue,),
            (cue, coarse_hash),
            (cue, fine_hash),
            (cue, n_digits),
            (left, coarse[starts]),
            (right, coarse[ends - 1]),
            (left, coarse[starts - 2] + has_space[starts - 1]),
            (right, coarse[ends + 1] + has_space[ends + 1]),
            (coarse[starts], coarse[ends - 1]),
            (has_space[starts], has_space[ends]),
        ]
        hashes = np.stack(
            [terms[0] * _HASH_MULTIPLIER + terms[-1] for terms in templates], axis=1
        )
        hashes = (
            hashes * _HASH_MULTIPLIER + np.arange(len(templates), dtype=np.uint64)
        ) * _HASH_MULTIPLIER
        return (
            (hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> (64 - FEATURE_BITS)
        ).astype(np.intp)

    def _shapes(
        self, shapes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a rolling hash of each segment's token shapes and the whitespace between them."""
        powers = np.cumprod(np.full(len(shapes), _HASH_MULTIPLIER))
        sums = _prefix_sums((shapes + self._spaced) * powers)
        inverses = np.cumprod(
            np.full(len(shapes), pow(int(_HASH_MULTIPLIER), -1, 1 << 64), np.uint64)
        )
        return (sums[ends] - sums[starts]) * inverses[starts] - self._spaced[starts]

    def _latest_cues(self) -> np.ndarray:
        """Return each token's nearest cue in the preceding `CUE_TOKENS` tokens (0 if none)."""
        nearest = np.zeros_like(self._cue)
        for distance in range(CUE_TOKENS, 0, -1):
            preceding = self._cue[:-distance]
            np.copyto(nearest[distance:], preceding, where=preceding > 0)
        return nearest


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=sums[1:])
    return sums


def _extract_token_features(token: str, prev_char: str) -> tuple[int, ...]:
    is_word = token[0].isalnum()
    word_class = WORD_CLASSES.get(token.lower(), "")
    is_cue = word_class.startswith("cue:")
    n_digits = 0 if token.isalpha() else sum(map(str.isdigit, token))
    coarse = fine = token
    if is_word:
        case = next((name for name, predicate in _SHAPES if predicate(token)), "aA")
        if n_digits:
            coarse = (
                "9" if n_digits == len(token) else "a9" if len(token) < 8 else "code"
            )
            fine = (
                f"{case}{min(len(token), 20)}"
                if coarse != "9"
                else f"9:{min(n_digits, 20)}"
            )
        else:
            coarse = fine = case if is_cue else case + word_class
            fine = token if token in ("at", "dot") else fine
    return (
        n_digits,
        not prev_char.strip(),
        _hash(coarse),
        _hash(fine),
        is_cue and _hash(word_class),
    )
