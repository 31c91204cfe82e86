"""A semi-Markov conditional random field (Sarawagi and Cohen, "Semi-Markov Conditional Random
Fields for Information Extraction", 2004).

A text is segmented into single non-entity tokens and entities of bounded length. A segmentation's
score is the sum of each entity's span-level feature weights for its kind, plus a transition weight
for each pair of adjacent labels. Viterbi decoding predicts boundaries and kinds jointly.
"""

import random
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from railspark.llm.pii.lexicon import CUES
from railspark.llm.pii.patterns import Span
from railspark.llm.pii.segments import (
    FEATURE_BITS,
    MAX_TOKENS,
    EntityShapes,
    Segments,
    Tokens,
)

KINDS = list(CUES)
OUTSIDE_LABEL = len(KINDS)
NUM_LABELS = OUTSIDE_LABEL + 1
TOKENS_AT_ONCE = 64

Example = tuple[str, Sequence[Span]]
# Maps each entity's (end, start) token offsets to its kind.
Entities = dict[tuple[int, int], int]


@dataclass(frozen=True)
class Tagger:
    """A semi-CRF: `weights[feature, kind]`, `transitions[prev_label, label]` and `outlines`."""

    weights: np.ndarray
    transitions: np.ndarray
    outlines: EntityShapes

    def tag(self, text: str) -> list[Span]:
        """Return the entity spans of the text's highest-scoring segmentation, in order."""
        tokens = Tokens(text)
        return [
            Span(
                KINDS[kind],
                int(tokens.bounds[start, 0]),
                int(tokens.bounds[end - 1, 1]),
            )
            for start, end, kind in self.decode(tokens)
        ]

    def scores(self, segments: Segments) -> np.ndarray:
        return self.weights[segments.features].sum(axis=1)

    def decode(self, tokens: Tokens) -> list[tuple[int, int, int]]:
        """Run Viterbi over segments and return each entity's start token, end token and kind.

        Outside-to-outside transitions have zero weight, so a run of non-entity tokens is one step.
        """
        segments_by_end: dict[int, list[tuple[int, int, float]]] = {
            0: [],
            len(tokens) + 1: [],
        }
        for start, end, kind, score in self._contenders(tokens):
            segments_by_end.setdefault(start, [])
            segments_by_end.setdefault(end, []).append((start, kind, score))
        transitions = self.transitions.tolist()
        # best[position][last label] holds the best score and its entities as a linked list.
        best: dict[int, dict[int, tuple[float, tuple]]] = {
            0: {OUTSIDE_LABEL: (0.0, ())}
        }
        for prev_end, end in pairwise(sorted(segments_by_end)):
            states = best[end] = {}
            for start, label, score in [
                (prev_end, OUTSIDE_LABEL, 0.0),
                *segments_by_end[end],
            ]:
                for prev_label, (total, path) in best[start].items():
                    total += transitions[prev_label][label] + score
                    if label not in states or total > states[label][0]:
                        states[label] = total, (
                            path
                            if label == OUTSIDE_LABEL
                            else (path, (start, end, label))
                        )
        entities, (_, path) = [], states[OUTSIDE_LABEL]
        while path:
            path, entity = path
            entities.append(entity)
        return entities[::-1]

    def _contenders(self, tokens: Tokens) -> Iterator[tuple[int, int, int, float]]:
        """Yield scored segments, pruning those that cannot beat the outside label in any context."""
        candidates = self.outlines.candidates(tokens)
        for _, batch in groupby(
            candidates, lambda candidate: candidate[0] // TOKENS_AT_ONCE
        ):
            segments = tokens.segments(list(batch))
            scores = self.scores(segments)
            rows, kinds = np.nonzero(scores + self._best_neighbours > 0)
            columns = (
                segments.starts[rows],
                segments.ends[rows],
                kinds,
                scores[rows, kinds],
            )
            yield from zip(*(column.tolist() for column in columns))

    @cached_property
    def _best_neighbours(self) -> np.ndarray:
        entry_gain = (
            self.transitions[:, :OUTSIDE_LABEL] - self.transitions[:, OUTSIDE_LABEL:]
        ).max(axis=0)
        return entry_gain + (
            self.transitions[:OUTSIDE_LABEL] - self.transitions[OUTSIDE_LABEL:]
        ).max(axis=1)


class _TrainingInstance(NamedTuple):
    """A training text's candidate segments and its gold entity and transition counts."""

    tokens: int
    segments: Segments
    entities: np.ndarray
    transitions: np.ndarray


def train(
    examples: Iterable[Example],
    epochs: int = 2,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> Tagger:
    """Train a tagger by maximising the likelihood of the gold segmentations with AdaGrad.

    The outside-to-outside transition weight is fixed at zero, so the amount of text around an entity
    has no effect. Spans that split a token, exceed `MAX_TOKENS` or overlap another are skipped.
    """
    dataset = [
        (tokens := Tokens(text), _spans_to_entities(tokens, spans))
        for text, spans in examples
    ]
    outlines = EntityShapes(
        (tokens.outline(start, end), start in tokens.cued)
        for tokens, gold in dataset
        for end, start in gold
    )
    instances = [
        _build_training_instance(tokens, gold, candidates)
        for tokens, gold in dataset
        if (candidates := outlines.candidates(tokens))
    ]
    weights = np.zeros((1 << FEATURE_BITS, OUTSIDE_LABEL))
    transitions = np.zeros((NUM_LABELS, NUM_LABELS))
    tagger = Tagger(weights, transitions, outlines)
    weight_grad_sq = np.full_like(weights, 0.1)
    transition_grad_sq = np.full_like(transitions, 10.0)
    rng = random.Random(seed)
    for _ in range(epochs):
        rng.shuffle(instances)
        for instance in instances:
            marginals, expected_transitions = expected_counts(
                tagger, instance.tokens, instance.segments
            )
            features = instance.segments.features
            active_ids, inverse = np.unique(features, return_inverse=True)
            gradient = np.zeros((len(active_ids), OUTSIDE_LABEL))
            errors = instance.entities - marginals
            np.add.at(gradient, inverse.reshape(features.shape), errors[:, None])
            weight_grad_sq[active_ids] += gradient**2
            weights[active_ids] += (
                learning_rate * gradient / np.sqrt(weight_grad_sq[active_ids])
            )

            gradient = instance.transitions - expected_transitions
            gradient[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
            transition_grad_sq += gradient**2
            transitions += learning_rate * gradient / np.sqrt(transition_grad_sq)
    return Tagger(weights.astype(np.float32), transitions, outlines)


def expected_counts(
    tagger: Tagger, n_tokens: int, segments: Segments
) -> tuple[np.ndarray, np.ndarray]:
    """Compute candidate marginals per kind and expected transition counts by forward-backward."""
    logsumexp = np.logaddexp.reduce
    transitions = tagger.transitions
    scores = tagger.scores(segments)
    starts, ends, _ = segments
    offsets = np.searchsorted(ends, np.arange(n_tokens + 3))
    # Forward (alpha) and backward (beta) log scores, indexed by position and by the label of the
    # segment that ends (`*_end`) or starts (`*_start`) at that position.
    alpha_end, alpha_start, beta_end, beta_start = np.full(
        (4, n_tokens + 2, NUM_LABELS), -np.inf
    )
    alpha_end[0, OUTSIDE_LABEL] = beta_end[n_tokens + 1, OUTSIDE_LABEL] = 0.0
    for end in range(1, n_tokens + 2):
        rows = slice(offsets[end], offsets[end + 1])
        alpha_start[end - 1] = logsumexp(alpha_end[end - 1, :, None] + transitions)
        alpha_end[end, :OUTSIDE_LABEL] = logsumexp(
            alpha_start[starts[rows], :OUTSIDE_LABEL] + scores[rows]
        )
        alpha_end[end, OUTSIDE_LABEL] = alpha_start[end - 1, OUTSIDE_LABEL]
    for end in range(n_tokens + 1, 0, -1):
        rows = slice(offsets[end], offsets[end + 1])
        suffix_scores = scores[rows] + beta_end[end, :OUTSIDE_LABEL]
        beta_start[starts[rows], :OUTSIDE_LABEL] = np.logaddexp(
            beta_start[starts[rows], :OUTSIDE_LABEL], suffix_scores
        )
        beta_start[end - 1, OUTSIDE_LABEL] = beta_end[end, OUTSIDE_LABEL]
        beta_end[end - 1] = logsumexp(transitions + beta_start[end - 1], axis=1)
    log_z = alpha_end[n_tokens + 1, OUTSIDE_LABEL]
    marginals = np.exp(
        alpha_start[starts, :OUTSIDE_LABEL]
        + scores
        + beta_end[ends, :OUTSIDE_LABEL]
        - log_z
    )
    return marginals, np.exp(
        alpha_end[:, :, None] + transitions + beta_start[:, None] - log_z
    ).sum(axis=0)


def _spans_to_entities(tokens: Tokens, spans: Sequence[Span]) -> Entities:
    token_by_start, token_by_end = (
        {offset: i for i, offset in enumerate(column.tolist())}
        for column in tokens.bounds.T
    )
    entities, position = {}, 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        first = token_by_start.get(start, -1)
        last = token_by_end.get(end, -1)
        if position <= first <= last < first + MAX_TOKENS:
            position = last + 1
            entities[position, first] = KINDS.index(kind)
    return entities


def _build_training_instance(
    tokens: Tokens, gold: Entities, candidates: list[tuple[int, int]]
) -> _TrainingInstance:
    """Build a training instance, trimming tokens before the first candidate and after the last."""
    starts, ends, features = tokens.segments(candidates)
    entities = np.zeros((len(candidates), OUTSIDE_LABEL))
    transitions = np.zeros((NUM_LABELS, NUM_LABELS))
    offset = position = starts.min()
    labels = [OUTSIDE_LABEL]
    for (end, start), kind in gold.items():
        entities[candidates.index((end, start)), kind] = 1
        labels += [OUTSIDE_LABEL] * (start - position) + [kind]
        position = end
    labels += [OUTSIDE_LABEL] * (ends.max() - position + 1)
    np.add.at(transitions, (labels[:-1], labels[1:]), 1)
    segments = Segments(starts - offset, ends - offset, features)
    return _TrainingInstance(ends.max() - offset, segments, entities, transitions)
