"""Test PII detection. All names, numbers, addresses and credentials are synthetic test data."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railspark.llm import queries
from railspark.llm.pii import detection, semi_crf
from railspark.llm.pii.examples import generate_synthetic_examples
from railspark.llm.pii.patterns import match_patterns
from railspark.llm.pii.segments import FEATURE_BITS, MAX_TOKENS, EntityShapes, Tokens
from railspark.llm.pii.semi_crf import NUM_LABELS, OUTSIDE_LABEL, Tagger
from tests.llm.annotated import annotated_sentences
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.tables import index_by, load, collect_rows

FRAGMENTS = [
    *"0159٣.-+ ()@a_é\n",
    "256",
    "10.0.",
    "4111 1111 1111 1111",
    "a@b.c",
    "+49 30 123456",
]


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(character) for character in match if character in "0123456789"]

    def passes_luhn(match):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def f_score(tagger, examples):
    pairs = [(set(tagger.tag(text)), set(spans)) for text, spans in examples]
    return (
        2 * sum(len(a & b) for a, b in pairs) / sum(len(a) + len(b) for a, b in pairs)
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_base_spans_match_reference_regexes_and_are_preserved_by_merge(text):
    base_spans = match_patterns(text)
    assert base_spans == reference_pii_spans(text)
    assert set(base_spans) <= set(
        detection.merge_spans(base_spans, detection.default_tagger().tag(text))
    )


@pytest.mark.parametrize("unit", ["a", "7", "a.", "+1", "Aa ", "1 ", "=", "@"])
def test_long_repetitive_input_takes_linear_time(unit):
    text = unit * 10_000 + " @ or x@example.org"
    assert match_patterns(text) == [("email", len(text) - 13, len(text))]
    assert all(end <= len(text) for _, _, end in detection.default_tagger().tag(text))


@pytest.mark.parametrize("seed", range(5))
def test_dynamic_programming_matches_brute_force_segmentation(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(-0.05, 0.3, (1 << FEATURE_BITS, OUTSIDE_LABEL))
    tokens = Tokens("on 12 Elm-4")
    all_spans = [(end, start) for end in range(len(tokens) + 1) for start in range(end)]
    shapes = EntityShapes(
        (tokens.outline(start, end), False) for end, start in all_spans[seed % 2 :: 2]
    )
    tagger = Tagger(weights, rng.normal(0, 1, (NUM_LABELS, NUM_LABELS)), shapes)
    tagger.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
    segments = tokens.segments(shapes.candidates(tokens))
    scores = tagger.scores(segments)

    def iter_paths(position, label):
        """Yield the score and (candidate, kind) entities of every path from a position."""
        if position > len(tokens):
            yield 0.0, ()
            return
        for total, rest in iter_paths(position + 1, OUTSIDE_LABEL):
            yield total + tagger.transitions[label, OUTSIDE_LABEL], rest
        for row in np.flatnonzero(segments.starts == position):
            for kind in range(OUTSIDE_LABEL):
                step_score = scores[row, kind] + tagger.transitions[label, kind]
                for total, rest in iter_paths(segments.ends[row], kind):
                    yield total + step_score, ((row, kind), *rest)

    all_paths = list(iter_paths(0, OUTSIDE_LABEL))
    best = [
        (segments.starts[row], segments.ends[row], kind)
        for row, kind in max(all_paths)[1]
    ]
    assert tagger.decode(tokens) == best

    marginals = np.zeros_like(scores)
    log_z = np.logaddexp.reduce([total for total, _ in all_paths])
    for total, entities in all_paths:
        for entity in entities:
            marginals[entity] += np.exp(total - log_z)
    assert semi_crf.expected_counts(tagger, len(tokens), segments)[0] == pytest.approx(
        marginals
    )


def test_decode_matches_reference_viterbi():
    tagger = detection.default_tagger()
    text = f" {generate_text(1, 60)} ".join(
        text for text, _ in generate_synthetic_examples(25, seed=7)
    )
    tokens = Tokens(text)
    best = [{OUTSIDE_LABEL: (0.0, [])}]
    for end in range(1, len(tokens) + 2):
        steps = [(end - 1, OUTSIDE_LABEL, 0.0)]
        for start in range(max(0, end - MAX_TOKENS), end if end <= len(tokens) else 0):
            shape = tokens.outline(start, end)
            if tagger.outlines.seen & {(shape, False), (shape, start in tokens.cued)}:
                (scores,) = tagger.scores(tokens.segments([(end, start)])).tolist()
                steps += [(start, kind, score) for kind, score in enumerate(scores)]
        best.append({})
        for start, label, score in steps:
            for prev_label, (total, path) in best[start].items():
                total += tagger.transitions[prev_label, label] + score
                candidate = total, path + [(start, end, label)] * (
                    label != OUTSIDE_LABEL
                )
                best[end][label] = max(best[end].get(label, candidate), candidate)
    assert tagger.decode(tokens) == best[-1][OUTSIDE_LABEL][1] != []


def test_precision_and_recall_on_hand_annotated_sentences(spark, corpus):
    tagger = detection.adapt_tagger(queries.read_documents(spark, corpus))
    counts = Counter()
    for text, expected in annotated_sentences():
        predicted = set(detection.merge_spans(match_patterns(text), tagger.tag(text)))
        counts.update(
            right=len(predicted & expected), found=len(predicted), true=len(expected)
        )
    assert counts["right"] / counts["found"] > 0.8, counts
    assert counts["right"] / counts["true"] > 0.6, counts


def test_default_tagger_f_score_on_held_out_sentences():
    assert (
        f_score(detection.default_tagger(), generate_synthetic_examples(300, seed=99))
        > 0.95
    )


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("Write to jane.doe [at] example [dot] com today.", "Write to <email> today."),
        ("You can call 415-555-0132 at night.", "You can call <phone> at night."),
        (
            "Dr. Okafor lives at 221 Baker Street, alone.",
            "Dr. <name> lives at <address>, alone.",
        ),
        (
            "So Maria Kowalska was born on 3 May 1984.",
            "So <name> was born on <birthdate>.",
        ),
        ("Use password=7602ad27cf5550de1c for now.", "Use password=<secret> for now."),
        ("My phone is 4155550132 these days.", "My phone is <phone> these days."),
        (
            "Ask Dr. Łukasz Żółkiewski, or Name: Иван Петров.",
            "Ask Dr. <name>, or Name: <name>.",
        ),
        (
            "Patient: 佐藤花子 has password=correcthorse",
            "Patient: <name> has password=<secret>",
        ),
        (
            "The invoice 4155550132 for version 2.4.1 came from New York on 12/03/2021.",
            None,
        ),
    ],
)
def test_span_boundaries_and_entity_types_in_handwritten_sentences(text, redacted):
    assert detection.redacted(text, detection.default_tagger().tag(text)) == (
        redacted or text
    )


def test_tags_are_independent_of_scoring_batch_size(monkeypatch):
    text = " 1 ".join(text for text, _ in generate_synthetic_examples(40, seed=5))
    expected = detection.default_tagger().tag(text)
    monkeypatch.setattr(semi_crf, "TOKENS_AT_ONCE", 7)
    assert detection.default_tagger().tag(text) == expected != []


def test_fits_tagger_on_bounded_sample_of_labelled_rows(spark):
    examples = [*generate_synthetic_examples(600, seed=1), (None, None)]
    labelled_df = spark.createDataFrame(
        examples, f"text string, spans {detection.SPANS_TYPE}"
    )
    tagger = detection.fit_tagger(labelled_df, max_rows=400)
    assert f_score(tagger, generate_synthetic_examples(200, seed=2)) > 0.8


def test_redacts_edge_case_rows_without_truncation(spark):
    long_text = generate_text(0, 50_000)
    rows = [*make_edge_case_rows(), (1, f"😀 a@example.org {long_text} 192.0.2.1")]
    actual = collect_rows(detection.detect_pii(documents(spark, rows), redact=True))
    expected = [*make_edge_case_rows(), (1, f"😀 <email> {long_text} <ip>")]
    assert sorted(row["text"] for row in actual) == sorted(
        text or "" for _, text in expected
    )
    assert index_by(actual, "doc_id")[1]["spans"][0] == {
        "kind": "email",
        "start": 2,
        "end": 15,
    }
    assert detection.detect_pii(documents(spark, [])).collect() == []


def test_query_matches_reference_on_corpus(spark, corpus):
    actual = index_by(collect_rows(queries.pii_spans(spark, corpus)), "doc_id")
    false_positives = 0
    for doc in load(corpus, "documents"):
        row, spans = actual[doc["doc_id"]], reference_pii_spans(doc["text"])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        false_positives += bool(row["spans"]) and not re.search("[0-9@]", doc["text"])
    assert false_positives <= 2
