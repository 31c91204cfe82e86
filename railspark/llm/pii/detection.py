"""Detect and redact PII across a corpus without a shuffle."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length, lit, pmod, split, xxhash64

from railspark.llm.pii.examples import corpus_examples, generate_synthetic_examples
from railspark.llm.pii.patterns import Span, match_patterns
from railspark.llm.pii.semi_crf import KINDS, Tagger, train
from railspark.llm.text import doc_id, text_or_empty
from railspark.llm.workers import map_rows

SPANS_TYPE = "array<struct<kind string, start long, end long>>"
MAX_LINE_CHARS = 1000


def detect_pii(
    docs: DataFrame, tagger: Tagger | None = None, redact: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, pattern matches (`base_spans`) and all detected PII (`spans`).

    `spans` merges the pattern matches with the tagger's predictions. Spans use code point offsets
    and are sorted by kind, then start. If `redact` is set, a `text` column is added with each span
    replaced by a placeholder such as <email>. Null or empty text has no spans. Each row is
    processed independently and in full, so null ids and duplicate rows need no special handling.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(
        tagger or default_tagger()
    )

    def detect_spans(document_id: int | None, text: str) -> list[tuple]:
        base_spans = match_patterns(text)
        spans = merge_spans(base_spans, broadcast_tagger.value.tag(text))
        return [
            (document_id, base_spans, spans, redacted(text, spans) if redact else None)
        ]

    detections = map_rows(
        docs.select(doc_id(), text_or_empty().alias("text")),
        detect_spans,
        f"doc_id long, base_spans {SPANS_TYPE}, spans {SPANS_TYPE}, text string",
    )
    return detections if redact else detections.drop("text")


@cache
def default_tagger(examples: int = 3000, seed: int = 0) -> Tagger:
    """Return a tagger trained on synthetic sentences. The model has a fixed size of about 5 MB."""
    return train(generate_synthetic_examples(examples, seed))


def adapt_tagger(docs: DataFrame, max_lines: int = 2000, seed: int = 0) -> Tagger:
    """Train a tagger on an unlabelled corpus using `corpus_examples`.

    Samples up to `max_lines` distinct lines of at most `MAX_LINE_CHARS` characters from roughly
    `max_lines` documents. The sample depends only on the input rows. Empty input gives the default
    tagger.
    """
    stride = docs.count() // max_lines + 1
    lines = (
        docs.filter(pmod(xxhash64(doc_id()), lit(stride)) == 0)
        .select(explode(split(text_or_empty(), "\n")).alias("line"))
        .filter(length("line") <= MAX_LINE_CHARS)
        .distinct()
    )
    sample = lines.orderBy(xxhash64("line"), "line").limit(max_lines).collect()
    return train(corpus_examples([row.line for row in sample], seed))


def fit_tagger(labelled: DataFrame, max_rows: int = 5000, epochs: int = 2) -> Tagger:
    """Train on a sample of up to `max_rows` fully annotated sentences (`text` and `spans`)."""
    rows = labelled.select("text", "spans").dropna()
    sample = rows.orderBy(xxhash64("text"), "spans").limit(max_rows).collect()
    examples = [
        (text, [Span(s.kind, s.start, s.end) for s in spans]) for text, spans in sample
    ]
    return train(examples, epochs)


def merge_spans(base_spans: list[Span], predicted_spans: list[Span]) -> list[Span]:
    """Merge pattern matches with the tagger's predictions, keeping all base spans.

    A prediction is dropped if base spans fully cover it or it overlaps one of the same kind.
    """
    covered_by_kind = {kind: set() for kind in KINDS}
    for kind, start, end in base_spans if predicted_spans else ():
        covered_by_kind[kind].update(range(start, end))
    all_covered = set().union(*covered_by_kind.values())
    new_spans = [
        span
        for span in predicted_spans
        if covered_by_kind[span.kind].isdisjoint(range(span.start, span.end))
        and not all_covered.issuperset(range(span.start, span.end))
    ]
    return sorted(
        base_spans + new_spans, key=lambda span: (KINDS.index(span.kind), span.start)
    )


def redacted(text: str, spans: list[Span]) -> str:
    """Replace each span with a `<kind>` placeholder. Overlapping spans share one placeholder."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            parts += [text[position:start], f"<{kind}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
