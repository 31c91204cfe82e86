"""Test passage deduplication against a brute-force sliding-window reference."""

import random
import re
from collections import defaultdict

import pytest

from railspark.llm import passages, queries
from railspark.llm.suffixes import compute_minimisers
from tests.llm.support import documents, make_edge_case_rows, generate_text, split_words
from tests.support.tables import assert_same_rows, index_by, load, collect_rows


def reference_passage_dedup(rows, min_words):
    def iter_windows(text):
        words = split_words(text)
        return (
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        )

    def rank(doc_id):
        return float("-inf") if doc_id is None else doc_id

    def to_char_ranges(text, word_indices):
        spans = [word.span() for word in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        starts = sorted(i for i in word_indices if i - 1 not in word_indices)
        ends = sorted(i for i in word_indices if i + 1 not in word_indices)
        return [
            {"start": spans[a][0], "end": spans[b][1]} for a, b in zip(starts, ends)
        ]

    ids_by_window = defaultdict(set)
    for doc_id, text in rows:
        for window in iter_windows(text):
            ids_by_window[window].add(rank(doc_id))
    for doc_id, text in rows:
        text, repeated, removed = text or "", set(), set()
        for i, window in enumerate(iter_windows(text)):
            repeated.update(
                range(i, i + min_words) if len(ids_by_window[window]) > 1 else ()
            )
            removed.update(
                range(i, i + min_words)
                if min(ids_by_window[window]) < rank(doc_id)
                else ()
            )
        result = {
            "repeated": to_char_ranges(text, repeated),
            "n_repeated_words": len(repeated),
        }
        result |= {
            "removed": to_char_ranges(text, removed),
            "n_removed_words": len(removed),
        }
        for span in reversed(result["removed"]):
            text = text[: span["start"]] + text[span["end"] :]
        yield result | {"doc_id": doc_id, "text": text}


@pytest.mark.parametrize(
    "bucket_rows", [10_000, 60, 1], ids=["sorted", "some hot", "all hot"]
)
def test_small_vocabulary_texts_match_reference(spark, like_a_cluster, bucket_rows):
    rng = random.Random(bucket_rows)
    texts = [" ".join(rng.choices("aab", k=rng.randint(0, 80))) for _ in range(60)]
    rows = [
        *enumerate(texts),
        (70, "a " * 500),
        (71, texts[3]),
        (5, texts[9]),
        (None, texts[7]),
    ]
    deduped_df = passages.remove_repeated_passages(
        documents(spark, rows), 12, 4, bucket_rows
    )
    assert_same_rows(deduped_df, list(reference_passage_dedup(rows, 12)))


def test_skewed_bucket_is_sorted_in_bounded_groups(spark, monkeypatch):
    """All texts share a 45-word line, which is a passage only in pairs that extend the match."""
    shared_line = generate_text(0, 45)
    bucket_sizes = []
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {shared_line} {generate_text(n // 2 + 900, n % 9)} x{n}",
        )
        for n in range(1, 90)
    ]

    def spy_match_neighbours(entries, min_words, original=passages._match_neighbours):
        bucket_sizes.extend(
            row["count"] for row in entries.groupBy("gram").count().collect()
        )
        return original(entries, min_words)

    monkeypatch.setattr(passages, "_match_neighbours", spy_match_neighbours)
    actual = collect_rows(
        passages.remove_repeated_passages(documents(spark, rows), bucket_rows=10)
    )
    assert_same_rows(actual, list(reference_passage_dedup(rows, 50)))
    assert {bool(row["repeated"]) for row in actual} == {True, False} and max(
        bucket_sizes
    ) <= 10


def test_minimum_passage_length_is_fifty_words(spark):
    passage = generate_text(1, 50)
    too_short = generate_text(2, 49)
    self_repeated = generate_text(3, 60)
    rows = [
        (1, f"first {passage} one {too_short} 1"),
        (2, "😀 second " + passage.replace(" ", "\n\t") + f" two {too_short} 2"),
        (3, f"{self_repeated} and again {self_repeated}"),
        *make_edge_case_rows(),
    ]
    rows.append((2000, f"quoting {rows[8][1][50_000:90_000]} at length"))
    actual = collect_rows(passages.remove_repeated_passages(documents(spark, rows)))
    assert_same_rows(actual, list(reference_passage_dedup(rows, 50)))
    texts = {doc_id: row["text"] for doc_id, row in index_by(actual, "doc_id").items()}
    assert [texts[1], texts[2], texts[3]] == [
        rows[0][1],
        f"😀 second  two {too_short} 2",
        rows[2][1],
    ]


def test_minimisers_sample_about_one_in_twenty_suffixes():
    words = generate_text(0, 20_000).encode().split()
    assert len(compute_minimisers(words, 50, 10).positions) == pytest.approx(
        len(words) / 21, rel=0.1
    )


def test_empty_input_returns_no_rows(spark):
    assert passages.remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_on_corpus(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in load(corpus, "documents")]
    assert_same_rows(
        queries.repeated_passages(spark, corpus),
        list(reference_passage_dedup(rows, 50)),
    )
