"""Tests for document quality metrics and host blocking, using reference calculations."""

import random
from collections import Counter

import numpy as np
import pytest

from railspark.llm import quality, queries
from tests.llm.support import documents, make_edge_case_rows, generate_text, split_words
from tests.support.tables import assert_same_rows, index_by, load, collect_rows


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_reference_on_random_and_edge_case_texts(spark):
    rng, parts = random.Random(0), [
        "a ",
        "b ",
        "A ",
        "é😀",
        "#|",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "ab ",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=n))) for n in range(200)
    ] + make_edge_case_rows()
    rows.append((2000, "again " * 100_000))
    expected = [reference_quality_metrics(*row) for row in rows]
    assert_same_rows(
        quality.evaluate_quality_by_host(documents(spark, rows)).select(*expected[0]),
        expected,
    )


def test_blocks_host_only_with_sufficient_evidence(spark, like_a_cluster):
    pass_fail_counts = {f"fine{n}": (18 - n % 4, 2 + n % 4) for n in range(12)}
    pass_fail_counts |= {"spam": (10, 30), "unlucky": (1, 3), None: (3, 37)}
    rows = [
        (generate_text(len(host or "") + i, 60 if i < passing else 5), None, host)
        for host, (passing, failing) in pass_fail_counts.items()
        for i in range(passing + failing)
    ]
    actual = collect_rows(
        quality.evaluate_quality_by_host(
            documents(spark, [(n, *r) for n, r in enumerate(rows)])
        )
    )

    hosts = index_by(actual, "host")
    assert {host for host, row in hosts.items() if row["host_blocked"]} == {
        "spam",
        None,
    }
    assert (
        0.3
        < hosts["unlucky"]["host_failure_rate"]
        < hosts["spam"]["host_failure_rate"]
        < 0.75
    )
    assert Counter(row["host"] for row in actual if row["kept"]) == {
        host: passing
        for host, (passing, _) in pass_fail_counts.items()
        if host not in ("spam", None)
    }


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    hosts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(4, 16, len(sizes))).tolist()
    )
    prior = quality.fit_prior(
        spark.createDataFrame(hosts, "documents long, failures long")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.15)


@pytest.mark.parametrize(
    ("words", "kept"), [([], []), ([60], [True]), ([5, 60], [False, True])]
)
def test_handles_input_too_small_to_fit_prior(spark, words, kept):
    docs = documents(spark, [(count, generate_text(count, count)) for count in words])
    assert [
        row.kept
        for row in quality.evaluate_quality_by_host(docs).orderBy("doc_id").collect()
    ] == kept


def test_host_quality_query_agrees_with_labels(spark, corpus):
    actual = index_by(collect_rows(queries.host_quality(spark, corpus)), "doc_id")
    for row in load(corpus, "documents"):
        assert (
            reference_quality_metrics(row["doc_id"], row["text"]).items()
            <= actual[row["doc_id"]].items()
        )
    labels = [
        row
        for row in load(corpus, "labels")
        if not actual[row["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean([actual[row["doc_id"]]["kept"] == row["quality"] for row in labels])
        > 0.9
    )


def test_shrinkage_estimates_and_filtering_match_reference(spark):
    host_counts = {"a": (20, 1), "b": (10, 2), "c": (30, 27), "d": (2, 1), "e": (3, 0)}
    rows = [
        (size + 100 * n, generate_text(n, 5 if n < failures else 60), None, host)
        for host, (size, failures) in host_counts.items()
        for n in range(size)
    ]
    sizes, failures = np.array(list(host_counts.values())).T
    mean = np.mean(failures / sizes)
    mean_inv_size = np.mean(1 / sizes)
    strength = (1 - mean_inv_size) / (
        np.var(failures / sizes) / (mean - mean**2) - mean_inv_size
    ) - 1
    strength = np.clip(strength, quality.MIN_PRIOR_STRENGTH, quality.MAX_PRIOR_STRENGTH)
    rates = dict(zip(host_counts, (failures + mean * strength) / (sizes + strength)))
    expected = [
        {"doc_id": doc_id, "host_failure_rate": rates[host]}
        | {"kept": len(text.split()) >= 50 and 1 - rates[host] >= (1 - mean) / 2}
        for doc_id, text, _, host in rows
    ]
    assert_same_rows(
        quality.evaluate_quality_by_host(documents(spark, rows)).select(*expected[0]),
        expected,
    )
