"""Test that source mixing meets its targets, samples without bias and is deterministic."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col

from railspark.functions.draws import KeyedRandom
from railspark.llm import mixing, queries
from tests.llm.support import documents, make_edge_case_rows, split_words
from tests.support.tables import assert_same_rows, load, collect_rows


def exact_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = dict(zip(names, cycle([3, 1, 2]))), {}
    while True:
        budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[name] for name in names if name not in capped)
        targets = {
            name: budget * weights[name] / total_weight
            for name in names
            if name not in capped
        }
        over_cap = {
            name: 2 * sizes[name] for name in targets if targets[name] > 2 * sizes[name]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


def assert_meets_targets(plan, texts_and_sources):
    sizes, by_source = Counter(), defaultdict(list)
    for text, source in texts_and_sources:
        sizes[source] += len(split_words(text))
    for row in plan:
        by_source[row["source"]].append(row)
    assert len(plan) == len(texts_and_sources)
    for source, target in exact_targets(sizes).items():
        rows = by_source[source]
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] == row["copies"] * row["size"]
            assert abs(row["copies"] - (row["size"] and target / sizes[source])) < 1


def test_query_meets_targets_on_corpus(spark, corpus):
    docs = [(row["text"], row["source"]) for row in load(corpus, "documents")]
    assert_meets_targets(collect_rows(queries.source_mix(spark, corpus)), docs)


def test_deep_sampling_tree_handles_edge_cases_and_skewed_source(spark, like_a_cluster):
    sources = ["hot", "hot", "hot", "Z", "a", "é", "😀", "￿", ""]
    rows = [(n, "w " * (n * 7 % 40), None, sources[n % 9]) for n in range(300)]
    rows += [(400, " ", None, "blank"), *[(401, "twenty times", None, "a")] * 20]
    rows += [
        (*row, None, None) for row in make_edge_case_rows() if len(row[1] or "") < 1000
    ]
    plan = collect_rows(
        mixing.plan_mix(documents(spark, rows), (3, 1, 2), 1.5, fan_in=8)
    )
    assert_meets_targets(plan, [(text, source) for _, text, _, source in rows])
    reordered_plan_df = mixing.plan_mix(
        documents(spark, rows[::-1], 5), (3, 1, 2), 1.5, fan_in=8
    )
    assert_same_rows(reordered_plan_df, plan)


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = documents(
        spark, [(n, "w " * (1, 5, 40)[n % 3], None, "only") for n in range(9000)]
    )
    plans = [
        collect_rows(mixing.plan_mix(docs, [1], budget=0.3, seed=seed))
        for seed in (1, 2)
    ]
    for size in (1, 5, 40):
        copy_counts = [
            row["copies"] for plan in plans for row in plan if row["size"] == size
        ]
        assert np.mean(copy_counts) == pytest.approx(0.3, abs=0.04)
    first_ids, second_ids = (
        {row["doc_id"] for row in plan if row["copies"]} for plan in plans
    )
    assert len(first_ids & second_ids) / 9000 == pytest.approx(0.09, abs=0.03)


def test_mix_upsamples_full_rows_by_source_weight(spark):
    rows = [
        (1, "a b", "en", "twice"),
        (1, "a b", "en", "twice"),
        (2, "a b c d", None, None),
    ]
    docs = documents(spark, [*rows, (3, "not at all taken", "en", "unnamed")])
    mixed_df = mixing.mix_sources(docs, {"twice": 2, None: 1})
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row[:4] for row in mixed_df.collect()) == {rows[0]: 4, rows[2]: 1}


def test_tree_pivotal_sampling_matches_sequential_reference(spark):
    sizes = [1 + i * 7 % 23 for i in range(16)]
    masses = [size * 3 / 8 for size in sizes]
    rows = [("a", i, size, masses[i]) for i, size in enumerate(sizes)]
    for span in (4, 16):
        draw_col = KeyedRandom(5, col("id")).between(
            f"duel {span}", 0, mixing.DRAW_STEPS - 1
        )
        draws = [
            value / mixing.DRAW_STEPS
            for (value,) in spark.range(16).select(draw_col).collect()
        ]
        for start in range(0, 16, span):
            undecided = [
                n for n in range(start, start + span) if 0 < masses[n] < sizes[n]
            ]
            pivot, *candidates = sorted(
                undecided, key=lambda n: (sizes[n], n), reverse=True
            )
            for candidate in candidates:
                gain = min(sizes[pivot] - masses[pivot], masses[candidate])
                loss = min(sizes[candidate] - masses[candidate], masses[pivot])
                pivot_gains = draws[candidate] * (gain + loss) < loss
                receiver, donor, delta = (
                    (pivot, candidate, gain)
                    if pivot_gains
                    else (candidate, pivot, loss)
                )
                masses[receiver], masses[donor] = (
                    masses[receiver] + delta,
                    masses[donor] - delta,
                )
                pivot = donor if masses[receiver] == sizes[receiver] else receiver
    fractions_df = spark.createDataFrame(
        rows, "source string, place long, size long, mass double"
    )
    rounded_up = sorted(
        row.place
        for row in mixing._apply_pivotal_sampling(fractions_df, 16, 5, 4).collect()
    )
    assert rounded_up == [i for i, size in enumerate(sizes) if 2 * masses[i] >= size]
