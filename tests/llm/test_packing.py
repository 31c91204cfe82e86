"""Test that sequence packing preserves every token and matches sequential bin packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from railspark.llm import packing, queries
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.tables import index_by, load, collect_rows


def reference_bin_packing(lengths, capacity):
    large = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large:
        bins.append([large.pop()])
        if fitting_lengths := [
            length for length in large if length + bins[-1][0] <= capacity
        ]:
            large.remove(fitting_lengths[-1])
            bins[-1].append(fitting_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            pieces for pieces in bins if sum(pieces) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def assert_packed(pieces, rows, encode, capacity):
    """Assert each token is in exactly one piece and sequences have no gaps or overflow."""
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode(text), 2], "<u4")
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 40), st.lists(st.tuples(st.integers(0, 39), st.integers(1, 12))))
def test_histogram_plan_matches_reference_bin_packing(capacity, counts):
    lengths = sorted(
        length % capacity + 1 for length, count in counts for _ in range(count)
    )
    length_by_rank = {}
    sequence_lengths = defaultdict(int)
    for run in packing.plan_runs(Counter(lengths), capacity):
        for i in range(run.pieces):
            sequence_id = run.first_sequence + i // run.per_sequence
            assert (
                sequence_lengths[sequence_id]
                == run.first_offset + i % run.per_sequence * run.length
            )
            sequence_lengths[sequence_id] += run.length
            length_by_rank[run.first_rank + i] = run.length
    assert length_by_rank == dict(enumerate(lengths))
    assert sorted(sequence_lengths.values()) == sorted(
        map(sum, reference_bin_packing(lengths, capacity))
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 2 * 10**9, 1024).tolist()
    runs = packing.plan_runs(dict(enumerate(counts, 1)), 1024)
    assert sum(run.pieces for run in runs) == sum(counts)
    assert len(runs) < 10 * 1024


def test_packs_edge_case_rows_into_sequences(spark, encode, like_a_cluster):
    rows = [(n, generate_text(n, n)) for n in range(40)] + make_edge_case_rows()
    rows += [
        (100 + num_tokens, " a" * num_tokens) for num_tokens in (62, 63, 64, 127, 128)
    ]
    packed_df = packing.pack_documents(documents(spark, rows), capacity=64, end_id=2)
    pieces = collect_rows(packed_df)
    sequence_lengths = assert_packed(pieces, rows, encode, 64)

    sequences = index_by(
        collect_rows(packing.build_sequences(packed_df)), "sequence_id"
    )
    assert {
        key: len(row["ids"]) // 4 for key, row in sequences.items()
    } == sequence_lengths
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"].startswith(piece["ids"], 4 * piece["offset"])
        assert (piece["doc_id"], piece["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )


def test_query_packing_efficiency_exceeds_99_percent(spark, corpus, encode):
    rows = [(row["doc_id"], row["text"]) for row in load(corpus, "documents")]
    sequence_lengths = assert_packed(
        collect_rows(queries.packed_sequences(spark, corpus)), rows, encode, 1024
    )
    assert sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)
