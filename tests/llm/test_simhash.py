"""Tests for SimHash connected components against a brute-force pairwise reference."""

import random

import pytest
from xxhash import xxh64_intdigest

from railspark.llm import queries, simhash
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.tables import assert_same_rows, load, collect_rows


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def components(nodes, is_linked):
    groups = []
    for node in nodes:
        adjacent = [
            group for group in groups if any(is_linked(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return {frozenset(group) for group in groups}


def expected_components(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    component_ids = {}
    for group in components(
        {fp for _, fp in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    ):
        doc_ids = [
            doc_id for doc_id, fp in fingerprints if fp in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        {"doc_id": k, "fingerprint": fp, "component_id": component_ids[fp]}
        for k, fp in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < 150:
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_rows = [(fp - (fp >> 63 << 64),) for fp in set(fingerprints)]
    links_df = simhash.link_fingerprints(
        spark.createDataFrame(signed_rows, "fingerprint long"), radius
    )
    links = [frozenset(fp % 2**64 for fp in link) for link in links_df.collect()]

    assert all((a ^ b).bit_count() <= radius for a, b in links)
    assert components(set(fingerprints), lambda a, b: {a, b} in links) == components(
        set(fingerprints), lambda a, b: (a ^ b).bit_count() <= radius
    )


def test_clusters_edit_chains_duplicates_and_edge_cases(spark, like_a_cluster):
    words, rows = generate_text(0, 600).split(), []
    for i in range(40):
        words[i * 13] = "edited"
        rows.append((500 - i, " ".join(words)))
    rows += [(i, "The SAME text again") for i in range(100)] + make_edge_case_rows()
    expected = expected_components(rows)
    docs = documents(spark, rows)
    component_ids = {row["component_id"] for row in expected}
    assert len(component_ids) < len({row["fingerprint"] for row in expected})

    actual = collect_rows(simhash.find_near_duplicates(docs).drop("text_hash"))
    assert {row["doc_id"] for row in actual if row.pop("kept")} == component_ids
    assert_same_rows(
        [row | {"fingerprint": row["fingerprint"] % 2**64} for row in actual], expected
    )


def test_near_duplicates_query_matches_reference(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    expected = expected_components(
        [(row["doc_id"], row["text"]) for row in load(corpus_dir, "documents")]
    )
    expected_hex = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected
    ]
    assert_same_rows(
        queries.near_duplicates(spark, corpus_dir).drop("kept"), expected_hex
    )


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash.fingerprint(b"word " * 140_000) % 2**64 == reference_simhash(
        "word word word"
    )
