"""Tests for product quantization against a brute-force nearest-centroid reference."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from railspark.llm import queries, vector_codes
from railspark.llm.grid_cells import GridSearch
from tests.llm.support import make_invalid_vectors, embeddings
from tests.support.tables import assert_same_rows, load, only


def brute_force_nearest(points, centroids):
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_quantization(rows, num_subspaces=4, num_centroids=256, num_iterations=4):
    """Compute the expected query output for valid (vec_id, embedding, label) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    fixed_point = np.floor(
        np.array([row[1] for row in rows], np.float32) * 1024.0
    ).astype(np.int64)
    codebooks, codes, errors = [], [], 0
    for points in np.split(fixed_point, num_subspaces, axis=1):
        codebook = points[:num_centroids].copy()
        for _ in range(num_iterations):
            assignments, _ = brute_force_nearest(points, codebook)
            for k in set(assignments):
                codebook[k] = (
                    points[assignments == k].sum(axis=0) // (assignments == k).sum()
                )
        assignments, distances = brute_force_nearest(points, codebook)
        codebooks, codes, errors = (
            [*codebooks, *codebook.ravel()],
            [*codes, assignments],
            errors + distances,
        )
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    digest = sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    return [
        {"vec_id": row[0], "code": bytes(code).hex(), "error": error}
        | {"label_error": error_by_label[row[2]], "codebooks_sha256": digest}
        for row, code, error in zip(rows, np.transpose(codes).tolist(), errors)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.sampled_from([3, 300, 1 << 28]).flatmap(
        lambda bound: arrays(np.int64, (30, 3), elements=st.integers(-bound, bound))
    ),
    st.integers(1, 12),
    st.sampled_from([1, 2, 7, 64, 1 << 20]),
)
def test_grid_search_matches_brute_force(vectors, num_centroids, cell_width):
    search = GridSearch(vectors[:num_centroids], cell_width, max_cells=20)
    for points in (vectors, vectors[::-2], vectors + 1):
        assert np.array_equal(
            search.nearest(points), brute_force_nearest(points, vectors[:num_centroids])
        )


def test_grid_search_caches_cells_and_prunes_candidates(monkeypatch):
    rng, computed_cells = np.random.default_rng(1), []
    search = GridSearch(rng.integers(-500, 500, (256, 2)), cell_width=32)

    def spy_undominated(self, cells, original=GridSearch._undominated):
        computed_cells.extend(map(tuple, cells))
        return original(self, cells)

    monkeypatch.setattr(GridSearch, "_undominated", spy_undominated)
    for _ in range(3):
        assert (
            search.candidates(rng.integers(-512, 512, (5000, 2))).sum(axis=1).mean() < 8
        )
    assert len(computed_cells) == len(set(computed_cells)) <= 32 * 32


@pytest.mark.parametrize("partitions", [1, 5])
def test_handles_edge_cases_ties_and_label_skew(
    spark, tmp_path, like_a_cluster, partitions
):
    rng = np.random.default_rng(2)
    vectors = (rng.integers(-3, 3, (700, 8)) / 1000).tolist()
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    rows = [
        (900 - n, vector, [None, 1, 1, n][n % 4]) for n, vector in enumerate(vectors)
    ]
    rows += [
        rows[-1],
        (rows[-2][0], vectors[1], 7),
        (None, [-0.0, *vectors[2][1:]], None),
    ]
    input_df = embeddings(spark, rows + make_invalid_vectors(8), partitions)
    input_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        queries.compressed_vectors(spark, str(tmp_path)), reference_quantization(rows)
    )


def test_round_trip_is_lossless_with_fewer_rows_than_centroids(spark):
    rows = [(n, [n / 1024, -n / 512, 0.25, -1.0], n) for n in range(5)]
    codes, codebooks = vector_codes.compress_vectors(embeddings(spark, rows), parts=2)
    assert codebooks.entries.shape == (2, 5, 2)
    assert {row.error for row in codes.collect()} == {0}
    null_code_df = spark.createDataFrame(
        [(9, None, None)], "vec_id long, code binary, error long"
    )
    restored = vector_codes.restore_vectors(codes.union(null_code_df), codebooks)
    assert sorted(restored.collect()) == [*(row[:2] for row in rows), (9, None)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [float("nan")] * 4)]], ids=["none", "broken"]
)
def test_returns_empty_result_without_valid_rows(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.compressed_vectors(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("vector", "complaint"), [([1.0] * 6, "equal parts"), ([1e30] * 4, "too large")]
)
def test_rejects_indivisible_dimensions_and_out_of_range_values(
    spark, vector, complaint
):
    with pytest.raises(ValueError, match=complaint):
        vector_codes.compress_vectors(embeddings(spark, [(1, vector)]))


def test_compressed_vectors_query_matches_reference(spark, corpus):
    rows = only(load(corpus, "embeddings"), "vec_id", "embedding", "label")
    expected = reference_quantization([tuple(row.values()) for row in rows])
    assert_same_rows(queries.compressed_vectors(spark, corpus), expected)
