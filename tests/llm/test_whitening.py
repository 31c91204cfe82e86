"""Tests for block-matrix whitening against an in-memory SVD of the full dataset."""

import numpy as np
import pytest

from railspark.llm import queries, whitening
from tests.llm.support import make_invalid_vectors, embeddings
from tests.support.tables import load, collect_rows


def reference_whitening(matrix, num_components):
    """Return the whitened rows and the explained variance ratios."""
    u, singular_values, vt = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign(vt[np.arange(len(vt)), np.abs(vt).argmax(axis=1)])
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (u * signs * np.sqrt(len(matrix)))[:, :num_components], variance_ratios[
        :num_components
    ]


def assert_matches_reference_whitening(actual, rows):
    """Check query output against the reference. Input `rows` must be valid, with ascending IDs."""
    fixed_point = np.floor(
        np.array([row[1] for row in rows], np.float32) * 64.0
    ).astype(np.int64)
    whitened, variance_ratios = reference_whitening(fixed_point, 32)
    deviations = ((len(rows) * fixed_point - fixed_point.sum(axis=0)) ** 2).sum(axis=1)
    actual = sorted(actual, key=lambda row: (row["vec_id"], row["component"]))
    exact_columns = ["vec_id", "component", "n", "deviation"]
    assert [[row[name] for name in exact_columns] for row in actual] == [
        [row[0], component + 1, len(rows), deviation]
        for row, deviation in zip(rows, deviations)
        for component in range(len(variance_ratios))
    ]
    assert np.allclose(
        [row["whitened"] for row in actual], whitened.ravel(), rtol=0, atol=1e-9
    )
    assert np.allclose(
        [row["explained"] for row in actual],
        np.tile(variance_ratios, len(rows)),
        rtol=1e-10,
    )
    (identity_error,) = {row["identity_error"] for row in actual}
    assert identity_error < 1e-10


@pytest.mark.parametrize(("partitions", "task_bytes"), [(1, 1 << 25), (7, 1200)])
def test_handles_edge_cases_regardless_of_partitioning(
    spark, like_a_cluster, partitions, task_bytes
):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1000).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    rows = [
        (None if n % 50 == 0 else n // 2, row) for n, row in enumerate(matrix.tolist())
    ]
    vectors = embeddings(spark, rows + make_invalid_vectors(6), partitions)
    actual, model, identity_error = whitening.whiten(vectors, 4, task_bytes)

    actual = collect_rows(actual)
    passthrough_rows = [(row["vec_id"], row["embedding"]) for row in actual]
    assert sorted(passthrough_rows, key=str) == sorted(rows, key=str)
    input_matrix = np.array([row["embedding"] for row in actual])
    whitened, variance_ratios = reference_whitening(input_matrix, 4)
    assert np.allclose([row["whitened"] for row in actual], whitened, rtol=0, atol=1e-9)
    assert np.allclose(
        (input_matrix - model.mean) @ model.matrix, whitened, rtol=0, atol=1e-9
    )
    assert np.allclose(model.explained, variance_ratios) and identity_error < 1e-10


def test_scatter_and_projection_are_balanced_across_partitions(spark):
    ones = whitening._to_dense_matrix(np.ones((5, 2)))
    blocks = spark.sparkContext.parallelize([(i, ones) for i in range(36)], 9)
    matrix = whitening._TallMatrix(blocks, count=36, block_rows=5, columns=2, lanes=3)
    partitions = matrix.partial_scatters().blocks.glom().collect()
    assert [[block[0, 0] for _, block in partition] for partition in partitions] == [
        [4 * 5]
    ] * 9
    assert [
        len(partition) for partition in matrix.times(np.eye(2)).glom().collect()
    ] == [4] * 9


def test_components_without_variance_are_zero(spark):
    rows = [(1, [1.0, 5.0, 1.0]), (2, [3.0, 5.0, 3.0])]
    actual, model, identity_error = whitening.whiten(embeddings(spark, rows))
    assert np.allclose(
        [row.whitened for row in sorted(actual.collect())], [[-1, 0, 0], [1, 0, 0]]
    )
    assert np.allclose(model.explained, [1, 0, 0]) and identity_error < 1e-12


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, None), (2, [float("inf")]), (3, [float("nan")]), (4, [None])], []),
        ([(7, [-0.3])], [(7, 1, 1, 0, 0.0, 0.0, 0.0)]),
    ],
    ids=["no row", "no usable row", "one row"],
)
def test_query_handles_empty_invalid_and_single_row_input(
    spark, tmp_path, rows, expected
):
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == expected


def test_whitened_embeddings_query_matches_reference(spark, corpus):
    rows = sorted(
        (row["vec_id"], row["embedding"]) for row in load(corpus, "embeddings")
    )
    assert_matches_reference_whitening(
        collect_rows(queries.whitened_embeddings(spark, corpus)), rows
    )
