"""Test that saved codebooks and whitening models transform new rows as they did at fit time."""

import numpy as np
import pytest

from railspark.llm.fitted import load_model, save_model
from railspark.llm.vector_codes import Codebooks, compress_vectors, encode_vectors
from railspark.llm.whitening import WhiteningModel, apply_whitening, whiten
from tests.llm.support import make_invalid_vectors, embeddings

ROWS = list(
    enumerate(np.random.default_rng(5).normal(size=(60, 4)).astype(np.float32).tolist())
)
# These outnumber the valid rows: the model's dimension must be used, not the most common one.
OVERSIZED_VECTOR_ROWS = [(1000 + i, [0.5] * 6) for i in range(100)]


def test_saved_codebooks_assign_new_vectors_to_nearest_centroids(spark, tmp_path):
    codes_df, codebooks = compress_vectors(
        embeddings(spark, ROWS[:40]), parts=2, entries=8, rounds=1
    )
    save_model(spark, codebooks, str(tmp_path))
    new_df = embeddings(
        spark, [*ROWS, ROWS[-1], *OVERSIZED_VECTOR_ROWS, *make_invalid_vectors(4)]
    )
    actual = sorted(
        encode_vectors(new_df, load_model(spark, Codebooks, str(tmp_path))).collect()
    )

    assert actual[:40] == sorted(codes_df.collect())
    for row, (vec_id, vector) in zip(actual, [*ROWS, ROWS[-1]], strict=True):
        subvectors = np.floor(np.array(vector) * codebooks.scale).reshape(2, 1, 2)
        distances = ((subvectors - codebooks.entries) ** 2).sum(axis=2)
        assert (row.vec_id, list(row.code)) == (
            vec_id,
            distances.argmin(axis=1).tolist(),
        )
        assert row.error == distances.min(axis=1).sum()


def test_saved_whitening_model_matches_block_matrix_product(spark, tmp_path):
    whitened_df, model, _ = whiten(embeddings(spark, ROWS), components=3)
    save_model(spark, model, str(tmp_path))
    new_df = embeddings(
        spark, [*ROWS[:7], *OVERSIZED_VECTOR_ROWS, *make_invalid_vectors(4)]
    )
    actual = sorted(
        apply_whitening(
            new_df, load_model(spark, WhiteningModel, str(tmp_path))
        ).collect()
    )

    expected = sorted(whitened_df.collect())[:7]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert np.allclose(
        [row[2] for row in actual], [row[2] for row in expected], rtol=0, atol=1e-12
    )


def test_models_fitted_on_empty_input_return_no_rows_and_are_not_overwritten(
    spark, tmp_path
):
    empty_df = embeddings(spark, [])
    new_df = embeddings(spark, ROWS)
    model_dir = str(tmp_path)
    for model in (compress_vectors(empty_df)[1], whiten(empty_df).model):
        save_model(spark, model, model_dir)
    assert (
        encode_vectors(new_df, load_model(spark, Codebooks, model_dir)).collect() == []
    )
    assert (
        apply_whitening(new_df, load_model(spark, WhiteningModel, model_dir)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        save_model(spark, Codebooks(np.ones((1, 1, 1), np.int64), 1), model_dir)
