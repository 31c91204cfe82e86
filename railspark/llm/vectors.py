"""Validate embeddings and convert them between Arrow and NumPy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    size,
    struct,
)


class ValidVectors(NamedTuple):
    """`count` rows whose `embedding` is an array of `dimensions` finite doubles."""

    rows: DataFrame
    count: int
    dimensions: int


def filter_valid_vectors(vectors: DataFrame, *passthrough_cols: str) -> ValidVectors:
    """Select `vec_id`, `embedding` and `passthrough_cols` from the rows with a valid vector.

    A vector is dropped if it is null or empty, contains a null, infinity or NaN, or does not have
    the most common length. If several lengths are equally common, the largest is used.
    """
    length_counts = (
        _filter_finite_vectors(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    count, dimensions = length_counts.agg(F.max(struct("count", "length"))).first()[
        0
    ] or (0, 0)
    return ValidVectors(
        filter_vectors_by_dimension(vectors, dimensions, *passthrough_cols),
        count,
        dimensions,
    )


def filter_vectors_by_dimension(
    vectors: DataFrame, dimensions: int, *passthrough_cols: str
) -> DataFrame:
    """Filter like `filter_valid_vectors` for a known dimension, avoiding the extra scan."""
    return _filter_finite_vectors(vectors, *passthrough_cols).filter(
        size("embedding") == dimensions
    )


def _filter_finite_vectors(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    vector = col("embedding")
    infinity = float("inf")
    # Without a match, `array_contains` returns null for arrays with nulls, so this drops those too.
    is_numeric = ~array_contains(vector, float("nan"))
    return vectors.select(
        col("vec_id").cast("long"), vector.cast("array<double>"), *passthrough_cols
    ).filter(
        is_numeric & (array_min(vector) > -infinity) & (array_max(vector) < infinity)
    )


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
