"""PCA whitening of embeddings with MLlib's distributed block matrices.

The centered vectors are the rows of a tall matrix X, stored as indexed row blocks. Its scatter
matrix is X.T @ X, and the whitened vectors are the product of X and the whitening matrix. Nothing
larger than a dimensions-by-dimensions matrix is collected to the driver.

`BlockMatrix.multiply` partitions the blocks of its *result* over a square grid of tasks. The scatter
matrix is a single block, so one task would receive all of X. To avoid this skew the operands are
staggered: each row block is shifted into one of several block columns, called lanes. Multiplying two
staggered layouts gives a grid of partial scatter matrices, one per task, which sum to the full one.
Multiplying a staggered X by a block-diagonal matrix of copies of the whitening matrix distributes
the work in the same way.
"""

from dataclasses import dataclass
from math import ceil, sqrt
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size

from railspark.llm.vectors import (
    as_lists,
    as_matrix,
    filter_valid_vectors,
    filter_vectors_by_dimension,
)
from railspark.llm.workers import Batches, map_batches
from railspark.plans.checkpoints import pin
from railspark.plans.joins import hint_shuffle
from railspark.plans.numbering import number_rows_unordered

# Each matrix multiplication task holds its share of both operands in memory.
TASK_BYTES = 32 << 20
BLOCKS_PER_TASK = 8

ROW_SCHEMA = "vec_id long, embedding array<double>, whitened array<double>"


@dataclass(frozen=True)
class WhiteningModel:
    """The whitening transform (x - mean) @ `matrix`, fitted on `count` vectors that total `sums`.

    `explained` is the explained variance ratio of each component.
    """

    count: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.count


class WhiteningResult(NamedTuple):
    """The whitened rows and the fitted model.

    `identity_error` is the maximum absolute deviation of the rows' covariance from the identity.
    """

    rows: DataFrame
    model: WhiteningModel
    identity_error: float


def whiten(
    vectors: DataFrame, components: int = 32, task_bytes: int = TASK_BYTES
) -> WhiteningResult:
    """Fit on all valid rows and return each row's `vec_id`, `embedding` and `whitened` vector.

    `whitened` holds the top `components` principal components, capped at the input dimension, each
    with unit population variance. Signs are chosen so that a component's largest loading is
    positive; tied variances may produce any basis of their eigenspace. Zero-variance components,
    which occur with few or identical rows, are 0 for every row and excluded from the identity error.

    Rows dropped by `filter_valid_vectors` are excluded. Duplicate rows and null ids get no special
    treatment, other columns are ignored, and empty input returns no rows.
    """
    valid_df, count, dimensions = filter_valid_vectors(vectors)
    if not count:
        empty_model = WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
        return WhiteningResult(
            valid_df.withColumn("whitened", col("embedding")), empty_model, 0.0
        )

    spark = valid_df.sparkSession
    row_bytes = 8 * dimensions
    n_tasks = max(spark.sparkContext.defaultParallelism, count * row_bytes / task_bytes)
    lanes = ceil(sqrt(n_tasks))
    block_rows = ceil(count / (BLOCKS_PER_TASK * lanes**2))
    blocks = number_rows_unordered(_pack_blocks(valid_df, block_rows), "block", first=0)
    sums = _sum_arrays(blocks, "sums")

    def center_block(block: Row) -> tuple[int, DenseMatrix]:
        """Subtract the mean. Scaling by the count first keeps this exact even for large integers."""
        values = np.frombuffer(block["values"]).reshape(-1, dimensions)
        centered = np.zeros((block_rows, dimensions))
        centered[: len(values)] = (count * values - sums) / count
        return block["block"], _to_dense_matrix(centered)

    centered = (
        blocks.select("block", "values").repartition(lanes**2).rdd.map(center_block)
    )
    tall_matrix = _TallMatrix(centered, blocks.count(), block_rows, dimensions, lanes)
    model = _fit_model(count, sums, tall_matrix.scatter() / count, components)
    projected = _checkpoint_product(spark, tall_matrix.times(model.matrix))
    return WhiteningResult(
        _unpack_blocks(blocks, projected),
        model,
        _compute_identity_error(projected, model),
    )


def apply_whitening(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Whiten vectors with a previously fitted model, in a single pass with no shuffle.

    The output schema matches `whiten`. Only vectors with the model's dimension are valid, so a
    model fitted on empty input returns no rows.
    """

    def project(batches: Batches) -> Batches:
        for batch in batches:
            centered = (
                model.count * as_matrix(batch["embedding"]) - model.sums
            ) / model.count
            yield batch.append_column("whitened", as_lists(centered @ model.matrix))

    return map_batches(
        filter_vectors_by_dimension(vectors, len(model.sums)), project, ROW_SCHEMA
    )


class _TallMatrix:
    """A matrix stored as `count` indexed row `blocks` of equal size, which may be zero-padded."""

    def __init__(
        self, blocks: RDD, count: int, block_rows: int, columns: int, lanes: int
    ):
        def stagger_blocks(stride: int) -> BlockMatrix:
            keyed_blocks = blocks.map(
                lambda block: ((block[0], block[0] // stride % lanes), block[1])
            )
            return BlockMatrix(
                keyed_blocks, block_rows, columns, count * block_rows, lanes * columns
            )

        self._context = blocks.context
        self._lanes = lanes
        self._by_turns = stagger_blocks(1)
        self._by_runs = stagger_blocks(lanes)

    def partial_scatters(self) -> BlockMatrix:
        """Return a partial scatter matrix per pair of lanes, over the rows assigned to that pair."""
        return self._by_runs.transpose().multiply(self._by_turns)

    def scatter(self) -> np.ndarray:
        return (
            self.partial_scatters()
            .blocks.map(lambda block: block[1].toArray())
            .treeReduce(add)
        )

    def times(self, matrix: np.ndarray) -> RDD:
        """Multiply by a small local matrix and return the indexed row blocks of the product."""
        (rows, columns), lanes, dense = (
            matrix.shape,
            self._lanes,
            _to_dense_matrix(matrix),
        )
        diagonal_blocks = self._context.parallelize(range(lanes), lanes).map(
            lambda n: ((n, n), dense)
        )
        diagonal = BlockMatrix(
            diagonal_blocks, rows, columns, lanes * rows, lanes * columns
        )
        product = self._by_turns.multiply(diagonal)
        return product.blocks.map(lambda block: (block[0][0], block[1].toArray()))


def _fit_model(
    count: int, sums: np.ndarray, covariance: np.ndarray, components: int
) -> WhiteningModel:
    variances, axes = np.linalg.eigh(covariance)
    variances = variances[::-1][:components]
    axes = axes[:, ::-1][:, :components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    has_variance = variances > variances[0] * len(covariance) * np.finfo(float).eps
    matrix = np.zeros_like(axes)
    explained = np.zeros_like(variances)
    matrix[:, has_variance] = axes[:, has_variance] / np.sqrt(variances[has_variance])
    explained[has_variance] = variances[has_variance] / np.trace(covariance)
    return WhiteningModel(count, sums, matrix, explained)


def _compute_identity_error(projected: DataFrame, model: WhiteningModel) -> float:
    """Measure the identity error on the actual output rows, which are projections of centered rows."""
    mean = _sum_arrays(projected, "sums") / model.count
    second_moments = (
        _sum_arrays(projected, "scatter").reshape(len(mean), len(mean)) / model.count
    )
    return float(
        np.abs(
            second_moments - np.outer(mean, mean) - np.diag(model.explained > 0)
        ).max()
    )


def _pack_blocks(df: DataFrame, block_rows: int) -> DataFrame:
    """Pack each partition into one row per `block_rows` vectors, plus one for any remainder."""

    def rebatch(batches: Batches) -> Batches:
        remainder = []
        for batch in batches:
            buffered = pa.concat_batches([*remainder, batch])
            *full_blocks, last_block = (
                buffered.slice(i, block_rows)
                for i in range(0, len(buffered), block_rows)
            )
            yield from full_blocks
            remainder = [last_block]
        yield from remainder

    def pack(batches: Batches) -> Batches:
        for block in rebatch(batches):
            values = as_matrix(block["embedding"])
            yield pa.record_batch(
                {
                    "vec_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["vec_id"]
                    ),
                    "values": [values.tobytes()],
                    "sums": as_lists(values.sum(axis=0, keepdims=True)),
                }
            )

    return map_batches(
        df, pack, "vec_ids array<long>, values binary, sums array<double>"
    )


def _checkpoint_product(spark: SparkSession, product: RDD) -> DataFrame:
    def serialize_with_stats(block: tuple[int, np.ndarray]) -> tuple:
        block_id, values = block
        scatter = (values.T @ values).ravel()
        return block_id, values.tobytes(), values.sum(axis=0).tolist(), scatter.tolist()

    schema = "block long, whitened binary, sums array<double>, scatter array<double>"
    return pin(
        spark.createDataFrame(
            product.map(serialize_with_stats), schema, verifySchema=False
        )
    )


def _unpack_blocks(blocks: DataFrame, projected: DataFrame) -> DataFrame:
    def explode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        vec_ids = block["vec_ids"].flatten()
        width = block["width"][0].as_py()
        values = np.frombuffer(block["values"][0].as_py()).reshape(len(vec_ids), -1)
        whitened = np.frombuffer(block["whitened"][0].as_py()).reshape(-1, width)
        columns = [vec_ids, as_lists(values), as_lists(whitened[: len(vec_ids)])]
        return pa.record_batch(columns, ["vec_id", "embedding", "whitened"])

    def unpack(batches: Batches) -> Batches:
        return (
            explode_block(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        )

    whitened_blocks = projected.select("block", "whitened", size("sums").alias("width"))
    joined = blocks.select("block", "vec_ids", "values").join(
        hint_shuffle(whitened_blocks), "block"
    )
    return map_batches(joined, unpack, ROW_SCHEMA)


def _sum_arrays(blocks: DataFrame, column: str) -> np.ndarray:
    """Return the element-wise sum of a column of equal-length arrays."""
    sums = blocks.select(posexplode(column)).groupBy("pos").agg(F.sum("col")).collect()
    return np.array([total for _, total in sorted(sums)])


def _to_dense_matrix(matrix: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*matrix.shape, matrix.ravel(order="F"))
