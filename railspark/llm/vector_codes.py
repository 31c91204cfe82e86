"""Compress vectors to one byte per subvector with product quantization (Jégou, Douze and Schmid,
"Product Quantization for Nearest Neighbor Search", 2011).

All arithmetic uses integers, so codebooks and codes do not depend on partitioning. Each training
round scans the vectors once and shuffles one partial sum per task and centroid (codebook entry).
Nearest centroids are found through memoized grid cells (see `grid_cells`).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from railspark.llm.grid_cells import GridSearch
from railspark.llm.vectors import (
    as_lists,
    as_matrix,
    filter_valid_vectors,
    filter_vectors_by_dimension,
)
from railspark.llm.workers import Batches, map_batches

MAX_ENTRIES = 256
CELL_WIDTH = 32


@dataclass(frozen=True)
class Codebooks:
    """Subvector centroids, indexed as `entries[part, entry]`, in integer units of 1 / `scale`."""

    entries: np.ndarray
    scale: int


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    scale: int = 1024,
    cell_width: int = CELL_WIDTH,
    carry: Sequence[str] = (),
) -> tuple[DataFrame, Codebooks]:
    """Return `vec_id`, `code` and squared `error` per valid `embedding`, and the trained codebooks.

    Components are multiplied by `scale` and floored. Each subvector's codebook is initialized from
    the rows with the smallest ids, so it has fewer than `entries` centroids only if there are fewer
    rows. Null ids sort first, and rows with the same id are ordered by vector. Each of the `rounds`
    k-means iterations moves a centroid to the floored mean of its assigned subvectors, and leaves
    unused centroids unchanged. Ties go to the lowest index. `cell_width` only affects performance.

    Rows dropped by `filter_valid_vectors` are not encoded, and duplicate rows are each counted and
    encoded. Empty input returns no rows and empty codebooks. Columns in `carry` are passed through,
    and other columns are ignored. Fails if the vectors cannot be split evenly into `parts` or if
    their squared errors would overflow.
    """
    if not 0 < entries <= MAX_ENTRIES:
        raise ValueError(f"a codebook has from 1 to {MAX_ENTRIES} entries")
    valid_df, count, dimensions = filter_valid_vectors(vectors, *carry)
    if dimensions % parts:
        raise ValueError(
            f"{dimensions} dimensions cannot be cut into {parts} equal parts"
        )
    seed_rows = (
        valid_df.orderBy("vec_id", "embedding")
        .limit(entries)
        .select("embedding")
        .collect()
    )
    seeds = np.array([row.embedding for row in seed_rows]).reshape(
        len(seed_rows), dimensions
    )
    codebooks = Codebooks(_quantize_subvectors(seeds, parts, scale), scale)
    for _ in range(rounds if count else 0):
        codebooks = _update_codebooks(
            codebooks, valid_df.select("embedding"), cell_width
        )
    return _encode_rows(valid_df, codebooks, cell_width), codebooks


def encode_vectors(
    vectors: DataFrame,
    codebooks: Codebooks,
    cell_width: int = CELL_WIDTH,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Encode vectors with existing codebooks, in a single pass with no shuffle.

    The output schema matches `compress_vectors`, and the codes are comparable with earlier ones.
    Only vectors with the codebooks' dimension are valid, so empty codebooks return no rows.
    """
    parts, _, subvector_dim = codebooks.entries.shape
    return _encode_rows(
        filter_vectors_by_dimension(vectors, parts * subvector_dim, *carry),
        codebooks,
        cell_width,
    )


def restore_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return `vec_id` and the `embedding` reconstructed from each `code`, or null for a null code."""
    parts = len(codebooks.entries)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            assignments = np.frombuffer(
                b"".join(batch["code"].drop_null().to_pylist()), np.uint8
            )
            centroids = codebooks.entries[
                np.arange(parts), assignments.reshape(-1, parts)
            ]
            matrix = (
                centroids.reshape(len(centroids), parts * centroids.shape[2])
                / codebooks.scale
            )
            has_code = batch["code"].is_valid().to_numpy(zero_copy_only=False)
            indices = pa.array(np.cumsum(has_code) - 1, mask=~has_code)
            yield batch.select(["vec_id"]).append_column(
                "embedding", as_lists(matrix).take(indices)
            )

    input_df = codes.select(col("vec_id").cast("long"), "code")
    return map_batches(input_df, decode, "vec_id long, embedding array<double>")


def _update_codebooks(
    codebooks: Codebooks, df: DataFrame, cell_width: int
) -> Codebooks:
    """Run one k-means iteration, collecting only per-centroid aggregates to the driver."""
    parts, entries, subvector_dim = codebooks.entries.shape

    def compute_partial_sums(batches: Batches) -> Batches:
        counts = np.zeros(parts * entries, np.int64)
        sums = np.zeros((subvector_dim, parts * entries), np.int64)
        for _, subvectors, assignments, _ in _assign_nearest_entries(
            batches, codebooks, cell_width
        ):
            slots = (assignments + entries * np.arange(parts)[:, None]).ravel()
            counts += np.bincount(slots, minlength=len(counts))
            for total, values in zip(
                sums, subvectors.reshape(-1, subvector_dim).T, strict=True
            ):
                np.add.at(total, slots, values)
        used_slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "slot": used_slots,
                "members": counts[used_slots],
                "sums": as_lists(sums.T[used_slots]),
            }
        )

    totals = array(*(F.sum(col("sums")[position]) for position in range(subvector_dim)))
    cluster_stats = (
        map_batches(
            df, compute_partial_sums, "slot long, members long, sums array<long>"
        )
        .groupBy("slot")
        .agg(F.sum("members"), totals)
    )
    centroids = codebooks.entries.reshape(-1, subvector_dim).copy()
    for slot, count, sums in cluster_stats.collect():
        centroids[slot] = np.array(sums) // count
    return replace(codebooks, entries=centroids.reshape(parts, entries, subvector_dim))


def _encode_rows(df: DataFrame, codebooks: Codebooks, cell_width: int) -> DataFrame:
    def encode(batches: Batches) -> Batches:
        for batch, _, assignments, distances in _assign_nearest_entries(
            batches, codebooks, cell_width
        ):
            codes = pa.array(map(bytes, assignments.T.astype(np.uint8)), pa.binary())
            encoded = batch.drop_columns("embedding").append_column("code", codes)
            yield encoded.append_column("error", pa.array(distances.sum(axis=0)))

    passthrough_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in df.drop("embedding").dtypes
    )
    return map_batches(df, encode, f"{passthrough_schema}, code binary, error long")


def _assign_nearest_entries(
    batches: Batches, codebooks: Codebooks, cell_width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (batch, subvectors, nearest centroid indices, distances), indexed by part and row."""
    searches = [GridSearch(entries, cell_width) for entries in codebooks.entries]
    for batch in batches:
        subvectors = _quantize_subvectors(
            as_matrix(batch["embedding"]), len(searches), codebooks.scale
        )
        nearest = [
            search.nearest(points)
            for search, points in zip(searches, subvectors, strict=True)
        ]
        yield batch, subvectors, *np.stack(nearest, axis=1)


def _quantize_subvectors(matrix: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """Convert vectors to fixed-point integer subvectors, indexed by part, row and component."""
    n_rows, dimensions = matrix.shape
    quantized = np.floor(matrix * scale)
    if quantized.size and np.abs(quantized).max() >= isqrt((1 << 61) // dimensions):
        raise ValueError(
            f"components times {scale} are too large for squared errors in 64 bits"
        )
    subvectors = quantized.reshape(n_rows, parts, dimensions // parts).swapaxes(0, 1)
    return np.ascontiguousarray(subvectors, np.int64)
