"""Exact nearest-neighbor search over a codebook, using a grid with cached candidates per cell.

A cell is a box of integer points. An entry is dominated in a cell if its minimum distance to the
box exceeds another entry's maximum distance, so it cannot be nearest, or tied for nearest, to any
point in the box. The remaining candidates are computed on first access to a cell, and point
distances are only calculated for those.
"""

import numpy as np

MAX_CELLS = 1 << 16
POINT_BATCH_SIZE = 256


class GridSearch:
    """Nearest-neighbor index over the integer rows of `entries`. Caches about `max_cells` cells."""

    def __init__(
        self, entries: np.ndarray, cell_width: int, max_cells: int = MAX_CELLS
    ):
        self._entries = entries
        self._width = cell_width
        self._max_cells = max_cells
        self._remembered: dict[bytes, bytes] = {}

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index (lowest on ties) and squared distance."""
        candidates = self.candidates(points)
        nearest_indices, distances = np.empty((2, len(points)), np.int64)
        for batch in _batch_slices(len(points)):
            rows, entry_indices = np.divmod(
                np.flatnonzero(candidates[batch]), len(self._entries)
            )
            deltas = points[batch].take(rows, axis=0) - self._entries.take(
                entry_indices, axis=0
            )
            pair_distances = np.einsum("ij,ij->i", deltas, deltas)
            row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
            distances[batch] = np.minimum.reduceat(pair_distances, row_starts)
            best_indices = np.where(
                pair_distances == distances[batch][rows],
                entry_indices,
                len(self._entries),
            )
            nearest_indices[batch] = np.minimum.reduceat(best_indices, row_starts)
        return nearest_indices, distances

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Return a (point, entry) mask of the entries that are undominated in each point's cell."""
        if len(self._remembered) >= self._max_cells:
            self._remembered.clear()
        cells = (points // self._width).astype(np.int32)
        keys = _row_bytes(cells)
        if uncached := {
            key: row for row, key in enumerate(keys) if key not in self._remembered
        }:
            masks = np.packbits(
                self._undominated(cells[list(uncached.values())]), axis=1
            )
            self._remembered.update(zip(uncached, _row_bytes(masks), strict=True))
        masks = np.frombuffer(b"".join(map(self._remembered.get, keys)), np.uint8)
        return np.unpackbits(masks.reshape(len(keys), -1), 1, len(self._entries)).view(
            bool
        )

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Return a (cell, entry) mask of undominated entries.

        Both distance bounds are sums over the axes, and each axis has few distinct cell
        coordinates, so the bounds are built from per-axis lookup tables.
        """
        tables, table_indices = zip(
            *map(self._along_axis, cells.T, self._entries.T), strict=True
        )
        min_dtype = np.min_scalar_type(sum(int(table.max()) for table in tables))
        tables = [table.astype(min_dtype) for table in tables]
        undominated = np.empty((len(cells), len(self._entries)), bool)
        for batch in _batch_slices(len(cells)):
            bounds = tables[0].take(table_indices[0][batch], axis=0)
            for table, indices in zip(tables[1:], table_indices[1:], strict=True):
                bounds += table.take(indices[batch], axis=0)
            min_distances = bounds[:, 0]
            max_distances = bounds[:, 1]
            undominated[batch] = min_distances <= max_distances.min(
                axis=1, keepdims=True
            )
        return undominated

    def _along_axis(
        self, cells: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance lookup table for one axis and each cell's index into it.

        The table holds the min and max squared distance per distinct cell coordinate and entry.
        """
        coordinates, indices = np.unique(cells, return_inverse=True)
        to_low = coordinates.astype(np.int64)[:, None] * self._width - entries
        to_high = to_low + (self._width - 1)
        min_distances = np.maximum(np.maximum(to_low, -to_high), 0)
        return (
            np.stack([min_distances, np.maximum(-to_low, to_high)], axis=1) ** 2,
            indices,
        )


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + POINT_BATCH_SIZE)
        for start in range(0, num_rows, POINT_BATCH_SIZE)
    ]


def _row_bytes(matrix: np.ndarray) -> list[bytes]:
    return np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel().tolist()
