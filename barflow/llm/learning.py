"""Shared utilities for the small NumPy models: the logistic function, sparse matrices and an optimiser."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barflow.llm.arrays import contiguous, list_array, list_parts, ranges, take_rows

SPARSE_ROW = "struct<columns: array<int>, values: array<float>>"


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def counting(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        cells, counts = np.unique(rows << 32 | columns, return_counts=True)
        return SparseRows(
            cells & 0xFFFFFFFF,
            counts,
            np.searchsorted(cells, np.arange(n_rows + 1) << 32),
        )

    @staticmethod
    def from_arrow(column: pa.Array | pa.ChunkedArray) -> "SparseRows":
        """Read a column of type `SPARSE_ROW`."""
        (columns, offsets), (values, _) = map(list_parts, contiguous(column).flatten())
        return SparseRows(columns, values, offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the rows to a column of type `SPARSE_ROW`."""
        parts = self.columns.astype(np.int32), self.values.astype(np.float32)
        return pa.StructArray.from_arrays(
            [list_array(part, self.offsets) for part in parts], ["columns", "values"]
        )

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        columns, offsets = take_rows(self.columns, self.offsets, indices)
        return SparseRows(
            columns,
            self.values[ranges(self.offsets[indices], np.diff(offsets))],
            offsets,
        )


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates `weights` in place."""

    def __init__(self, weights: np.ndarray, epsilon: float = 1e-8) -> None:
        self._weights, self._epsilon = weights, epsilon
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self.steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float | np.ndarray) -> None:
        self.steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        scale = np.sqrt(self._square / (1 - 0.99**self.steps)) + self._epsilon
        self._weights -= learning_rate / (1 - 0.9**self.steps) * self._mean / scale
