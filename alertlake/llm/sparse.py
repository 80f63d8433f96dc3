"""Compressed sparse row (CSR) matrices with the transpose and multiplication needed for token alignment."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from alertlake.llm import arrays


class CsrMatrix(NamedTuple):
    """A CSR matrix whose row i is stored at bounds[i]:bounds[i + 1] in `columns` and `values`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, edges: np.ndarray, width: int) -> CsrMatrix:
        """Build an incidence matrix whose row i has ones in columns edges[i]:edges[i + 1]."""
        return cls(
            edges - edges[0],
            np.arange(edges[0], edges[-1]),
            np.ones(edges[-1] - edges[0], np.int32),
            width,
        )

    @classmethod
    def of_members(cls, group_ids: np.ndarray, width: int) -> CsrMatrix:
        """Build an incidence matrix whose row i has a one in column group_ids[i]."""
        return cls(
            np.arange(len(group_ids) + 1),
            group_ids,
            np.ones(len(group_ids), np.int32),
            width,
        )

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return arrays.bounds_to_group_ids(self.bounds)

    def transposed(self) -> CsrMatrix:
        order = np.argsort(self.columns, kind="stable")
        bounds = arrays.sizes_to_bounds(np.bincount(self.columns, minlength=self.width))
        return CsrMatrix(
            bounds, self.rows()[order], self.values[order], len(self.bounds) - 1
        )

    def __matmul__(self, other: CsrMatrix) -> CsrMatrix:
        """Multiply using Gustavson's algorithm (1978): each output row accumulates a weighted sum of rows of `other`.

        The computation is vectorized over all rows. Each accumulator spans only its row's minimum to
        maximum column, so the cost is linear for the banded matrices used in alignment.
        """
        sizes = np.diff(other.bounds)[self.columns]
        entry_indices = arrays.concat_ranges(other.bounds[self.columns], sizes)
        columns = other.columns[entry_indices]
        terms = np.repeat(self.values, sizes) * other.values[entry_indices]
        term_bounds = arrays.sizes_to_bounds(sizes)[self.bounds]
        nonempty_rows = np.flatnonzero(np.diff(term_bounds))
        min_columns, row_widths = np.zeros((2, len(self.bounds) - 1), np.int64)
        min_columns[nonempty_rows] = np.minimum.reduceat(
            columns, term_bounds[nonempty_rows]
        )
        row_widths[nonempty_rows] = (
            np.maximum.reduceat(columns, term_bounds[nonempty_rows])
            + 1
            - min_columns[nonempty_rows]
        )

        cell_bounds = arrays.sizes_to_bounds(row_widths)
        offsets = cell_bounds[:-1] - min_columns
        accumulators = np.zeros(cell_bounds[-1], terms.dtype)
        np.add.at(
            accumulators, columns + np.repeat(offsets, np.diff(term_bounds)), terms
        )
        nonzero_cells = np.flatnonzero(accumulators)
        bounds = arrays.sizes_to_bounds(accumulators != 0)[cell_bounds]
        return CsrMatrix(
            bounds,
            nonzero_cells - np.repeat(offsets, np.diff(bounds)),
            accumulators[nonzero_cells],
            other.width,
        )
