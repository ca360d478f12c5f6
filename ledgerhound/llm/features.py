"""Sparse feature matrices of hashed character n-grams, used as classifier input."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BLOCK_CHARACTERS = 2 << 20

# Odd hash multiplier: the fractional part of the golden ratio, scaled to 32 bits.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``n`` is stored in ``columns`` and ``values`` from ``bounds[n]`` to ``bounds[n + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_cells(
        cls, cells: np.ndarray, values: np.ndarray, num_rows: int, column_bits: int
    ) -> "SparseRows":
        """Build a matrix from ascending ``cells``, each packed as ``(row << column_bits) | column``."""
        row_offsets = np.searchsorted(
            cells, np.arange(num_rows + 1, dtype=cells.dtype) << column_bits
        )
        return cls(
            row_offsets,
            (cells & ((1 << column_bits) - 1)).astype(np.intp),
            values.astype(np.float32),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def renumbered(self, column_map: np.ndarray) -> "SparseRows":
        """Return a copy with each column remapped to ``column_map[column]``, or dropped if that is negative."""
        columns = column_map[self.columns]
        valid = np.flatnonzero(columns >= 0)
        return SparseRows(
            np.searchsorted(valid, self.bounds),
            columns[valid].astype(np.intp),
            self.values[valid],
        )

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored cell in that row."""
        return np.repeat(row_values, np.diff(self.bounds))

    def row_sums(self, cell_values: np.ndarray) -> np.ndarray:
        """Sum ``cell_values``, one per stored cell, by row."""
        sums = np.zeros(len(self), cell_values.dtype)
        non_empty = np.diff(self.bounds) > 0
        sums[non_empty] = np.add.reduceat(cell_values, self.bounds[:-1][non_empty])
        return sums

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``vector``."""
        return self.row_sums(self.values * vector[self.columns])

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transposed matrix, which has ``width`` rows, by ``vector``."""
        return np.bincount(
            self.columns, self.values * self.per_cell(vector), width
        ).astype(np.float32)


def ngram_counts(texts: Sequence[str], sizes: Sequence[int], bits: int) -> SparseRows:
    """Count each text's character n-grams of the given ``sizes``, hashed into ``2 ** bits`` columns.

    Characters are processed in blocks to limit the memory overhead of long texts.
    """
    dtype = np.uint32 if len(texts).bit_length() + bits <= 32 else np.uint64
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    rows = np.repeat(
        np.arange(len(texts), dtype=dtype) << bits,
        np.fromiter(map(len, texts), np.intp, len(texts)),
    )
    cells, counts = np.empty(0, dtype), np.empty(0)
    for start in range(0, len(code_points), _BLOCK_CHARACTERS):
        block = slice(start, start + _BLOCK_CHARACTERS + max(sizes) - 1)
        new_cells, new_counts = np.unique(
            _hash_ngram_cells(code_points[block], rows[block], sizes, bits),
            return_counts=True,
        )
        if start:
            new_cells, inverse = np.unique(
                np.concatenate([cells, new_cells]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        cells, counts = new_cells, new_counts
    return SparseRows.of_cells(cells, counts, len(texts), bits)


def _hash_ngram_cells(
    code_points: np.ndarray, rows: np.ndarray, sizes: Sequence[int], bits: int
) -> np.ndarray:
    hashes = np.ones(len(code_points), np.uint32)
    cells = []
    for size in range(1, max(sizes) + 1):
        count = min(max(len(code_points) - size + 1, 0), _BLOCK_CHARACTERS)
        hashes = hashes[:count]
        last_chars = slice(size - 1, size - 1 + count)
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[last_chars]
        ) * _GOLDEN_RATIO_32
        if size in sizes:
            cells.append(
                (rows[:count] | hashes >> (32 - bits))[rows[:count] == rows[last_chars]]
            )
    return np.concatenate(cells)
