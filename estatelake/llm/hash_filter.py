"""A bounded-size Bloom filter for discarding non-matching rows before a join."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**21 64-bit cells take 16 MB. Exceeding their capacity only raises the false positive rate.
MAX_CELL_BITS = 21
CELLS_PER_HASH = 4
BIT_SHIFTS = (0, 6, 12)


class HashFilter(NamedTuple):
    """A blocked Bloom filter in which each hash sets three bits of one cell.

    Lookups have no false negatives and few false positives.
    """

    cells: np.ndarray
    shift: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "HashFilter":
        """Build a filter from a column of well-mixed 64-bit hashes in a materialized table."""
        cell_bits = min(
            max((CELLS_PER_HASH * df.count()).bit_length(), 1), MAX_CELL_BITS
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(({column} >>> {bit_shift}) & 63))"
            for bit_shift in BIT_SHIFTS
        )
        populated_cells = (
            df.groupBy(F.expr(f"{column} >>> {64 - cell_bits} AS cell"))
            .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
            .toArrow()
        )
        cells = np.zeros(1 << cell_bits, np.int64)
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(cells.view(np.uint64), 64 - cell_bits)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `hashes` that may be in the filter."""
        cells = self.cells[(hashes >> self.shift).view(np.int64)]
        candidate_idx = np.flatnonzero(cells)
        for bit_shift in BIT_SHIFTS:
            candidate_idx = candidate_idx[
                cells[candidate_idx] >> (hashes[candidate_idx] >> bit_shift & 63) & 1
                == 1
            ]
        return candidate_idx
