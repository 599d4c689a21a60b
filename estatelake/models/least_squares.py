"""Linear least squares in one pass: tasks sum products, and the small sums are solved."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Moments:
    """The sums of products of a constant, the features, and last the target.

    They are all that a fit needs, so any number of fits costs one pass over the data.
    """

    sums: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, target: str, numbers: Sequence[str]) -> "Moments":
        """Sum over `rows`. `target` and `numbers` are SQL, in which null counts as 0."""
        size = len(numbers) + 2

        def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((size, size))
            for batch in batches:
                design = np.array([column.to_numpy() for column in batch.columns])
                sums += design @ design.T
            cells = np.flatnonzero(sums)
            yield pa.record_batch({"cell": cells, "part": sums.ravel()[cells]})

        values = enumerate(["1", *numbers, target])
        variables = rows.selectExpr(
            *(f"nvl(double({value}), 0) AS x{n}" for n, value in values)
        )
        parts = variables.mapInArrow(sum_products, "cell long, part double")
        cells, totals = parts.groupBy("cell").sum("part").toArrow().columns
        sums = np.zeros(size * size)
        sums[cells.to_numpy()] = totals.to_numpy()
        return cls(sums.reshape(size, size))

    @property
    def count(self) -> int:
        """The number of rows."""
        return round(self.sums[0, 0])

    def solve(self) -> list[float]:
        """The intercept, then the features' weights: the smallest, if several fit equally well."""
        means = self.sums[0, 1:] / max(self.count, 1)
        covariance = self.sums[1:, 1:] / max(self.count, 1) - np.outer(means, means)
        # Centring leaves rounding noise where a feature is constant; it must not be inverted.
        spread, directions = np.linalg.eigh(covariance[:-1, :-1])
        real = spread > 1e-12 * (1 + np.square(means[:-1]).sum() + spread.sum())
        basis = directions[:, real]
        weights = basis @ (basis.T @ covariance[:-1, -1] / spread[real])
        return [float(means[-1] - means[:-1] @ weights), *weights.tolist()]
