"""Isotonic regression: fit a non-decreasing step function to a set of points."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, get, rint, size

from tillcast.functions.literals import array_literal

# Inputs that differ only by floating-point summation error must map to the same step.
_RESOLUTION = 1e-10


@dataclass(frozen=True)
class MonotoneSteps:
    """A step function that starts at `levels[0]` and moves to the next level at each of `edges`."""

    edges: Sequence[float]
    levels: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, x: Column, y: Column) -> "MonotoneSteps":
        """Fit the steps by least squares, which also preserves the sum of `y`.

        Rows are pre-aggregated by `x`, so a heavily repeated value becomes one weighted point.
        """
        points_df = df.groupBy(_round_to_resolution(x).alias("features")).agg(
            avg(y).alias("label"), count("*").alias("weight")
        )
        model = IsotonicRegression(weightCol="weight").fit(points_df)
        return cls(
            model.boundaries.toArray()[1:].tolist(),
            model.predictions.toArray().tolist(),
        )

    def __call__(self, x: Column) -> Column:
        edges_up_to_x = F.filter(
            array_literal(self.edges, "double"),
            lambda edge: edge <= _round_to_resolution(x),
        )
        return get(array_literal(self.levels, "double"), size(edges_up_to_x))


def _round_to_resolution(x: Column) -> Column:
    return rint(x / _RESOLUTION) * _RESOLUTION
