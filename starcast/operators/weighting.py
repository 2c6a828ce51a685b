"""Similarity measures between two users or two businesses, based on the ratings they have in common."""

from collections.abc import Mapping
from dataclasses import dataclass
from types import ModuleType

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, nanvl, try_divide, when

from starcast.schema import Side

# Relative tolerance: a sum this small compared to its terms is rounding error and is treated as zero.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class Weighting:
    """Cosine similarity of two ids' values over their shared keys. Values are SQL expressions on ``RatingMatrix.rows``.

    Predictions divide by the sum of the positive weights, so a zero computed as 1e-17 could count as much as a
    true 1. Deviations are therefore written as ``stars * n - total``: the factor cancels in the cosine, and the
    sums are exact for whole and half stars. ``TOLERANCE`` covers other fractions.

    Attributes:
        side: the side whose ids are compared.
        own: the expression for a rating's value for the target id.
        other: the expression for a rating's value for the neighbour.
        divisor: the column that divides a neighbour's ``total`` to give the mean its ratings are centred on in
            predictions.
        overlap_means: whether both values are first centred on their means over the shared keys.
    """

    side: Side
    own: str
    other: str
    divisor: str = "n"
    overlap_means: bool = False

    @property
    def symmetric(self) -> bool:
        """Whether the weight is the same in both directions."""
        return self.own == self.other

    @property
    def centers_neighbors(self) -> bool:
        """Whether a neighbour's values are its mean-centred stars, as computed by ``scaled_deviation_array``."""
        return self.other == scaled_deviation_expr(self.divisor)

    @property
    def min_common(self) -> int:
        """The minimum number of shared keys needed for a weight. Correlation is undefined for a single key."""
        return 2 if self.overlap_means else 1

    @property
    def sums(self) -> list[str]:
        """The names of the sums needed to compute a weight."""
        return list(self.terms(0, 0))

    def terms(self, x, y) -> dict:
        """Return a shared key's contribution to each sum, given both ids' values as Spark columns or arrays."""
        terms = {"sum_xy": x * y, "sum_xx": x * x, "sum_yy": y * y}
        return terms | {"sum_x": x, "sum_y": y} if self.overlap_means else terms

    def weight(self, sums: Mapping[str, np.ndarray]) -> np.ndarray:
        """Compute weights in [-1, 1] from ``n_common`` and the sums of ``terms``, returning 0 where undefined."""
        numerator, denominator, is_valid = self._fraction(sums, np)
        return np.divide(
            numerator, denominator, out=np.zeros(numerator.shape), where=is_valid
        ).clip(-1, 1)

    def weight_column(self, sums: Mapping[str, Column]) -> Column:
        """Build the Spark column equivalent of ``weight``."""
        numerator, denominator, is_valid = self._fraction(sums, F)
        cosine = nanvl(try_divide(numerator, denominator), lit(0.0))
        return when(is_valid, greatest(least(cosine, lit(1.0)), lit(-1.0))).otherwise(
            0.0
        )

    def _fraction(self, sums: Mapping, backend: ModuleType) -> tuple:
        """Return a weight's numerator and denominator, and whether both exceed the rounding tolerance."""
        n_common = sums["n_common"]
        xy = sums["sum_xy"]
        xx = sums["sum_xx"]
        yy = sums["sum_yy"]
        tolerance = TOLERANCE
        norm_product = uncentered_norm_product = backend.sqrt(xx) * backend.sqrt(yy)
        if self.overlap_means:
            x = sums["sum_x"]
            y = sums["sum_y"]
            tolerance = TOLERANCE * n_common
            xy = n_common * xy - x * y
            xx = n_common * xx - x * x
            yy = n_common * yy - y * y
            norm_product = backend.sqrt(backend.abs(xx)) * backend.sqrt(backend.abs(yy))
        has_nonzero_norms = (xx > tolerance * sums["sum_xx"]) & (
            yy > tolerance * sums["sum_yy"]
        )
        return (
            xy,
            norm_product,
            has_nonzero_norms & (backend.abs(xy) > tolerance * uncentered_norm_product),
        )


def scaled_deviation_expr(
    count: str, stars: str = "stars", total: str = "total"
) -> str:
    """Build SQL for ``count`` times the deviation from ``total / count``, or 0 if within rounding error of ``total``."""
    deviation = f"{stars} * {count} - {total}"
    return f"if(abs({deviation}) > {TOLERANCE} * abs({total}), {deviation}, 0D)"


def scaled_deviation_array(
    stars: np.ndarray, count: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Compute the NumPy equivalent of ``scaled_deviation_expr``."""
    deviations = stars * count - total
    return np.where(np.abs(deviations) > TOLERANCE * np.abs(total), deviations, 0)


_DEVIATION_EXPR = scaled_deviation_expr("n")

# The standard user weight is asymmetric: the target user's stars are not centred, and the neighbour's are centred on
# the sum of all their ratings divided by the number of distinct businesses.
USER_COSINE = Weighting(
    Side.USER,
    own="stars",
    other=scaled_deviation_expr("n_distinct"),
    divisor="n_distinct",
)
USER_CENTERED = Weighting(Side.USER, own=_DEVIATION_EXPR, other=_DEVIATION_EXPR)
USER_PEARSON = Weighting(Side.USER, own="stars", other="stars", overlap_means=True)

ITEM_COSINE = Weighting(Side.BUSINESS, own=_DEVIATION_EXPR, other=_DEVIATION_EXPR)
ITEM_PEARSON = Weighting(Side.BUSINESS, own="stars", other="stars", overlap_means=True)


def binary_weighting(side: Side) -> Weighting:
    """Return a weighting that assigns 1 to any two ids with a shared key."""
    return Weighting(side, own="1D", other="1D")
