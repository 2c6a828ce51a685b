"""Parsing, clamping and rounding of star ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    isnotnull,
    lit,
    translate,
    when,
)

# Bounds of the rating scale, and the fallback prediction when both the user and the business are unknown.
MIN_STARS = 1.0
MAX_STARS = 5.0
DEFAULT_STARS = 3.0

# Estimates within this tolerance are treated as zero, so floating-point summation order cannot change a prediction.
ZERO_TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return isnotnull(value) & (F.abs(value) < float("inf"))


def parse_stars(text: Column) -> Column:
    """Parse ``text`` as a finite decimal, or return null. A plain cast would accept ``NaN``, ``4f`` and ``0x1p2``."""
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def clamp(raw: Column) -> Column:
    """Clamp a value to the rating scale, preserving nulls."""
    return (
        when(raw > MAX_STARS, MAX_STARS).when(raw < MIN_STARS, MIN_STARS).otherwise(raw)
    )


def round_stars(value: Column, digits: int = 2) -> Column:
    """Round the exact binary value, as Python does: 2.675 is stored as slightly less, so it rounds to 2.67."""
    return translate(format_number(value, digits), ",", "").try_cast("double")


def clamp_and_round(raw: Column) -> Column:
    """Finalize a user-based estimate by clamping it to the rating scale and rounding to two decimals."""
    return round_stars(clamp(raw))


def clamp_or_mean(raw: Column, business_mean: Column) -> Column:
    """Finalize an item-based estimate by clamping it. Zero means no estimate and falls back to the business mean."""
    return when(F.abs(raw) <= ZERO_TOLERANCE, business_mean).otherwise(clamp(raw))


def cold_start_prediction(
    user_mean: Column | str, business_mean: Column | str
) -> Column:
    """Predict for a pair with an unknown id, using whichever mean is available or else the default rating."""
    return coalesce(user_mean, business_mean, lit(DEFAULT_STARS))
