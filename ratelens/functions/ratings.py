"""Rating bands, star levels and exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def star_level(stars: Column) -> Column:
    """Whole-star level: floor of the rating (4.5 counts as 4)."""
    return F.floor(stars).cast("int")


def band_low(stars: Column) -> Column:
    """Lower bound of the half-star band: the rating rounded to the nearest half."""
    return F.floor(stars * 2 + 0.5) / 2


def star_range(stars: Column) -> Column:
    """Band label ``r - (r + 0.5)`` with one decimal each; 3.75 gives ``4.0 - 4.5``."""
    r = band_low(stars)
    return F.format_string("%.1f - %.1f", r, r + 0.5)


def half_up_ratio(numerator: Column, denominator: Column, unit: int, places: int = 2) -> Column:
    """``numerator / (unit * denominator)`` rounded half away from zero to ``places``.

    ``numerator`` is an integer count of ``1/unit`` steps (tenths of a star, hundredths of
    a mean, whole characters), so the rounding is done in exact integer arithmetic and
    ties such as 41/40 = 1.025 always round up. Gives 0.0 when the denominator is 0.
    """
    scale = 10**places
    num = numerator.cast("long")
    den = denominator.cast("long") * unit
    steps = F.call_function("div", F.abs(num) * (2 * scale) + den, F.nullif(den * 2, F.lit(0))) * F.signum(num)
    return F.when(denominator > 0, (steps / scale).cast("double")).otherwise(F.lit(0.0))


def to_units(value: Column, unit: int) -> Column:
    """A decimal value as a whole number of ``1/unit`` steps (for exact sums)."""
    return F.round(value * unit).cast("long")
