"""Numeric expressions: guarded ratios, NaN handling, money in micros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that sums skip it and rules never see it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def safe_ratio(num, den, default=None) -> Column:
    """``num / den``; NULL (or ``default``) when the division is undefined."""
    r = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return r if default is None else F.coalesce(r, F.lit(float(default)))


def positive_ratio(num, den, otherwise: float = 0.0) -> Column:
    """``num / den`` only when ``den > 0``, else ``otherwise``."""
    d = _col(den)
    return F.when(d > 0, _col(num).cast("double") / d.cast("double")).otherwise(F.lit(otherwise))


def micros_to_units(c, places: int | None = None) -> Column:
    """Integer micros to currency units, optionally rounded half away from zero."""
    units = _col(c).cast("double") / F.lit(1e6)
    return units if places is None else round_half_away(units, places)


def round_half_away(c, places: int = 0) -> Column:
    """Round half away from zero as the number is written: 0.145 gives 0.15.

    Scaling the double first would turn 0.145 into 14.499... and round down.
    """
    return F.round(_col(c).cast("double"), places)
