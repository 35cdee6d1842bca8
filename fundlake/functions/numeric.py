"""Rounding and annualisation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Trading days per year used to annualise daily statistics.
PERIODS_PER_YEAR = 252


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Export rounding: scale by 10^digits in double arithmetic, round half to even.

    This reproduces how data-frame libraries round before writing: 0.125 -> 0.12,
    1.015 -> 1.01 (1.015 * 100 is 101.49999...), 2.675 -> 2.68. Adding 0.0 turns a
    negative zero into zero.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_away(c: Column | str, digits: int) -> Column:
    """SQL report rounding: half away from zero on the decimal value."""
    return F.round(_col(c), digits)


def annualize(c: Column | str, kind: str, periods: int = PERIODS_PER_YEAR) -> Column:
    """Annualise a daily mean (``"mean"``) or a daily deviation (``"deviation"``)."""
    if kind == "mean":
        return _col(c) * F.lit(float(periods))
    if kind == "deviation":
        return _col(c) * F.lit(math.sqrt(periods))
    raise ValueError(f"unknown kind {kind!r}")
