"""Labelling rules: enumerations, categories, grades and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.text import strip_text

#: Transaction types kept as they are; any other value becomes the default.
TRANSACTION_TYPES = ("SIP", "LUMPSUM", "REDEMPTION")
DEFAULT_TRANSACTION_TYPE = "SIP"
#: KYC states kept as they are (case-sensitive); anything else becomes the default.
KYC_STATES = ("Verified", "Pending")
DEFAULT_KYC_STATE = "Pending"
#: Score thresholds of the letter grades, best first: (lower bound, grade).
GRADE_BOUNDS = ((90.0, "A+"), (80.0, "A"), (70.0, "B+"), (60.0, "B"))
LOWEST_GRADE = "C"
#: Sub-categories reported as their own broad performance category.
CAP_SUB_CATEGORIES = ("Large Cap", "Mid Cap", "Small Cap")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_enum(c: Column | str, allowed=TRANSACTION_TYPES,
             default: str = DEFAULT_TRANSACTION_TYPE) -> Column:
    """Trim and upper-case; values outside ``allowed`` (and NULL) become ``default``."""
    norm = F.upper(strip_text(_col(c)))
    return F.when(norm.isin(*allowed), norm).otherwise(F.lit(default))


def coerce_domain(c: Column | str, allowed=KYC_STATES, default: str = DEFAULT_KYC_STATE) -> Column:
    """Trim; anything outside the case-sensitive ``allowed`` set becomes ``default``."""
    norm = strip_text(_col(c))
    return F.when(norm.isin(*allowed), norm).otherwise(F.lit(default))


def flag_negative(c: Column | str) -> Column:
    """1 when the value is negative, 0 otherwise (NULL included)."""
    return F.when(_col(c) < 0, F.lit(1)).otherwise(F.lit(0))


def out_of_range(c: Column | str, lo: float = 0.0, hi: float = 5.0) -> Column:
    """True when a non-NULL value lies outside [lo, hi]."""
    v = _col(c)
    return v.isNotNull() & ~v.between(lo, hi)


def perf_category(category: Column | str = "category",
                  sub_category: Column | str = "sub_category") -> Column:
    """Broad performance category, first matching rule wins.

    Debt funds by category; the three market-cap sub-categories by name; any
    category or sub-category containing "Hybrid"; everything else (both NULL
    included) is "Equity (Other)".
    """
    cat, sub = _col(category), _col(sub_category)
    return (F.when(cat == "Debt", F.lit("Debt"))
            .when(sub.isin(*CAP_SUB_CATEGORIES), sub)
            .when(sub.contains("Hybrid") | cat.contains("Hybrid"), F.lit("Hybrid"))
            .otherwise(F.lit("Equity (Other)")))


def grade(score: Column | str) -> Column:
    """Letter grade of a 0-100 score; bounds are inclusive and NULL grades lowest."""
    s = _col(score)
    expr = None
    for bound, label in GRADE_BOUNDS:
        expr = (F.when(s >= bound, F.lit(label)) if expr is None
                else expr.when(s >= bound, F.lit(label)))
    return expr.otherwise(F.lit(LOWEST_GRADE))


def truncate_label(c: Column | str, n: int = 25, always: bool = False) -> Column:
    """First ``n`` characters plus "..." when longer (or always, if requested)."""
    text = _col(c)
    cut = F.concat(F.substring(text, 1, n), F.lit("..."))
    if always:
        return cut
    return F.when(F.length(text) > n, cut).otherwise(text)


def format_metric(label: str, value: Column | str, percent: bool = False, digits: int = 2) -> Column:
    """Display text such as ``Sharpe 1.45`` or ``Alpha 30.34%``.

    The number is rounded from the double's exact value, halves to even (0.125 -> 0.12,
    2.675 -> 2.67, since that double lies below 2.675), and printed with ``digits`` decimals.
    """
    v = _col(value) * F.lit(100.0) if percent else _col(value)
    scale = float(10 ** digits)
    # A product that lands on a half may owe that to rounding; its error says on which side the exact value lies.
    product = v * F.lit(scale)
    split = v * F.lit(134217729.0)  # 2^27 + 1 splits a double into halves whose products are exact
    high = split - (split - v)
    error = (high * F.lit(scale) - product) + (v - high) * F.lit(scale)
    on_half = product - F.floor(product) == 0.5
    whole = (F.when(on_half & (error > 0), F.ceil(product)).when(on_half & (error < 0), F.floor(product))
             .otherwise(F.rint(product)))
    text = F.format_string(f"%.{digits}f", whole / F.lit(scale))
    return F.concat(F.lit(label + " "), text, F.lit("%" if percent else ""))
