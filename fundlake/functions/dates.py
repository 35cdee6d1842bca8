"""Date parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.text import strip_text

ISO_DATE = "yyyy-MM-dd"
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_MONTH_SHAPE = r"^[0-9]{4}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str, fmt: str = ISO_DATE, strip: bool = True) -> Column:
    """Text -> date when it is a valid calendar date in ``fmt``; otherwise NULL.

    The strict parser rejects impossible days (2023-02-30), short fields
    (2024-1-05) and non-ASCII digits; requiring the exact text length of the
    layout rejects extra leading or trailing characters such as five-digit years.
    """
    text = strip_text(_col(c)) if strip else _col(c)
    return F.when(F.length(text) == len(fmt), F.try_to_date(text, fmt))


def to_month(c: Column | str) -> Column:
    """Normalise a ``yyyy-MM`` month or a ``yyyy-MM-dd`` date to ``yyyy-MM`` text.

    Anything that is not a valid month or calendar date becomes NULL.
    """
    text = strip_text(_col(c))
    as_date = (F.when(text.rlike(_ISO_MONTH_SHAPE), F.try_to_date(F.concat(text, F.lit("-01")), ISO_DATE))
               .when(text.rlike(_ISO_DATE_SHAPE), F.try_to_date(text, ISO_DATE)))
    return F.date_format(as_date, "yyyy-MM")


def month_start(c: Column | str) -> Column:
    """``yyyy-MM`` text -> the first day of that month as a date."""
    return F.try_to_date(F.concat(_col(c), F.lit("-01")), ISO_DATE)


def years_back(c: Column | str, years: int) -> Column:
    """The same calendar day ``years`` earlier; 29 February becomes 28 February."""
    return F.add_months(_col(c), -12 * years)


def year_fraction(start: Column | str, end: Column | str) -> Column:
    """Elapsed years between two dates as days / 365.25."""
    return F.datediff(_col(end), _col(start)) / F.lit(365.25)


def fiscal_year(c: Column | str) -> Column:
    """The financial year from April to March, named by the year it ends in."""
    return F.year(F.add_months(_col(c), 9))


def date_parts_columns(c: Column | str) -> dict[str, Column]:
    """Calendar parts of a date: week starts Monday (0) and Saturday/Sunday are weekend."""
    d = _col(c)
    weekday = F.weekday(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": weekday,
        "is_weekend": F.when(weekday >= 5, F.lit(1)).otherwise(F.lit(0)),
        "month_name": F.date_format(d, "MMMM"),
    }
