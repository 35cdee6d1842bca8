"""Column -> Column expressions. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none evaluates Python per row."""

from fundlake.functions.dates import (
    date_parts_columns, month_start, parse_iso_date, to_month, year_fraction, years_back,
)
from fundlake.functions.labels import (
    coerce_domain, flag_negative, format_metric, grade, map_enum, out_of_range,
    perf_category, truncate_label,
)
from fundlake.functions.numeric import annualize, round_half_away, round_half_even
from fundlake.functions.text import strip_text

__all__ = [
    "annualize", "coerce_domain", "date_parts_columns", "flag_negative", "format_metric",
    "grade", "map_enum", "month_start", "out_of_range", "parse_iso_date", "perf_category",
    "round_half_away", "round_half_even", "strip_text", "to_month", "truncate_label",
    "year_fraction", "years_back",
]
