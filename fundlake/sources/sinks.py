"""Sinks: rounded CSV exports and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions.numeric import round_half_even


def round_doubles(df: DataFrame, digits: int, overrides: dict[str, int] | None = None) -> DataFrame:
    """Round every double column half to even (export rounding); ``overrides`` per column."""
    overrides = overrides or {}
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DoubleType):
            cols.append(round_half_even(field.name, overrides.get(field.name, digits)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, digits: int | None = None,
              overrides: dict[str, int] | None = None, single_file: bool = False) -> None:
    """Write a headered CSV export; NULL is an empty field, dates are ISO text.

    The target must be a new folder: exports never replace existing files.
    ``single_file`` is for small exports (one row per fund) only.
    """
    out = round_doubles(df, digits, overrides) if digits is not None else df
    if single_file:
        out = out.coalesce(1)
    out.write.option("header", True).option("nullValue", "").option("emptyValue", "").mode(
        "errorifexists").csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table to a new folder."""
    df.write.mode("errorifexists").parquet(path)
