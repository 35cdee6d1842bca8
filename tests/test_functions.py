import math
import statistics

from pyspark.sql import functions as F

from fundlake.functions.dates import date_parts_columns, parse_iso_date, to_month
from fundlake.functions.labels import coerce_domain, format_metric, grade, map_enum, perf_category
from fundlake.functions.normal import with_normal_quantile
from fundlake.functions.numeric import round_half_even
from fundlake.functions.text import strip_text


def test_strip_text_removes_unicode_white_space(spark):
    df = spark.createDataFrame([(" a ",), ("　b\t\n",), ("c ",), (None,), ("in ner",)], "s string")
    out = [r[0] for r in df.select(strip_text("s")).collect()]
    assert out == ["a", "b", "c", None, "in ner"]


def test_parse_iso_date_is_strict(spark):
    vals = ["2024-02-29", "2023-02-29", "2024-1-05", "12024-01-05", "05-01-2024", " 2024-01-05 ", "junk", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    out = [r[0] for r in df.select(parse_iso_date("s")).collect()]
    assert [str(v) if v else None for v in out] == ["2024-02-29", None, None, None, None, "2024-01-05", None, None]


def test_to_month_accepts_month_or_date(spark):
    vals = ["2024-03", "2024-03-15", "2024-13", "2024/03", " 2024-03-01 ", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(to_month("s")).collect()] == ["2024-03", "2024-03", None, None, "2024-03", None]


def test_export_rounding_matches_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.0001,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 1.01, 2.68, 0.0]


def test_grade_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(90.0,), (89.99,), (80.0,), (70.0,), (60.0,), (59.9,), (None,)], "s double")
    assert [r[0] for r in df.select(grade("s")).collect()] == ["A+", "A", "A", "B+", "B", "C", "C"]


def test_perf_category_first_rule_wins(spark):
    rows = [("Debt", "Large Cap"), ("Equity", "Mid Cap"), ("Equity", "Hybrid Aggressive"), ("Hybrid", None),
            ("Equity", "Flexi Cap"), (None, None), ("Equity", "hybrid")]
    df = spark.createDataFrame(rows, "category string, sub_category string")
    assert [r[0] for r in df.select(perf_category()).collect()] == [
        "Debt", "Mid Cap", "Hybrid", "Hybrid", "Equity (Other)", "Equity (Other)", "Equity (Other)"]


def test_transaction_type_and_kyc_standardisation(spark):
    df = spark.createDataFrame([(" lumpsum ", "verified"), ("switch", " Verified"), (None, None), ("Redemption\t", "Pending")],
                               "t string, k string")
    out = df.select(map_enum("t"), coerce_domain("k")).collect()
    assert [tuple(r) for r in out] == [("LUMPSUM", "Pending"), ("SIP", "Verified"), ("SIP", "Pending"),
                                       ("REDEMPTION", "Pending")]


def test_date_parts_week_starts_monday(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2024-01-06",)], "s string").select(F.to_date("s").alias("d"))
    parts = date_parts_columns("d")
    out = df.select(parts["day_of_week"], parts["is_weekend"], parts["month_name"], parts["quarter"]).collect()
    assert [tuple(r) for r in out] == [(0, 0, "January", 1), (5, 1, "January", 1)]


def test_format_metric(spark):
    df = spark.createDataFrame([(1.4549,), (0.303412,), (-0.0512345,)], "x double")
    out = df.select(format_metric("Sharpe", "x"), format_metric("Alpha", "x", percent=True)).collect()
    assert [tuple(r) for r in out] == [("Sharpe 1.45", "Alpha 145.49%"), ("Sharpe 0.30", "Alpha 30.34%"),
                                       ("Sharpe -0.05", "Alpha -5.12%")]


def test_normal_quantile_matches_reference_implementation(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02, 0.2, 0.5, 0.7, 0.975, 0.999999, 1 - 1e-10]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in with_normal_quantile(df, F.col("p"), "z").select("z").collect()]
    for p, g in zip(ps, got):
        assert math.isclose(g, statistics.NormalDist().inv_cdf(p), rel_tol=1e-12, abs_tol=1e-12)
