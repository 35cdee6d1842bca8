import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fundlake.plans import metrics, scorecard


def _nav(spark, rows):
    return spark.createDataFrame(rows, "amfi_code bigint, date date, nav double")


def _funds(spark, codes):
    return spark.createDataFrame([(c, f"Fund {c}", "House", "Equity", "Large Cap", 1.0) for c in codes],
                                 "amfi_code bigint, scheme_name string, fund_house string, category string, "
                                 "sub_category string, expense_ratio_pct double")


def _days(start, n):
    return [start + dt.timedelta(days=i) for i in range(n)]


def test_cagr_nearest_start_and_short_histories(spark):
    rows = [(1, dt.date(2023, 6, 29), 100.0), (1, dt.date(2023, 7, 1), 105.0), (1, dt.date(2024, 6, 30), 121.0),
            (2, dt.date(2024, 1, 1), 10.0)]
    rows += [(3, d, 10.0 + i) for i, d in enumerate([dt.date(2024, 1, 1), dt.date(2024, 2, 6)])]   # 36 days
    rows += [(4, d, 10.0 + i) for i, d in enumerate([dt.date(2024, 1, 1), dt.date(2024, 2, 7)])]   # 37 days
    stats = metrics.fund_statistics(_nav(spark, rows))
    out = {r.amfi_code: r for r in metrics.cagr_summary(stats, _funds(spark, [1, 2, 3, 4])).collect()}
    assert set(out) == {1, 3, 4}
    for col in ("cagr_1y", "cagr_3y", "cagr_5y"):
        assert round(out[1][col], 4) == 0.2089
        assert out[3][col] is None
        assert out[4][col] is not None


def _series(code, navs, start=dt.date(2024, 1, 1)):
    return [(code, d, float(v)) for d, v in zip(_days(start, len(navs)), navs)]


def test_sharpe_sortino_minimum_and_constant_nav(spark):
    rows = _series(1, [10.0] * 31) + _series(2, [10.0] * 30) + _series(3, [10 * 1.01 ** i for i in range(40)])
    stats = metrics.fund_statistics(_nav(spark, rows))
    funds = _funds(spark, [1, 2, 3])
    sharpe = {r.amfi_code: r for r in metrics.sharpe_ratio(stats, funds).collect()}
    sortino = {r.amfi_code: r for r in metrics.sortino_ratio(stats, funds).collect()}
    assert set(sharpe) == {1, 3} and set(sortino) == {1, 3}
    assert round(sharpe[1].sharpe_ratio, 4) == -4094.6151
    assert round(sortino[1].sortino_ratio, 4) == -15.8745
    assert sortino[3].downside_deviation == 0 and sortino[3].sortino_ratio is None


def test_alpha_beta_regression_and_minimum_pairs(spark):
    bench_levels, fund_levels = [1000.0], [100.0]
    for i in range(30):
        b = 0.002 * ((i % 5) - 2)
        bench_levels.append(bench_levels[-1] * (1 + b))
        fund_levels.append(fund_levels[-1] * (1 + 0.001 + 2 * b))
    days = _days(dt.date(2024, 1, 1), 31)
    bench = spark.createDataFrame([(d, "NIFTY100", v) for d, v in zip(days, bench_levels)],
                                  "date date, index_name string, close_value double")
    rows = [(1, d, v) for d, v in zip(days, fund_levels)] + [(2, d, v) for d, v in zip(days[:30], fund_levels[:30])]
    stats = metrics.fund_statistics(_nav(spark, rows), bench)
    out = {r.amfi_code: r for r in metrics.alpha_beta(stats, _funds(spark, [1, 2])).collect()}
    assert math.isclose(out[1].beta, 2.0, rel_tol=1e-9)
    assert math.isclose(out[1].alpha, 0.252, rel_tol=1e-9)
    assert out[2].alpha is None and out[2].beta is None


def test_max_drawdown_cases(spark):
    rows = _series(1, [100, 120, 120, 90, 110, 90]) + _series(2, [100, 101, 102]) + _series(3, [5])
    stats = metrics.fund_statistics(_nav(spark, rows))
    out = {r.amfi_code: r for r in metrics.max_drawdown(stats, _funds(spark, [1, 2, 3])).collect()}
    assert set(out) == {1, 2}
    assert out[1].max_drawdown == -0.25
    assert (out[1].peak_date, out[1].trough_date) == (dt.date(2024, 1, 2), dt.date(2024, 1, 4))
    assert out[2].max_drawdown == 0 and out[2].peak_date == out[2].trough_date == dt.date(2024, 1, 1)


def test_benchmark_returns_pad_missing_close(spark):
    bench = spark.createDataFrame([(dt.date(2024, 1, i), "X", v) for i, v in [(1, 1.0), (2, None), (3, 2.0)]],
                                  "date date, index_name string, close_value double")
    out = [r.daily_return for r in metrics.benchmark_returns(bench).orderBy("date").collect()]
    assert out == [None, 0.0, 1.0]


@pytest.mark.parametrize("ranks,expected,grade", [
    ((35, 37, 31, 10.5, 24), 74.81250000000001, "B+"),
    ((29, 27, 40, 20, 5), 67.37499999999999, "B"),
    ((38, 31, 28, 29, 29), 80.0, "A"),
])
def test_composite_score_adds_left_to_right(spark, ranks, expected, grade):
    from fundlake.functions.labels import grade as grade_of
    df = spark.createDataFrame([tuple(r / 40 for r in ranks)], "a double, b double, c double, d double, e double")
    row = df.select(scorecard.composite_score([F.col(c) for c in "abcde"]).alias("s")).select(
        "s", grade_of("s").alias("g")).collect()[0]
    assert row.s == expected and row.g == grade


def test_tracking_error_zero_for_proportional_fund(spark):
    days = _days(dt.date(2024, 1, 1), 40)
    levels = [100 * (1 + 0.01 * ((i % 3) - 1)) ** i for i in range(40)]
    panel = spark.createDataFrame(
        [(d, "7", 3 * v) for d, v in zip(days, levels)] + [(d, "NIFTY100", v) for d, v in zip(days, levels)]
        + [(d, "NIFTY50", v * 2) for d, v in zip(days, levels)],
        "date date, series string, level double")
    top = spark.createDataFrame([(7,)], "amfi_code bigint")
    out = scorecard.tracking_error(panel, _funds(spark, [7]), top).collect()
    assert len(out) == 1 and abs(out[0].tracking_error_pct) < 1e-9
    out = scorecard.tracking_error(panel.limit(0), _funds(spark, [7]), top).collect()
    assert [(r.amfi_code, r.tracking_error_pct) for r in out] == [(7, None)]
