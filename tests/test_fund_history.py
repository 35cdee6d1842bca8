"""Falls, market capture, anomalies and portfolio changes on small made-up histories."""

import datetime as dt
import random

import pytest

from fundlake.plans import fund_history

NAV = "amfi_code bigint, date date, nav double"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def history(spark, *series):
    return spark.createDataFrame([(code, day(n), float(v)) for code, values in enumerate(series, 1) for n, v in enumerate(values)], NAV)


def plain_episodes(values, min_depth):
    out, peak, low = [], 0, None
    for n, v in enumerate([*values, None]):
        if v is None or v >= values[peak]:
            if low is not None and values[low] / values[peak] - 1 <= -min_depth:
                out.append((day(peak), day(low), v and day(n)))
            peak, low = n, None
        elif low is None or v < values[low]:
            low = n
    return out


def test_episodes_equal_walking_through_the_days(spark):
    draw = random.Random(5)
    series = [[draw.randrange(80, 121) for _ in range(n)] for n in (1, 2, 40, 300)] + [[100, 90, 100, 90, 90, 80], [10, 10, 10], [9, 8, 7]]
    got = fund_history.drawdown_episodes(history(spark, *series)).collect()
    for code, values in enumerate(series, 1):
        mine = sorted((r for r in got if r.amfi_code == code), key=lambda r: r.peak_date)
        assert [(r.peak_date, r.trough_date, r.recovery_date) for r in mine] == plain_episodes(values, 0.05)
    last = max((r for r in got if r.amfi_code == 5), key=lambda r: r.peak_date)
    assert (last.depth, last.days_to_trough, last.days_to_recover) == (pytest.approx(-0.2), 3, None)


def month_ends(code, values):
    return [(code, dt.date(2023 + m // 12, m % 12 + 1, 20), v) for m, v in enumerate(values) if v]


def test_capture_of_a_fund_that_moves_twice_as_much(spark):
    index = [100.0, 110.0, 99.0, 118.8, 106.92]
    twice = [50.0, 60.0, 48.0, 67.2, 53.76]
    holey = [10.0, None, 11.0, 12.0, None]
    nav = spark.createDataFrame(month_ends(1, twice) + month_ends(2, holey) + month_ends(3, [5.0]) + [(1, dt.date(2023, 1, 2), 1.0)], NAV)
    bench = spark.createDataFrame([("NIFTY100", d, v) for _, d, v in month_ends(0, index)] + [("OTHER", dt.date(2023, 1, 5), 3.0)],
                                  "index_name string, date date, close_value double")
    funds = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "amfi_code bigint, scheme_name string")
    got = {r.amfi_code: tuple(r)[2:] for r in fund_history.market_capture(nav, bench, funds).collect()}
    up = ((1.2 * 1.4) ** 0.5 - 1) / ((1.1 * 1.2) ** 0.5 - 1) * 100
    assert got == {1: (2, 2, pytest.approx(up), pytest.approx(200)), 2: (1, 0, pytest.approx((12 / 11 - 1) / 0.2 * 100), None)}


def test_anomalies_are_told_apart(spark):
    draw = random.Random(9)
    calm = [100.0]
    for _ in range(199):
        calm.append(calm[-1] * (1 + draw.uniform(-0.01, 0.01)))
    odd = calm.copy()
    odd[50] *= 10  # a mistyped NAV
    odd[100:] = [v * 0.5 for v in odd[100:]]  # a split
    odd[150:162] = [odd[150]] * 12
    nav = history(spark, calm, odd, [7.0]).where(f"amfi_code != 2 or date not between '{day(120)}' and '{day(130)}'")
    got = {(r.amfi_code, r.kind, r.from_date, r.to_date, round(r["size"], 1)) for r in fund_history.nav_anomalies(nav).collect()}
    assert got == {(2, "slip", day(49), day(50), round(odd[50] / odd[49] - 1, 1)), (2, "jump", day(99), day(100), -0.5),
                   (2, "gap", day(119), day(131), 12.0), (2, "stale", day(150), day(161), 12.0)}


def test_changes_between_portfolios(spark):
    rows = [(1, 0, "A", 5.0), (1, 0, "B", 4.0), (1, 0, "C", 1.0), (1, 0, "C", 1.0), (1, 0, "E", 3.0),
            (1, 9, "A", 5.0), (1, 9, "B", 6.0), (1, 9, "C", 1.0), (1, 9, "D", 2.0), (1, 9, "D", None), (1, 9, None, 8.0),
            (1, 20, "A", 5.0), (2, 9, "A", 1.0)]
    holdings = spark.createDataFrame([(f, day(d), s, w) for f, d, s, w in rows], "amfi_code bigint, portfolio_date date, stock_symbol string, weight_pct double")
    got = sorted(tuple(r) for r in fund_history.portfolio_changes(holdings).collect())
    first, second = (1, day(0), day(9)), (1, day(9), day(20))
    assert got == [(*first, "A", "kept", 5, 5), (*first, "B", "raised", 4, 6), (*first, "C", "cut", 2, 1), (*first, "D", "new", 0, 2),
                   (*first, "E", "sold", 3, 0), (*second, "A", "kept", 5, 5), (*second, "B", "sold", 6, 0), (*second, "C", "sold", 1, 0),
                   (*second, "D", "sold", 2, 0)]


def test_empty_histories(spark):
    nav = spark.createDataFrame([], NAV)
    assert fund_history.drawdown_episodes(nav).count() == fund_history.nav_anomalies(nav).count() == 0
