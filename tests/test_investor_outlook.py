"""Realised gains, stocks behind funds, value at risk, suggestions and the scorecard over time, on made-up rows."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.plans import backtest, scorecard

TX = "investor_id string, amfi_code bigint, transaction_date date, transaction_type string, amount_inr double"
NAV = "amfi_code bigint, date date, nav double"
POSITIONS = "investor_id string, amfi_code bigint, value double"


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def plain_gains(rows, price):
    """Oldest units first, one sale at a time."""
    out = defaultdict(lambda: np.zeros(5))
    for pair in {(r[0], r[1]) for r in rows}:
        lots = []
        for _, fund, on, kind, amount in sorted((r for r in rows if (r[0], r[1]) == pair), key=lambda r: (r[2], r[3] == "REDEMPTION")):
            nav = price[fund, on]
            if kind != "REDEMPTION":
                lots.append([amount / nav, nav, on])
                continue
            total, left = out[(*pair, on.year + (on.month > 3))], amount / nav
            while left > 1e-9 and lots:
                units = min(left, lots[0][0])
                gain = units * (nav - lots[0][1])
                bought = lots[0][2]
                late = on > (bought.replace(year=bought.year + 1) if (bought.month, bought.day) != (2, 29) else dt.date(bought.year + 1, 2, 28))
                total += [units * nav, units * lots[0][1], gain, gain * late, 0]
                left, lots[0][0] = left - units, lots[0][0] - units
                if lots[0][0] < 1e-9:
                    lots.pop(0)
            total += [0, 0, 0, 0, left * nav]
    return out


def plain_suggestions(baskets, k=5):
    owners = defaultdict(set)
    for investor, funds in baskets.items():
        for fund in funds:
            owners[fund].add(investor)
    alike = {(a, b): len(owners[a] & owners[b]) / (len(owners[a]) * len(owners[b])) ** 0.5 for a in owners for b in owners}
    out = []
    for investor, funds in baskets.items():
        scores = sorted((-round(sum(alike[f, c] for f in funds), 9), c) for c in owners if c not in funds)
        out += [(investor, rank, c, -s) for rank, (s, c) in enumerate([x for x in scores if x[0] < 0][:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def market(spark):
    """Twelve funds of different drift over 2020 to 2022, and an index."""
    draw, rows, index, level = np.random.default_rng(2), [], [], 100.0
    for fund in range(12):
        nav = 10.0
        for n in range(0, 1096, 3):
            nav *= 1 + draw.normal(0.0002 * fund, 0.01)
            rows.append((fund, day(n), nav))
    for n in range(0, 1096, 3):
        level *= 1 + draw.normal(0.0005, 0.01)
        index.append((day(n), "NIFTY100", level))
    rows.append((0, dt.date(2022, 12, 31), 11.0))
    rows.append((99, dt.date(2021, 6, 1), 1.0))
    funds = [(f, f"fund {f}", "house", "Equity", "Large Cap", 0.5 + f / 10) for f in [*range(12), 99, 100]]
    return (spark.createDataFrame(rows, NAV), spark.createDataFrame(index, "date date, index_name string, close_value double"),
            spark.createDataFrame(funds, "amfi_code bigint, scheme_name string, fund_house string, category string, sub_category string, expense_ratio_pct double"))


def test_backtest_does_not_look_ahead(market):
    nav, bench, funds = market
    rows = backtest.scorecard_backtest(nav, bench, funds).collect()
    totals = defaultdict(int)
    for r in rows:
        totals[r.as_of] += r.funds
    assert totals == {dt.date(2020, 12, 31): 12, dt.date(2021, 12, 31): 13}
    later = nav.withColumn("nav", F.when(F.year("date") > 2021, F.col("nav") * (1 + F.col("amfi_code"))).otherwise(F.col("nav")))
    changed = backtest.scorecard_backtest(later, bench, funds).collect()
    assert {(r.as_of, r.grade, r.funds, r.followed) for r in rows} == {(r.as_of, r.grade, r.funds, r.followed) for r in changed}
    assert {r.mean_return for r in rows if r.as_of.year == 2021} != {r.mean_return for r in changed if r.as_of.year == 2021}


def test_grade_changes(spark):
    card = "amfi_code bigint, composite_score double, grade string"
    before, after = spark.createDataFrame([(1, 50.0, "C"), (2, 80.0, "A")], card), spark.createDataFrame([(1, 61.0, "B"), (2, 80.0, "A")], card)
    history = spark.createDataFrame([(1, day(1), "history"), (1, day(3), "feed"), (1, day(2), "feed")], "amfi_code bigint, date date, source string")
    assert sorted(map(tuple, scorecard.grade_changes(before, after, history).collect())) == [
        (1, day(3), 2, 50.0, 61.0, "C", "B"), (2, None, 0, 80.0, 80.0, "A", "A")]
