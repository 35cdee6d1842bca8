"""Jobs deal their rows to tasks by number, so that larger tables mean more tasks and not larger ones."""

import datetime as dt

import pytest

from fundlake.operators.relational import spread
from fundlake.plans import comparison, fund_history, reports
from fundlake.plans.quality import profile_table
from fundlake.sources.landed import read_raw_csv

DAY = dt.date(2020, 1, 1)


def plan(df):
    return df._jdf.queryExecution().toString()


@pytest.fixture()
def nav(spark):
    return spark.createDataFrame([(1, DAY, 10.0), (1, dt.date(2024, 1, 1), 20.0)], "amfi_code bigint, date date, nav double")


@pytest.fixture()
def tx(spark):
    return spark.createDataFrame([("a", 1, DAY, "SIP", 100.0)], "investor_id string, amfi_code bigint, transaction_date date, transaction_type string, amount_inr double")


def test_spread_follows_the_rows(spark):
    assert spread(spark.range(9), ["id"], 10_000_000).rdd.getNumPartitions() == 40


@pytest.mark.parametrize("block_funds", [2, 1024])
def test_overlap_equals_every_pair(spark, block_funds):
    weights = {(f, s): float(f + s) for f in range(9) for s in range(6) if (f * 7 + s) % 3}
    rows = [(f, f"S{s}", w / 2, DAY) for (f, s), w in weights.items() for _ in range(2)] + [(3, "S9", None, DAY)]
    holdings = spark.createDataFrame(rows, "amfi_code bigint, stock_symbol string, weight_pct double, portfolio_date date")
    got = {r[1:3]: r[3:] for r in reports.holdings_overlap(holdings, block_funds).collect()}
    both = {(a, b): [min(weights[a, s], weights[b, s]) for s in range(6) if (a, s) in weights and (b, s) in weights]
            for a in range(9) for b in range(a + 1, 9)}
    assert got == {pair: (len(common), sum(common)) for pair, common in both.items() if common}


def test_csv_rows_are_numbered_without_a_shuffle(spark, scratch):
    for part in range(3):
        with open(f"{scratch}/part-{part}.csv", "w") as f:
            f.write("date,index_name,close_value\n" + "".join(f"2020-01-01,I,{part * 100 + n}\n" for n in range(100)))
    table = read_raw_csv(spark, scratch, "benchmark_indices")
    assert "rangepartitioning" not in plan(table)
    assert sorted((r.ingest_seq, r.close_value) for r in table.collect()) == [(n + 1, float(n)) for n in range(300)]


def test_nav_anomalies_are_spread(nav):
    assert "REPARTITION_BY_NUM" in plan(fund_history.nav_anomalies(nav))


def test_profile_groups_by_hashes(spark):
    rows = [("a", None), (None, "a"), ("a", None), (None, None), ("a", "b"), ("b", "a")]
    profile = profile_table("t", spark.createDataFrame(rows, "x string, y string"))
    assert {r.duplicate_rows for r in profile.collect()} == {1}
    assert "HashAggregate(keys=[x" not in plan(profile)


def test_rolling_returns_are_spread(spark, nav):
    funds = spark.createDataFrame([(1, "one")], "amfi_code bigint, scheme_name string")
    assert "REPARTITION_BY_NUM" in plan(comparison.rolling_returns(nav, funds))
