"""Cohorts, overlap, chart labels, display text and the merged history on small worked examples."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from fundlake.functions.labels import format_metric, truncate_label
from fundlake.plans import comparison, reports
from fundlake.sources.landed import CLEANED_DATASETS, Landed, import_csv_datasets, read_raw_csv, to_number
from fundlake import jobs


def test_investor_cohorts(spark):
    rows = [("a", dt.date(2024, 1, 5), "SIP", 100.0), ("a", dt.date(2024, 3, 1), "REDEMPTION", 40.0),
            ("b", dt.date(2024, 1, 9), "LUMPSUM", 10.0), ("c", dt.date(2024, 3, 2), "SIP", 7.0), (None, dt.date(2024, 1, 1), "SIP", 1.0)]
    out = reports.investor_cohorts(spark.createDataFrame(
        rows, "investor_id string, transaction_date date, transaction_type string, amount_inr double"))
    assert sorted(map(tuple, out.collect())) == [
        ("2024-01", "2024-01", 0, 2, 2, 110.0, 0.0, 110.0), ("2024-01", "2024-03", 2, 2, 1, 0.0, 40.0, -40.0),
        ("2024-03", "2024-03", 0, 1, 1, 7.0, 0.0, 7.0)]


def test_holdings_overlap(spark):
    day = dt.date(2025, 12, 31)
    rows = [(1, "A", 10.0), (1, "B", 5.0), (2, "A", 4.0), (2, "B", 9.0), (2, "C", 7.0), (3, "D", 1.0), (3, "A", None)]
    out = reports.holdings_overlap(spark.createDataFrame(
        [(day, *r) for r in rows], "portfolio_date date, amfi_code bigint, stock_symbol string, weight_pct double"))
    assert list(map(tuple, out.collect())) == [(day, 1, 2, 2, 9.0)]


def test_labels_and_display_text(spark):
    names = spark.createDataFrame([("Gilt",), ("x" * 26,), (None,)], "n string").select(
        truncate_label("n"), truncate_label("n", 20, always=True)).collect()
    assert list(map(tuple, names)) == [("Gilt", "Gilt..."), ("x" * 25 + "...", "x" * 20 + "..."), (None, None)]
    values = [2.675, 1.115, 0.125, 0.375, -2.675, 1.005, 3.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(format_metric("x", "v")).collect()]
    assert got == [f"x {v:.2f}" for v in values]


def test_numbers_need_the_shape_of_a_number(spark):
    got = [r[0] for r in spark.createDataFrame([("1d",), ("1.5",), (" 2 ",), ("NaN",), ("1e3",)], "t string").select(
        to_number(F.col("t"))).collect()]
    assert got == [None, 1.5, 2.0, None, 1000.0]


def test_csv_rows_are_numbered_by_file_and_position(spark, scratch):
    import os
    folder = f"{scratch}/category_inflows.csv"
    os.makedirs(folder)
    for name, rows in (("a", ["2024-01,Gilt,1"]), ("b", [f"2024-01,Gilt,{i}" for i in range(2, 500)])):
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write("\n".join(["month,category,net_inflow_crore", *rows]))
    rows = Landed(spark, scratch).category_inflows.orderBy("ingest_seq").collect()
    assert [r.net_inflow_crore for r in rows] == [float(i) for i in range(1, 500)]


def test_csv_files_are_split_unless_a_field_spans_lines(spark, scratch):
    import os
    folder = f"{scratch}/category inflows.csv"
    os.makedirs(folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        for name, rows in (("a", [f'2024-01,"Gilt ""{i}""",{i}' for i in range(1, 400)]), ("b", ['2024-01,"two', 'lines, ""one"" row",400', "2024-01,x,401"])):
            with open(f"{folder}/{name}.csv", "w") as file:
                file.write("\n".join(["month,category,net_inflow_crore", *rows]))
            table = read_raw_csv(spark, folder, "category_inflows")
            assert spark.read.csv(folder).rdd.getNumPartitions() > 3
            found = table.orderBy("ingest_seq").collect()
            assert [r.net_inflow_crore for r in found] == [float(i) for i in range(1, 400 if name == "a" else 402)]
            assert found[6].category == 'Gilt "7"'
        assert found[399].category == 'two\nlines, "one" row'
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_correlations_do_not_depend_on_blocks(spark):
    draw = np.random.default_rng(1)
    series = {code: draw.normal(size=60) for code in range(1, 8)} | {8: np.full(60, 0.1), 9: draw.normal(size=20)}
    day = dt.date(2024, 1, 1)
    rows = [(code, day + dt.timedelta(i + code), float(v)) for code, values in series.items() for i, v in enumerate(values)]
    returns = spark.createDataFrame(rows, "amfi_code bigint, date date, daily_return double")
    for size in (2, 100):
        got = {(r.amfi_code_a, r.amfi_code_b): r for r in comparison.return_correlations(returns, 30, size).collect()}
        assert set(got) == {(a, b) for b in range(1, 9) for a in range(1, b)}
        assert got[1, 8].correlation is None and got[2, 5].common_days == 57
        assert abs(got[2, 5].correlation - np.corrcoef(series[2][3:], series[5][:57])[0, 1]) < 1e-12


def test_series_are_sent_to_few_blocks(spark, monkeypatch):
    """Three thousand funds: each series goes to eight pairs of blocks, however the blocks are cut into tiles."""
    monkeypatch.setattr(comparison, "TILE_FUNDS", 100)
    day = dt.date(2024, 1, 1)
    values = np.random.default_rng(2).normal(size=(3000, 3))
    rows = [(code, day + dt.timedelta(i), float(v)) for code, series in enumerate(values) for i, v in enumerate(series)]
    found = comparison.return_correlations(spark.createDataFrame(rows, "amfi_code bigint, date date, daily_return double"), 3)
    assert "sequence(0, 7" in found._jdf.queryExecution().analyzed().toString()
    got = found.toPandas().set_index(["amfi_code_a", "amfi_code_b"]).correlation
    assert len(got) == 3000 * 2999 // 2 and got.index.is_unique
    np.testing.assert_allclose(got[5, 2999], np.corrcoef(values[5], values[2999])[0, 1], atol=1e-12)


def test_csv_import_keeps_text_and_order(spark, scratch, data_root):
    source, texts = f"{data_root}/odd", [' a, "b"\nc ', "1d", "N/A", None]
    for name in CLEANED_DATASETS:
        table = Landed(spark, source)[name]
        if name == "category_inflows":
            table = spark.createDataFrame([("2024-01", t, 0.1, i) for i, t in enumerate(texts)], table.schema)
        table.drop("ingest_seq").coalesce(1).write.options(
            header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        ).csv(f"{scratch}/csv/{name}.csv")
    found = {(r.dataset, r.column_name): r[2:] for r in import_csv_datasets(spark, f"{scratch}/csv", f"{scratch}/raw").collect()}
    assert found["category_inflows", "category"] == (4, 2, 2)
    stored = spark.read.parquet(f"{scratch}/raw/category_inflows.parquet").orderBy("ingest_seq")
    assert [r.category for r in stored.collect()] == texts[:2] + [None, None]
    assert "ingest_seq" in spark.read.parquet(f"{scratch}/raw/investor_transactions.parquet").columns


def test_a_missing_fund_master_is_reported(spark, scratch, data_root):
    for name in CLEANED_DATASETS[1:]:
        Landed(spark, f"{data_root}/odd")[name].write.parquet(f"{scratch}/{name}.parquet")
    status = {r.table_name: r.status for r in jobs.reconcile_counts(spark, scratch).collect()}
    assert status.pop("dim_fund") == "FAIL" and set(status.values()) == {"PASS"}
