import os

import pytest
from pyspark.sql import functions as F

from fundlake.plans import cleaning
from fundlake.sources.landed import Landed, MissingColumnError, conform, struct_type


def _funds(spark, codes):
    return spark.createDataFrame([(c,) for c in codes], "amfi_code bigint")


def _raw(spark, name, rows):
    return conform(spark.createDataFrame(rows, struct_type(name)), name)


def test_nav_bad_first_copy_loses_its_date(spark):
    rows = [(1, "2024-01-01", -1.0, 1), (1, "2024-01-01", 10.0, 2), (1, "2024-01-02", 11.0, 3),
            (9, "2024-01-01", 5.0, 4), (None, "2024-01-01", 5.0, 5), (1, "02-01-2024", 5.0, 6)]
    c = cleaning.clean_nav_history(_raw(spark, "nav_history", rows), _funds(spark, [1]))
    assert [(r.date.isoformat(), r.nav) for r in c.clean.collect()] == [("2024-01-02", 11.0)]
    audit = {r.metric: r.value for r in c.audit().collect()}
    assert audit == {"rows_in": 6, "rows_out": 1, "removed_orphan": 2, "removed_bad_key": 1,
                     "removed_duplicate": 1, "removed_non_positive": 1, "orphan_ids": 1, "filled": 0,
                     "still_null": 0}


def test_nav_fill_missing_carries_forward(spark):
    rows = [(1, "2024-01-01", 10.0, 1), (1, "2024-01-02", None, 2), (1, "2024-01-03", 12.0, 3),
            (2, "2024-01-01", None, 4)]
    plain = cleaning.clean_nav_history(_raw(spark, "nav_history", rows), _funds(spark, [1, 2]))
    filled = cleaning.clean_nav_history(_raw(spark, "nav_history", rows), _funds(spark, [1, 2]), fill_missing=True)
    assert plain.clean.count() == 2
    got = sorted((r.amfi_code, r.date.day, r.nav) for r in filled.clean.collect())
    assert got == [(1, 1, 10.0), (1, 2, 10.0), (1, 3, 12.0), (2, 1, None)]
    audit = {r.metric: r.value for r in filled.audit().collect()}
    assert audit["filled"] == 1 and audit["still_null"] == 1


def test_scheme_performance_flags_and_counts(spark):
    base = ("n", "h", "Large Cap", "Direct") + (1.0,) * 6
    rows = [(1,) + base + (-0.1, 1.0, 1.0, 1.0, 1.0, 5.0, 3, "High", 1),
            (2,) + base + (0.0, 1.0, 1.0, 1.0, 1.0, 5.1, 3, "High", 2),
            (3,) + base + (None, 1.0, 1.0, 1.0, 1.0, 1.0, 3, "High", 3)]
    c = cleaning.clean_scheme_performance(_raw(spark, "scheme_performance", rows), _funds(spark, [1, 2, 3]))
    assert {r.amfi_code: r.negative_sharpe_flag for r in c.clean.collect()} == {1: 1, 2: 0, 3: 0}
    audit = {r.metric: r.value for r in c.audit().collect()}
    assert audit["negative_sharpe"] == 1 and audit["expense_out_of_range"] == 1 and audit["rows_out"] == 3


def test_transactions_standardise_and_keep_repeats(spark):
    row = ("INV1", "2024-01-05", 1, " lumpsum ", 100.0, "S", "C", "T30", "26-35", "M", 5.0, "UPI", "verified")
    rows = [row, row, row[:3] + ("switch",) + row[4:], row[:3] + (None,) + row[4:],
            row[:4] + (0.0,) + row[5:], row[:1] + ("junk",) + row[2:], row[:2] + (7,) + row[3:]]
    c = cleaning.clean_transactions(_raw(spark, "investor_transactions", rows), _funds(spark, [1]))
    out = sorted(r.transaction_type for r in c.clean.collect())
    assert out == ["LUMPSUM", "LUMPSUM", "SIP", "SIP"]
    assert {r.kyc_status for r in c.clean.collect()} == {"Pending"}
    audit = {r.metric: r.value for r in c.audit().collect()}
    assert audit["type_defaulted"] == 2 and audit["kyc_coerced"] == 5 and audit["removed_bad_key"] == 1


def test_aum_null_house_dropped(spark):
    rows = [("2024-03-31", None, 1.0, 1.0, 1, 1), ("2024-03-31", " H ", 1.0, 1.0, 1, 2),
            ("2024-03-31", "H", 2.0, 2.0, 2, 3)]
    c = cleaning.clean_aum(_raw(spark, "aum_by_fund_house", rows))
    assert [(r.fund_house, r.aum_crore) for r in c.clean.collect()] == [("H", 1.0)]


def test_audit_reconciles_on_odd_data(spark, data_root):
    landed = Landed(spark, os.path.join(data_root, "odd"))
    audit = cleaning.cleaning_audit(cleaning.clean_all(landed)).toPandas()
    for dataset, grp in audit.groupby("dataset"):
        m = dict(zip(grp.metric, grp.value))
        removed = sum(v for k, v in m.items() if k.startswith("removed_"))
        assert m["rows_in"] == m["rows_out"] + removed, dataset
    assert set(audit.dataset) == set(cleaning.CLEANERS)


def test_clean_fund_master_is_idempotent(spark, data_root):
    landed = Landed(spark, os.path.join(data_root, "odd"))
    once = cleaning.clean_fund_master(landed.fund_master).clean
    again_raw = once.withColumn("ingest_seq", F.col("amfi_code"))
    twice = cleaning.clean_fund_master(conform(again_raw.withColumn("launch_date", F.col("launch_date").cast("string")),
                                               "fund_master")).clean
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "2024-01-01")], "amfi_code bigint, date string")
    with pytest.raises(MissingColumnError):
        conform(df, "nav_history")


def test_warehouse_reports_missing_table_as_fail(spark, data_root, scratch):
    import shutil
    from fundlake.jobs import Warehouse

    partial = os.path.join(scratch, "partial")
    os.makedirs(partial)
    for name in ("fund_master", "nav_history", "aum_by_fund_house", "monthly_sip_inflows", "category_inflows",
                 "industry_folio_count", "scheme_performance", "portfolio_holdings", "benchmark_indices"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), partial)
    wh = Warehouse(spark, partial, os.path.join(scratch, "wh"))
    status = {r.table_name: (r.loaded_rows, r.status) for r in wh.reconcile().collect()}
    assert status["fact_transactions"] == (None, "FAIL")
    assert status["fact_nav"][1] == "PASS"
    assert {r.status for r in wh.foreign_keys().collect()} == {"PASS"}


def test_read_raw_csv_types_and_missing_tokens(spark, scratch):
    from fundlake.sources.landed import read_clean, read_raw_csv

    path = os.path.join(scratch, "nav.csv")
    with open(path, "w") as fh:  # made-up rows for the test
        fh.write("amfi_code,date,nav\n100,2024-01-01,10.5\nNA,2024-01-02,n/a\n12.0,junk,abc\n12.5,2024-01-03,NaN\n")
    df = read_raw_csv(spark, path, "nav_history")
    rows = [tuple(r) for r in df.orderBy("ingest_seq").collect()]
    assert [r[:3] for r in rows] == [(100, "2024-01-01", 10.5), (None, "2024-01-02", None), (12, "junk", None),
                                    (None, "2024-01-03", None)]
    assert len({r[3] for r in rows}) == 4
    clean = cleaning.clean_nav_history(df, spark.createDataFrame([(100,)], "amfi_code bigint")).clean
    out = os.path.join(scratch, "clean_nav")
    clean.write.option("header", True).csv(out)
    back = read_clean(spark, out, "amfi_code bigint, date date, nav double", fmt="csv").collect()
    assert [(r.amfi_code, str(r.date), r.nav) for r in back] == [(100, "2024-01-01", 10.5)]


def test_warehouse_ids_are_dense_and_stable(spark, data_root, scratch):
    from fundlake.jobs import Warehouse

    wh = Warehouse(spark, os.path.join(data_root, "odd"), os.path.join(scratch, "wh"))
    tx = wh.stored["fact_transactions"]
    ids = sorted(r.transaction_id for r in tx.select("transaction_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert "_landing_pos" not in tx.columns
    assert {r.status for r in wh.reconcile().collect()} == {"PASS"}
    assert {r.violations for r in wh.constraints().where("constraint_name = 'pk'").collect()} == {0}


def test_a_loaded_warehouse_can_be_queried_later(spark, data_root, scratch, capsys):
    from fundlake.__main__ import main
    from fundlake.plans.warehouse import open_warehouse

    place, out = os.path.join(scratch, "wh"), os.path.join(scratch, "out")
    main(["load_warehouse", os.path.join(data_root, "sf0.001"), "--store", place])
    for view in ("dim_fund", "fact_nav"):
        spark.catalog.dropTempView(view)
    main(["sql", place, "--query", "SELECT count(*) AS n FROM fact_nav JOIN dim_fund USING (amfi_code)", "--out", out])
    assert spark.read.parquet(out).first().n == open_warehouse(spark, place)["fact_nav"].count() > 0
    for wrong in (["sql", place], ["fund_scorecard", place, "--store", place], ["DataFrame", place], ["no_such_job", place]):
        with pytest.raises(SystemExit):
            main(wrong)
    with pytest.raises(ValueError, match="no completely loaded warehouse"):
        open_warehouse(spark, os.path.join(scratch, "nothing"))
