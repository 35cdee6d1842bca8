import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fundlake.operators.order_stats import (
    add_surrogate_key, exact_median, exact_quantiles, global_positions, grouped_average_rank, spread_hash,
)
from fundlake.operators.relational import arg_extreme, dedup_keep_first, top_k
from fundlake.operators.timeseries import drawdown_series, nearest_observation, pct_change


def test_pct_change_pads_missing_levels(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, None), (1, 3, 2.0), (2, 1, 5.0)], "k int, d int, v double")
    out = {(r.k, r.d): r.r for r in pct_change(df, "k", "d", "v", "r").collect()}
    assert out == {(1, 1): None, (1, 2): 0.0, (1, 3): 1.0, (2, 1): None}


def test_average_rank_shares_ties(spark):
    rows = [(g, i, float(v)) for g in ("up", "down") for i, v in enumerate([1, 2, 2, 3])]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    ranks = {(r.g, r.id): r.p for r in grouped_average_rank(df, "g", "v", "p", descending_groups=["down"]).collect()}
    assert [ranks["up", i] / 4 for i in range(4)] == [0.25, 0.625, 0.625, 1.0]
    assert [ranks["down", i] / 4 for i in range(4)] == [1.0, 0.625, 0.625, 0.25]


def test_equal_values_spread_over_partitions(spark):
    values = spark.range(20_000).select(F.when(F.col("id") % 5 < 2, 0.0).otherwise(F.rand(1)).alias("x"), "id")
    order = values.repartitionByRange(8, "x", spread_hash(values))
    sizes = [r["count"] for r in order.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 20_000 / 8


def test_grouped_average_rank_matches_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 300), "v": rng.integers(0, 20, 300).astype(float)})
    pdf.loc[::17, "v"] = np.nan
    pdf["id"] = range(len(pdf))
    df = spark.createDataFrame(pdf).withColumn("v", F.when(F.isnan("v"), None).otherwise(F.col("v")))
    got = grouped_average_rank(df, "g", "v", "r", descending_groups=["b"]).toPandas().set_index("id")["r"]
    expected = pd.concat([
        grp["v"].rank(method="average", ascending=(name != "b")) for name, grp in pdf.groupby("g")])
    for i in pdf["id"]:
        e, g = expected[i], got[i]
        assert (np.isnan(e) and (g is None or np.isnan(g))) or e == g


def test_exact_quantiles_with_a_hot_value(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=700), np.zeros(400)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    row = exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]).collect()[0]
    expected = np.quantile(values, [0.0, 0.25, 0.5, 0.75, 0.99, 1.0])
    assert row["n"] == len(values)
    assert np.allclose([row[f"q{i}"] for i in range(6)], expected, rtol=0, atol=1e-12)


def test_grouped_median(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", None), ("b", 5.0), ("b", 1.0), ("b", 2.0), ("b", 10.0)],
                               "g string, v double")
    assert {r.g: r.median for r in exact_median(df, "v", ["g"]).collect()} == {"a": 2.0, "b": 3.5}


def test_global_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("v"), "id")
    pos = global_positions(df, ["v", "id"], out="pos").toPandas()
    assert sorted(pos["pos"]) == list(range(1, 5001))
    ordered = pos.sort_values("pos")
    assert list(ordered["v"]) == sorted(ordered["v"])


def test_surrogate_key_is_dense(spark):
    df = spark.range(0, 1234, numPartitions=5)
    ids = sorted(r.sid for r in add_surrogate_key(df, "sid").collect())
    assert ids == list(range(1, 1235))


def test_dedup_keeps_lowest_sequence(spark):
    df = spark.createDataFrame([(1, "x", 5), (1, "y", 2), (2, "z", 9)], "k int, v string, ingest_seq int")
    assert sorted((r.k, r.v) for r in dedup_keep_first(df, ["k"]).collect()) == [(1, "y"), (2, "z")]


def test_top_k_and_arg_extreme_break_ties_by_code(spark):
    df = spark.createDataFrame([(3, 1.0), (1, 2.0), (2, 2.0), (4, None)], "amfi_code int, m double")
    assert [r.amfi_code for r in top_k(df, "m", 3).collect()] == [1, 2, 3]
    assert arg_extreme(df, "m", ["amfi_code"]).collect()[0].amfi_code == 1
    assert arg_extreme(df, "m", ["amfi_code"], largest=False).collect()[0].amfi_code == 3


def test_nearest_observation_tie_takes_earlier_date(spark):
    rows = [(1, dt.date(2023, 6, 29), 100.0), (1, dt.date(2023, 7, 1), 105.0)]
    df = spark.createDataFrame(rows, "k int, date date, nav double")
    out = df.groupBy("k").agg(nearest_observation(F.lit(dt.date(2023, 6, 30))).alias("n")).collect()[0].n
    assert out.date == dt.date(2023, 6, 29) and out.value == 100.0


def test_drawdown_series_peak_dates(spark):
    navs = [100, 120, 120, 90, 110, 90]
    df = spark.createDataFrame([(1, dt.date(2024, 1, i + 1), float(v)) for i, v in enumerate(navs)],
                               "amfi_code int, date date, nav double")
    rows = drawdown_series(df, "amfi_code").orderBy("date").collect()
    assert [r.running_peak for r in rows] == [100, 120, 120, 120, 120, 120]
    assert rows[3].drawdown == -0.25 and rows[3].peak_date == dt.date(2024, 1, 2)
