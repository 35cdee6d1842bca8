import math

import numpy as np
import statistics

from fundlake.plans import distribution


def _x(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "x double")


def test_histogram_counts_sum_and_edges(spark):
    values = [0.0, 0.1, 0.5, 0.99, 1.0, 1.0]
    rows = distribution.return_histogram(_x(spark, values), bins=10).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["count"] for r in rows) == len(values)
    assert rows[0].lower == 0.0 and rows[-1]["count"] == 3
    single = distribution.return_histogram(_x(spark, [2.0, 2.0]), bins=4).orderBy("bin").collect()
    assert single[0].lower == 1.5 and single[-1].upper == 2.5 and sum(r["count"] for r in single) == 2


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.standard_t(3, 500), [25.0, -30.0]])
    row = distribution.return_box_stats(_x(spark, values)).collect()[0]
    q1, med, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert math.isclose(row.q1, q1) and math.isclose(row.median, med) and math.isclose(row.q3, q3)
    assert row.whisker_low == values[values >= lo].min() and row.whisker_high == values[values <= hi].max()
    assert row.outliers_low == (values < row.whisker_low).sum() and row.outliers_high == (values > row.whisker_high).sum()


def test_kde_matches_brute_force_and_integrates_to_one(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(0, 0.01, 400), np.zeros(100)])
    rows = distribution.return_kde(_x(spark, values), points=50).orderBy("point_no").collect()
    h = values.std(ddof=1) * len(values) ** (-0.2)
    xs = np.array([r.x for r in rows])
    brute = np.exp(-0.5 * ((xs[:, None] - values[None, :]) / h) ** 2).sum(axis=1) / (len(values) * h * math.sqrt(2 * math.pi))
    assert np.allclose([r.density for r in rows], brute, rtol=1e-9, atol=1e-12)
    assert abs(sum(r.density for r in rows) * (xs[1] - xs[0]) - 1) < 0.02
    assert distribution.return_kde(_x(spark, [1.0, 1.0])).count() == 0


def test_qq_positions_and_fit(spark):
    values = [3.0, 1.0, 2.0, 2.0, 10.0]
    rows = distribution.return_qq(_x(spark, values)).orderBy("rank_no").collect()
    n = len(values)
    last = 0.5 ** (1 / n)
    m = [1 - last] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [last]
    assert [r.ordered_return for r in rows] == sorted(values)
    for r, p in zip(rows, m):
        assert math.isclose(r.theoretical_quantile, statistics.NormalDist().inv_cdf(p), rel_tol=1e-12)
    slope, intercept = np.polyfit([r.theoretical_quantile for r in rows], sorted(values), 1)
    assert math.isclose(rows[0].fit_slope, slope) and math.isclose(rows[0].fit_intercept, intercept)


def test_approximate_quantiles_within_rank_bound(spark):
    rng = np.random.default_rng(9)
    values = np.sort(rng.normal(size=20000))
    rows = distribution.return_quantiles_approx(_x(spark, values)).collect()
    for r in rows:
        ranks = np.nonzero(values == r.value)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - r.p * len(values))) <= 0.001 * len(values)
