"""Distribution of pooled daily returns: summary, histogram, box plot, density, Q-Q.

These are the tables behind the usual return charts. The pooled return column
can hold billions of values, so nothing here gathers the values in one place:
order statistics come from the range-partitioned positions in
``operators.order_stats``, the density sums contributions per grid point, and
every global statistic is a partial-then-final aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.normal import with_normal_quantile
from fundlake.operators.order_stats import exact_quantiles, global_positions, spread_hash
from fundlake.session import materialize

#: Probabilities reported by the approximate quantile table.
APPROX_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
#: Beyond this many bandwidths the kernel is exactly 0 in a double.
KDE_REACH_BANDWIDTHS = 39.0


def pooled(returns: DataFrame, value: str = "daily_return") -> DataFrame:
    """The non-NULL returns of all funds as column ``x``, with the fund and date that tell equal returns apart."""
    return returns.where(F.col(value).isNotNull()).select(F.col(value).alias("x"), "amfi_code", "date")


def return_summary(x: DataFrame) -> DataFrame:
    """n, mean, sample deviation (NULL when n < 2), min and max."""
    return x.agg(F.count("x").alias("n"), F.avg("x").alias("mean_return"),
                 F.stddev_samp("x").alias("std_return"), F.min("x").alias("min_return"),
                 F.max("x").alias("max_return"))


def return_histogram(x: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width bins from min to max (widened by 0.5 each side when equal).

    Edge i is lo + i * (hi - lo) / bins; a value belongs to the bin whose lower
    edge it reaches and whose upper edge it does not, the last bin also taking
    the maximum. Empty bins are listed with count 0.
    """
    spark = x.sparkSession
    rng = x.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))

    def edge(i):
        return F.col("lo") + i * (F.col("hi") - F.col("lo")) / F.lit(float(bins))

    guess = F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(float(bins)))
    with_bin = x.crossJoin(F.broadcast(rng)).withColumn("_b", F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1)))
    with_bin = with_bin.withColumn(
        "_b", F.when(F.col("x") < edge(F.col("_b")), F.col("_b") - 1)
        .when((F.col("x") >= edge(F.col("_b") + 1)) & (F.col("_b") < bins - 1), F.col("_b") + 1)
        .otherwise(F.col("_b")))
    counts = with_bin.groupBy((F.col("_b") + 1).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def return_box_stats(x: DataFrame) -> DataFrame:
    """Exact quartiles, 1.5 IQR whiskers and outlier counts.

    The values are read several times (ordering, whiskers, outliers), so their
    lineage is cut once with a checkpoint.
    """
    x = materialize(x, "pooled_returns")
    q = exact_quantiles(x, "x", [0.25, 0.5, 0.75]).select(
        F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = q.select("q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo_fence"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi_fence"))
    whiskers = x.crossJoin(F.broadcast(fences)).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("x") >= F.col("_lo_fence"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("_hi_fence"), F.col("x"))).alias("whisker_high"))
    out = fences.crossJoin(whiskers)
    outliers = x.crossJoin(F.broadcast(out.select("whisker_low", "whisker_high"))).agg(
        F.count_if(F.col("x") < F.col("whisker_low")).alias("outliers_low"),
        F.count_if(F.col("x") > F.col("whisker_high")).alias("outliers_high"))
    return out.crossJoin(outliers).select("n", "q1", "median", "q3", "whisker_low", "whisker_high",
                                          "outliers_low", "outliers_high")


def return_kde(x: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min - 3h to max + 3h.

    h = s * n^(-1/5) (Scott's rule). Each value adds its kernel to the grid points
    within ``KDE_REACH_BANDWIDTHS``; at all others it is exactly 0. The sums per grid
    point are partial before the shuffle. No rows when n < 2 or s = 0.
    """
    spark = x.sparkSession
    stats = (x.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("mn"),
                   F.max("x").alias("mx"))
             .where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("g0", F.col("mn") - 3 * F.col("h"))
             .withColumn("step", (F.col("mx") + 3 * F.col("h") - F.col("g0")) / F.lit(float(points - 1))))
    reach = F.lit(KDE_REACH_BANDWIDTHS) * F.col("h")
    first = F.greatest(F.ceil((F.col("x") - reach - F.col("g0")) / F.col("step")), F.lit(0))
    last = F.least(F.floor((F.col("x") + reach - F.col("g0")) / F.col("step")), F.lit(points - 1))
    touched = (x.crossJoin(F.broadcast(stats))
               .select("x", "h", "g0", "step", "n",
                       F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point_no")))
    gx = F.col("g0") + F.col("point_no") * F.col("step")
    z = (gx - F.col("x")) / F.col("h")
    sums = touched.groupBy("point_no").agg(F.sum(F.exp(-0.5 * z * z)).alias("_k"))
    grid = (spark.range(points).select(F.col("id").cast("int").alias("point_no"))
            .crossJoin(F.broadcast(stats)))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (grid.join(sums, "point_no", "left")
            .select("point_no", (F.col("g0") + F.col("point_no") * F.col("step")).alias("x"),
                    (F.coalesce(F.col("_k"), F.lit(0.0)) / norm).alias("density")))


def return_qq(x: DataFrame) -> DataFrame:
    """Ordered returns against normal quantiles at Filliben plotting positions, with the LS line."""
    ranked = global_positions(x.select("x", spread_hash(x).alias("_tie")), ["x", "_tie"], out="rank_no")
    n = ranked.agg(F.count(F.lit(1)).alias("n"))
    nn = F.col("n").cast("double")
    last_pos = F.pow(F.lit(0.5), F.lit(1.0) / nn)
    m = (F.when(F.col("rank_no") == F.col("n"), last_pos)
         .when(F.col("rank_no") == 1, F.lit(1.0) - last_pos)
         .otherwise((F.col("rank_no") - F.lit(0.3175)) / (nn + F.lit(0.365))))
    pairs = with_normal_quantile(ranked.crossJoin(F.broadcast(n)), m, "theoretical_quantile").select(
        "rank_no", "theoretical_quantile", F.col("x").alias("ordered_return"))
    fit = pairs.agg(F.regr_slope("ordered_return", "theoretical_quantile").alias("fit_slope"),
                    F.regr_intercept("ordered_return", "theoretical_quantile").alias("fit_intercept"))
    return pairs.crossJoin(F.broadcast(fit)).select(
        F.col("rank_no").cast("bigint"), "theoretical_quantile", "ordered_return", "fit_slope", "fit_intercept")


def return_quantiles_approx(x: DataFrame, probs=APPROX_PROBS, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles (rank error at most n / accuracy) with bounded memory."""
    spark = x.sparkSession
    approx = x.agg(F.percentile_approx("x", list(probs), accuracy).alias("v"))
    ps = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "i int, p double")
    return ps.crossJoin(approx).select("p", F.element_at("v", F.col("i") + 1).alias("value"))
