"""Standard normal inverse CDF in built-in Spark functions.

Wichura, M. J. (1988). Algorithm AS 241: The Percentage Points of the Normal
Distribution. Applied Statistics 37(3), 477-484. The rational approximations
below are the published PPND16 coefficients (about 1e-16 relative accuracy),
evaluated with Horner's rule entirely inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# PPND16 coefficients, highest power first (central region |p - 0.5| <= 0.425).
_CENTRAL_NUM = [2509.0809287301226727, 33430.575583588128105, 67265.770927008700853,
                45921.953931549871457, 13731.693765509461125, 1971.5909503065514427,
                133.14166789178437745, 3.387132872796366608]
_CENTRAL_DEN = [5226.495278852545925, 28729.085735721942674, 39307.89580009271061,
                21213.794301586595867, 5394.1960214247511077, 687.1870074920579083,
                42.313330701600911252, 1.0]
# Intermediate tail region, r = sqrt(-log(min(p, 1-p))) <= 5.
_NEAR_NUM = [7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177,
             1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
             4.6303378461565452959, 1.42343711074968357734]
_NEAR_DEN = [1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966,
             0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
             2.05319162663775882187, 1.0]
# Far tail region, r > 5.
_FAR_NUM = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
            0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
            5.4637849111641143699, 6.6579046435011037772]
_FAR_DEN = [2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
            7.868691311456132591e-4, 0.0148753612908506148525, 0.13692988092273580531,
            0.59983220655588793769, 1.0]


def _horner(coefficients, x: Column) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def with_normal_quantile(df: DataFrame, p: Column, out: str) -> DataFrame:
    """``df`` plus ``out``, the quantile of the standard normal distribution at probability ``p`` (0 < p < 1).

    The polynomials use their argument many times. It is a column of its own, so that the
    generated code holds it once and stays small enough to be compiled.
    """
    df = df.withColumn("_nq_p", p).withColumn("_nq_q", F.col("_nq_p") - F.lit(0.5))
    q = F.col("_nq_q")
    tail_p = F.when(q <= 0, F.col("_nq_p")).otherwise(F.lit(1.0) - F.col("_nq_p"))
    df = df.withColumns({"_nq_r": F.sqrt(-F.log(tail_p)), "_nq_c": F.lit(0.180625) - q * q})
    df = df.withColumns({"_nq_near": F.col("_nq_r") - F.lit(1.6), "_nq_far": F.col("_nq_r") - F.lit(5.0)})
    parts = [_horner(num, F.col(x)) / _horner(den, F.col(x)) for num, den, x in (
        (_CENTRAL_NUM, _CENTRAL_DEN, "_nq_c"), (_NEAR_NUM, _NEAR_DEN, "_nq_near"), (_FAR_NUM, _FAR_DEN, "_nq_far"))]
    tail = F.when(F.col("_nq_r") <= 5.0, parts[1]).otherwise(parts[2]) * F.signum(q)
    return (df.withColumn(out, F.when(F.abs(q) <= 0.425, q * parts[0]).otherwise(tail))
            .drop("_nq_p", "_nq_q", "_nq_r", "_nq_c", "_nq_near", "_nq_far"))
