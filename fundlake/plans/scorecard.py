"""Scorecard, headline findings and the top-fund benchmark comparison."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.labels import format_metric, grade, perf_category
from fundlake.functions.dates import years_back
from fundlake.operators.order_stats import exact_median, grouped_average_rank
from fundlake.operators.relational import arg_extreme, top_k, top_k_ranked
from fundlake.operators.timeseries import forward_fill, rebase
from fundlake.session import materialize

#: Scorecard weights, applied left to right in this order to the percentile ranks.
SCORE_WEIGHTS = (("cagr_3y", 0.30), ("sharpe_ratio", 0.25), ("alpha", 0.20),
                 ("expense_ratio_pct", 0.15), ("max_drawdown", 0.10))
#: Metrics where a smaller value ranks higher.
DESCENDING_METRICS = ("expense_ratio_pct",)
#: Funds shown in the benchmark comparison and tracking error.
TOP_FUNDS = 5
#: Look-back of the benchmark comparison in calendar years.
COMPARISON_YEARS = 3
#: Indices shown beside the top funds; the last one is the tracking-error reference.
COMPARISON_INDICES = ("NIFTY50", "NIFTY100")
TRACKING_INDEX = "NIFTY100"

SCORECARD_COLUMNS = ["amfi_code", "scheme_name", "fund_house", "category", "sub_category",
                     "expense_ratio_pct", "cagr_3y", "sharpe_ratio", "alpha", "max_drawdown",
                     "composite_score", "grade"]


def composite_score(ranks: list[Column], weights=tuple(w for _, w in SCORE_WEIGHTS)) -> Column:
    """Weighted sum of percentile ranks times 100, added left to right in double arithmetic."""
    score: Column | None = None
    for rank, w in zip(ranks, weights):
        term = F.lit(w) * rank
        score = term if score is None else score + term
    return score * F.lit(100.0)


def fund_scorecard(funds: DataFrame, cagr: DataFrame, sharpe: DataFrame, alpha: DataFrame,
                   drawdown: DataFrame, cohort: Column | None = None) -> DataFrame:
    """Grade every fund from five percentile ranks after median imputation.

    Every fund of the master stays (left joins). NULL metrics are replaced by the
    exact median of that metric's non-NULL values; percentile rank = average rank
    among ties / fund count; the score is the weighted sum times 100. Funds are only
    compared with those of the same ``cohort`` (by default, all are one).
    """
    base = (funds.select("amfi_code", "scheme_name", "fund_house", "category", "sub_category",
                         "expense_ratio_pct")
            .join(cagr.select("amfi_code", "cagr_3y"), "amfi_code", "left")
            .join(sharpe.select("amfi_code", "sharpe_ratio"), "amfi_code", "left")
            .join(alpha.select("amfi_code", "alpha"), "amfi_code", "left")
            .join(drawdown.select("amfi_code", "max_drawdown"), "amfi_code", "left")
            .withColumn("_cohort", F.lit(0) if cohort is None else cohort))
    # One row per fund; read several times below, so cut its lineage once.
    base = materialize(base, "scorecard_base")
    metrics = [m for m, _ in SCORE_WEIGHTS]
    long = base.select("amfi_code", "_cohort", *metrics).unpivot(["amfi_code", "_cohort"], metrics, "metric", "value")
    medians = exact_median(long, "value", ["_cohort", "metric"], out="_median")
    filled = (long.join(F.broadcast(medians), ["_cohort", "metric"], "left")
              .withColumn("value", F.coalesce(F.col("value"), F.col("_median"))).drop("_median"))
    falling = F.col("metric").isin(*DESCENDING_METRICS)
    filled = materialize(filled.withColumns({"_group": F.struct("_cohort", "metric"), "_signed": F.when(falling, -F.col("value")).otherwise(
        F.col("value"))}), "scorecard_filled")
    ranked = grouped_average_rank(filled, "_group", "_signed", "_rank")
    n_funds = base.groupBy("_cohort").agg(F.count(F.lit(1)).cast("double").alias("_n"))  # one row per cohort
    ranked = ranked.join(F.broadcast(n_funds), "_cohort").withColumn("_pct", F.col("_rank") / F.col("_n"))
    wide = ranked.groupBy("amfi_code").pivot("metric", metrics).agg(
        F.first("value").alias("v"), F.first("_pct").alias("p"))
    score = composite_score([F.col(f"{m}_p") for m, _ in SCORE_WEIGHTS])
    attrs = base.select("amfi_code", "scheme_name", "fund_house", "category", "sub_category")
    out = attrs.join(wide, "amfi_code", "left").select(
        "amfi_code", "scheme_name", "fund_house", "category", "sub_category",
        *[F.col(f"{m}_v").alias(m) for m in ["expense_ratio_pct", "cagr_3y", "sharpe_ratio", "alpha",
                                             "max_drawdown"]],
        score.alias("composite_score"))
    return out.withColumn("grade", grade("composite_score")).select(*SCORECARD_COLUMNS)


def grade_changes(before: DataFrame, after: DataFrame, history: DataFrame) -> DataFrame:
    """Each fund's score and grade in two scorecards, with the latest date and the feed's days in the merged ``history``."""
    seen = history.groupBy("amfi_code").agg(F.max("date").alias("last_nav_date"), F.count_if(F.col("source") == "feed").alias("feed_days"))
    old, new = (card.select("amfi_code", F.col("composite_score").alias(f"score_{when}"), F.col("grade").alias(f"grade_{when}"))
                for card, when in ((before, "before"), (after, "after")))
    return (old.join(new, "amfi_code").join(seen, "amfi_code", "left")
            .select("amfi_code", "last_nav_date", F.coalesce("feed_days", F.lit(0)).alias("feed_days"),
                    "score_before", "score_after", "grade_before", "grade_after"))


def top_scorecard_funds(scorecard: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` best scores with grades, rank_no 1..k (NULL scores last)."""
    return top_k_ranked(scorecard, "composite_score", k).select(
        F.col("rank_no").cast("int"), "amfi_code", "scheme_name", "composite_score", "grade")


def _one_finding(df: DataFrame, metric: str, subject: str, value: Column, largest: bool,
                 tie_break: str = "amfi_code") -> DataFrame:
    """One row (subject, value) for the row with the largest/smallest non-NULL metric.

    With no candidate the subject is 'N/A' and the value 0.
    """
    signed = -F.col(metric) if largest else F.col(metric)
    pick = F.min_by(F.struct(F.col(subject).cast("string").alias("s"), value.cast("double").alias("v")),
                    F.struct(signed, F.col(tie_break)))
    agg = df.where(F.col(metric).isNotNull()).agg(pick.alias("_b"), F.count(F.lit(1)).alias("_n"))
    return agg.select(F.when(F.col("_n") > 0, F.col("_b.s")).otherwise(F.lit("N/A")).alias("subject"),
                      F.when(F.col("_n") > 0, F.col("_b.v")).otherwise(F.lit(0.0)).alias("value"))


def performance_highlights(scorecard: DataFrame) -> DataFrame:
    """Four headline funds of the imputed scorecard with display text."""
    specs = [
        ("Best Risk-Adjusted Fund", "sharpe_ratio", "Sharpe", False),
        ("Highest Alpha Producer", "alpha", "Alpha", True),
        ("Lowest Maximum Drawdown", "max_drawdown", "Drawdown", True),
        ("Highest CAGR (3Y)", "cagr_3y", "CAGR", True),
    ]
    parts = []
    for label, metric, word, pct in specs:
        best = arg_extreme(scorecard, metric, ["amfi_code", "scheme_name", metric], largest=True)
        parts.append(best.select(F.lit(label).alias("metric"), "amfi_code", "scheme_name",
                                 format_metric(word, metric, percent=pct).alias("value_text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_funds(scorecard: DataFrame, k: int = TOP_FUNDS) -> DataFrame:
    """Codes of the ``k`` best composite scores, ties going to the smaller code."""
    return top_k(scorecard, "composite_score", k).select("amfi_code")


def comparison_panel(nav: DataFrame, bench: DataFrame, scorecard: DataFrame, k: int = TOP_FUNDS,
                     years: int = COMPARISON_YEARS, indices=COMPARISON_INDICES) -> DataFrame:
    """Calendar x series levels behind the benchmark comparison: date, series, level.

    Top funds: the ``k`` best composite scores (ties to the smaller code). The
    calendar holds dates from (latest NAV date - ``years``) on which at least one
    top fund has a NAV and at least one listed index has a row.
    """
    top = top_funds(scorecard, k)
    start = nav.agg(years_back(F.max("date"), years).alias("_start"))
    fund_rows = (nav.join(F.broadcast(top), "amfi_code", "left_semi")
                 .crossJoin(F.broadcast(start)).where(F.col("date") >= F.col("_start"))
                 .select("date", F.col("amfi_code").cast("string").alias("series"), F.col("nav").alias("level")))
    index_rows = (bench.where(F.col("index_name").isin(*indices))
                  .crossJoin(F.broadcast(start)).where(F.col("date") >= F.col("_start"))
                  .select("date", F.col("index_name").alias("series"), F.col("close_value").alias("level")))
    calendar = fund_rows.select("date").distinct().join(index_rows.select("date").distinct(), "date")
    series = (top.select(F.col("amfi_code").cast("string").alias("series"))
              .unionByName(scorecard.sparkSession.createDataFrame([(i,) for i in indices], "series string")))
    grid = calendar.crossJoin(F.broadcast(series))
    return grid.join(fund_rows.unionByName(index_rows), ["date", "series"], "left")


def benchmark_comparison(panel: DataFrame) -> DataFrame:
    """Growth of 100 per series from its first non-NULL level on the calendar."""
    return rebase(panel, "series", "date", "level", "growth").select("date", "series", "level", "growth")


def tracking_error(panel: DataFrame, funds: DataFrame, top: DataFrame, reference: str = TRACKING_INDEX,
                   periods: int = 252) -> DataFrame:
    """Annualised deviation of (fund - reference) daily returns, in percent, per top fund.

    Levels are padded per series, returns taken against the previous calendar
    date, and a date is kept only when every series has a return. ``top`` (amfi_code)
    lists the funds; one without any such date has a NULL error.
    """
    filled = forward_fill(panel, "series", "date", "level")
    w = Window.partitionBy("series").orderBy("date")
    rets = filled.withColumn("ret", F.try_divide(F.col("level"), F.lag("level").over(w)) - F.lit(1.0))
    n_series = panel.select("series").distinct().agg(F.count(F.lit(1)).alias("_k"))
    complete = (rets.groupBy("date").agg(F.count("ret").alias("_with_ret"))
                .crossJoin(F.broadcast(n_series)).where(F.col("_with_ret") == F.col("_k")).select("date"))
    ref = rets.where(F.col("series") == reference).select("date", F.col("ret").alias("_ref"))
    funds_only = rets.where(~F.col("series").isin(*COMPARISON_INDICES))
    codes = top.select(F.col("amfi_code").cast("string").alias("series"))
    active = (funds_only.join(complete, "date", "left_semi").join(ref, "date")
              .groupBy("series").agg(F.stddev_samp(F.col("ret") - F.col("_ref")).alias("_te")))
    out = (codes.join(active, "series", "left")
           .select(F.col("series").cast("bigint").alias("amfi_code"),
                   (F.col("_te") * F.lit(math.sqrt(periods)) * F.lit(100.0)).alias("tracking_error_pct")))
    return (out.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "left")
            .select("amfi_code", "scheme_name", "tracking_error_pct")
            .orderBy(F.col("tracking_error_pct").asc_nulls_last(), "amfi_code"))


def category_median_cagr(cagr: DataFrame, horizons=(1, 3, 5)) -> DataFrame:
    """Exact median CAGR per broad performance category and horizon (wide)."""
    cols = [f"cagr_{n}y" for n in horizons]
    tagged = cagr.withColumn("perf_category", perf_category("category", "sub_category"))
    long = tagged.select("perf_category", *cols).unpivot("perf_category", cols, "horizon", "v")
    med = exact_median(long, "v", ["perf_category", "horizon"], out="m")
    groups = tagged.select("perf_category").distinct()
    wide = med.groupBy("perf_category").pivot("horizon", cols).agg(F.first("m"))
    return groups.join(wide, "perf_category", "left").select(
        "perf_category", *[F.col(c).alias(f"median_{c}") for c in cols])


def category_median_cagr_approx(cagr: DataFrame, horizons=(1, 3, 5), accuracy: int = 10000) -> DataFrame:
    """Approximate per-category median CAGR (bounded-memory sketch per group)."""
    tagged = cagr.withColumn("perf_category", perf_category("category", "sub_category"))
    return tagged.groupBy("perf_category").agg(
        *[F.percentile_approx(f"cagr_{n}y", 0.5, accuracy).alias(f"median_cagr_{n}y") for n in horizons])


#: Period labels of the long category-median table.
PERIOD_LABELS = {"median_cagr_1y": "1Y", "median_cagr_3y": "3Y", "median_cagr_5y": "5Y/Max"}


def category_median_cagr_long(wide: DataFrame) -> DataFrame:
    """One row per category and period ('1Y', '3Y', '5Y/Max')."""
    long = wide.unpivot("perf_category", list(PERIOD_LABELS), "period", "median_cagr")
    mapping = F.create_map(*[F.lit(x) for kv in PERIOD_LABELS.items() for x in kv])
    return long.select("perf_category", F.element_at(mapping, F.col("period")).alias("period"), "median_cagr")


def performance_insights(cagr: DataFrame, sharpe: DataFrame, sortino: DataFrame, drawdown: DataFrame,
                         alpha: DataFrame, scorecard: DataFrame, category_medians: DataFrame,
                         tracking: DataFrame) -> DataFrame:
    """Ten headline findings from the unimputed metric tables, one row each."""
    def row(no: int, name: str, finding: DataFrame, detail: Column | None = None) -> DataFrame:
        return finding.select(F.lit(no).cast("int").alias("finding_no"), F.lit(name).alias("finding"),
                              "subject", "value",
                              (detail if detail is not None else F.lit(None).cast("string")).alias("detail"))

    best_score = scorecard.where(F.col("composite_score").isNotNull())
    score_pick = F.min_by(F.struct(F.col("scheme_name").alias("s"), F.col("composite_score").alias("v"),
                                   F.col("grade").alias("g")),
                          F.struct(-F.col("composite_score"), F.col("amfi_code")))
    score_row = best_score.agg(score_pick.alias("_b"), F.count(F.lit(1)).alias("_n")).select(
        F.when(F.col("_n") > 0, F.col("_b.s")).otherwise(F.lit("N/A")).alias("subject"),
        F.when(F.col("_n") > 0, F.col("_b.v")).otherwise(F.lit(0.0)).alias("value"),
        F.col("_b.g").alias("_grade"))
    a_plus = scorecard.agg(F.count_if(F.col("grade") == "A+").cast("double").alias("value"),
                           F.count(F.lit(1)).alias("_n")).select(
        F.lit(None).cast("string").alias("subject"), "value",
        F.concat(F.lit("out of "), F.col("_n").cast("string")).alias("detail"))
    parts = [
        row(1, "best_cagr_3y", _one_finding(cagr, "cagr_3y", "scheme_name", F.col("cagr_3y") * 100, True)),
        row(2, "best_sharpe", _one_finding(sharpe, "sharpe_ratio", "scheme_name", F.col("sharpe_ratio"), True)),
        row(3, "best_sortino", _one_finding(sortino, "sortino_ratio", "scheme_name", F.col("sortino_ratio"), True)),
        row(4, "lowest_drawdown", _one_finding(drawdown, "max_drawdown", "scheme_name",
                                               F.col("max_drawdown") * 100, True)),
        row(5, "highest_alpha", _one_finding(alpha, "alpha", "scheme_name", F.col("alpha") * 100, True)),
        row(6, "highest_beta", _one_finding(alpha, "beta", "scheme_name", F.col("beta"), True)),
        row(7, "best_score", score_row, F.col("_grade")),
        row(8, "best_category", _one_finding(category_medians, "median_cagr_3y", "perf_category",
                                             F.col("median_cagr_3y") * 100, True, tie_break="perf_category")),
        row(9, "lowest_tracking_error", _one_finding(tracking, "tracking_error_pct", "scheme_name",
                                                     F.col("tracking_error_pct"), False)),
        a_plus.select(F.lit(10).cast("int").alias("finding_no"), F.lit("a_plus_count").alias("finding"),
                      "subject", "value", "detail"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
