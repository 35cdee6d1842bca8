"""Named jobs: one ``(spark, data_dir) -> DataFrame`` entry point per job.

``data_dir`` is a folder of landed Parquet tables (``fund_master.parquet``,
``nav_history.parquet``, ...). Each function builds a lazy plan from those
tables and returns its result; jobs that also write outputs place them in a
fresh run folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.labels import truncate_label
from fundlake.operators import timeseries
from fundlake.operators.relational import pivot_series, top_k, top_k_ranked
from fundlake.operators.timeseries import nearest_observation, rebase, series_endpoints

from fundlake.plans import (backtest, cleaning, comparison, distribution, fund_history, investors, metrics, quality,
                            recommendations, reports, scorecard, warehouse)
from fundlake.plans.exports import EXPORT_DIGITS, RETURN_DIGITS, SCORE_DIGITS
from fundlake.session import materialize, new_run_dir
from fundlake.sources import feed
from fundlake.sources.landed import CLEANED_DATASETS, Landed, is_folder, struct_type, table_exists, table_path
from fundlake.sources.sinks import write_csv
from fundlake.streaming.nav_feed import run_nav_feed_stream


class FundData:
    """Cleaned tables and per-fund statistics of one data folder, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, fill_missing: bool = False, reuse: bool = False):
        """``reuse`` materialises the clean fund master and NAV history once (with a
        checkpoint) for jobs that read them several times."""
        self.spark = spark
        self.landed = Landed(spark, data_dir)
        self.fill_missing = fill_missing
        self.reuse = reuse
        self._cache: dict[str, object] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def cleaned(self) -> cleaning.CleanSet:
        def build():
            ids = self.funds.select("amfi_code") if self.reuse else None
            return cleaning.clean_all(self.landed, self.fill_missing, ids)
        return self._get("cleaned", build)

    def clean(self, name: str) -> DataFrame:
        if name == "fund_master":
            return self.funds
        if name == "nav_history":
            return self.nav
        return self.cleaned[name].clean

    @property
    def funds(self) -> DataFrame:
        def build():
            master = cleaning.clean_fund_master(self.landed.fund_master).clean
            return materialize(master, "clean_fund_master") if self.reuse else master
        return self._get("funds", build)

    @property
    def nav(self) -> DataFrame:
        def build():
            nav = self.cleaned["nav_history"].clean
            return materialize(nav, "clean_nav_history") if self.reuse else nav
        return self._get("nav", build)

    @property
    def bench(self) -> DataFrame:
        return self.clean("benchmark_indices")

    @property
    def stats(self) -> DataFrame:
        return self._get("stats", lambda: metrics.fund_statistics(self.nav, self.bench))

    @property
    def cagr(self) -> DataFrame:
        return self._get("cagr", lambda: metrics.cagr_summary(self.stats, self.funds))

    @property
    def sharpe(self) -> DataFrame:
        return self._get("sharpe", lambda: metrics.sharpe_ratio(self.stats, self.funds))

    @property
    def sortino(self) -> DataFrame:
        return self._get("sortino", lambda: metrics.sortino_ratio(self.stats, self.funds))

    @property
    def alpha(self) -> DataFrame:
        return self._get("alpha", lambda: metrics.alpha_beta(self.stats, self.funds))

    @property
    def drawdown(self) -> DataFrame:
        return self._get("drawdown", lambda: metrics.max_drawdown(self.stats, self.funds))

    @property
    def scorecard(self) -> DataFrame:
        def build():
            self.materialize_statistics()
            card = scorecard.fund_scorecard(self.funds, self.cagr, self.sharpe, self.alpha, self.drawdown)
            # One row per fund; composite jobs read it several times.
            return materialize(card, "scorecard") if self.reuse else card
        return self._get("scorecard", build)

    @property
    def panel(self) -> DataFrame:
        # Calendar x (top funds + two indices): a few thousand rows per year of
        # history, read several times by the comparison and tracking error.
        return self._get("panel", lambda: materialize(scorecard.comparison_panel(
            self.nav, self.bench, self.scorecard), "comparison_panel"))

    @property
    def returns(self) -> DataFrame:
        return self._get("returns", lambda: metrics.daily_returns(self.nav))

    def with_nav(self, nav: DataFrame) -> FundData:
        """The same funds and benchmarks with another NAV history."""
        other = FundData(self.spark, "", self.fill_missing, self.reuse)
        other.landed = self.landed
        other._cache = {"cleaned": self.cleaned, "funds": self.funds, "nav": nav}
        return other

    def materialize_statistics(self) -> None:
        """Cut the lineage of the per-fund statistics (one row per fund) by materialising them.

        Used by composite jobs that read the statistics many times.
        """
        if self._cache.get("stats_materialized"):
            return
        self._cache["stats"] = materialize(self.stats, "fund_statistics")
        self._cache["stats_materialized"] = True
        for key in ("cagr", "sharpe", "sortino", "alpha", "drawdown", "panel"):
            self._cache.pop(key, None)


# --- cleaning -----------------------------------------------------------------

def _write_clean(fd: FundData, name: str) -> DataFrame:
    """Write one clean table and its audit, and return the stored table."""
    clean = fd.clean(name)
    if name == "nav_history":
        clean = clean.orderBy("amfi_code", "date")
    materialize(fd.cleaned[name].audit(), f"clean_audit/{name}")
    return materialize(clean, f"clean/{name}")


def _export(metric: DataFrame, name: str, digits: int = EXPORT_DIGITS, special: dict[str, int] | None = None) -> DataFrame:
    """Store a metric, write it once more as rounded CSV, and return the stored, unrounded rows."""
    stored = materialize(metric, name)
    write_csv(stored, new_run_dir(stored.sparkSession, f"exports/{name}"), digits, special)
    return stored


def clean_fund_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_clean(FundData(spark, data_dir), "fund_master")


def clean_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_clean(FundData(spark, data_dir), "nav_history")


def nav_history_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_clean(FundData(spark, data_dir, fill_missing=True), "nav_history")


def clean_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_clean(FundData(spark, data_dir), "aum_by_fund_house")


def clean_sip_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_clean(FundData(spark, data_dir), "monthly_sip_inflows")


def clean_category_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_clean(FundData(spark, data_dir), "category_inflows")


def clean_folio_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_clean(FundData(spark, data_dir), "industry_folio_count")


def clean_scheme_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_clean(FundData(spark, data_dir), "scheme_performance")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_clean(FundData(spark, data_dir), "investor_transactions")


def clean_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_clean(FundData(spark, data_dir), "portfolio_holdings")


def clean_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_clean(FundData(spark, data_dir), "benchmark_indices")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(cleaning.cleaning_audit(FundData(spark, data_dir, reuse=True).cleaned), "cleaning_audit")


# --- metrics --------------------------------------------------------------------

def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(FundData(spark, data_dir).returns, "daily_returns", RETURN_DIGITS)


def cagr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(FundData(spark, data_dir).cagr, "cagr_summary")


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(FundData(spark, data_dir).sharpe, "sharpe_ratio")


def sortino_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(FundData(spark, data_dir).sortino, "sortino_ratio")


def alpha_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(FundData(spark, data_dir).alpha, "alpha_beta")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(FundData(spark, data_dir).drawdown, "max_drawdown")


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.benchmark_returns(FundData(spark, data_dir).bench)


def fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(FundData(spark, data_dir).scorecard, "fund_scorecard", special={"composite_score": SCORE_DIGITS})


def sharpe_vs_sortino(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    fd = FundData(spark, data_dir)
    fd.materialize_statistics()
    both = fd.sharpe.select("amfi_code", "scheme_name", "sharpe_ratio").join(
        fd.sortino.select("amfi_code", "sortino_ratio"), "amfi_code")
    return top_k(both, "sortino_ratio", k).select("amfi_code", "scheme_name", "sharpe_ratio", "sortino_ratio")


def top_sharpe_funds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_k(FundData(spark, data_dir).sharpe, "sharpe_ratio", k)


def top_cagr_by_horizon(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    fd = FundData(spark, data_dir)
    fd.materialize_statistics()
    parts = []
    for label, col in (("1Y", "cagr_1y"), ("3Y", "cagr_3y"), ("5Y", "cagr_5y")):
        best = top_k_ranked(fd.cagr, col, k, drop_nulls=True)
        parts.append(best.select(F.lit(label).alias("horizon"), F.col("rank_no").cast("int"), "amfi_code",
                                 "scheme_name", F.col(col).alias("cagr")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def worst_drawdowns(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_k(FundData(spark, data_dir).drawdown, "max_drawdown", k, ascending=True)


def top_alpha_beta_funds(spark: SparkSession, data_dir: str, k_alpha: int = 5, k_beta: int = 2) -> DataFrame:
    fd = FundData(spark, data_dir)
    fd.materialize_statistics()
    both = fd.alpha.where(F.col("alpha").isNotNull() & F.col("beta").isNotNull())
    a = top_k_ranked(both, "alpha", k_alpha).select(F.lit("alpha").alias("ranking"), F.col("rank_no").cast("int"),
                                                    "amfi_code", "scheme_name", "alpha", "beta")
    b = top_k_ranked(both, "beta", k_beta).select(F.lit("beta").alias("ranking"), F.col("rank_no").cast("int"),
                                                  "amfi_code", "scheme_name", "alpha", "beta")
    return a.unionByName(b)


def top_scorecard_funds(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return scorecard.top_scorecard_funds(FundData(spark, data_dir).scorecard, k)


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How funds grew in the year after each year end, by the grade they would have had then."""
    fd = FundData(spark, data_dir, reuse=True)
    return backtest.scorecard_backtest(fd.nav, fd.bench, fd.funds)


def performance_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.performance_highlights(FundData(spark, data_dir).scorecard)


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.benchmark_comparison(FundData(spark, data_dir, reuse=True).panel)


def tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir, reuse=True)
    return scorecard.tracking_error(fd.panel, fd.funds, scorecard.top_funds(fd.scorecard))


def category_median_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    fd.materialize_statistics()
    return scorecard.category_median_cagr(fd.cagr)


def category_median_cagr_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.category_median_cagr_long(category_median_cagr(spark, data_dir))


def category_median_cagr_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.category_median_cagr_approx(FundData(spark, data_dir).cagr)


def performance_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir, reuse=True)
    card = fd.scorecard
    return scorecard.performance_insights(
        fd.cagr, fd.sharpe, fd.sortino, fd.drawdown, fd.alpha, card,
        scorecard.category_median_cagr(fd.cagr), scorecard.tracking_error(fd.panel, fd.funds, scorecard.top_funds(fd.scorecard)))


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How steady each fund's 3-year growth is over all end dates."""
    fd = FundData(spark, data_dir)
    return comparison.rolling_returns(materialize(fd.nav, "clean_nav_history"), fd.funds)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deep fall of a fund, and how long it took to recover."""
    return fund_history.drawdown_episodes(FundData(spark, data_dir).nav)


def market_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the market's gains and losses each fund took part in."""
    fd = FundData(spark, data_dir)
    return fund_history.market_capture(fd.nav, fd.bench, fd.funds)


def nav_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slips, jumps, gaps and standstills in the clean NAV history."""
    return fund_history.nav_anomalies(materialize(FundData(spark, data_dir).nav, "clean_nav_history"))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily returns between every pair of funds."""
    return comparison.return_correlations(materialize(FundData(spark, data_dir).returns, "daily_returns"))


def performance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied performance figures against those computed from the NAV history."""
    fd = FundData(spark, data_dir)
    fd.materialize_statistics()
    return comparison.performance_reconciliation(
        fd.clean("scheme_performance"), fd.cagr, fd.sharpe, fd.sortino, fd.drawdown, fd.alpha)


# --- series views -------------------------------------------------------------------

def nearest_nav_on_date(spark: SparkSession, data_dir: str, target_date: str = "2024-12-31") -> DataFrame:
    target = F.lit(target_date).cast("date")
    nav = FundData(spark, data_dir).nav
    return (nav.groupBy("amfi_code").agg(nearest_observation(target).alias("_n"))
            .select("amfi_code", target.alias("target_date"), F.col("_n.date").alias("nav_date"),
                    F.col("_n.value").alias("nav"), F.datediff(F.col("_n.date"), target).alias("days_off")))


def nav_series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_endpoints(FundData(spark, data_dir).nav, "amfi_code")


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.drawdown_series(FundData(spark, data_dir).nav, "amfi_code").select(
        "amfi_code", "date", "nav", "running_peak", "drawdown", "peak_date")


def rebased_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebase(FundData(spark, data_dir).nav, "amfi_code", "date", "nav", "rebased").select(
        "amfi_code", "date", "rebased")


#: Index columns of the wide benchmark panel.
PANEL_INDICES = ("NIFTY50", "NIFTY100", "BROAD500", "MIDSMALL400", "BONDCOMP", "GILT10", "HYBRID6535")


def benchmark_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    bench = FundData(spark, data_dir).bench
    return pivot_series(bench, "date", "index_name", "close_value", PANEL_INDICES).select("date", *PANEL_INDICES)


def fund_chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund names cut to length for chart axes, legends and points."""
    return FundData(spark, data_dir).funds.select(
        "amfi_code", truncate_label("scheme_name", 25).alias("axis_label"),
        truncate_label("scheme_name", 20, always=True).alias("legend_label"),
        truncate_label("scheme_name", 15, always=True).alias("point_label"))


# --- reports -------------------------------------------------------------------------

def top_funds_by_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return reports.top_funds_by_aum(fd.clean("scheme_performance"), fd.funds)


def monthly_average_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return reports.monthly_average_nav(fd.nav, fd.funds)


def sip_yoy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sip_yoy_trend(FundData(spark, data_dir).clean("monthly_sip_inflows"))


def transactions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_by_state(FundData(spark, data_dir).clean("investor_transactions"))


def investment_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.investment_by_age_group(FundData(spark, data_dir).clean("investor_transactions"))


def redemptions_by_city_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.redemptions_by_city_tier(FundData(spark, data_dir).clean("investor_transactions"))


def low_cost_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.low_cost_funds(FundData(spark, data_dir).funds)


def top_funds_by_return(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return reports.top_funds_by_return(fd.clean("scheme_performance"), fd.funds)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_distribution(FundData(spark, data_dir).funds)


def fund_house_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    return reports.fund_house_comparison(fd.funds, fd.clean("scheme_performance"))


def holdings_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.holdings_sector_exposure(FundData(spark, data_dir).clean("portfolio_holdings"))


def fund_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fund_net_flows(FundData(spark, data_dir).clean("investor_transactions"))


def investor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investors by the month of their first transaction, with activity and flows in each later month."""
    return reports.investor_cohorts(FundData(spark, data_dir).clean("investor_transactions"))


def investor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every investor holds in each fund, at its latest NAV, beside the money paid in and redeemed."""
    fd = FundData(spark, data_dir)
    return investors.investor_positions(fd.clean("investor_transactions"), materialize(fd.nav, "clean_nav_history"))


def sip_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money-weighted yearly growth of every investor's SIP instalments in a fund."""
    fd = FundData(spark, data_dir)
    return investors.sip_returns(fd.clean("investor_transactions"), materialize(fd.nav, "clean_nav_history"))


def _positions(fd: FundData) -> DataFrame:
    return investors.investor_positions(fd.clean("investor_transactions"), fd.nav)


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised gains of every investor by fund and financial year, oldest units sold first."""
    fd = FundData(spark, data_dir, reuse=True)
    return investors.realised_gains(fd.clean("investor_transactions"), fd.nav)


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every investor's portfolio could lose in a day, judged by its funds' past year."""
    fd = FundData(spark, data_dir, reuse=True)
    return investors.value_at_risk(_positions(fd), fd.returns)


def investor_stock_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every investor's money sits in each stock, through all their funds."""
    fd = FundData(spark, data_dir, reuse=True)
    return investors.stock_exposure(_positions(fd), fd.clean("portfolio_holdings"))


def recommend_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five further funds for every investor, by what investors with the same funds have bought."""
    return recommendations.recommend_funds(FundData(spark, data_dir).clean("investor_transactions"))


def holdings_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight that every pair of funds holds in common stocks."""
    return reports.holdings_overlap(FundData(spark, data_dir).clean("portfolio_holdings"))


def portfolio_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each fund bought and sold between its portfolio dates."""
    return fund_history.portfolio_changes(materialize(FundData(spark, data_dir).clean("portfolio_holdings"), "clean_holdings"))


def distinct_investors_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_investors_by_fund(FundData(spark, data_dir).clean("investor_transactions"))


def distinct_investors_by_fund_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_investors_by_fund_approx(FundData(spark, data_dir).clean("investor_transactions"))


# --- return distribution -----------------------------------------------------------

def _pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.pooled(FundData(spark, data_dir).returns)


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.return_summary(_pooled(spark, data_dir))


def fund_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fund_return_summary(FundData(spark, data_dir).returns)


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.return_histogram(_pooled(spark, data_dir))


def return_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.return_box_stats(_pooled(spark, data_dir))


def return_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.return_kde(_pooled(spark, data_dir))


def return_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.return_qq(_pooled(spark, data_dir))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.return_quantiles_approx(_pooled(spark, data_dir))


def check_first_return_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.check_first_return_null(FundData(spark, data_dir).returns)


# --- quality and warehouse ---------------------------------------------------------

def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return quality.data_profile({name: landed[name] for name in quality.PROFILED_TABLES})


def fund_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return quality.fund_orphans(landed.fund_master, {name: landed[name] for name in quality.FUND_KEYED_TABLES})


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    fd = FundData(spark, data_dir)
    shaped = warehouse.shape_tables({name: fd.clean(name) for name in CLEANED_DATASETS})
    return warehouse.build_dim_date(shaped)


class Warehouse:
    """A warehouse written by one load, with its validation results."""

    def __init__(self, spark: SparkSession, data_dir: str, location: str | None = None):
        self.fd = FundData(spark, data_dir, reuse=True)
        self.location = location or new_run_dir(spark, "warehouse")
        present = [name for name in CLEANED_DATASETS if table_exists(spark, table_path(data_dir, name))]
        # A missing landed table is left out of the load and reported as FAIL by reconciliation.
        # Without a fund master no fund is known, so every fund's rows are orphans.
        if "fund_master" not in present:
            self.fd.landed = Landed(spark, data_dir, {"fund_master": spark.createDataFrame([], struct_type("fund_master"))})
        self.missing = [name for name in CLEANED_DATASETS if name not in present]
        self.clean = {name: self.fd.clean(name) for name in present}
        self.stored = warehouse.write_warehouse(spark, self.clean, self.location)
        self.spark = spark

    def reconcile(self) -> DataFrame:
        return warehouse.reconcile_counts(self.spark, self.clean, self.stored)

    def constraints(self) -> DataFrame:
        return warehouse.check_constraints(self.stored)

    def foreign_keys(self) -> DataFrame:
        return warehouse.check_foreign_keys(self.stored)


def load_warehouse(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load and check a new warehouse; return its row counts.

    ``store`` is the warehouse's lasting location, a new folder, which ``plans.warehouse.open_warehouse`` opens later.
    """
    wh = Warehouse(spark, data_dir, store)
    checks = wh.location + "/_checks"
    wh.reconcile().write.mode("errorifexists").parquet(checks + "/reconcile_counts")
    wh.constraints().write.mode("errorifexists").parquet(checks + "/check_constraints")
    wh.foreign_keys().write.mode("errorifexists").parquet(checks + "/check_foreign_keys")
    return warehouse.loaded_counts(wh.stored)


def run_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse once, write the ten standard reports from its tables, and return their row counts."""
    wh = Warehouse(spark, data_dir)
    return warehouse.write_reports(spark, wh.stored, f"{wh.location}/_reports")


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).reconcile()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).constraints()


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).foreign_keys()


# --- composite jobs ------------------------------------------------------------------

def clean_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all ten datasets, write each clean table and the audit; return row counts."""
    fd = FundData(spark, data_dir, reuse=True)
    out = new_run_dir(spark, "clean")
    for name in CLEANED_DATASETS:
        clean = fd.clean(name)
        if name == "nav_history":
            clean = clean.orderBy("amfi_code", "date")
        clean.write.mode("errorifexists").parquet(f"{out}/{name}")
    audit = cleaning.cleaning_audit(fd.cleaned)
    audit.write.mode("errorifexists").parquet(f"{out}/cleaning_audit")
    stored = spark.read.parquet(f"{out}/cleaning_audit")
    return (stored.groupBy("dataset").pivot("metric", ["rows_in", "rows_out"]).agg(F.first("value"))
            .select("dataset", F.col("rows_in").cast("bigint"), F.col("rows_out").cast("bigint")))


def run_performance_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytics job end to end: profile, checks, metric exports, scorecard, findings."""
    from fundlake.plans.exports import run_analytics
    return run_analytics(spark, data_dir, new_run_dir(spark, "analytics"))


# --- NAV feed --------------------------------------------------------------------------

def parse_nav_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the accepted fetches; rejected fetches are written aside with their reason."""
    landed = Landed(spark, data_dir).nav_feed
    materialize(feed.nav_feed_rejects(landed), "nav_feed_rejects")
    return feed.parse_nav_payloads(landed)


def nav_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.nav_feed_rejects(Landed(spark, data_dir).nav_feed)


def refresh_nav_by_fund(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring the per-fund store up to date with the landed feed and return its current series.

    ``store`` is the store's lasting location; without one, a new store is made.
    """
    store = store or new_run_dir(spark, "nav_by_fund")
    feed.write_nav_by_fund(feed.refresh_nav_by_fund(Landed(spark, data_dir).nav_feed), store)
    return feed.read_nav_by_fund(spark, store)


def stream_nav_feed(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the landed feed, one file or a folder of files, into a store and return the maintained series.

    A second call with the same ``store`` goes on where the first one stopped.
    """
    path = table_path(data_dir, "nav_feed")
    source, files = (path, "*.parquet") if is_folder(spark, path) else (data_dir, "nav_feed.parquet")
    return run_nav_feed_stream(spark, source, store or new_run_dir(spark, "nav_stream"), file_pattern=files)


def _updated_history(fd: FundData) -> DataFrame:
    latest = feed.refresh_nav_by_fund(fd.landed.nav_feed).join(fd.funds.select("amfi_code"), "amfi_code", "left_semi")
    return materialize(feed.merge_history(fd.nav, latest), "nav_history_updated")


def update_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean NAV history with each fund's latest download merged in, written as a table."""
    return _updated_history(FundData(spark, data_dir))


def refresh_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run after a feed download: write the updated NAV history and the new scorecard, and show which grades moved."""
    before = FundData(spark, data_dir, reuse=True)
    history = _updated_history(before)
    card = _export(before.with_nav(history).scorecard, "fund_scorecard", special={"composite_score": SCORE_DIGITS})
    return scorecard.grade_changes(before.scorecard, card, history)


# --- industry trends -----------------------------------------------------------------

def aum_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aum_market_share(FundData(spark, data_dir).clean("aum_by_fund_house"))


def category_flow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_flow_trend(FundData(spark, data_dir).clean("category_inflows"))


def folio_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.folio_mix(FundData(spark, data_dir).clean("industry_folio_count"))


def aum_growth_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aum_growth_by_house(FundData(spark, data_dir).clean("aum_by_fund_house"))


def sip_yoy_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sip_yoy_recomputed(FundData(spark, data_dir).clean("monthly_sip_inflows"))
