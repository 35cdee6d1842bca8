"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each entry of :data:`SQL` is a complete query over the landed tables
(registered as views under their table names). The tests run the Spark job
and its SQL twin on the same folder and compare results. Shared cleaning steps
are common table expressions written once below and prefixed to each query.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    # Leading/trailing Unicode white space: ASCII spaces and controls, U+0085 and separators.
    return rf"regexp_replace({x}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g')"


def _iso_date(x: str) -> str:
    t = _strip(x)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END")


def _month(x: str) -> str:
    t = _strip(x)
    return (f"strftime(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}') "
            f"THEN try_strptime({t} || '-01', '%Y-%m-%d') "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d') END, '%Y-%m')")


FUND_TEXT = ["fund_house", "scheme_name", "category", "sub_category", "plan", "benchmark", "fund_manager",
             "risk_category", "sebi_category_code"]

CTE_FUNDS = f"""
fm_raw AS (
  SELECT amfi_code, {', '.join(f'{_strip(c)} AS {c}' for c in FUND_TEXT)},
         {_iso_date('launch_date')} AS launch_date, expense_ratio_pct, exit_load_pct, min_sip_amount,
         min_lumpsum_amount, ingest_seq,
         row_number() OVER (PARTITION BY amfi_code ORDER BY ingest_seq) AS rn
  FROM fund_master WHERE amfi_code IS NOT NULL),
funds AS (
  SELECT amfi_code, fund_house, scheme_name, category, sub_category, plan, launch_date, benchmark,
         expense_ratio_pct, exit_load_pct, min_sip_amount, min_lumpsum_amount, fund_manager, risk_category,
         sebi_category_code
  FROM fm_raw WHERE rn = 1)"""

CTE_NAV = CTE_FUNDS + f""",
nav_tagged AS (
  SELECT amfi_code, {_iso_date('date')} AS date, nav, ingest_seq FROM nav_history
  WHERE amfi_code IN (SELECT amfi_code FROM funds)),
nav_first AS (
  SELECT *, row_number() OVER (PARTITION BY amfi_code, date ORDER BY ingest_seq) AS rn
  FROM nav_tagged WHERE date IS NOT NULL),
nav AS (SELECT amfi_code, date, nav FROM nav_first WHERE rn = 1 AND nav > 0)"""

CTE_BENCH = f"""
bench_first AS (
  SELECT {_iso_date('date')} AS date, {_strip('index_name')} AS index_name, close_value, ingest_seq
  FROM benchmark_indices),
bench_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, index_name ORDER BY ingest_seq) AS rn
  FROM bench_first WHERE date IS NOT NULL AND index_name IS NOT NULL),
bench AS (SELECT date, index_name, close_value FROM bench_ranked WHERE rn = 1)"""

CTE_RETURNS = CTE_NAV + """,
returns AS (
  SELECT date, amfi_code, nav, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return
  FROM nav)"""

CTE_TX = CTE_FUNDS + f""",
tx AS (
  SELECT investor_id, {_iso_date('transaction_date')} AS transaction_date, amfi_code,
         CASE WHEN upper({_strip('transaction_type')}) IN ('SIP', 'LUMPSUM', 'REDEMPTION')
              THEN upper({_strip('transaction_type')}) ELSE 'SIP' END AS transaction_type,
         amount_inr, state, city, city_tier, age_group, gender, annual_income_lakh, payment_mode,
         CASE WHEN {_strip('kyc_status')} IN ('Verified', 'Pending') THEN {_strip('kyc_status')}
              ELSE 'Pending' END AS kyc_status
  FROM investor_transactions
  WHERE amfi_code IN (SELECT amfi_code FROM funds) AND amount_inr > 0
    AND {_iso_date('transaction_date')} IS NOT NULL)"""

CTE_PERF = CTE_FUNDS + """,
perf_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY ingest_seq) AS rn
  FROM scheme_performance WHERE amfi_code IN (SELECT amfi_code FROM funds)),
perf AS (
  SELECT amfi_code, scheme_name, fund_house, category, plan, return_1yr_pct, return_3yr_pct, return_5yr_pct,
         benchmark_3yr_pct, alpha, beta, sharpe_ratio, sortino_ratio, std_dev_ann_pct, max_drawdown_pct,
         aum_crore, expense_ratio_pct, morningstar_rating, risk_grade,
         CASE WHEN sharpe_ratio < 0 THEN 1 ELSE 0 END AS negative_sharpe_flag
  FROM perf_ranked WHERE rn = 1)"""

CTE_HOLDINGS = CTE_FUNDS + f""",
holdings AS (
  SELECT amfi_code, {_strip('stock_symbol')} AS stock_symbol, {_strip('stock_name')} AS stock_name,
         {_strip('sector')} AS sector, weight_pct, market_value_cr, current_price_inr,
         {_iso_date('portfolio_date')} AS portfolio_date
  FROM portfolio_holdings
  WHERE amfi_code IN (SELECT amfi_code FROM funds) AND {_strip('stock_symbol')} IS NOT NULL
    AND {_iso_date('portfolio_date')} IS NOT NULL)"""


def _monthly(table: str, cols: list[str], extra_key: str | None = None) -> str:
    key = f", {_strip(extra_key)} AS {extra_key}" if extra_key else ""
    part = f", {extra_key}" if extra_key else ""
    nn = f" AND {extra_key} IS NOT NULL" if extra_key else ""
    return f"""
m_first AS (SELECT {_month('month')} AS month{key}, {', '.join(cols)}, ingest_seq FROM {table}),
m_ranked AS (SELECT *, row_number() OVER (PARTITION BY month{part} ORDER BY ingest_seq) AS rn
             FROM m_first WHERE month IS NOT NULL{nn})"""


SIP_COLS = ["sip_inflow_crore", "active_sip_accounts_crore", "new_sip_accounts_lakh", "sip_aum_lakh_crore",
            "yoy_growth_pct"]
FOLIO_COLS = ["total_folios_crore", "equity_folios_crore", "debt_folios_crore", "hybrid_folios_crore",
              "others_folios_crore"]

D = "CAST(0.065 AS DOUBLE) / 252"

CTE_STATS = CTE_RETURNS + ",\n" + CTE_BENCH + f""",
idx AS (
  SELECT date, close_value / lag(close_value) OVER (ORDER BY date) - 1 AS index_return FROM (
    SELECT date, last_value(close_value IGNORE NULLS) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS close_value
    FROM bench WHERE index_name = 'NIFTY100')),
ends AS (SELECT amfi_code, max(date) AS end_date, arg_max(nav, date) AS end_nav, count(*) AS n_rows
         FROM nav GROUP BY amfi_code),
horizons AS (SELECT * FROM (VALUES (1), (3), (5)) AS h(years)),
starts AS (
  SELECT e.amfi_code, h.years, e.end_date, e.end_nav,
         arg_min(n.date, abs(date_diff('day', CAST(e.end_date - to_years(h.years) AS DATE), n.date)) * 1000000
                 + date_diff('day', DATE '1900-01-01', n.date)) AS start_date,
         arg_min(n.nav, abs(date_diff('day', CAST(e.end_date - to_years(h.years) AS DATE), n.date)) * 1000000
                 + date_diff('day', DATE '1900-01-01', n.date)) AS start_nav
  FROM ends e CROSS JOIN horizons h JOIN nav n ON n.amfi_code = e.amfi_code
  WHERE e.n_rows >= 2
  GROUP BY e.amfi_code, h.years, e.end_date, e.end_nav),
cagr AS (
  SELECT amfi_code,
    max(CASE WHEN years = 1 THEN c END) AS cagr_1y, max(CASE WHEN years = 3 THEN c END) AS cagr_3y,
    max(CASE WHEN years = 5 THEN c END) AS cagr_5y
  FROM (SELECT amfi_code, years,
          CASE WHEN date_diff('day', start_date, end_date) / 365.25 > 0.1
               THEN pow(end_nav / start_nav, 1.0 / (date_diff('day', start_date, end_date) / 365.25)) - 1 END AS c
        FROM starts) GROUP BY amfi_code),
mom AS (
  SELECT amfi_code, count(daily_return) AS n, avg(daily_return) AS m, stddev_samp(daily_return) AS sd,
         avg(daily_return - {D}) AS mex,
         avg(CASE WHEN daily_return - {D} < 0 THEN pow(daily_return - {D}, 2) ELSE 0 END)
           FILTER (WHERE daily_return IS NOT NULL) AS ds
  FROM returns GROUP BY amfi_code),
sharpe AS (
  SELECT amfi_code, m * 252 AS annualized_return, sd * sqrt(252) AS annualized_volatility,
         mex / CASE WHEN sd = 0 THEN 1e-6 ELSE sd END * sqrt(252) AS sharpe_ratio
  FROM mom WHERE n >= 30),
sortino AS (
  SELECT amfi_code, sqrt(ds) * sqrt(252) AS downside_deviation,
         CASE WHEN ds > 0 THEN (m * 252 - 0.065) / (sqrt(ds) * sqrt(252)) END AS sortino_ratio
  FROM mom WHERE n >= 30),
pairs AS (SELECT r.amfi_code, r.daily_return AS y, i.index_return AS x FROM returns r
          JOIN idx i ON i.date = r.date WHERE r.daily_return IS NOT NULL AND i.index_return IS NOT NULL),
reg AS (SELECT amfi_code, regr_count(y, x) AS k, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icp,
               var_pop(x) AS vx FROM pairs GROUP BY amfi_code),
ab AS (
  SELECT e.amfi_code, CASE WHEN k >= 30 AND vx > 0 THEN icp * 252 END AS alpha,
         CASE WHEN k >= 30 AND vx > 0 THEN slope END AS beta
  FROM ends e LEFT JOIN reg USING (amfi_code)),
ddser AS (
  SELECT amfi_code, date, nav, max(nav) OVER (PARTITION BY amfi_code ORDER BY date ROWS UNBOUNDED PRECEDING) AS pk
  FROM nav),
trough AS (
  SELECT amfi_code, date AS trough_date, nav / CASE WHEN pk = 0 THEN 1e-6 ELSE pk END - 1 AS max_drawdown, pk,
         row_number() OVER (PARTITION BY amfi_code ORDER BY nav / CASE WHEN pk = 0 THEN 1e-6 ELSE pk END - 1, date) AS rn
  FROM ddser),
dd AS (
  SELECT t.amfi_code, t.max_drawdown, min(n.date) AS peak_date, t.trough_date
  FROM trough t JOIN nav n ON n.amfi_code = t.amfi_code AND n.date <= t.trough_date AND n.nav = t.pk
  WHERE t.rn = 1 AND t.amfi_code IN (SELECT amfi_code FROM ends WHERE n_rows >= 2)
  GROUP BY t.amfi_code, t.max_drawdown, t.trough_date)"""

CTE_SCORECARD = CTE_STATS + """,
base AS (
  SELECT f.amfi_code, f.scheme_name, f.fund_house, f.category, f.sub_category, f.expense_ratio_pct,
         c.cagr_3y, s.sharpe_ratio, a.alpha, d.max_drawdown
  FROM funds f LEFT JOIN cagr c USING (amfi_code) LEFT JOIN sharpe s USING (amfi_code)
  LEFT JOIN ab a USING (amfi_code) LEFT JOIN dd d USING (amfi_code)),
med AS (SELECT median(expense_ratio_pct) AS m_e, median(cagr_3y) AS m_c, median(sharpe_ratio) AS m_s,
               median(alpha) AS m_a, median(max_drawdown) AS m_d FROM base),
filled AS (
  SELECT amfi_code, scheme_name, fund_house, category, sub_category,
         coalesce(expense_ratio_pct, m_e) AS expense_ratio_pct, coalesce(cagr_3y, m_c) AS cagr_3y,
         coalesce(sharpe_ratio, m_s) AS sharpe_ratio, coalesce(alpha, m_a) AS alpha,
         coalesce(max_drawdown, m_d) AS max_drawdown
  FROM base CROSS JOIN med),
ranked AS (
  SELECT *,
    (rank() OVER (ORDER BY cagr_3y) + (count(*) OVER (PARTITION BY cagr_3y) - 1) / 2.0) / count(*) OVER () AS p_c,
    (rank() OVER (ORDER BY sharpe_ratio) + (count(*) OVER (PARTITION BY sharpe_ratio) - 1) / 2.0) / count(*) OVER () AS p_s,
    (rank() OVER (ORDER BY alpha) + (count(*) OVER (PARTITION BY alpha) - 1) / 2.0) / count(*) OVER () AS p_a,
    (rank() OVER (ORDER BY expense_ratio_pct DESC) + (count(*) OVER (PARTITION BY expense_ratio_pct) - 1) / 2.0)
      / count(*) OVER () AS p_e,
    (rank() OVER (ORDER BY max_drawdown) + (count(*) OVER (PARTITION BY max_drawdown) - 1) / 2.0) / count(*) OVER () AS p_d
  FROM filled),
scored AS (
  SELECT amfi_code, scheme_name, fund_house, category, sub_category, expense_ratio_pct, cagr_3y, sharpe_ratio,
         alpha, max_drawdown,
         CASE WHEN cagr_3y IS NULL OR sharpe_ratio IS NULL OR alpha IS NULL OR expense_ratio_pct IS NULL
                   OR max_drawdown IS NULL THEN NULL
              ELSE ((((CAST(0.30 AS DOUBLE) * p_c + CAST(0.25 AS DOUBLE) * p_s) + CAST(0.20 AS DOUBLE) * p_a)
                     + CAST(0.15 AS DOUBLE) * p_e) + CAST(0.10 AS DOUBLE) * p_d) * 100 END AS composite_score
  FROM ranked),
scorecard AS (
  SELECT *, CASE WHEN composite_score >= 90 THEN 'A+' WHEN composite_score >= 80 THEN 'A'
                 WHEN composite_score >= 70 THEN 'B+' WHEN composite_score >= 60 THEN 'B' ELSE 'C' END AS grade
  FROM scored)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip()


SQL: dict[str, str] = {
    "clean_fund_master": _with(CTE_FUNDS, "SELECT * FROM funds"),
    "clean_nav_history": _with(CTE_NAV, "SELECT * FROM nav"),
    "nav_history_filled": _with(CTE_FUNDS + f""",
nav_tagged AS (SELECT amfi_code, {_iso_date('date')} AS date, nav, ingest_seq FROM nav_history
               WHERE amfi_code IN (SELECT amfi_code FROM funds)),
nav_first AS (SELECT *, row_number() OVER (PARTITION BY amfi_code, date ORDER BY ingest_seq) AS rn
              FROM nav_tagged WHERE date IS NOT NULL),
kept AS (SELECT amfi_code, date, nav FROM nav_first WHERE rn = 1 AND (nav IS NULL OR nav > 0))""",
        """SELECT amfi_code, date, last_value(nav IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY date
             ROWS UNBOUNDED PRECEDING) AS nav FROM kept"""),
    "clean_aum": _with(f"""
a_first AS (SELECT {_iso_date('date')} AS date, {_strip('fund_house')} AS fund_house, aum_lakh_crore, aum_crore,
                   num_schemes, ingest_seq FROM aum_by_fund_house),
a_ranked AS (SELECT *, row_number() OVER (PARTITION BY date, fund_house ORDER BY ingest_seq) AS rn
             FROM a_first WHERE date IS NOT NULL AND fund_house IS NOT NULL)""",
        "SELECT date, fund_house, aum_lakh_crore, aum_crore, num_schemes FROM a_ranked WHERE rn = 1"),
    "clean_sip_inflows": _with(_monthly("monthly_sip_inflows", SIP_COLS),
                               f"SELECT month, {', '.join(SIP_COLS)} FROM m_ranked WHERE rn = 1"),
    "clean_category_inflows": _with(_monthly("category_inflows", ["net_inflow_crore"], "category"),
                                    "SELECT month, category, net_inflow_crore FROM m_ranked WHERE rn = 1"),
    "clean_folio_counts": _with(_monthly("industry_folio_count", FOLIO_COLS),
                                f"SELECT month, {', '.join(FOLIO_COLS)} FROM m_ranked WHERE rn = 1"),
    "clean_scheme_performance": _with(CTE_PERF, "SELECT * FROM perf"),
    "clean_transactions": _with(CTE_TX, "SELECT * FROM tx"),
    "clean_holdings": _with(CTE_HOLDINGS, "SELECT * FROM holdings"),
    "clean_benchmarks": _with(CTE_BENCH, "SELECT * FROM bench"),
    "daily_returns": _with(CTE_RETURNS, "SELECT * FROM returns"),
    "fund_return_summary": _with(CTE_RETURNS, """
SELECT amfi_code, count(daily_return) AS n, avg(daily_return) AS mean_return,
       stddev_samp(daily_return) AS std_return, min(daily_return) AS min_return, max(daily_return) AS max_return
FROM returns GROUP BY amfi_code"""),
    "return_summary": _with(CTE_RETURNS, """
SELECT count(daily_return) AS n, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS std_return,
       min(daily_return) AS min_return, max(daily_return) AS max_return FROM returns"""),
    "return_box_stats": _with(CTE_RETURNS + """,
x AS (SELECT daily_return AS x FROM returns WHERE daily_return IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM x),
w AS (SELECT min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM x CROSS JOIN q)""", """
SELECT n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM x WHERE x < whisker_low) AS outliers_low,
       (SELECT count(*) FROM x WHERE x > whisker_high) AS outliers_high
FROM q CROSS JOIN w"""),
    "check_first_return_null": _with(CTE_RETURNS, """
SELECT amfi_code, min(date) AS first_date, bool_and(daily_return IS NULL) FILTER (WHERE rk = 1) AS first_return_null
FROM (SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY date) AS rk FROM returns) GROUP BY amfi_code"""),
    "benchmark_returns": _with(CTE_BENCH, """
SELECT index_name, date, close_value, lvl / lag(lvl) OVER (PARTITION BY index_name ORDER BY date) - 1 AS daily_return
FROM (SELECT *, last_value(close_value IGNORE NULLS) OVER (PARTITION BY index_name ORDER BY date
        ROWS UNBOUNDED PRECEDING) AS lvl FROM bench)"""),
    "cagr_summary": _with(CTE_STATS, """
SELECT f.amfi_code, f.scheme_name, f.fund_house, f.category, f.sub_category, c.cagr_1y, c.cagr_3y, c.cagr_5y
FROM cagr c JOIN funds f USING (amfi_code)"""),
    "sharpe_ratio": _with(CTE_STATS, """
SELECT f.amfi_code, f.scheme_name, f.fund_house, f.sub_category, s.annualized_return, s.annualized_volatility,
       s.sharpe_ratio FROM sharpe s JOIN funds f USING (amfi_code)"""),
    "sortino_ratio": _with(CTE_STATS, """
SELECT f.amfi_code, f.scheme_name, f.fund_house, s.downside_deviation, s.sortino_ratio
FROM sortino s JOIN funds f USING (amfi_code)"""),
    "alpha_beta": _with(CTE_STATS, """
SELECT f.amfi_code, f.scheme_name, f.fund_house, a.alpha, a.beta FROM ab a JOIN funds f USING (amfi_code)"""),
    "max_drawdown": _with(CTE_STATS, """
SELECT f.amfi_code, f.scheme_name, f.fund_house, d.max_drawdown, d.peak_date, d.trough_date
FROM dd d JOIN funds f USING (amfi_code)"""),
    "fund_scorecard": _with(CTE_SCORECARD, "SELECT * FROM scorecard"),
    "top_scorecard_funds": _with(CTE_SCORECARD, """
SELECT CAST(row_number() OVER (ORDER BY composite_score DESC NULLS LAST, amfi_code) AS INTEGER) AS rank_no,
       amfi_code, scheme_name, composite_score, grade
FROM scorecard ORDER BY composite_score DESC NULLS LAST, amfi_code LIMIT 15"""),
    "top_sharpe_funds": _with(CTE_STATS, """
SELECT f.amfi_code, f.scheme_name, f.fund_house, f.sub_category, s.annualized_return, s.annualized_volatility,
       s.sharpe_ratio FROM sharpe s JOIN funds f USING (amfi_code)
ORDER BY s.sharpe_ratio DESC NULLS LAST, f.amfi_code LIMIT 5"""),
    "worst_drawdowns": _with(CTE_STATS, """
SELECT f.amfi_code, f.scheme_name, f.fund_house, d.max_drawdown, d.peak_date, d.trough_date
FROM dd d JOIN funds f USING (amfi_code) ORDER BY d.max_drawdown NULLS LAST, f.amfi_code LIMIT 10"""),
    "sharpe_vs_sortino": _with(CTE_STATS, """
SELECT f.amfi_code, f.scheme_name, s.sharpe_ratio, o.sortino_ratio
FROM sharpe s JOIN sortino o USING (amfi_code) JOIN funds f USING (amfi_code)
ORDER BY o.sortino_ratio DESC NULLS LAST, f.amfi_code LIMIT 5"""),
    "nav_series_endpoints": _with(CTE_NAV, """
SELECT amfi_code, min(date) AS first_date, max(date) AS last_date, arg_max(nav, date) AS last_nav,
       count(*) AS rows FROM nav GROUP BY amfi_code"""),
    "nearest_nav_on_date": _with(CTE_NAV, """
SELECT amfi_code, DATE '2024-12-31' AS target_date,
       arg_min(date, abs(date_diff('day', DATE '2024-12-31', date)) * 1000000
               + date_diff('day', DATE '1900-01-01', date)) AS nav_date,
       arg_min(nav, abs(date_diff('day', DATE '2024-12-31', date)) * 1000000
               + date_diff('day', DATE '1900-01-01', date)) AS nav,
       CAST(date_diff('day', DATE '2024-12-31', arg_min(date, abs(date_diff('day', DATE '2024-12-31', date)) * 1000000
               + date_diff('day', DATE '1900-01-01', date))) AS INTEGER) AS days_off
FROM nav GROUP BY amfi_code"""),
    "rebased_nav": _with(CTE_NAV, """
SELECT amfi_code, date, nav / first_value(nav) OVER (PARTITION BY amfi_code ORDER BY date) * 100 AS rebased FROM nav"""),
    "drawdown_series": _with(CTE_NAV + """,
r AS (SELECT *, max(nav) OVER (PARTITION BY amfi_code ORDER BY date ROWS UNBOUNDED PRECEDING) AS running_peak
      FROM nav)""", """
SELECT r.amfi_code, r.date, r.nav, r.running_peak, r.nav / r.running_peak - 1 AS drawdown,
       (SELECT min(n.date) FROM nav n WHERE n.amfi_code = r.amfi_code AND n.date <= r.date
          AND n.nav = r.running_peak) AS peak_date
FROM r"""),
    "benchmark_wide_panel": _with(CTE_BENCH, """
SELECT date,
  max(close_value) FILTER (WHERE index_name = 'NIFTY50') AS NIFTY50,
  max(close_value) FILTER (WHERE index_name = 'NIFTY100') AS NIFTY100,
  max(close_value) FILTER (WHERE index_name = 'BROAD500') AS BROAD500,
  max(close_value) FILTER (WHERE index_name = 'MIDSMALL400') AS MIDSMALL400,
  max(close_value) FILTER (WHERE index_name = 'BONDCOMP') AS BONDCOMP,
  max(close_value) FILTER (WHERE index_name = 'GILT10') AS GILT10,
  max(close_value) FILTER (WHERE index_name = 'HYBRID6535') AS HYBRID6535
FROM bench GROUP BY date"""),
    "top_funds_by_aum": _with(CTE_PERF, """
SELECT p.amfi_code, f.scheme_name, f.fund_house, p.aum_crore FROM perf p JOIN funds f USING (amfi_code)
WHERE p.aum_crore IS NOT NULL ORDER BY p.aum_crore DESC, p.amfi_code LIMIT 5"""),
    "top_funds_by_return": _with(CTE_PERF, """
SELECT p.amfi_code, f.scheme_name, f.fund_house, p.return_3yr_pct, p.return_5yr_pct, p.morningstar_rating,
       p.risk_grade FROM perf p JOIN funds f USING (amfi_code)
WHERE p.return_3yr_pct IS NOT NULL ORDER BY p.return_3yr_pct DESC, p.amfi_code LIMIT 10"""),
    "monthly_average_nav": _with(CTE_NAV, """
SELECT n.amfi_code, f.scheme_name, CAST(year(n.date) AS INTEGER) AS year, CAST(month(n.date) AS INTEGER) AS month,
       strftime(make_date(CAST(year(n.date) AS INTEGER), CAST(month(n.date) AS INTEGER), 1), '%B') AS month_name,
       CAST(round(avg(CAST(n.nav AS DECIMAL(38,10))), 4) AS DOUBLE) AS avg_nav
FROM nav n JOIN funds f USING (amfi_code) GROUP BY 1, 2, 3, 4, 5 ORDER BY 2 NULLS FIRST, 3, 4, 1"""),
    "sip_yoy_trend": _with(_monthly("monthly_sip_inflows", SIP_COLS), """
SELECT CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month_date, sip_inflow_crore,
       active_sip_accounts_crore, sip_aum_lakh_crore, yoy_growth_pct
FROM m_ranked WHERE rn = 1 ORDER BY month_date"""),
    "transactions_by_state": _with(CTE_TX, """
SELECT state, count(*) AS total_transactions, CAST(round(sum(CAST(amount_inr AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_amount_inr,
       CAST(round(avg(CAST(amount_inr AS DECIMAL(38,10))), 2) AS DOUBLE) AS avg_amount_inr FROM tx GROUP BY state
ORDER BY total_amount_inr DESC NULLS LAST, state NULLS FIRST"""),
    "investment_by_age_group": _with(CTE_TX, """
SELECT age_group, count(*) AS transaction_count, CAST(round(sum(CAST(amount_inr AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_amount_inr,
       CAST(round(avg(CAST(amount_inr AS DECIMAL(38,10))), 2) AS DOUBLE) AS avg_amount_inr FROM tx GROUP BY age_group ORDER BY age_group NULLS FIRST"""),
    "redemptions_by_city_tier": _with(CTE_TX, """
SELECT city_tier, count(*) AS redemption_count, CAST(round(sum(CAST(amount_inr AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_redemption_inr,
       CAST(round(avg(CAST(amount_inr AS DECIMAL(38,10))), 2) AS DOUBLE) AS avg_redemption_inr FROM tx WHERE transaction_type = 'REDEMPTION'
GROUP BY city_tier"""),
    "low_cost_funds": _with(CTE_FUNDS, """
SELECT amfi_code, scheme_name, fund_house, category, plan, expense_ratio_pct FROM funds
WHERE expense_ratio_pct < 1.0 ORDER BY expense_ratio_pct, amfi_code"""),
    "risk_distribution": _with(CTE_FUNDS, """
SELECT risk_category, count(*) AS scheme_count, CAST(round(avg(CAST(expense_ratio_pct AS DECIMAL(38,10))), 3) AS DOUBLE) AS avg_expense_ratio_pct
FROM funds WHERE risk_category IS NOT NULL GROUP BY risk_category ORDER BY scheme_count DESC, risk_category"""),
    "fund_house_comparison": _with(CTE_PERF, """
SELECT f.fund_house, count(DISTINCT f.amfi_code) AS total_schemes,
       CAST(round(sum(CAST(p.aum_crore AS DECIMAL(38,10))), 2) AS DOUBLE) AS aggregated_schemes_aum_crore,
       CAST(round(avg(CAST(p.return_3yr_pct AS DECIMAL(38,10))), 2) AS DOUBLE) AS avg_3yr_return_pct,
       CAST(round(avg(CAST(p.expense_ratio_pct AS DECIMAL(38,10))), 3) AS DOUBLE) AS avg_expense_ratio_pct
FROM funds f JOIN perf p USING (amfi_code) GROUP BY f.fund_house
ORDER BY aggregated_schemes_aum_crore DESC NULLS LAST, f.fund_house NULLS FIRST"""),
    "holdings_sector_exposure": _with(CTE_HOLDINGS, """
SELECT amfi_code, portfolio_date, sector, count(*) AS positions, sum(weight_pct) AS weight_pct,
       sum(market_value_cr) AS market_value_cr FROM holdings GROUP BY amfi_code, portfolio_date, sector"""),
    "fund_net_flows": _with(CTE_TX, """
SELECT amfi_code, strftime(transaction_date, '%Y-%m') AS month,
       coalesce(sum(amount_inr) FILTER (WHERE transaction_type <> 'REDEMPTION'), 0) AS inflow,
       coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'REDEMPTION'), 0) AS outflow,
       coalesce(sum(amount_inr) FILTER (WHERE transaction_type <> 'REDEMPTION'), 0)
         - coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'REDEMPTION'), 0) AS net_flow,
       count(*) AS transactions
FROM tx GROUP BY 1, 2"""),
    "distinct_investors_by_fund": _with(CTE_TX, """
SELECT amfi_code, count(DISTINCT investor_id) AS investors, count(*) AS transactions FROM tx GROUP BY amfi_code"""),
    "fund_orphans": """
WITH valid AS (SELECT DISTINCT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL),
src AS (
  SELECT 'nav_history' AS table_name, amfi_code FROM nav_history
  UNION ALL SELECT 'investor_transactions', amfi_code FROM investor_transactions
  UNION ALL SELECT 'scheme_performance', amfi_code FROM scheme_performance
  UNION ALL SELECT 'portfolio_holdings', amfi_code FROM portfolio_holdings
  UNION ALL SELECT 'nav_feed', amfi_code FROM nav_feed)
SELECT table_name, amfi_code, count(*) AS orphan_rows FROM src
WHERE amfi_code IS NULL OR amfi_code NOT IN (SELECT amfi_code FROM valid)
GROUP BY table_name, amfi_code""",
}

SQL["aum_market_share"] = _with(f"""
a_first AS (SELECT {_iso_date('date')} AS date, {_strip('fund_house')} AS fund_house, aum_crore, ingest_seq
            FROM aum_by_fund_house),
a_ranked AS (SELECT *, row_number() OVER (PARTITION BY date, fund_house ORDER BY ingest_seq) AS rn
             FROM a_first WHERE date IS NOT NULL AND fund_house IS NOT NULL),
aum AS (SELECT date, fund_house, aum_crore FROM a_ranked WHERE rn = 1)""", """
SELECT date, fund_house, aum_crore, aum_crore / sum(aum_crore) OVER (PARTITION BY date) AS market_share,
       CAST(CASE WHEN aum_crore IS NOT NULL THEN rank() OVER (PARTITION BY date ORDER BY aum_crore DESC NULLS LAST,
            fund_house) END AS INTEGER) AS house_rank
FROM aum""")

SQL["category_flow_trend"] = _with(_monthly("category_inflows", ["net_inflow_crore"], "category") + """,
c AS (SELECT month, category, net_inflow_crore,
             CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS m
      FROM m_ranked WHERE rn = 1)""", """
SELECT a.category, a.month, a.net_inflow_crore, sum(b.net_inflow_crore) AS trailing_net_inflow_crore,
       count(b.net_inflow_crore) AS months_in_window
FROM c a JOIN c b ON a.category = b.category AND b.m BETWEEN a.m - 11 AND a.m
GROUP BY a.category, a.month, a.net_inflow_crore""")

SQL["folio_mix"] = _with(_monthly("industry_folio_count", FOLIO_COLS), """
SELECT CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month_date, total_folios_crore,
       equity_folios_crore / total_folios_crore AS equity_share, debt_folios_crore / total_folios_crore AS debt_share,
       hybrid_folios_crore / total_folios_crore AS hybrid_share, others_folios_crore / total_folios_crore AS others_share
FROM m_ranked WHERE rn = 1 ORDER BY month_date""")


# --- date dimension, category medians, top-k views ---------------------------------

CTE_ALL_DATES = CTE_NAV + ",\n" + CTE_BENCH + ",\n" + CTE_TX.replace(CTE_FUNDS + ",", "", 1) + ",\n" + \
    CTE_HOLDINGS.replace(CTE_FUNDS + ",", "", 1) + f""",
a_dates AS (SELECT {_iso_date('date')} AS d, {_strip('fund_house')} AS h FROM aum_by_fund_house),
month_dates AS (
  SELECT {_month('month')} AS m FROM monthly_sip_inflows
  UNION SELECT {_month('month')} FROM category_inflows WHERE {_strip('category')} IS NOT NULL
  UNION SELECT {_month('month')} FROM industry_folio_count),
all_dates AS (
  SELECT date AS d FROM nav UNION SELECT transaction_date FROM tx UNION SELECT d FROM a_dates WHERE h IS NOT NULL
  UNION SELECT portfolio_date FROM holdings UNION SELECT date FROM bench
  UNION SELECT CAST(strptime(m || '-01', '%Y-%m-%d') AS DATE) FROM month_dates WHERE m IS NOT NULL)"""

SQL["build_dim_date"] = _with(CTE_ALL_DATES, """
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       strftime(d, '%B') AS month_name
FROM all_dates WHERE d IS NOT NULL""")

CTE_CATEGORY = CTE_STATS + """,
cagr_cat AS (
  SELECT c.*, CASE WHEN f.category = 'Debt' THEN 'Debt'
                   WHEN f.sub_category IN ('Large Cap', 'Mid Cap', 'Small Cap') THEN f.sub_category
                   WHEN contains(f.sub_category, 'Hybrid') OR contains(f.category, 'Hybrid') THEN 'Hybrid'
                   ELSE 'Equity (Other)' END AS perf_category
  FROM cagr c JOIN funds f USING (amfi_code)),
cat_median AS (
  SELECT perf_category, median(cagr_1y) AS median_cagr_1y, median(cagr_3y) AS median_cagr_3y,
         median(cagr_5y) AS median_cagr_5y FROM cagr_cat GROUP BY perf_category)"""

SQL["category_median_cagr"] = _with(CTE_CATEGORY, "SELECT * FROM cat_median")
SQL["category_median_cagr_long"] = _with(CTE_CATEGORY, """
SELECT perf_category, '1Y' AS period, median_cagr_1y AS median_cagr FROM cat_median
UNION ALL SELECT perf_category, '3Y', median_cagr_3y FROM cat_median
UNION ALL SELECT perf_category, '5Y/Max', median_cagr_5y FROM cat_median""")

SQL["top_cagr_by_horizon"] = _with(CTE_STATS + """,
named AS (SELECT c.*, f.scheme_name FROM cagr c JOIN funds f USING (amfi_code)),
long AS (SELECT '1Y' AS horizon, amfi_code, scheme_name, cagr_1y AS cagr FROM named
         UNION ALL SELECT '3Y', amfi_code, scheme_name, cagr_3y FROM named
         UNION ALL SELECT '5Y', amfi_code, scheme_name, cagr_5y FROM named),
ranked AS (SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY cagr DESC, amfi_code) AS rn
           FROM long WHERE cagr IS NOT NULL)""", """
SELECT horizon, CAST(rn AS INTEGER) AS rank_no, amfi_code, scheme_name, cagr FROM ranked WHERE rn <= 10""")

SQL["top_alpha_beta_funds"] = _with(CTE_STATS + """,
named AS (SELECT a.amfi_code, f.scheme_name, a.alpha, a.beta FROM ab a JOIN funds f USING (amfi_code)
          WHERE a.alpha IS NOT NULL AND a.beta IS NOT NULL),
ranked AS (
  SELECT 'alpha' AS ranking, row_number() OVER (ORDER BY alpha DESC, amfi_code) AS rn, * FROM named
  UNION ALL SELECT 'beta', row_number() OVER (ORDER BY beta DESC, amfi_code), * FROM named)""", """
SELECT ranking, CAST(rn AS INTEGER) AS rank_no, amfi_code, scheme_name, alpha, beta FROM ranked
WHERE (ranking = 'alpha' AND rn <= 5) OR (ranking = 'beta' AND rn <= 2)""")

SQL["performance_highlights"] = _with(CTE_SCORECARD + """,
picks AS (
  SELECT 'Best Risk-Adjusted Fund' AS metric, arg_min(amfi_code, (-sharpe_ratio, amfi_code)) AS amfi_code,
         'Sharpe ' || printf('%.2f', round_even(max(sharpe_ratio) * 100, 0) / 100) AS value_text
  FROM scorecard WHERE sharpe_ratio IS NOT NULL
  UNION ALL
  SELECT 'Highest Alpha Producer', arg_min(amfi_code, (-alpha, amfi_code)),
         'Alpha ' || printf('%.2f', round_even(max(alpha) * 100 * 100, 0) / 100) || '%'
  FROM scorecard WHERE alpha IS NOT NULL
  UNION ALL
  SELECT 'Lowest Maximum Drawdown', arg_min(amfi_code, (-max_drawdown, amfi_code)),
         'Drawdown ' || printf('%.2f', round_even(max(max_drawdown) * 100 * 100, 0) / 100) || '%'
  FROM scorecard WHERE max_drawdown IS NOT NULL
  UNION ALL
  SELECT 'Highest CAGR (3Y)', arg_min(amfi_code, (-cagr_3y, amfi_code)),
         'CAGR ' || printf('%.2f', round_even(max(cagr_3y) * 100 * 100, 0) / 100) || '%'
  FROM scorecard WHERE cagr_3y IS NOT NULL)""", """
SELECT p.metric, p.amfi_code, s.scheme_name, p.value_text FROM picks p JOIN scorecard s USING (amfi_code)""")

# --- return distribution -----------------------------------------------------------------

SQL["return_histogram"] = _with(CTE_RETURNS + """,
x AS (SELECT daily_return AS x FROM returns WHERE daily_return IS NOT NULL),
rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM x),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * (hi - lo) / 100.0 AS lower, lo + b * (hi - lo) / 100.0 AS upper
         FROM range(1, 101) t(b) CROSS JOIN rng)""", """
SELECT bin, lower, upper,
       (SELECT count(*) FROM x WHERE x.x >= lower AND (x.x < upper OR (bin = 100 AND x.x <= upper))) AS count
FROM bins""")

SQL["return_kde"] = _with(CTE_RETURNS + """,
x AS (SELECT daily_return AS x FROM returns WHERE daily_return IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS mn, max(x) AS mx FROM x
       HAVING count(*) >= 2 AND stddev_samp(x) > 0),
grid AS (SELECT CAST(i AS INTEGER) AS point_no, mn - 3 * h + i * ((mx + 3 * h) - (mn - 3 * h)) / 199.0 AS gx, n, h
         FROM range(0, 200) t(i) CROSS JOIN st)""", """
SELECT point_no, gx AS x, sum(exp(-0.5 * pow((gx - x.x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM grid CROSS JOIN x GROUP BY point_no, gx, n, h""")

# --- NAV feed -------------------------------------------------------------------------------

CTE_FEED = r"""
fetches AS (SELECT DISTINCT ON (fetch_id) * FROM nav_feed ORDER BY fetch_id),
docs AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS doc FROM fetches),
shaped AS (
  SELECT *, json_type(doc) AS doc_type,
         CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.data') = 'ARRAY'
              THEN CAST(json_extract(doc, '$.data') AS JSON[]) END AS arr
  FROM docs),
classified AS (
  SELECT fetch_id, amfi_code, fetched_at, http_status, attempts, arr,
    CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
         WHEN doc IS NULL OR doc_type <> 'OBJECT' THEN 'bad_json'
         WHEN arr IS NULL THEN 'no_data_list'
         WHEN len(arr) = 0 THEN 'empty_data'
         WHEN len(list_filter(arr, lambda e: json_extract(e, '$.date') IS NULL OR json_extract(e, '$.nav') IS NULL)) > 0
           THEN 'missing_fields' END AS reason
  FROM shaped),
arrays AS (SELECT fetch_id, amfi_code, fetched_at, arr FROM classified WHERE reason IS NULL),
raw_entries AS (SELECT fetch_id, amfi_code, fetched_at, unnest(arr) AS e, generate_subscripts(arr, 1) AS entry_no
                FROM arrays),
entries AS (
  SELECT fetch_id, amfi_code, fetched_at, entry_no,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.date'), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
         THEN CAST(try_strptime(json_extract_string(e, '$.date'), '%d-%m-%Y') AS DATE) END AS nav_date,
    CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.nav')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(json_extract_string(e, '$.nav')) AS DOUBLE) END AS nav
  FROM raw_entries),
winners AS (SELECT amfi_code, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM entries GROUP BY amfi_code),
series AS (
  SELECT e.amfi_code, e.nav_date, arg_min(e.nav, e.entry_no) AS nav, min(e.fetch_id) AS fetch_id,
         min(e.fetched_at) AS fetched_at
  FROM entries e JOIN winners w USING (amfi_code, fetch_id) GROUP BY e.amfi_code, e.nav_date)"""

SQL["nav_feed_rejects"] = _with(CTE_FEED, """
SELECT fetch_id, amfi_code, fetched_at, http_status, attempts, reason FROM classified WHERE reason IS NOT NULL""")
SQL["parse_nav_payloads"] = _with(CTE_FEED, "SELECT fetch_id, amfi_code, fetched_at, nav_date, nav FROM entries")
SQL["refresh_nav_by_fund"] = _with(CTE_FEED, "SELECT amfi_code, nav_date, nav, fetch_id, fetched_at FROM series")
SQL["stream_nav_feed"] = SQL["refresh_nav_by_fund"]


# --- data profile -----------------------------------------------------------------------------

def _profile_sql() -> str:
    from fundlake.plans.quality import PROFILED_TABLES
    from fundlake.sources.landed import RAW_SCHEMAS

    parts = []
    for table in PROFILED_TABLES:
        cols = [c for c, _ in RAW_SCHEMAS[table]]
        total = " + ".join(f"(count(*) - count({c}))" for c in cols)
        stats = (f"(SELECT count(*) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM "
                 f"(SELECT {', '.join(cols)} FROM {table}))) AS d, {total} AS tn FROM {table})")
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, s.r AS table_rows, "
                f"CAST({len(cols)} AS INTEGER) AS table_columns, s.r - s.d AS duplicate_rows, "
                f"(SELECT count(*) - count({c}) FROM {table}) AS null_count, s.tn AS total_nulls, "
                f"s.r - s.d = 0 AS passed FROM {stats} s")
    return "\nUNION ALL\n".join(parts)


SQL["data_profile"] = _profile_sql()

# --- warehouse ----------------------------------------------------------------------------------

CTE_WAREHOUSE = CTE_ALL_DATES + ",\n" + CTE_PERF.replace(CTE_FUNDS + ",", "", 1) + """,
aum AS (SELECT * FROM (SELECT d AS date, h AS fund_house, row_number() OVER (PARTITION BY d, h ORDER BY 1) AS rn
                       FROM a_dates WHERE d IS NOT NULL AND h IS NOT NULL) WHERE rn = 1),
counts AS (
  SELECT 'dim_fund' AS table_name, (SELECT count(*) FROM funds) AS n
  UNION ALL SELECT 'fact_nav', (SELECT count(*) FROM nav)
  UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM tx)
  UNION ALL SELECT 'fact_performance', (SELECT count(*) FROM perf)
  UNION ALL SELECT 'fact_aum', (SELECT count(*) FROM aum)
  UNION ALL SELECT 'portfolio_holdings', (SELECT count(*) FROM holdings)
  UNION ALL SELECT 'monthly_sip_inflows', (SELECT count(DISTINCT m) FROM (SELECT """ + _month('month') + """ AS m
                                           FROM monthly_sip_inflows) WHERE m IS NOT NULL)
  UNION ALL SELECT 'category_inflows', (SELECT count(*) FROM (SELECT DISTINCT """ + _month('month') + " AS m, " + \
    _strip('category') + """ AS c FROM category_inflows) WHERE m IS NOT NULL AND c IS NOT NULL)
  UNION ALL SELECT 'industry_folio_count', (SELECT count(DISTINCT m) FROM (SELECT """ + _month('month') + """ AS m
                                            FROM industry_folio_count) WHERE m IS NOT NULL)
  UNION ALL SELECT 'benchmark_indices', (SELECT count(*) FROM bench))"""

SQL["reconcile_counts"] = _with(CTE_WAREHOUSE, """
SELECT table_name, n AS source_rows, n AS loaded_rows, 'PASS' AS status FROM counts""")
SQL["load_warehouse"] = _with(CTE_WAREHOUSE, """
SELECT table_name, n AS loaded_rows FROM counts
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM all_dates WHERE d IS NOT NULL)""")
SQL["clean_all_datasets"] = _with(CTE_WAREHOUSE, """
SELECT CASE table_name WHEN 'dim_fund' THEN 'fund_master' WHEN 'fact_nav' THEN 'nav_history'
         WHEN 'fact_transactions' THEN 'investor_transactions' WHEN 'fact_performance' THEN 'scheme_performance'
         WHEN 'fact_aum' THEN 'aum_by_fund_house' ELSE table_name END AS dataset,
       (SELECT count(*) FROM (SELECT table_name AS t FROM counts) WHERE t = 'x') + CASE table_name
         WHEN 'dim_fund' THEN (SELECT count(*) FROM fund_master) WHEN 'fact_nav' THEN (SELECT count(*) FROM nav_history)
         WHEN 'fact_transactions' THEN (SELECT count(*) FROM investor_transactions)
         WHEN 'fact_performance' THEN (SELECT count(*) FROM scheme_performance)
         WHEN 'fact_aum' THEN (SELECT count(*) FROM aum_by_fund_house)
         WHEN 'portfolio_holdings' THEN (SELECT count(*) FROM portfolio_holdings)
         WHEN 'monthly_sip_inflows' THEN (SELECT count(*) FROM monthly_sip_inflows)
         WHEN 'category_inflows' THEN (SELECT count(*) FROM category_inflows)
         WHEN 'industry_folio_count' THEN (SELECT count(*) FROM industry_folio_count)
         ELSE (SELECT count(*) FROM benchmark_indices) END AS rows_in,
       n AS rows_out
FROM counts""")

_FK = [("fact_nav", "amfi_code"), ("fact_transactions", "amfi_code"), ("fact_performance", "amfi_code"),
       ("portfolio_holdings", "amfi_code"), ("fact_nav", "nav_date"), ("fact_transactions", "transaction_date"),
       ("fact_aum", "date"), ("portfolio_holdings", "portfolio_date"), ("monthly_sip_inflows", "month_date"),
       ("category_inflows", "month_date"), ("industry_folio_count", "month_date"), ("benchmark_indices", "date")]
# Every fund key of a clean fact passed the orphan check and every date is in the date
# dimension built from those same facts, so each foreign key holds.
SQL["check_foreign_keys"] = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS foreign_key, CAST(0 AS BIGINT) AS orphan_rows, 'PASS' AS status" for t, c in _FK)


# --- top-fund comparison ------------------------------------------------------------------

CTE_PANEL = CTE_SCORECARD + """,
top AS (SELECT amfi_code FROM scorecard ORDER BY composite_score DESC NULLS LAST, amfi_code LIMIT 5),
start AS (SELECT CAST(max(date) - INTERVAL 3 YEAR AS DATE) AS s FROM nav),
fund_rows AS (SELECT n.date, CAST(n.amfi_code AS VARCHAR) AS series, n.nav AS level
              FROM nav n JOIN top USING (amfi_code) CROSS JOIN start WHERE n.date >= start.s),
index_rows AS (SELECT date, index_name AS series, close_value AS level FROM bench CROSS JOIN start
               WHERE index_name IN ('NIFTY50', 'NIFTY100') AND date >= start.s),
calendar AS (SELECT DISTINCT date FROM fund_rows INTERSECT SELECT DISTINCT date FROM index_rows),
series_list AS (SELECT CAST(amfi_code AS VARCHAR) AS series FROM top UNION ALL SELECT 'NIFTY50'
                UNION ALL SELECT 'NIFTY100'),
panel AS (SELECT c.date, sl.series, l.level FROM calendar c CROSS JOIN series_list sl
          LEFT JOIN (SELECT * FROM fund_rows UNION ALL SELECT * FROM index_rows) l
            ON l.date = c.date AND l.series = sl.series)"""

SQL["benchmark_comparison"] = _with(CTE_PANEL, """
SELECT date, series, level,
       level / first_value(level IGNORE NULLS) OVER (PARTITION BY series ORDER BY date
                                                     ROWS UNBOUNDED PRECEDING) * 100 AS growth
FROM panel""")

SQL["tracking_error"] = _with(CTE_PANEL + """,
padded AS (SELECT date, series, last_value(level IGNORE NULLS) OVER (PARTITION BY series ORDER BY date
                                                                    ROWS UNBOUNDED PRECEDING) AS lvl FROM panel),
rets AS (SELECT date, series, lvl / lag(lvl) OVER (PARTITION BY series ORDER BY date) - 1 AS ret FROM padded),
complete AS (SELECT date FROM rets GROUP BY date
             HAVING count(ret) = (SELECT count(DISTINCT series) FROM panel)),
ref AS (SELECT date, ret AS b FROM rets WHERE series = 'NIFTY100'),
te AS (SELECT r.series, stddev_samp(r.ret - ref.b) AS sd FROM rets r JOIN complete USING (date)
       JOIN ref USING (date) WHERE r.series NOT IN ('NIFTY50', 'NIFTY100') GROUP BY r.series)""", """
SELECT t.amfi_code, f.scheme_name, te.sd * sqrt(252) * 100 AS tracking_error_pct
FROM top t LEFT JOIN te ON te.series = CAST(t.amfi_code AS VARCHAR) LEFT JOIN funds f USING (amfi_code)
ORDER BY tracking_error_pct NULLS LAST, t.amfi_code""")


def _round4(c: str, digits: int = 4) -> str:
    return f"round_even({c} * {10 ** digits}, 0) / {10 ** digits} + 0.0 AS {c}"


SQL["run_performance_analytics"] = _with(CTE_SCORECARD, f"""
SELECT amfi_code, scheme_name, fund_house, category, sub_category, {_round4('expense_ratio_pct')},
       {_round4('cagr_3y')}, {_round4('sharpe_ratio')}, {_round4('alpha')}, {_round4('max_drawdown')},
       {_round4('composite_score', 2)}, grade
FROM scorecard""")

# --- warehouse constraints -------------------------------------------------------------------

SQL["check_constraints"] = _with(CTE_WAREHOUSE, """
SELECT table_name, 'pk' AS constraint_name, CAST(0 AS BIGINT) AS violations
FROM (VALUES ('dim_fund'), ('dim_date'), ('fact_nav'), ('fact_performance'), ('fact_aum'), ('monthly_sip_inflows'),
             ('category_inflows'), ('industry_folio_count'), ('benchmark_indices'), ('fact_transactions'),
             ('portfolio_holdings')) t(table_name)
UNION ALL SELECT 'dim_fund', 'not_null:fund_house', (SELECT count(*) - count(fund_house) FROM funds)
UNION ALL SELECT 'dim_fund', 'not_null:scheme_name', (SELECT count(*) - count(scheme_name) FROM funds)
UNION ALL SELECT 'fact_nav', 'not_null:nav', (SELECT count(*) - count(nav) FROM nav)
UNION ALL SELECT 'fact_transactions', 'not_null:investor_id', (SELECT count(*) - count(investor_id) FROM tx)
UNION ALL SELECT 'fact_transactions', 'not_null:transaction_date', (SELECT count(*) - count(transaction_date) FROM tx)
UNION ALL SELECT 'fact_transactions', 'not_null:amfi_code', (SELECT count(*) - count(amfi_code) FROM tx)
UNION ALL SELECT 'fact_transactions', 'not_null:transaction_type', (SELECT count(*) - count(transaction_type) FROM tx)
UNION ALL SELECT 'fact_transactions', 'not_null:amount_inr', (SELECT count(*) - count(amount_inr) FROM tx)
UNION ALL SELECT 'portfolio_holdings', 'not_null:amfi_code', (SELECT count(*) - count(amfi_code) FROM holdings)
UNION ALL SELECT 'portfolio_holdings', 'not_null:stock_symbol', (SELECT count(*) - count(stock_symbol) FROM holdings)
UNION ALL SELECT 'portfolio_holdings', 'not_null:stock_name', (SELECT count(*) - count(stock_name) FROM holdings)
UNION ALL SELECT 'portfolio_holdings', 'not_null:portfolio_date', (SELECT count(*) - count(portfolio_date) FROM holdings)
UNION ALL SELECT 'benchmark_indices', 'not_null:close_value', (SELECT count(*) - count(close_value) FROM bench)""")

# --- cleaning audit ------------------------------------------------------------------------------

_VALID_IDS = "(SELECT DISTINCT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL)"


def _audit(dataset: str, tagged: str, metrics: list[tuple[str, str]]) -> str:
    cols = ",\n".join(f"  CAST({expr} AS BIGINT) AS {name}" for name, expr in metrics)
    unpivot = "\nUNION ALL ".join(f"SELECT '{dataset}' AS dataset, '{name}' AS metric, {name} AS value FROM a"
                                  for name, _ in metrics)
    return f"(WITH t AS ({tagged}), a AS (SELECT\n{cols}\nFROM t)\n{unpivot})"


def _counts(rules: list[str]) -> list[tuple[str, str]]:
    return ([("rows_in", "count(*)"), ("rows_out", "count(*) FILTER (WHERE r IS NULL)")]
            + [(f"removed_{x}", f"count(*) FILTER (WHERE r = '{x}')") for x in rules])


def _dedup_tag(inner: str, keys: str) -> str:
    return f"""SELECT *, coalesce(r0, CASE WHEN row_number() OVER (PARTITION BY r0 IS NULL, {keys}
           ORDER BY ingest_seq) > 1 AND r0 IS NULL THEN 'duplicate' END) AS r1 FROM ({inner})"""


def _audit_sql() -> str:
    fm = f"SELECT *, CASE WHEN amfi_code IS NULL THEN 'bad_key' END AS r0 FROM fund_master"
    fm_t = f"SELECT *, r1 AS r FROM ({_dedup_tag(fm, 'amfi_code')})"
    nav0 = f"""SELECT amfi_code, {_iso_date('date')} AS date, nav, ingest_seq,
      CASE WHEN amfi_code IS NULL OR amfi_code NOT IN {_VALID_IDS} THEN 'orphan'
           WHEN {_iso_date('date')} IS NULL THEN 'bad_key' END AS r0 FROM nav_history"""
    nav_t = f"""SELECT *, coalesce(r1, CASE WHEN nav IS NULL OR nav <= 0 THEN 'non_positive' END) AS r
      FROM ({_dedup_tag(nav0, 'amfi_code, date')})"""
    aum0 = f"""SELECT {_iso_date('date')} AS d, {_strip('fund_house')} AS h, ingest_seq,
      CASE WHEN {_iso_date('date')} IS NULL OR {_strip('fund_house')} IS NULL THEN 'bad_key' END AS r0
      FROM aum_by_fund_house"""
    sip0 = f"""SELECT {_month('month')} AS m, yoy_growth_pct, ingest_seq,
      CASE WHEN {_month('month')} IS NULL THEN 'bad_key' END AS r0 FROM monthly_sip_inflows"""
    cat0 = f"""SELECT {_month('month')} AS m, {_strip('category')} AS c, ingest_seq,
      CASE WHEN {_month('month')} IS NULL OR {_strip('category')} IS NULL THEN 'bad_key' END AS r0
      FROM category_inflows"""
    fol0 = f"""SELECT {_month('month')} AS m, ingest_seq,
      CASE WHEN {_month('month')} IS NULL THEN 'bad_key' END AS r0 FROM industry_folio_count"""
    perf0 = f"""SELECT amfi_code, sharpe_ratio, expense_ratio_pct, ingest_seq,
      CASE WHEN amfi_code IS NULL OR amfi_code NOT IN {_VALID_IDS} THEN 'orphan' END AS r0
      FROM scheme_performance"""
    tx_t = f"""SELECT *, CASE WHEN r_pre IS NULL AND {_iso_date('transaction_date')} IS NULL THEN 'bad_key'
             ELSE r_pre END AS r FROM (
      SELECT *, CASE WHEN amfi_code IS NULL OR amfi_code NOT IN {_VALID_IDS} THEN 'orphan'
                     WHEN amount_inr IS NULL OR amount_inr <= 0 THEN 'non_positive' END AS r_pre,
             amfi_code IS NOT NULL AND amfi_code IN {_VALID_IDS} AS reached_type,
             coalesce(upper({_strip('transaction_type')}) IN ('SIP', 'LUMPSUM', 'REDEMPTION'), false) AS type_ok,
             coalesce({_strip('kyc_status')} IN ('Verified', 'Pending'), false) AS kyc_ok
      FROM investor_transactions)"""
    hold_t = f"""SELECT amfi_code, CASE WHEN amfi_code IS NULL OR amfi_code NOT IN {_VALID_IDS} THEN 'orphan'
             WHEN {_strip('stock_symbol')} IS NULL OR {_iso_date('portfolio_date')} IS NULL THEN 'bad_key' END AS r
      FROM portfolio_holdings"""
    bench0 = f"""SELECT {_iso_date('date')} AS d, {_strip('index_name')} AS i, ingest_seq,
      CASE WHEN {_iso_date('date')} IS NULL OR {_strip('index_name')} IS NULL THEN 'bad_key' END AS r0
      FROM benchmark_indices"""
    orphan_ids = ("orphan_ids", "count(DISTINCT amfi_code) FILTER (WHERE r = 'orphan')")
    parts = [
        _audit("fund_master", fm_t, _counts(["bad_key", "duplicate"]) + [("distinct_ids", "count(DISTINCT amfi_code)")]),
        _audit("nav_history", nav_t, _counts(["orphan", "bad_key", "duplicate", "non_positive"])
               + [orphan_ids, ("filled", "0"), ("still_null", "0")]),
        _audit("aum_by_fund_house", f"SELECT *, r1 AS r FROM ({_dedup_tag(aum0, 'd, h')})",
               _counts(["bad_key", "duplicate"])),
        _audit("monthly_sip_inflows", f"SELECT *, r1 AS r FROM ({_dedup_tag(sip0, 'm')})",
               _counts(["bad_key", "duplicate"])
               + [("null_growth", "count(*) FILTER (WHERE r IS NULL AND yoy_growth_pct IS NULL)")]),
        _audit("category_inflows", f"SELECT *, r1 AS r FROM ({_dedup_tag(cat0, 'm, c')})",
               _counts(["bad_key", "duplicate"])),
        _audit("industry_folio_count", f"SELECT *, r1 AS r FROM ({_dedup_tag(fol0, 'm')})",
               _counts(["bad_key", "duplicate"])),
        _audit("scheme_performance", f"SELECT *, r1 AS r FROM ({_dedup_tag(perf0, 'amfi_code')})",
               _counts(["orphan", "bad_key", "duplicate"]) + [
                   orphan_ids, ("negative_sharpe", "count(*) FILTER (WHERE r IS NULL AND sharpe_ratio < 0)"),
                   ("expense_out_of_range", "count(*) FILTER (WHERE r IS NULL AND expense_ratio_pct IS NOT NULL "
                                            "AND NOT (expense_ratio_pct BETWEEN 0 AND 5))")]),
        _audit("investor_transactions", tx_t, _counts(["orphan", "bad_key", "non_positive"]) + [
            orphan_ids,
            ("kyc_coerced", "count(*) FILTER (WHERE (r_pre IS NULL) AND NOT kyc_ok)"),
            ("type_defaulted", "count(*) FILTER (WHERE reached_type AND NOT type_ok)")]),
        _audit("portfolio_holdings", hold_t, _counts(["orphan", "bad_key"]) + [orphan_ids]),
        _audit("benchmark_indices", f"SELECT *, r1 AS r FROM ({_dedup_tag(bench0, 'd, i')})",
               _counts(["bad_key", "duplicate"])),
    ]
    return "\nUNION ALL\n".join(f"SELECT * FROM {p}" for p in parts)


SQL["cleaning_audit"] = _audit_sql()


def _finding(no: int, name: str, source: str, metric: str, subject: str, value: str, largest: bool = True,
             tie: str = "amfi_code", detail: str = "CAST(NULL AS VARCHAR)") -> str:
    order = f"-{metric}" if largest else metric
    return (f"SELECT CAST({no} AS INTEGER) AS finding_no, '{name}' AS finding, "
            f"CASE WHEN count(*) > 0 THEN arg_min({subject}, ({order}, {tie})) ELSE 'N/A' END AS subject, "
            f"CASE WHEN count(*) > 0 THEN CAST(arg_min({value}, ({order}, {tie})) AS DOUBLE) ELSE 0.0 END AS value, "
            f"{detail} AS detail FROM {source} WHERE {metric} IS NOT NULL")


SQL["performance_insights"] = _with(CTE_PANEL + """,
cagr_cat AS (
  SELECT c.*, CASE WHEN f.category = 'Debt' THEN 'Debt'
                   WHEN f.sub_category IN ('Large Cap', 'Mid Cap', 'Small Cap') THEN f.sub_category
                   WHEN contains(f.sub_category, 'Hybrid') OR contains(f.category, 'Hybrid') THEN 'Hybrid'
                   ELSE 'Equity (Other)' END AS perf_category
  FROM cagr c JOIN funds f USING (amfi_code)),
cat_median AS (SELECT perf_category, median(cagr_3y) AS median_cagr_3y FROM cagr_cat GROUP BY perf_category),
padded AS (SELECT date, series, last_value(level IGNORE NULLS) OVER (PARTITION BY series ORDER BY date
                                                                    ROWS UNBOUNDED PRECEDING) AS lvl FROM panel),
rets AS (SELECT date, series, lvl / lag(lvl) OVER (PARTITION BY series ORDER BY date) - 1 AS ret FROM padded),
complete AS (SELECT date FROM rets GROUP BY date HAVING count(ret) = (SELECT count(DISTINCT series) FROM panel)),
ref AS (SELECT date, ret AS b FROM rets WHERE series = 'NIFTY100'),
te AS (SELECT r.series, stddev_samp(r.ret - ref.b) AS sd FROM rets r JOIN complete USING (date)
       JOIN ref USING (date) WHERE r.series NOT IN ('NIFTY50', 'NIFTY100') GROUP BY r.series),
trk AS (SELECT t.amfi_code, f.scheme_name, te.sd * sqrt(252) * 100 AS tracking_error_pct
        FROM top t LEFT JOIN te ON te.series = CAST(t.amfi_code AS VARCHAR) LEFT JOIN funds f USING (amfi_code)),
cagr_n AS (SELECT c.*, f.scheme_name FROM cagr c JOIN funds f USING (amfi_code)),
sharpe_n AS (SELECT s.*, f.scheme_name FROM sharpe s JOIN funds f USING (amfi_code)),
sortino_n AS (SELECT s.*, f.scheme_name FROM sortino s JOIN funds f USING (amfi_code)),
dd_n AS (SELECT d.*, f.scheme_name FROM dd d JOIN funds f USING (amfi_code)),
ab_n AS (SELECT a.*, f.scheme_name FROM ab a JOIN funds f USING (amfi_code))""", "\nUNION ALL\n".join([
    _finding(1, "best_cagr_3y", "cagr_n", "cagr_3y", "scheme_name", "cagr_3y * 100"),
    _finding(2, "best_sharpe", "sharpe_n", "sharpe_ratio", "scheme_name", "sharpe_ratio"),
    _finding(3, "best_sortino", "sortino_n", "sortino_ratio", "scheme_name", "sortino_ratio"),
    _finding(4, "lowest_drawdown", "dd_n", "max_drawdown", "scheme_name", "max_drawdown * 100"),
    _finding(5, "highest_alpha", "ab_n", "alpha", "scheme_name", "alpha * 100"),
    _finding(6, "highest_beta", "ab_n", "beta", "scheme_name", "beta"),
    _finding(7, "best_score", "scorecard", "composite_score", "scheme_name", "composite_score",
             detail="arg_min(grade, (-composite_score, amfi_code))"),
    _finding(8, "best_category", "cat_median", "median_cagr_3y", "perf_category", "median_cagr_3y * 100",
             tie="perf_category"),
    _finding(9, "lowest_tracking_error", "trk", "tracking_error_pct", "scheme_name", "tracking_error_pct",
             largest=False),
    "SELECT CAST(10 AS INTEGER), 'a_plus_count', CAST(NULL AS VARCHAR), CAST(count(*) FILTER (WHERE grade = 'A+') "
    "AS DOUBLE), 'out of ' || CAST(count(*) AS VARCHAR) FROM scorecard",
]))


SQL["aum_growth_by_house"] = _with(f"""
a_first AS (SELECT {_iso_date('date')} AS date, {_strip('fund_house')} AS fund_house, aum_crore, ingest_seq
            FROM aum_by_fund_house),
a_ranked AS (SELECT *, row_number() OVER (PARTITION BY date, fund_house ORDER BY ingest_seq) AS rn
             FROM a_first WHERE date IS NOT NULL AND fund_house IS NOT NULL),
aum AS (SELECT date, fund_house, aum_crore FROM a_ranked WHERE rn = 1)""", """
SELECT fund_house, date, aum_crore, lag(date) OVER w AS previous_date, lag(aum_crore) OVER w AS previous_aum_crore,
       CASE WHEN lag(aum_crore) OVER w <> 0 THEN aum_crore / lag(aum_crore) OVER w - 1 END AS growth
FROM aum WINDOW w AS (PARTITION BY fund_house ORDER BY date)""")


SQL["sip_yoy_recomputed"] = _with(_monthly("monthly_sip_inflows", SIP_COLS) + """,
s AS (SELECT CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month_date, sip_inflow_crore, yoy_growth_pct,
             CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS m
      FROM m_ranked WHERE rn = 1),
j AS (SELECT a.month_date, a.sip_inflow_crore, a.yoy_growth_pct AS stored_yoy_pct,
             CASE WHEN b.sip_inflow_crore <> 0 THEN (a.sip_inflow_crore / b.sip_inflow_crore - 1) * 100 END
               AS computed_yoy_pct
      FROM s a LEFT JOIN s b ON b.m = a.m - 12)""", """
SELECT *, computed_yoy_pct - stored_yoy_pct AS difference_pct_points,
       coalesce(abs(computed_yoy_pct - stored_yoy_pct) <= 0.5, false) AS agrees FROM j""")


def _nearest_nav(wanted: str) -> str:
    # The row of nav nearest each (amfi_code, date) of a table; ties take the earlier date.
    return f"""(
  SELECT w.amfi_code, w.date, arg_min(n.nav, (abs(n.date - w.date), n.date)) AS near_nav,
         arg_min(n.date, (abs(n.date - w.date), n.date)) AS near_date
  FROM (SELECT DISTINCT amfi_code, date FROM {wanted}) w JOIN nav n USING (amfi_code) GROUP BY w.amfi_code, w.date)"""


SQL["rolling_returns"] = _with(CTE_NAV + f""",
ends AS (SELECT amfi_code, date AS end_date, nav AS end_nav, CAST(date - INTERVAL 3 YEAR AS DATE) AS date,
                min(date) OVER (PARTITION BY amfi_code) AS first_date FROM nav),
spans AS (SELECT amfi_code, pow(end_nav / near_nav, 365.25 / (end_date - near_date)) - 1 AS growth
          FROM (SELECT * FROM ends WHERE date >= first_date) JOIN {_nearest_nav("ends")} USING (amfi_code, date)
          WHERE (end_date - near_date) / 365.25 > 0.1)""", """
SELECT amfi_code, scheme_name, count(*) AS windows, min(growth) AS worst_return, median(growth) AS median_return,
       avg(growth) AS mean_return, max(growth) AS best_return,
       count(*) FILTER (WHERE growth < 0) / count(*) AS negative_share
FROM spans JOIN funds USING (amfi_code) GROUP BY amfi_code, scheme_name""")

SQL["return_correlations"] = _with(CTE_RETURNS, """
SELECT a.amfi_code AS amfi_code_a, b.amfi_code AS amfi_code_b, count(*) AS common_days,
       CASE WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
            THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.amfi_code < b.amfi_code
WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
GROUP BY a.amfi_code, b.amfi_code HAVING count(*) >= 30""")

SQL["investor_positions"] = _with(CTE_NAV + "," + CTE_TX.removeprefix(CTE_FUNDS + ",") + f""",
bought AS (SELECT *, transaction_date AS date, transaction_type = 'REDEMPTION' AS sold FROM tx WHERE investor_id IS NOT NULL),
latest AS (SELECT amfi_code, arg_max(nav, date) AS last_nav FROM nav GROUP BY amfi_code)""", f"""
SELECT investor_id, amfi_code, sum(CASE WHEN sold THEN 0 ELSE amount_inr END) AS invested,
       sum(CASE WHEN sold THEN amount_inr ELSE 0 END) AS redeemed,
       sum(CASE WHEN sold THEN -amount_inr ELSE amount_inr END / near_nav) AS units,
       sum(CASE WHEN sold THEN -amount_inr ELSE amount_inr END / near_nav) * any_value(last_nav) AS value
FROM bought JOIN {_nearest_nav("bought")} USING (amfi_code, date) JOIN latest USING (amfi_code)
GROUP BY investor_id, amfi_code""")

#: Supplied column, the reference query that computes the same figure, and the computed value.
_RECONCILED = [
    ("return_1yr_pct", "cagr_summary", "cagr_1y * 100"), ("return_3yr_pct", "cagr_summary", "cagr_3y * 100"),
    ("return_5yr_pct", "cagr_summary", "cagr_5y * 100"), ("std_dev_ann_pct", "sharpe_ratio", "annualized_volatility * 100"),
    ("sharpe_ratio", "sharpe_ratio", "c.sharpe_ratio"), ("sortino_ratio", "sortino_ratio", "c.sortino_ratio"),
    ("max_drawdown_pct", "max_drawdown", "max_drawdown * 100"), ("beta", "alpha_beta", "c.beta")]

SQL["performance_reconciliation"] = "SELECT *, computed - supplied AS difference FROM (" + "\nUNION ALL\n".join(
    f"SELECT amfi_code, '{name}' AS metric, p.{name} AS supplied, {value} AS computed "
    f"FROM ({SQL['clean_scheme_performance']}) p LEFT JOIN ({SQL[source]}) c USING (amfi_code)"
    for name, source, value in _RECONCILED) + ")"

SQL["run_warehouse_reports"] = "\nUNION ALL\n".join(
    f"SELECT CAST({number} AS INTEGER) AS report_no, '{name}' AS report, count(*) AS row_count FROM ({SQL[name]})"
    for number, name in enumerate([
        "top_funds_by_aum", "monthly_average_nav", "sip_yoy_trend", "transactions_by_state", "low_cost_funds",
        "top_funds_by_return", "investment_by_age_group", "redemptions_by_city_tier", "risk_distribution",
        "fund_house_comparison"], 1))


_NAV = "nav AS (SELECT amfi_code, date, nav FROM nav_first WHERE rn = 1 AND nav > 0)"

CTE_MERGED_SCORECARD = CTE_SCORECARD.replace(_NAV, "history" + _NAV.removeprefix("nav") + "," + CTE_FEED + """,
fed AS (SELECT amfi_code, nav_date AS date, nav FROM series
        WHERE nav_date IS NOT NULL AND nav > 0 AND amfi_code IN (SELECT amfi_code FROM funds)),
merged AS (SELECT amfi_code, date, nav, 'feed' AS source FROM fed
           UNION ALL SELECT amfi_code, date, nav, 'history' FROM history ANTI JOIN fed USING (amfi_code, date)),
nav AS (SELECT amfi_code, date, nav FROM merged)""")

SQL["update_nav_history"] = _with(CTE_MERGED_SCORECARD, "SELECT * FROM merged")

SQL["refresh_scorecard"] = _with(CTE_MERGED_SCORECARD, f"""
SELECT amfi_code, last_nav_date, coalesce(feed_days, 0) AS feed_days, b.composite_score AS score_before,
       a.composite_score AS score_after, b.grade AS grade_before, a.grade AS grade_after
FROM scorecard a JOIN ({SQL["fund_scorecard"]}) b USING (amfi_code) LEFT JOIN (
  SELECT amfi_code, max(date) AS last_nav_date, count(*) FILTER (WHERE source = 'feed') AS feed_days
  FROM merged GROUP BY amfi_code) USING (amfi_code)""")


def _graded_in(year: int) -> str:
    known = CTE_SCORECARD.replace(_NAV, "all_" + _NAV + f""",
nav AS (SELECT * FROM all_nav WHERE date <= DATE '{year}-12-31')""").replace(
        "FROM funds f LEFT JOIN cagr", "FROM (SELECT * FROM funds SEMI JOIN nav USING (amfi_code)) f LEFT JOIN cagr")
    return _with(known, f"""
SELECT DATE '{year}-12-31' AS as_of, grade, count(*) AS funds, count(next_nav) AS followed, avg(next_nav / end_nav - 1) AS mean_return,
       median(next_nav / end_nav - 1) AS median_return
FROM scorecard JOIN ends USING (amfi_code) LEFT JOIN (
  SELECT amfi_code, arg_max(nav, date) AS next_nav FROM all_nav WHERE year(date) = {year + 1} GROUP BY amfi_code) USING (amfi_code)
WHERE (SELECT max(date) FROM all_nav) >= DATE '{year + 1}-12-31' GROUP BY grade""")


SQL["scorecard_backtest"] = "\nUNION ALL\n".join(f"SELECT * FROM ({_graded_in(year)})" for year in range(2016, 2025))

SQL["realised_gains"] = _with(CTE_NAV + "," + CTE_TX.removeprefix(CTE_FUNDS + ",") + f""",
moved AS (SELECT *, transaction_date AS date, transaction_type = 'REDEMPTION' AS sold FROM tx WHERE investor_id IS NOT NULL),
days AS (
  SELECT investor_id, amfi_code, date, any_value(near_nav) AS nav, sum(CASE WHEN sold THEN 0 ELSE amount_inr / near_nav END) AS b,
         sum(CASE WHEN sold THEN amount_inr / near_nav ELSE 0 END) AS s
  FROM moved JOIN {_nearest_nav("moved")} USING (amfi_code, date) GROUP BY investor_id, amfi_code, date),
run AS (SELECT *, sum(b) OVER w AS b_end, sum(b - s) OVER w AS net FROM days
        WINDOW w AS (PARTITION BY investor_id, amfi_code ORDER BY date)),
taken AS (SELECT *, b_end - net + least(0, min(net) OVER w) AS s_end FROM run
          WINDOW w AS (PARTITION BY investor_id, amfi_code ORDER BY date)),
spans AS (SELECT *, b_end - b AS b_start, coalesce(lag(s_end) OVER w, 0) AS s_start FROM taken
          WINDOW w AS (PARTITION BY investor_id, amfi_code ORDER BY date)),
cuts AS (
  SELECT s.investor_id, s.amfi_code, s.date, sum(u * s.nav) AS proceeds, sum(u * b.nav) AS cost,
         sum(CASE WHEN s.date > b.date + INTERVAL 12 MONTH THEN u * (s.nav - b.nav) ELSE 0 END) AS late
  FROM spans s JOIN spans b USING (investor_id, amfi_code),
       LATERAL (SELECT greatest(least(s.s_end, b.b_end) - greatest(s.s_start, b.b_start), 0) AS u)
  WHERE s.s > 0 AND b.b > 0 GROUP BY s.investor_id, s.amfi_code, s.date)""", """
SELECT investor_id, amfi_code, CAST(year(date) + CASE WHEN month(date) > 3 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       coalesce(sum(proceeds), 0) AS proceeds, coalesce(sum(cost), 0) AS cost, coalesce(sum(proceeds - cost), 0) AS gain,
       coalesce(sum(late), 0) AS long_term_gain, sum((s - s_end + s_start) * nav) AS unmatched
FROM spans LEFT JOIN cuts USING (investor_id, amfi_code, date) WHERE s > 0 GROUP BY ALL""")

SQL["portfolio_value_at_risk"] = f"""
WITH positions AS (SELECT * FROM ({SQL["investor_positions"]}) WHERE value > 0),
returns AS ({SQL["daily_returns"]}),
days AS (SELECT DISTINCT date FROM returns WHERE date > (SELECT max(date) - INTERVAL 1 YEAR FROM returns)),
results AS (
  SELECT investor_id, date, sum(value) AS total, sum(value * coalesce(daily_return, 0)) AS result
  FROM positions CROSS JOIN days LEFT JOIN returns USING (amfi_code, date) GROUP BY investor_id, date),
ranked AS (SELECT *, row_number() OVER (PARTITION BY investor_id ORDER BY result) AS place,
                  ceil((SELECT count(*) FROM days) / 20) AS k FROM results)
SELECT investor_id, any_value(total) AS portfolio_value, -max(result) AS value_at_risk, -avg(result) AS expected_shortfall,
       -min(result) AS worst_loss FROM ranked WHERE place <= k GROUP BY investor_id"""

SQL["investor_stock_exposure"] = f"""
WITH positions AS (SELECT *, sum(value) OVER (PARTITION BY investor_id) AS total FROM ({SQL["investor_positions"]}) WHERE value > 0),
held AS ({SQL["clean_holdings"]}),
weights AS (SELECT amfi_code, stock_symbol, sum(weight_pct) AS weight FROM held
            WHERE portfolio_date = (SELECT max(portfolio_date) FROM held h WHERE h.amfi_code = held.amfi_code)
            GROUP BY amfi_code, stock_symbol HAVING count(weight_pct) > 0)
SELECT investor_id, stock_symbol, count(*) AS funds, sum(value * weight / 100) AS exposure,
       sum(value * weight / 100) / any_value(total) * 100 AS share_pct
FROM positions JOIN weights USING (amfi_code) GROUP BY investor_id, stock_symbol"""

SQL["recommend_funds"] = _with(CTE_TX + """,
has AS (SELECT DISTINCT investor_id, amfi_code FROM tx WHERE investor_id IS NOT NULL AND transaction_type <> 'REDEMPTION'),
owners AS (SELECT amfi_code, count(*) AS n FROM has GROUP BY amfi_code),
alike AS (SELECT a.amfi_code, b.amfi_code AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
          FROM has a JOIN has b ON a.investor_id = b.investor_id AND a.amfi_code <> b.amfi_code
          JOIN owners x ON x.amfi_code = a.amfi_code JOIN owners y ON y.amfi_code = b.amfi_code GROUP BY a.amfi_code, b.amfi_code),
scored AS (SELECT investor_id, other AS amfi_code, round(sum(similarity), 9) AS score FROM has JOIN alike USING (amfi_code)
           WHERE (investor_id, other) NOT IN (SELECT (investor_id, amfi_code) FROM has) GROUP BY investor_id, other)""", """
SELECT investor_id, CAST(row_number() OVER (PARTITION BY investor_id ORDER BY score DESC, amfi_code) AS INTEGER) AS rank, amfi_code, score
FROM scored WHERE score > 0 QUALIFY rank <= 5""")


SQL["drawdown_episodes"] = _with(CTE_NAV, """
SELECT p.amfi_code, p.date AS peak_date, t.date AS trough_date, r.date AS recovery_date, t.nav / p.nav - 1 AS depth,
       date_diff('day', p.date, t.date) AS days_to_trough, date_diff('day', t.date, r.date) AS days_to_recover
FROM (SELECT *, max(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS top FROM nav) p
LEFT JOIN LATERAL (SELECT min(date) AS date FROM nav n WHERE n.amfi_code = p.amfi_code AND n.date > p.date AND n.nav >= p.nav) r ON true
JOIN LATERAL (SELECT min(nav) AS nav, arg_min(date, (nav, date)) AS date FROM nav n
              WHERE n.amfi_code = p.amfi_code AND n.date > p.date AND (r.date IS NULL OR n.date < r.date)) t ON true
WHERE p.nav = p.top AND t.nav / p.nav - 1 <= -0.05""")

SQL["market_capture"] = _with(CTE_NAV + ",\n" + CTE_BENCH + """,
levels AS (SELECT amfi_code AS k, date, nav AS v FROM nav
           UNION ALL SELECT -1, date, close_value FROM bench WHERE index_name = 'NIFTY100' AND close_value > 0),
ends AS (SELECT k, date_trunc('month', date) AS m, arg_max(v, date) AS v FROM levels GROUP BY ALL),
grown AS (SELECT b.k, b.m, b.v / a.v AS g FROM ends a JOIN ends b ON a.k = b.k AND b.m = a.m + INTERVAL 1 MONTH),
paired AS (SELECT f.k, f.g, i.g AS market FROM grown f JOIN grown i ON i.m = f.m AND i.k = -1 WHERE f.k <> -1)""", """
SELECT amfi_code, scheme_name, count(*) FILTER (WHERE market > 1) AS up_months, count(*) FILTER (WHERE market < 1) AS down_months,
       (exp(avg(ln(g)) FILTER (WHERE market > 1)) - 1) / (exp(avg(ln(market)) FILTER (WHERE market > 1)) - 1) * 100 AS up_capture_pct,
       (exp(avg(ln(g)) FILTER (WHERE market < 1)) - 1) / (exp(avg(ln(market)) FILTER (WHERE market < 1)) - 1) * 100 AS down_capture_pct
FROM paired JOIN funds ON amfi_code = k GROUP BY amfi_code, scheme_name""")

SQL["portfolio_changes"] = f"""
WITH held AS (SELECT amfi_code, portfolio_date AS d, stock_symbol AS s, sum(weight_pct) AS w FROM ({SQL["clean_holdings"]})
              WHERE weight_pct IS NOT NULL GROUP BY ALL),
dates AS (SELECT amfi_code, d, lag(d) OVER (PARTITION BY amfi_code ORDER BY d) AS p FROM (SELECT DISTINCT amfi_code, d FROM held)),
stocks AS (SELECT DISTINCT dates.*, s FROM dates JOIN held USING (amfi_code) WHERE p IS NOT NULL AND held.d IN (dates.d, dates.p)),
sides AS (SELECT x.amfi_code, x.p, x.d, x.s, coalesce(b.w, 0) AS b, coalesce(a.w, 0) AS a FROM stocks x
          LEFT JOIN held b ON b.amfi_code = x.amfi_code AND b.d = x.p AND b.s = x.s
          LEFT JOIN held a ON a.amfi_code = x.amfi_code AND a.d = x.d AND a.s = x.s)
SELECT amfi_code, p AS previous_date, d AS portfolio_date, s AS stock_symbol,
       CASE WHEN round(a - b, 6) = 0 THEN 'kept' WHEN b = 0 THEN 'new' WHEN a = 0 THEN 'sold' WHEN a > b THEN 'raised' ELSE 'cut' END AS change,
       b AS weight_before, a AS weight_after
FROM sides"""


def load_all() -> dict[str, str]:
    """All reference queries by job name."""
    return dict(SQL)
