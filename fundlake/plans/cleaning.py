"""Cleaning of the ten landed fund datasets.

Each cleaner tags every landed row with the first rule it fails, in the
dataset's step order (``_reject`` is NULL for kept rows). The clean table is
the untagged rows; the audit counts the tags. Both come from the same plan, so
the audit always reconciles: rows_in = rows_out + sum(removed_*).

Duplicates are resolved by "first landed wins": the lowest ``ingest_seq`` per
key among the rows that passed the earlier steps. The winning sequence numbers
come from a partial aggregate and are joined back on ``ingest_seq``, which is
unique, so a key repeated many times never concentrates in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.dates import parse_iso_date, to_month
from fundlake.functions.labels import coerce_domain, flag_negative, map_enum, out_of_range
from fundlake.functions.text import strip_text
from fundlake.operators.relational import mark_first_by_key, mark_referenced
from fundlake.sources.landed import Landed

REJECT = "_reject"
ORPHAN, BAD_KEY, DUPLICATE, NON_POSITIVE = "orphan", "bad_key", "duplicate", "non_positive"


@dataclass
class Cleaned:
    """A cleaned dataset.

    ``pre`` holds every landed row tagged by the rules that precede
    deduplication; ``keys`` is the dedup key (None when the dataset keeps
    repeats); ``post`` applies the rules that follow deduplication.
    """

    dataset: str
    pre: DataFrame
    columns: list[str]
    rules: list[str]
    keys: list[str] | None = None
    post: Callable[[DataFrame], DataFrame] | None = None
    extra_metrics: dict[str, Column] = field(default_factory=dict)

    def _post(self, df: DataFrame) -> DataFrame:
        return self.post(df) if self.post is not None else df

    @property
    def tagged(self) -> DataFrame:
        """Every landed row with ``_reject`` set to the first rule it fails (NULL when kept)."""
        df = _dedup_step(self.pre, self.keys) if self.keys else self.pre
        return self._post(df)

    @property
    def clean(self) -> DataFrame:
        """The kept rows in the clean schema.

        Deduplication here is a filter on ``row_number() == 1`` per key, which
        Spark plans with a map-side group limit: each input partition forwards at
        most one row per key, so even a key repeated across a third of the table
        reaches the shuffle as a handful of rows.
        """
        survivors = self.pre.where(F.col(REJECT).isNull())
        if self.keys:
            w = Window.partitionBy(*self.keys).orderBy("ingest_seq")
            survivors = (survivors.withColumn("_rn", F.row_number().over(w))
                         .where(F.col("_rn") == 1).drop("_rn"))
        return self._post(survivors).where(F.col(REJECT).isNull()).select(*self.columns)

    def audit(self) -> DataFrame:
        """Rows (dataset, metric, value) from one aggregate over the tagged rows."""
        counters: dict[str, Column] = {
            "rows_in": F.count(F.lit(1)),
            "rows_out": F.count_if(F.col(REJECT).isNull()),
        }
        for rule in self.rules:
            counters[f"removed_{rule}"] = F.count_if(F.col(REJECT) == rule)
        counters.update(self.extra_metrics)
        wide = self.tagged.agg(*[F.coalesce(c.cast("bigint"), F.lit(0)).alias(n) for n, c in counters.items()])
        return wide.select(
            F.lit(self.dataset).alias("dataset"),
            F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value"))
                                for n in counters])).alias("m"),
        ).select("dataset", "m.metric", "m.value")


def _tag(df: DataFrame, *steps: tuple[str, Column]) -> DataFrame:
    """Set ``_reject`` to the first rule whose failure condition holds (if not already set)."""
    expr = F.col(REJECT) if REJECT in df.columns else F.lit(None).cast("string")
    chain = None
    for rule, failed in steps:
        chain = F.when(failed, F.lit(rule)) if chain is None else chain.when(failed, F.lit(rule))
    return df.withColumn(REJECT, F.coalesce(expr, chain))


def _dedup_step(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """Tag later copies of a key (among rows still kept) as duplicates."""
    marked = mark_first_by_key(df, keys, order, candidates=F.col(REJECT).isNull(), flag="_first")
    return _tag(marked, (DUPLICATE, F.col("_first") == F.lit(False))).drop("_first")


def _orphan_step(df: DataFrame, funds: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Fund ids that are NULL or missing from the fund master are orphans."""
    marked = mark_referenced(df, funds, key, flag="_ref")
    return _tag(marked, (ORPHAN, F.col(key).isNull() | ~F.col("_ref"))).drop("_ref")


def _orphan_ids(key: str = "amfi_code") -> Column:
    return F.count_distinct(F.when(F.col(REJECT) == ORPHAN, F.col(key)))


FUND_MASTER_TEXT = ["fund_house", "scheme_name", "category", "sub_category", "plan", "benchmark",
                    "fund_manager", "risk_category", "sebi_category_code"]
FUND_MASTER_COLUMNS = ["amfi_code", "fund_house", "scheme_name", "category", "sub_category", "plan",
                       "launch_date", "benchmark", "expense_ratio_pct", "exit_load_pct",
                       "min_sip_amount", "min_lumpsum_amount", "fund_manager", "risk_category",
                       "sebi_category_code"]


def clean_fund_master(raw: DataFrame) -> Cleaned:
    """Trim all text, drop NULL ids, keep the first landed row per id, parse launch_date.

    A launch date that is not a valid yyyy-MM-dd date becomes NULL and the row stays.
    """
    df = raw.select(
        "amfi_code", *[strip_text(c).alias(c) for c in FUND_MASTER_TEXT],
        parse_iso_date("launch_date").alias("launch_date"),
        "expense_ratio_pct", "exit_load_pct", "min_sip_amount", "min_lumpsum_amount", "ingest_seq")
    df = _tag(df, (BAD_KEY, F.col("amfi_code").isNull()))
    extra = {"distinct_ids": F.count_distinct("amfi_code")}
    return Cleaned("fund_master", df, FUND_MASTER_COLUMNS, [BAD_KEY, DUPLICATE], ["amfi_code"],
                   extra_metrics=extra)


def clean_nav_history(raw: DataFrame, funds: DataFrame, fill_missing: bool = False) -> Cleaned:
    """Orphans, then bad dates, then first copy per (fund, date), then non-positive NAVs.

    A bad first copy loses its date even when a later copy was good. With
    ``fill_missing`` NULL NAVs are kept and carried forward from the fund's last
    earlier NAV instead of dropped.
    """
    df = raw.select("amfi_code", parse_iso_date("date").alias("date"), "nav", "ingest_seq")
    df = _orphan_step(df, funds)
    df = _tag(df, (BAD_KEY, F.col("date").isNull()))
    bad_nav = (F.col("nav") <= 0) if fill_missing else (F.col("nav").isNull() | (F.col("nav") <= 0))
    extra = {"orphan_ids": _orphan_ids(), "filled": F.lit(0), "still_null": F.lit(0)}

    def post(d: DataFrame) -> DataFrame:
        d = _tag(d, (NON_POSITIVE, bad_nav))
        if not fill_missing:
            return d
        # Carry the last kept NAV forward within each fund. Removed rows sit in
        # their own one-row window partitions, so they neither feed the fill nor
        # pile up in one task.
        kept = F.col(REJECT).isNull()
        w = (Window.partitionBy("amfi_code", F.when(~kept, F.col("ingest_seq")))
             .orderBy("date", "ingest_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        carried = F.last(F.when(kept, F.col("nav")), ignorenulls=True).over(w)
        return (d.withColumn("_was_null", kept & F.col("nav").isNull())
                .withColumn("nav", F.when(kept, carried).otherwise(F.col("nav"))))

    if fill_missing:
        extra["filled"] = F.count_if(F.col("_was_null") & F.col("nav").isNotNull())
        extra["still_null"] = F.count_if(F.col("_was_null") & F.col("nav").isNull())
    return Cleaned("nav_history", df, ["amfi_code", "date", "nav"],
                   [ORPHAN, BAD_KEY, DUPLICATE, NON_POSITIVE], ["amfi_code", "date"], post, extra)


def clean_aum(raw: DataFrame) -> Cleaned:
    """Trim the house, parse the date, drop NULL keys, keep the first row per (date, house)."""
    df = raw.select(parse_iso_date("date").alias("date"), strip_text("fund_house").alias("fund_house"),
                    "aum_lakh_crore", "aum_crore", "num_schemes", "ingest_seq")
    df = _tag(df, (BAD_KEY, F.col("date").isNull() | F.col("fund_house").isNull()))
    return Cleaned("aum_by_fund_house", df,
                   ["date", "fund_house", "aum_lakh_crore", "aum_crore", "num_schemes"],
                   [BAD_KEY, DUPLICATE], ["date", "fund_house"])


SIP_COLUMNS = ["month", "sip_inflow_crore", "active_sip_accounts_crore", "new_sip_accounts_lakh",
               "sip_aum_lakh_crore", "yoy_growth_pct"]


def clean_sip_inflows(raw: DataFrame) -> Cleaned:
    """Normalise the month, drop bad months, keep the first row per month.

    NULL year-on-year growth is kept as NULL (never computed or zero-filled).
    """
    df = raw.select(to_month("month").alias("month"), *SIP_COLUMNS[1:], "ingest_seq")
    df = _tag(df, (BAD_KEY, F.col("month").isNull()))
    kept = F.col(REJECT).isNull()
    extra = {"null_growth": F.count_if(kept & F.col("yoy_growth_pct").isNull())}
    return Cleaned("monthly_sip_inflows", df, SIP_COLUMNS, [BAD_KEY, DUPLICATE], ["month"],
                   extra_metrics=extra)


def clean_category_inflows(raw: DataFrame) -> Cleaned:
    """Normalise the month, trim the category, drop NULL keys, first row per (month, category)."""
    df = raw.select(to_month("month").alias("month"), strip_text("category").alias("category"),
                    "net_inflow_crore", "ingest_seq")
    df = _tag(df, (BAD_KEY, F.col("month").isNull() | F.col("category").isNull()))
    return Cleaned("category_inflows", df, ["month", "category", "net_inflow_crore"],
                   [BAD_KEY, DUPLICATE], ["month", "category"])


FOLIO_COLUMNS = ["month", "total_folios_crore", "equity_folios_crore", "debt_folios_crore",
                 "hybrid_folios_crore", "others_folios_crore"]


def clean_folio_counts(raw: DataFrame) -> Cleaned:
    """Normalise the month, drop bad months, keep the first row per month."""
    df = raw.select(to_month("month").alias("month"), *FOLIO_COLUMNS[1:], "ingest_seq")
    df = _tag(df, (BAD_KEY, F.col("month").isNull()))
    return Cleaned("industry_folio_count", df, FOLIO_COLUMNS, [BAD_KEY, DUPLICATE], ["month"])


PERFORMANCE_COLUMNS = ["amfi_code", "scheme_name", "fund_house", "category", "plan", "return_1yr_pct",
                       "return_3yr_pct", "return_5yr_pct", "benchmark_3yr_pct", "alpha", "beta",
                       "sharpe_ratio", "sortino_ratio", "std_dev_ann_pct", "max_drawdown_pct",
                       "aum_crore", "expense_ratio_pct", "morningstar_rating", "risk_grade",
                       "negative_sharpe_flag"]


def clean_scheme_performance(raw: DataFrame, funds: DataFrame) -> Cleaned:
    """Drop orphans, keep the first row per fund, flag negative Sharpe ratios.

    Text is kept exactly as landed. Expense ratios outside [0, 5] are counted,
    not removed.
    """
    df = raw.withColumn("negative_sharpe_flag", flag_negative("sharpe_ratio"))
    df = _orphan_step(df, funds)
    kept = F.col(REJECT).isNull()
    extra = {
        "orphan_ids": _orphan_ids(),
        "negative_sharpe": F.count_if(kept & (F.col("negative_sharpe_flag") == 1)),
        "expense_out_of_range": F.count_if(kept & out_of_range("expense_ratio_pct", 0.0, 5.0)),
    }
    return Cleaned("scheme_performance", df, PERFORMANCE_COLUMNS, [ORPHAN, BAD_KEY, DUPLICATE], ["amfi_code"],
                   extra_metrics=extra)


TRANSACTION_COLUMNS = ["investor_id", "transaction_date", "amfi_code", "transaction_type", "amount_inr",
                       "state", "city", "city_tier", "age_group", "gender", "annual_income_lakh",
                       "payment_mode", "kyc_status"]


def clean_transactions(raw: DataFrame, funds: DataFrame) -> Cleaned:
    """Orphans, type standardisation, non-positive amounts, KYC coercion, bad dates.

    Repeated rows are kept: nothing identifies a transaction, so identical rows
    may be genuine repeats.
    """
    raw_type, raw_kyc = F.upper(strip_text("transaction_type")), strip_text("kyc_status")
    df = raw.select(
        "investor_id", parse_iso_date("transaction_date").alias("transaction_date"), "amfi_code",
        map_enum("transaction_type").alias("transaction_type"),
        raw_type.isin("SIP", "LUMPSUM", "REDEMPTION").alias("_type_ok"),
        "amount_inr", "state", "city", "city_tier", "age_group", "gender", "annual_income_lakh",
        "payment_mode", coerce_domain("kyc_status").alias("kyc_status"),
        raw_kyc.isin("Verified", "Pending").alias("_kyc_ok"))
    df = _orphan_step(df, funds)
    reached_type = F.col(REJECT).isNull()
    df = df.withColumn("_type_defaulted", reached_type & ~F.coalesce(F.col("_type_ok"), F.lit(False)))
    df = _tag(df, (NON_POSITIVE, F.col("amount_inr").isNull() | (F.col("amount_inr") <= 0)))
    df = df.withColumn("_kyc_coerced", F.col(REJECT).isNull() & ~F.coalesce(F.col("_kyc_ok"), F.lit(False)))
    df = _tag(df, (BAD_KEY, F.col("transaction_date").isNull()))
    extra = {
        "orphan_ids": _orphan_ids(),
        "kyc_coerced": F.count_if(F.col("_kyc_coerced")),
        "type_defaulted": F.count_if(F.col("_type_defaulted")),
    }
    return Cleaned("investor_transactions", df, TRANSACTION_COLUMNS, [ORPHAN, BAD_KEY, NON_POSITIVE],
                   extra_metrics=extra)


HOLDING_COLUMNS = ["amfi_code", "stock_symbol", "stock_name", "sector", "weight_pct", "market_value_cr",
                   "current_price_inr", "portfolio_date"]


def clean_holdings(raw: DataFrame, funds: DataFrame) -> Cleaned:
    """Drop orphans, trim text, drop rows without symbol or date. Repeats are kept."""
    df = raw.select("amfi_code", strip_text("stock_symbol").alias("stock_symbol"),
                    strip_text("stock_name").alias("stock_name"), strip_text("sector").alias("sector"),
                    "weight_pct", "market_value_cr", "current_price_inr",
                    parse_iso_date("portfolio_date").alias("portfolio_date"))
    df = _orphan_step(df, funds)
    df = _tag(df, (BAD_KEY, F.col("stock_symbol").isNull() | F.col("portfolio_date").isNull()))
    return Cleaned("portfolio_holdings", df, HOLDING_COLUMNS, [ORPHAN, BAD_KEY],
                   extra_metrics={"orphan_ids": _orphan_ids()})


def clean_benchmarks(raw: DataFrame) -> Cleaned:
    """Trim the index name, parse the date, drop NULL keys, first row per (date, index).

    A NULL close is kept.
    """
    df = raw.select(parse_iso_date("date").alias("date"), strip_text("index_name").alias("index_name"),
                    "close_value", "ingest_seq")
    df = _tag(df, (BAD_KEY, F.col("date").isNull() | F.col("index_name").isNull()))
    return Cleaned("benchmark_indices", df, ["date", "index_name", "close_value"], [BAD_KEY, DUPLICATE],
                   ["date", "index_name"])


CLEANERS = {
    "fund_master": lambda raw, funds, fill: clean_fund_master(raw),
    "nav_history": lambda raw, funds, fill: clean_nav_history(raw, funds, fill),
    "aum_by_fund_house": lambda raw, funds, fill: clean_aum(raw),
    "monthly_sip_inflows": lambda raw, funds, fill: clean_sip_inflows(raw),
    "category_inflows": lambda raw, funds, fill: clean_category_inflows(raw),
    "industry_folio_count": lambda raw, funds, fill: clean_folio_counts(raw),
    "scheme_performance": lambda raw, funds, fill: clean_scheme_performance(raw, funds),
    "investor_transactions": lambda raw, funds, fill: clean_transactions(raw, funds),
    "portfolio_holdings": lambda raw, funds, fill: clean_holdings(raw, funds),
    "benchmark_indices": lambda raw, funds, fill: clean_benchmarks(raw),
}


class CleanSet:
    """The cleaned datasets of one landed folder, each built on first use.

    The cleaned fund master's ids feed every orphan check.
    """

    def __init__(self, landed: Landed, fill_missing: bool = False, fund_ids: DataFrame | None = None):
        self.landed = landed
        self.fill_missing = fill_missing
        self.fund_ids = fund_ids
        self._built: dict[str, Cleaned] = {}

    def __getitem__(self, name: str) -> Cleaned:
        if name not in self._built:
            funds = None
            if name != "fund_master":
                funds = (self.fund_ids if self.fund_ids is not None
                         else self["fund_master"].clean.select("amfi_code"))
            self._built[name] = CLEANERS[name](self.landed[name], funds, self.fill_missing)
        return self._built[name]

    def values(self):
        return [self[name] for name in CLEANERS]

    def items(self):
        return [(name, self[name]) for name in CLEANERS]


def clean_all(landed: Landed, fill_missing: bool = False, fund_ids: DataFrame | None = None) -> CleanSet:
    """All ten cleaners (built lazily, in dependency order).

    ``fund_ids`` may supply the valid fund codes (for example a materialised
    clean fund master); by default they come from cleaning the landed master.
    """
    return CleanSet(landed, fill_missing, fund_ids)


def cleaning_audit(cleaned) -> DataFrame:
    """The audit of every dataset as long rows (dataset, metric, value)."""
    parts = [c.audit() for c in cleaned.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
