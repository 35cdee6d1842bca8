"""Landed (raw) fund tables with declared schemas.

Every landed table is read with a declared column list. A missing required
column raises instead of silently producing NULLs, and columns are cast to
the declared types so downstream plans never depend on file-level inference.
Only the footer of each file is touched to validate the schema; the data is
read lazily, so Catalyst still prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.session import materialize

S, L, D, I, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(),
                  T.TimestampType())

#: Declared column types of each landed table, in landing order.
RAW_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "fund_master": [
        ("amfi_code", L), ("fund_house", S), ("scheme_name", S), ("category", S),
        ("sub_category", S), ("plan", S), ("launch_date", S), ("benchmark", S),
        ("expense_ratio_pct", D), ("exit_load_pct", D), ("min_sip_amount", D),
        ("min_lumpsum_amount", D), ("fund_manager", S), ("risk_category", S),
        ("sebi_category_code", S), ("ingest_seq", L),
    ],
    "nav_history": [("amfi_code", L), ("date", S), ("nav", D), ("ingest_seq", L)],
    "investor_transactions": [
        ("investor_id", S), ("transaction_date", S), ("amfi_code", L),
        ("transaction_type", S), ("amount_inr", D), ("state", S), ("city", S),
        ("city_tier", S), ("age_group", S), ("gender", S), ("annual_income_lakh", D),
        ("payment_mode", S), ("kyc_status", S),
    ],
    "scheme_performance": [
        ("amfi_code", L), ("scheme_name", S), ("fund_house", S), ("category", S),
        ("plan", S), ("return_1yr_pct", D), ("return_3yr_pct", D), ("return_5yr_pct", D),
        ("benchmark_3yr_pct", D), ("alpha", D), ("beta", D), ("sharpe_ratio", D),
        ("sortino_ratio", D), ("std_dev_ann_pct", D), ("max_drawdown_pct", D),
        ("aum_crore", D), ("expense_ratio_pct", D), ("morningstar_rating", I),
        ("risk_grade", S), ("ingest_seq", L),
    ],
    "portfolio_holdings": [
        ("amfi_code", L), ("stock_symbol", S), ("stock_name", S), ("sector", S),
        ("weight_pct", D), ("market_value_cr", D), ("current_price_inr", D),
        ("portfolio_date", S),
    ],
    "nav_feed": [
        ("fetch_id", L), ("amfi_code", L), ("fetched_at", TS), ("http_status", I),
        ("attempts", I), ("body", S),
    ],
    "benchmark_indices": [
        ("date", S), ("index_name", S), ("close_value", D), ("ingest_seq", L),
    ],
    "aum_by_fund_house": [
        ("date", S), ("fund_house", S), ("aum_lakh_crore", D), ("aum_crore", D),
        ("num_schemes", I), ("ingest_seq", L),
    ],
    "monthly_sip_inflows": [
        ("month", S), ("sip_inflow_crore", D), ("active_sip_accounts_crore", D),
        ("new_sip_accounts_lakh", D), ("sip_aum_lakh_crore", D), ("yoy_growth_pct", D),
        ("ingest_seq", L),
    ],
    "category_inflows": [
        ("month", S), ("category", S), ("net_inflow_crore", D), ("ingest_seq", L),
    ],
    "industry_folio_count": [
        ("month", S), ("total_folios_crore", D), ("equity_folios_crore", D),
        ("debt_folios_crore", D), ("hybrid_folios_crore", D), ("others_folios_crore", D),
        ("ingest_seq", L),
    ],
}

#: The ten datasets the cleaning job consumes (the feed is handled separately).
CLEANED_DATASETS = [
    "fund_master", "nav_history", "aum_by_fund_house", "monthly_sip_inflows",
    "category_inflows", "industry_folio_count", "scheme_performance",
    "investor_transactions", "portfolio_holdings", "benchmark_indices",
]


class MissingColumnError(ValueError):
    """A landed table lacks a column its declared schema requires."""


def struct_type(name: str) -> T.StructType:
    """The declared schema of landed table ``name`` as a StructType."""
    return T.StructType([T.StructField(c, t, True) for c, t in RAW_SCHEMAS[name]])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and cast to it."""
    declared = RAW_SCHEMAS[name]
    missing = [c for c, _ in declared if c not in df.columns]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks required columns {missing}")
    return df.select([_no_nan(F.col(c).cast(t), t).alias(c) for c, t in declared])


def _no_nan(c: Column, kind: T.DataType) -> Column:
    """NaN stands for a missing number."""
    return F.when(~F.isnan(c), c) if isinstance(kind, T.DoubleType) else c


def table_path(data_dir: str, name: str) -> str:
    """Location of landed table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table path exists, checked through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files rather than one file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir``, as Parquet or else as CSV, with its declared schema."""
    path = table_path(data_dir, name)
    if not table_exists(spark, path) and table_exists(spark, csv := path.removesuffix(".parquet") + ".csv"):
        return conform(read_raw_csv(spark, csv, name), name)
    return conform(spark.read.parquet(path), name)


class Landed:
    """Lazy accessor for the landed tables of one data folder.

    ``Landed(spark, path).nav_history`` reads (once) and conforms that table.
    Tables can also be injected directly, which is how tests feed hand-made
    rows through the same plans.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._tables = {k: conform(v, k) for k, v in (tables or {}).items()}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.data_dir is None:
                raise KeyError(f"no landed table {name!r}")
            self._tables[name] = read_landed(self.spark, self.data_dir, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        raise AttributeError(name)


#: Text tokens read as missing values in landed CSV files (the usual data-frame
#: library defaults): empty text, #N/A, #N/A N/A, #NA, -1.#IND, -1.#QNAN, -NaN,
#: -nan, 1.#IND, 1.#QNAN, <NA>, N/A, NA, NULL, NaN, None, n/a, nan, null.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


_LANDED_AT = "_landed_at"


def to_number(c, integer: bool = False):
    """Lenient text -> number: junk and NaN become NULL; integers go through double, so
    '12.0' is 12 while '12.5' is NULL for an integer column."""
    text = F.trim(c)
    as_double = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    as_double = F.when(~F.isnan(as_double), as_double)
    if not integer:
        return as_double
    return F.when(as_double == F.floor(as_double), as_double.cast("long"))


def _csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """The text fields of a headered CSV file or folder.

    Spark splits a file among tasks only if each line is a row. A line with an odd number of quotes opens or
    closes a field that spans lines, and only files with such lines are read whole, by one task each.
    """
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.bool_or(quotes % 2 == 1).alias("spans")).collect()
    reader = partial(spark.read.csv, header=True, inferSchema=False, escape='"')
    kinds = {r.spans for r in files}
    if len(kinds) < 2:
        return reader(path, multiLine=True in kinds)
    parts = [reader([unquote(r.file) for r in files if r.spans == spans], multiLine=spans).select("*", F.col("_metadata").alias("_metadata"))
             for spans in (False, True)]
    return parts[0].unionByName(parts[1])


def _numbered_in_file_order(raw: DataFrame) -> DataFrame:
    """Number the rows of files from 1 on by file name and position, in the column ``_LANDED_AT``.

    Rows are stored as they are read, numbered within their task. Each block of a file lies in one task, so only
    the blocks are put in order, and no row is sorted or shuffled.
    """
    block = ["_file", "_block"]
    stored = materialize(raw.withColumns({
        "_file": F.col("_metadata.file_path"), "_block": F.col("_metadata.file_block_start"),
        "_row": F.monotonically_increasing_id()}).drop("_metadata"), "landed_rows")
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    offsets = (stored.groupBy(*block).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
               .select(*block, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset")))
    return stored.join(F.broadcast(offsets), block).withColumn(_LANDED_AT, F.col("_row") + F.col("_offset"))


def read_raw_csv(spark: SparkSession, path: str, name: str, number_rows: bool = False) -> DataFrame:
    """Read a landed headered CSV for table ``name`` with its declared schema.

    Every field is read as text; the missing-value tokens become NULL; numeric
    columns are parsed leniently (junk -> NULL). Quoted fields may hold commas, doubled
    quotes and line breaks.
    When the files carry no ``ingest_seq`` column, one is derived from the landing order (file,
    then row) for tables that declare it, and with ``number_rows`` for all.
    """
    raw = _csv_rows(spark, path)
    missing = [c for c, _ in RAW_SCHEMAS[name] if c not in raw.columns and c != "ingest_seq"]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks required columns {missing}")
    cols = []
    declared = list(RAW_SCHEMAS[name])
    if number_rows and ("ingest_seq", L) not in declared:
        declared.append(("ingest_seq", L))
    if "ingest_seq" not in raw.columns and ("ingest_seq", L) in declared:
        raw = _numbered_in_file_order(raw.select(*[c for c, _ in declared if c in raw.columns], "_metadata"))
    for c, t in declared:
        if c not in raw.columns:
            cols.append(F.col(_LANDED_AT).alias(c))
            continue
        text = F.when(~F.col(c).isin(*NA_TOKENS), F.col(c))
        if isinstance(t, T.StringType):
            cols.append(text.alias(c))
        elif isinstance(t, (T.LongType, T.IntegerType)):
            cols.append(to_number(text, integer=True).cast(t).alias(c))
        elif isinstance(t, T.DoubleType):
            cols.append(to_number(text).alias(c))
        else:
            cols.append(text.cast(t).alias(c))
    return raw.select(*cols)


def import_csv_datasets(spark: SparkSession, csv_dir: str, location: str) -> DataFrame:
    """Import the ten raw datasets from ``<csv_dir>/<name>.csv`` into typed tables under ``location``.

    ``location`` then serves every job as its data folder. Returns what each imported column
    holds: (dataset, column_name, table_rows, null_count, distinct_values). A missing required
    column fails the import.
    """
    parts = []
    for name in CLEANED_DATASETS:
        read_raw_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name, number_rows=True).write.mode(
            "errorifexists").parquet(table_path(location, name))
        parts.append(_column_contents(spark.read.parquet(table_path(location, name)), name))
    return reduce(DataFrame.unionByName, parts)


def _column_contents(table: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs and distinct values per column; 0.0 and -0.0 are one value."""
    columns = [f for f in table.schema.fields if f.name != "ingest_seq"]
    texts = [(F.col(f.name) + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).cast("string") for f in columns]
    cells = table.select(F.posexplode(F.array(*texts)).alias("at", "value"))
    # Values are counted before their columns, so that neither a common value nor a column meets in one task.
    found = (cells.groupBy("at", "value").agg(F.count("*").alias("n")).groupBy("at").agg(
        F.sum("n").alias("table_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_values")))
    names = table.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(columns)], "at int, column_name string")
    return names.join(found, "at", "left").select(
        F.lit(name).alias("dataset"), "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                       for c in ("table_rows", "null_count", "distinct_values")])


def read_clean(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a cleaned dataset written by the cleaning job with its declared, typed schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("nullValue", "").option("dateFormat", "yyyy-MM-dd").csv(path)
    return reader.format(fmt).load(path)
