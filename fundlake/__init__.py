"""fundlake: mutual-fund analytics on Apache Spark.

The package cleans landed fund tables, loads a star-schema warehouse,
answers the standard warehouse reports and computes per-fund return and
risk metrics (CAGR, Sharpe, Sortino, alpha/beta, drawdown, tracking error)
that feed a graded scorecard. Every job is a lazy DataFrame plan that runs
unchanged on a laptop or a large cluster.

Sub-packages:

* ``functions``  - Column -> Column expressions (text, dates, rounding, labels).
* ``operators``  - reusable DataFrame -> DataFrame primitives (dedup, windows,
  distributed order statistics, top-k, group statistics).
* ``sources``    - landed-table readers with declared schemas, sinks and the
  NAV feed fetch / parse jobs.
* ``plans``      - the cleaning, warehouse, report, metric, scorecard,
  distribution and quality jobs composed from the primitives.
* ``streaming``  - the incremental NAV feed upsert on Structured Streaming.
* ``jobs``       - one ``(spark, data_dir)`` entry point per named job.
"""

__version__ = "0.1.0"
