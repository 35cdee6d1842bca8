"""Command line: run one named job over a folder of landed tables, or SQL over a loaded warehouse.

    python -m fundlake <job> <data_dir> [--store <folder>] [--out <folder>] [--master local[8]]
    python -m fundlake sql <warehouse> --query "SELECT ..."

Without ``--out`` the first rows are printed; with it the full result is
written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from fundlake import jobs
from fundlake.plans.warehouse import open_warehouse
from fundlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. fund_scorecard, or sql")
    parser.add_argument("data_dir", help="folder of landed tables; for sql, the location of a loaded warehouse")
    parser.add_argument("--store", help="lasting location of what the job keeps: a warehouse, a NAV store or a stream")
    parser.add_argument("--query", help="the statement that sql runs")
    parser.add_argument("--out", help="new folder to write the result to (Parquet)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    if (args.job == "sql") != bool(args.query):
        parser.error("sql and --query belong together")
    job = getattr(jobs, args.job, None)
    if args.job != "sql" and (args.job.startswith("_") or not inspect.isfunction(job) or job.__module__ != jobs.__name__):
        parser.error(f"unknown job {args.job!r}")
    if args.store and (args.job == "sql" or "store" not in inspect.signature(job).parameters):
        parser.error(f"{args.job} keeps nothing, so it takes no --store")
    spark = build_session(args.master)
    if args.job == "sql":
        open_warehouse(spark, args.data_dir.rstrip("/"))
        result = spark.sql(args.query)
    else:
        result = job(spark, args.data_dir, **({"store": args.store} if args.store else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
