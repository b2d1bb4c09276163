"""Command line: run a report, or a job that writes tables.

    python -m loantape <report> <base_dir> [--tape PATH] [--out PATH] [--show N]
    python -m loantape <job> <base_dir> --out PATH

Without ``--out`` the first N rows of a report are printed; with it the report is written as
Parquet (partitioned by deal and period when it has those columns).  ``--tape`` takes the tape
from a stored table instead of building it from the staged records.

Jobs: ``monthly-run`` brings a folder of tables up to date (staging, tape, reports),
``ingest`` parses XML documents into staging rows, ``build-tape`` types all staged records,
``merge`` merges them into a stored tape, ``publish`` writes every report.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from loantape import batch, jobs, monthly
from loantape.plans.reports import TAPE_REPORTS
from loantape.sources import sinks, tables

REPORTS = sorted(
    name for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and name not in {"mapping", "mapped_source_fields"}
)

JOBS = {
    "monthly-run": monthly.run_cycle,
    "ingest": lambda spark, base, out: batch.ingest_filings(spark, base, f"{out}/staging", f"{out}/malformed"),
    "build-tape": lambda spark, base, out: batch.build_curated_tape(spark, tables.loan_records(spark, base), jobs.mapping(spark, base), out),
    "merge": lambda spark, base, out: batch.merge_records(spark, tables.loan_records(spark, base), jobs.mapping(spark, base), out),
    "publish": batch.write_reports,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loantape", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("task", choices=[*JOBS, *REPORTS], metavar="task")
    parser.add_argument("base_dir")
    parser.add_argument("--tape")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.task in JOBS and not args.out:
        parser.error(f"{args.task} needs --out")
    if args.tape and args.task not in TAPE_REPORTS:
        parser.error(f"{args.task} does not read a stored tape; these do: {', '.join(TAPE_REPORTS)}")
    spark = SparkSession.builder.appName(f"loantape-{args.task}").getOrCreate()
    if args.task in JOBS:
        JOBS[args.task](spark, args.base_dir, args.out)
        return
    df = TAPE_REPORTS[args.task](tables.read_pools(spark, args.tape)) if args.tape else getattr(jobs, args.task)(spark, args.base_dir)
    if not args.out:
        df.show(args.show, truncate=False)
    elif {"deal_id", "reporting_period"} <= set(df.columns):
        sinks.write_partitioned(df, args.out)
    else:
        sinks.write_parquet(df, args.out)


if __name__ == "__main__":
    main()
