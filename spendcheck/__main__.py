"""Command line: run the whole audit, or one job, over a folder of input tables.

    python -m spendcheck run-audit --tables /data/audit --out /lake/spendcheck
    python -m spendcheck job vendor_concentration --tables /data/audit --show 20
    python -m spendcheck list

On a cluster, submit the same module with spark-submit; the session then comes from the cluster's
configuration (master, executors, warehouse and checkpoint folders).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from spendcheck.plans import audit, findings, jobs, reports

REPORT_JOBS = {
    "executive_summary": reports.executive_summary_job,
    "findings_by_category": reports.findings_by_category_job,
    "new_findings": findings.new_findings_job,
    "findings_register": findings.findings_register_job,
    "threshold_sweep": findings.threshold_sweep_job,
    "award_case_files": findings.award_case_files_job,
    "published_table_profile": audit.published_table_profile,
}


def available_jobs() -> dict:
    found = {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }
    found.update(REPORT_JOBS)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spendcheck", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-audit", help="write bronze, silver and gold tables")
    run.add_argument("--tables", required=True, help="folder with <table>.parquet inputs")
    run.add_argument("--out", help="output root (default: the warehouse's spendcheck folder)")
    one = sub.add_parser("job", help="run one job and show its result")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in available_jobs():
            print(name)
        return
    spark = SparkSession.builder.appName("spendcheck").getOrCreate()
    if args.command == "run-audit":
        audit.run_audit(spark, args.tables, args.out).show(truncate=False)
    else:
        available_jobs()[args.name](spark, args.tables).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
