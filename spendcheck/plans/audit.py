"""The whole audit run: bronze, silver and the six gold tables, in dependency order.

Each layer is written and then read back, so the next layer starts from stored tables: a lost
executor costs at most the step it was running, and a rerun (or a run resumed after a stop)
replaces every table whole, leaving the same tables a single clean run leaves.

Tables that do not depend on each other are written as concurrent Spark jobs, in three waves:
bronze awards and the silver ledger; then silver awards and the ledger gold tables; then the award
gold tables. The cluster then works on several small tables at once instead of one at a time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from spendcheck.operators import benford, cleaning, concentration, duplicates, duties, matching, timing
from spendcheck.plans import jobs
from spendcheck.sources.tables import (
    LEDGER_TABLES,
    current_path,
    publish_table,
    read_table,
    table_profile,
    table_row_counts,
    write_table,
)

# The stored tables of the queries; the silver ledger tables are stored under their own names.
TABLE_NAMES = {
    "land_award_pages": jobs.BRONZE_AWARDS,
    "clean_awards": jobs.SILVER_AWARDS,
    "vendor_concentration": jobs.GOLD_VENDOR_CONCENTRATION,
    "duplicate_awards": jobs.GOLD_DUPLICATE_AWARDS,
    "timing_risk": jobs.GOLD_TIMING_RISK,
    "benford_analysis": jobs.GOLD_BENFORD_ANALYSIS,
    "sod_conflicts": jobs.GOLD_SOD_CONFLICTS,
    "match_exceptions": jobs.GOLD_MATCH_EXCEPTIONS,
}

# Concurrent table writes per wave.
PARALLEL_WRITES = 4


def _write_wave(
    steps: dict[str, tuple[Callable[[], DataFrame], str]], root: str | None, fmt: str
) -> dict[str, DataFrame]:
    """Build and write each step's table (step name -> (plan builder, table name)) concurrently."""

    def run(item):
        name, (build, table) = item
        return name, write_table(build(), table, root=root, fmt=fmt)

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        return dict(pool.map(run, steps.items()))


def run_audit(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, fmt: str = "parquet", database: str | None = None
) -> DataFrame:
    """Write every layer table and return one row per table: its query name and row count.

    With ``database`` the tables are then published under these names in the session's catalog.
    """
    written = write_layers(spark, tables_dir, output_root, fmt)
    if database:
        publish_layers(spark, database, list(written), output_root, fmt)
    return table_row_counts(written)


def publish_layers(
    spark: SparkSession, database: str, names: list[str], output_root: str | None = None, fmt: str = "parquet"
) -> None:
    """Publish the newest complete version of the named layer tables in ``database``.

    All files are complete before the first name changes, so a run that stops while it computes leaves
    the earlier tables in place.
    """
    paths = {name: current_path(spark, TABLE_NAMES.get(name, name), output_root) for name in names}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, path in paths.items():
        publish_table(spark, f"{database}.{name}", path, fmt)


def published_table_profile(
    spark: SparkSession, tables_dir: str, database: str = "spendcheck", fmt: str = "parquet"
) -> DataFrame:
    """Publish every layer of the audit, then count the rows and nulls of each column, reading by name alone."""
    names = list(write_layers(spark, tables_dir, None, fmt))
    publish_layers(spark, database, names, None, fmt)
    return table_profile({name: spark.table(f"{database}.{name}") for name in names})


def write_layers(spark: SparkSession, tables_dir: str, output_root: str | None, fmt: str) -> dict[str, DataFrame]:
    """Write every layer table; returns them by query name, in dependency order, as read back."""
    ledger = cleaning.promote_ledger({n: read_table(spark, tables_dir, n) for n in LEDGER_TABLES})

    first = {
        "land_award_pages": (lambda: jobs.bronze_awards(spark, tables_dir), jobs.BRONZE_AWARDS),
        **{name: ((lambda df=df: df), name) for name, df in ledger.items()},
    }
    written = _write_wave(first, output_root, fmt)

    journal = written["silver_journal_entries"]
    second = {
        "clean_awards": (lambda: cleaning.clean_awards(written["land_award_pages"]), jobs.SILVER_AWARDS),
        "benford_analysis": (lambda: benford.benford_analysis(journal), jobs.GOLD_BENFORD_ANALYSIS),
        "sod_conflicts": (lambda: duties.sod_conflicts(journal), jobs.GOLD_SOD_CONFLICTS),
        "match_exceptions": (
            lambda: matching.match_exceptions(
                matching.three_way_match(
                    written["silver_purchase_orders"],
                    written["silver_goods_receipts"],
                    written["silver_vendor_invoices"],
                )
            ),
            jobs.GOLD_MATCH_EXCEPTIONS,
        ),
    }
    written.update(_write_wave(second, output_root, fmt))

    silver = written["clean_awards"]
    third = {
        "vendor_concentration": (
            lambda: concentration.vendor_concentration(silver),
            jobs.GOLD_VENDOR_CONCENTRATION,
        ),
        "duplicate_awards": (
            lambda: duplicates.duplicate_awards(duplicates.previous_award(silver)),
            jobs.GOLD_DUPLICATE_AWARDS,
        ),
        "timing_risk": (lambda: timing.timing_risk(silver), jobs.GOLD_TIMING_RISK),
    }
    written.update(_write_wave(third, output_root, fmt))

    order = ["land_award_pages", "clean_awards", *ledger, "vendor_concentration", "duplicate_awards",
             "timing_risk", "benford_analysis", "sod_conflicts", "match_exceptions"]
    return {name: written[name] for name in order}
