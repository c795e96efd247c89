"""Keeping the silver awards current as new award pages land.

The silver table lives in two partitioned folders under one root:

- ``rows/batch_id=<k>``: the clean rows that batch k added, none of them already present;
- ``pages/batch_id=<k>``: the page files batch k processed.

A run takes the pages not yet listed, cleans them, removes rows the table already holds (matched
on every column, nulls matching nulls) and writes batch k's rows, then its page list.
Each folder is replaced whole, so a run that stops anywhere is simply run again: batch k is
recomputed against batches before k and replaces any partial output. A page processed twice, or
a page whose awards are already present, adds nothing. The union of all row batches equals
``clean_awards`` over every page landed so far.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcheck.operators.cleaning import SILVER_COLUMNS, SILVER_SCHEMA, clean_awards
from spendcheck.sources.award_pages import flatten_award_pages
from spendcheck.sources.tables import materialize


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def silver_table(spark: SparkSession, root: str) -> DataFrame:
    """The incrementally kept silver awards (every batch)."""
    rows = _read_or_none(spark, f"{root}/rows")
    if rows is None:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return rows.select(*SILVER_COLUMNS)


def merge_new_pages(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Add the clean awards of every page in ``pages`` not yet processed; return the silver table."""
    done = _read_or_none(spark, f"{root}/pages")
    batch = 0
    if done is not None:
        last = done.agg(F.max("batch_id")).first()[0]
        batch = 0 if last is None else int(last) + 1
    fresh = pages if done is None else pages.join(done.select("file_name"), "file_name", "left_anti")
    if fresh.isEmpty():
        return silver_table(spark, root)
    rows = materialize(clean_awards(flatten_award_pages(fresh)))
    held = _read_or_none(spark, f"{root}/rows")
    if held is not None:
        held = held.filter(F.col("batch_id") < batch).select(*SILVER_COLUMNS)
        # The stored rows that reappear in this batch.
        seen = held.join(rows, [held[c].eqNullSafe(rows[c]) for c in SILVER_COLUMNS], "left_semi")
        rows = rows.join(seen, [rows[c].eqNullSafe(seen[c]) for c in SILVER_COLUMNS], "left_anti")
    rows.write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch}")
    fresh.select("file_name", "landed_at").write.mode("overwrite").parquet(f"{root}/pages/batch_id={batch}")
    return silver_table(spark, root)
