"""Landed award API pages: the raw (bronze) source of the award tests.

Each landed page is one row: its file name, the pull (fetch run) it belongs to, when it landed, the
page's awards as a list of structs keyed by the API's spaced field names, and page metadata. The
schema is fixed, so a page that lacks a key gives null for that field instead of a different table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The API's award fields, in the order the request asks for them, with their snake_case names.
AWARD_FIELDS = (
    ("Award ID", "award_id", "string"),
    ("Recipient Name", "recipient_name", "string"),
    ("Start Date", "start_date", "string"),
    ("End Date", "end_date", "string"),
    ("Award Amount", "award_amount", "double"),
    ("Awarding Agency", "awarding_agency", "string"),
    ("Awarding Sub Agency", "awarding_sub_agency", "string"),
    ("Award Type", "award_type", "string"),
    ("Funding Agency", "funding_agency", "string"),
    ("Funding Sub Agency", "funding_sub_agency", "string"),
)

AWARD_STRUCT = "struct<" + ", ".join(f"`{api}`: {t}" for api, _, t in AWARD_FIELDS) + ">"

PAGE_SCHEMA = (
    "file_name string, pull_id string, landed_at timestamp_ntz, "
    f"results array<{AWARD_STRUCT}>, page_metadata struct<page: bigint, hasNext: boolean>"
)

BRONZE_COLUMNS = [name for _, name, _ in AWARD_FIELDS]


def read_award_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed page files under the fixed page schema.

    ``fmt="json"`` reads raw API responses landed one JSON document per file; missing keys are null.
    The file's path and time then say which page it is and when it landed, and its folder names the
    pull. A cut-off or malformed page ends the read with an error instead of losing its awards.
    """
    if fmt != "json":
        return spark.read.schema(PAGE_SCHEMA).format(fmt).load(path)
    body = ", ".join(PAGE_SCHEMA.split(", ", 3)[3:])
    pages = spark.read.schema(body).option("multiLine", True).option("mode", "FAILFAST").json(path)
    return pages.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("pull_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        "results",
        "page_metadata",
    )


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename spaced headers such as ``Award ID`` to ``award_id`` in one projection."""
    mapping = {c: re.sub(r"\s+", "_", c.strip().lower()) for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k != v})


def flatten_award_pages(pages: DataFrame) -> DataFrame:
    """One row per entry of every page's ``results`` list, under the ten snake_case columns.

    A page landed twice contributes its entries twice; an empty list contributes nothing. Values
    are copied unchanged. Page and pull columns are not carried.
    """
    exploded = pages.select(F.inline("results"))
    return snake_case_columns(exploded).select(*BRONZE_COLUMNS)


def page_manifest(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Per landed page: its record count, running total within its pull, ``hasNext``, whether the
    page cap was reached, whether the previous page is missing, and whether the pull stopped early.

    Only the narrow page columns are used; the award lists are dropped first. A pull can hold a
    large share of all pages, so nothing is computed in one window per pull: the running total is
    a range-sorted cumulative sum, a missing previous page is a join on (pull, page - 1), and the
    last page of a pull comes from a per-pull aggregate.
    """
    from spendcheck.operators.ranking import cumulative_sum_within_key

    narrow = pages.select(
        "file_name",
        "pull_id",
        F.col("page_metadata.page").alias("page"),
        F.size("results").cast("int").alias("records"),
        F.col("page_metadata.hasNext").alias("has_next"),
    )
    order = [F.col("page").asc_nulls_first(), F.col("file_name").asc_nulls_first()]
    totals = cumulative_sum_within_key(
        narrow.withColumn("_records", F.col("records").cast("long")), "pull_id", order, "_records", "running_total"
    )
    previous_present = (
        narrow.filter(F.col("page").isNotNull())
        .select("pull_id", (F.col("page") + 1).alias("page"))
        .distinct()
        .withColumn("_has_previous", F.lit(True))
    )
    last_page = narrow.groupBy("pull_id").agg(
        F.max(F.struct(F.col("page"), F.col("file_name"))).alias("_last")
    )
    cap_reached = F.col("page") >= F.lit(max_pages)
    joined = totals.join(previous_present, ["pull_id", "page"], "left").join(last_page, "pull_id", "left")
    return joined.select(
        "file_name",
        "pull_id",
        "page",
        "records",
        "running_total",
        "has_next",
        F.coalesce(cap_reached, F.lit(False)).alias("cap_reached"),
        F.coalesce((F.col("page") > 1) & F.col("_has_previous").isNull(), F.lit(False)).alias("gap_before"),
        F.coalesce(
            (F.col("file_name") == F.col("_last.file_name")) & F.col("has_next") & ~cap_reached,
            F.lit(False),
        ).alias("incomplete"),
    )


# Reference SQL (DuckDB) over a view ``award_pages`` of the landed pages; tests compare the
# Spark operators with it.

BRONZE_AWARDS_SQL = (
    "SELECT "
    + ", ".join(f'r."{api}" AS {name}' for api, name, _ in AWARD_FIELDS)
    + " FROM (SELECT unnest(results) AS r FROM award_pages) AS landed"
)

PAGE_MANIFEST_SQL = """
WITH p AS (
  SELECT file_name, pull_id, page_metadata.page AS page, CAST(len(results) AS INTEGER) AS records,
         page_metadata.hasNext AS has_next
  FROM award_pages
)
SELECT file_name, pull_id, page, records,
       CAST(sum(records) OVER (PARTITION BY pull_id ORDER BY page ASC NULLS FIRST,
            file_name ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_total,
       has_next,
       coalesce(page >= 200, false) AS cap_reached,
       coalesce(page > 1 AND NOT EXISTS (SELECT 1 FROM p q WHERE q.pull_id = p.pull_id
                                         AND q.page = p.page - 1), false) AS gap_before,
       coalesce(row_number() OVER (PARTITION BY pull_id ORDER BY page DESC NULLS LAST,
                file_name DESC NULLS LAST) = 1 AND has_next AND NOT (page >= 200), false)
         AS incomplete
FROM p
"""
