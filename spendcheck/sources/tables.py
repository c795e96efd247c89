"""Reading the input tables and writing result tables.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` per table, read under fixed
schemas so a drifting file fails loudly instead of changing a type downstream. Results are written
as Parquet under an output root, a new version with each run; the root defaults to a ``spendcheck``
folder in the session's warehouse, which a cluster places on shared storage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcheck.sources.award_pages import PAGE_SCHEMA
from spendcheck.sources.award_responses import RESPONSE_SCHEMA

LEDGER_TABLES = (
    "vendor_master",
    "erp_users",
    "purchase_orders",
    "goods_receipts",
    "vendor_invoices",
    "journal_entries",
)
INPUT_TABLES = ("award_pages",) + LEDGER_TABLES

SCHEMAS = {
    "award_responses": RESPONSE_SCHEMA,
    "award_pages": PAGE_SCHEMA,
    "award_actions": "action_id bigint, award_id string, action_date timestamp_ntz, action_type string",
    "vendor_master": (
        "vendor_id bigint, vendor_name string, country string, category string, "
        "is_high_risk_flag boolean, baseline_risk_score double"
    ),
    "erp_users": "user_id bigint, user_name string, role string, department string",
    "purchase_orders": (
        "po_id bigint, vendor_id bigint, po_date timestamp_ntz, po_amount double, "
        "requested_by bigint, approved_by bigint"
    ),
    "goods_receipts": (
        "gr_id bigint, po_id bigint, gr_date timestamp_ntz, gr_amount double, received_by bigint"
    ),
    "vendor_invoices": (
        "invoice_id bigint, po_id bigint, vendor_id bigint, invoice_date timestamp_ntz, "
        "invoice_amount double, entered_by bigint"
    ),
    "journal_entries": (
        "je_id bigint, je_datetime timestamp_ntz, account string, amount double, "
        "created_by bigint, approved_by bigint, source string, description string"
    ),
}

OUTPUT_DIR_CONF = "spendcheck.output.dir"
_VERSION = "v"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table under its fixed schema (unknown names are read as stored)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def output_root(spark: SparkSession) -> str:
    """Where result tables go: ``spendcheck.output.dir`` if set, else the warehouse's spendcheck folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/spendcheck"


def write_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    catalog: bool = False,
) -> DataFrame:
    """Write a new version of the result table ``name`` and return it as read back from storage.

    Versions lie side by side under the table's folder, so a result handed out before stays
    readable and a run that stops leaves the last complete version in place; ``current_table``
    reads that one. Reading the table back cuts the lineage, so later steps start from stored data
    rather than recomputing this one. With
    ``catalog`` the table is a managed table of the session's catalog (``name`` may carry a
    database), written with ``saveAsTable``; otherwise a folder under ``root``.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if catalog:
        writer.saveAsTable(name)
        return spark.table(name)
    path = f"{root or output_root(spark)}/{name}/{_VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer.save(path)
    return spark.read.format(fmt).load(path)


def current_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The folder of the newest complete version of a result table that ``write_table`` wrote as files."""
    # Spark's committer leaves _SUCCESS in a folder once all of a write's files are there.
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root or output_root(spark)}/{name}/{_VERSION}*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    complete = sorted(str(f.getPath().getParent()) for f in files.globStatus(pattern) or [])
    if not complete:
        raise FileNotFoundError(f"no complete version of {name}")
    return complete[-1]


def current_table(spark: SparkSession, name: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of a result table that ``write_table`` wrote as files."""
    return spark.read.format(fmt).load(current_path(spark, name, root))


def publish_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Let the catalog's table ``name`` (database.table) show the complete files at ``path``.

    The table is external: a new version takes over by a change of its location, so readers find either
    version whole, and the files of earlier ones stay. Where the columns differ from those of the version
    before, the table is registered anew.
    """
    found = spark.read.format(fmt).load(path)
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == found.schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=found.schema)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_count, null_count) of every column, each table read once."""
    out = None
    for name, df in tables.items():
        counts = df.agg(F.count("*").alias("rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
        columns = [F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
        part = counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)))
        out = part if out is None else out.unionByName(part)
    return out


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table registered in the session's catalog (``database.table`` or ``table``)."""
    return spark.table(name)


def parallelism(spark: SparkSession) -> int:
    """How many tasks the cluster runs at once (the shuffle partition count where the session has
    no Spark context of its own, as with Spark Connect)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, from ``spark.checkpoint.dir``.

    Where none is set, one is chosen under the warehouse, which serves one machine; on a cluster
    that would be a disk of the driver alone, so there the setting is required. A Spark Connect
    session has no context here; its server's configured folder is used.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return spark.conf.get("spark.checkpoint.dir", None)
    if current := sc.getCheckpointDir():
        return current
    target = spark.conf.get("spark.checkpoint.dir", None)
    if not target:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        target = warehouse + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable storage and continue from there.

    Used where two branches of a plan must see the same rows in the same partitions (a sampled
    range sort is not repeatable), and to cut long lineage so a lost executor does not force a
    recomputation from the raw inputs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table, every row counted, as (table_name, row_count)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordered_preview(df: DataFrame, n: int = 10, order_by: Iterable[str] | None = None) -> DataFrame:
    """The first n rows in a stated order: the given columns, then every other column, all ascending
    with nulls first, so the result does not depend on how the table happens to be stored."""
    keys = list(order_by or [])
    rest = [c for c in df.columns if c not in keys]
    order: list[Column] = [F.col(c).asc_nulls_first() for c in keys + rest]
    return df.orderBy(*order).limit(n)


# Reference SQL (DuckDB) over views named like the input tables; tests compare the jobs with it.

TABLE_ROW_COUNTS_SQL = (
    " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in INPUT_TABLES)
    + " UNION ALL SELECT 'awards', CAST(sum(len(results)) AS BIGINT) FROM award_pages"
)

ORDERED_PREVIEW_SQL = """
SELECT * FROM journal_entries
ORDER BY je_id ASC NULLS FIRST, je_datetime ASC NULLS FIRST, account ASC NULLS FIRST,
         amount ASC NULLS FIRST, created_by ASC NULLS FIRST, approved_by ASC NULLS FIRST,
         source ASC NULLS FIRST, description ASC NULLS FIRST
LIMIT 10
"""


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer partitions than that.

    A small landing folder, or one unsplittable file, reads as one or two partitions, and all
    per-row work after it would run in as many tasks. A large input already reads as many
    partitions and is returned untouched, so it never pays for an extra shuffle.
    """
    cores = parallelism(df.sparkSession)
    try:
        narrow = df.rdd.getNumPartitions() < cores
    except Exception:
        return df
    return df.repartition(cores) if narrow else df
