"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "award_pages",
    "award_actions",
    "vendor_master",
    "erp_users",
    "purchase_orders",
    "goods_receipts",
    "vendor_invoices",
    "journal_entries",
)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def run_sql(tables_dir: str, sql: str):
    """Rows and column names of a DuckDB query over views named like the tables."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, f"{decimal.Decimal(v):.6f}")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, f"{decimal.Decimal(repr(round(v, 6))):.6f}")
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_cols, spark_rows, sql_cols, sql_rows, limit: int = 5) -> str:
    """An empty string when both results hold the same rows (as multisets), else a short report."""
    if list(spark_cols) != list(sql_cols):
        return f"columns differ: {spark_cols} vs {sql_cols}"
    a, b = normalized(spark_rows), normalized(sql_rows)
    if a == b:
        return ""
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only sql: {only_b}"
