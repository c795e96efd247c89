"""Links between the ledger tables: missing and unknown keys, checked before anything joins on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Child table and column, and the parent table and key it refers to.
LINKS = (
    ("purchase_orders", "vendor_id", "vendor_master", "vendor_id"),
    ("vendor_invoices", "vendor_id", "vendor_master", "vendor_id"),
    ("goods_receipts", "po_id", "purchase_orders", "po_id"),
    ("vendor_invoices", "po_id", "purchase_orders", "po_id"),
    ("purchase_orders", "requested_by", "erp_users", "user_id"),
    ("purchase_orders", "approved_by", "erp_users", "user_id"),
    ("goods_receipts", "received_by", "erp_users", "user_id"),
    ("vendor_invoices", "entered_by", "erp_users", "user_id"),
    ("journal_entries", "created_by", "erp_users", "user_id"),
    ("journal_entries", "approved_by", "erp_users", "user_id"),
)


def key_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Per link: rows of the child table, null keys, rows whose key the parent lacks, and such keys.

    Rows are counted per distinct key first, so a key that most rows share is one row in the join.
    """
    out = None
    for child, column, parent, key in LINKS:
        keys = tables[child].groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n"))
        known = tables[parent].select(F.col(key).alias("key")).distinct().withColumn("known", F.lit(True))
        orphan = F.col("key").isNotNull() & F.col("known").isNull()
        link = keys.join(known, "key", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_count"),
            F.count_if(orphan).alias("orphan_keys"),
        )
        names = [F.lit(v).alias(n) for n, v in (("child_table", child), ("child_column", column), ("parent_table", parent))]
        link = link.select(*names, "row_count", "null_count", "orphan_count", "orphan_keys")
        out = link if out is None else out.unionByName(link)
    return out


# Reference SQL (DuckDB) over views named like the input tables; tests compare the operator with it.

KEY_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
    count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count,
    count(*) FILTER ({column} NOT IN (SELECT {key} FROM {parent})) AS orphan_count,
    count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {parent})) AS orphan_keys
    FROM {child}"""
    for child, column, parent, key in LINKS
)
