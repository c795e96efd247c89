"""Purchase orders against everything delivered and billed for them, and who handled each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.money import MONEY, to_money


def _per_order(documents: DataFrame, amount: str, date: str, total: str, first: str) -> DataFrame:
    summed = F.sum(to_money(amount)).cast(MONEY).alias(total)
    return documents.groupBy("po_id").agg(summed, F.min(date).alias(first))


def order_settlement(orders: DataFrame, receipts: DataFrame, invoices: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Per order the sums of its receipts and invoices, whether all three amounts agree within
    ``tolerance``, and whether it was billed before anything had arrived.

    Partial deliveries, split bills and credit memos balance out. Repeated order rows are copies.
    """
    ordered = orders.select("po_id", "vendor_id", to_money("po_amount").alias("ordered_amount")).dropDuplicates(["po_id"])
    joined = ordered.join(_per_order(receipts, "gr_amount", "gr_date", "received_amount", "first_receipt"), "po_id", "left")
    joined = joined.join(_per_order(invoices, "invoice_amount", "invoice_date", "invoiced_amount", "first_invoice"), "po_id", "left")
    amounts = ["ordered_amount", "received_amount", "invoiced_amount"]
    complete = F.col(amounts[0]).isNotNull() & F.col(amounts[1]).isNotNull() & F.col(amounts[2]).isNotNull()
    agree = F.greatest(*amounts) - F.least(*amounts) <= F.lit(tolerance).cast("decimal(18,4)")
    early = F.col("first_invoice").isNotNull() & F.coalesce(F.col("first_receipt") > F.col("first_invoice"), F.lit(True))
    return joined.select("po_id", "vendor_id", *amounts, "first_receipt", "first_invoice", (complete & agree).alias("settled"), early.alias("billed_early"))


DUTIES = ("requested", "approved", "received", "invoiced")


def procurement_duty_conflicts(orders: DataFrame, receipts: DataFrame, invoices: DataFrame, users: DataFrame) -> DataFrame:
    """Orders on which one person holds at least two of the duties requesting, approving, receiving
    and entering the invoice, with the person's name and role where known."""
    orders = orders.dropDuplicates(["po_id"])
    sources = ((orders, "requested_by"), (orders, "approved_by"), (receipts, "received_by"), (invoices, "entered_by"))
    held = None
    for duty, (table, column) in zip(DUTIES, sources, strict=True):
        part = table.where(F.col("po_id").isNotNull() & F.col(column).isNotNull())
        part = part.select("po_id", F.col(column).alias("user_id"), *[F.lit(d == duty).alias(d) for d in DUTIES])
        held = part if held is None else held.unionByName(part)
    held = held.groupBy("po_id", "user_id").agg(*[F.bool_or(d).alias(d) for d in DUTIES])
    held = held.withColumn("duty_count", sum((F.col(d).cast("int") for d in DUTIES), F.lit(0))).where("duty_count >= 2")
    priced = held.join(orders.select("po_id", to_money("po_amount").alias("po_amount")), "po_id")
    named = priced.join(users.select("user_id", "user_name", "role"), "user_id", "left")
    return named.select("po_id", "user_id", "user_name", "role", "po_amount", *DUTIES, "duty_count")


# Reference SQL (DuckDB) over views named like the input tables; tests compare the operators with it.

ORDER_SETTLEMENT_SQL = """
WITH o AS (SELECT DISTINCT po_id, vendor_id, CAST(po_amount AS DECIMAL(18,2)) AS ordered_amount FROM purchase_orders),
r AS (SELECT po_id, CAST(sum(CAST(gr_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS received_amount,
      min(gr_date) AS first_receipt FROM goods_receipts GROUP BY po_id),
i AS (SELECT po_id, CAST(sum(CAST(invoice_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS invoiced_amount,
      min(invoice_date) AS first_invoice FROM vendor_invoices GROUP BY po_id)
SELECT po_id, vendor_id, ordered_amount, received_amount, invoiced_amount, first_receipt, first_invoice,
  coalesce(abs(ordered_amount - received_amount) <= 0.01 AND abs(ordered_amount - invoiced_amount) <= 0.01
    AND abs(received_amount - invoiced_amount) <= 0.01, false) AS settled,
  first_invoice IS NOT NULL AND (first_receipt IS NULL OR first_receipt > first_invoice) AS billed_early
FROM o LEFT JOIN r USING (po_id) LEFT JOIN i USING (po_id)
"""

PROCUREMENT_DUTY_CONFLICTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
people AS (SELECT po_id, requested_by AS user_id FROM o UNION SELECT po_id, approved_by FROM o
  UNION SELECT po_id, received_by FROM goods_receipts UNION SELECT po_id, entered_by FROM vendor_invoices),
duties AS (SELECT po_id, user_id, CAST(po_amount AS DECIMAL(18,2)) AS po_amount,
  coalesce(requested_by = user_id, false) AS requested, coalesce(approved_by = user_id, false) AS approved,
  (po_id, user_id) IN (SELECT (po_id, received_by) FROM goods_receipts WHERE po_id IS NOT NULL AND received_by IS NOT NULL) AS received,
  (po_id, user_id) IN (SELECT (po_id, entered_by) FROM vendor_invoices WHERE po_id IS NOT NULL AND entered_by IS NOT NULL) AS invoiced
  FROM people JOIN o USING (po_id) WHERE user_id IS NOT NULL)
SELECT po_id, user_id, user_name, role, po_amount, requested, approved, received, invoiced,
  CAST(requested AS INT) + CAST(approved AS INT) + CAST(received AS INT) + CAST(invoiced AS INT) AS duty_count
FROM duties LEFT JOIN erp_users USING (user_id)
WHERE CAST(requested AS INT) + CAST(approved AS INT) + CAST(received AS INT) + CAST(invoiced AS INT) >= 2
"""
