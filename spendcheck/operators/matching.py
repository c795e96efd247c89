"""Three-way match: purchase order against goods receipt against vendor invoice.

An invoice that does not tie to its order, an order never received or never billed, and invoices
with no order at all are classic accounts-payable exceptions. All joins are on ``po_id``, so the
three inputs are each shuffled once on that key and the two joins share the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcheck.functions.money import MONEY, half_up_ratio, sql_half_up_ratio, sql_money, to_money
from spendcheck.operators.ranking import lag_within_key

MATCH_COLUMNS = ["po_id", "po_amount", "gr_amount", "invoice_amount", "invoice_id"]
EXCEPTION_COLUMNS = MATCH_COLUMNS + ["variance_amount", "variance_pct"]


def three_way_match(
    orders: DataFrame,
    receipts: DataFrame,
    invoices: DataFrame,
    order_columns: Iterable[str] = (),
    sum_per_po: bool = False,
) -> DataFrame:
    """Every order row with each receipt and each invoice of its ``po_id`` (or nulls), amounts at
    cents. Two receipts and two invoices give four rows; documents with an unknown or null
    ``po_id`` are absent. ``order_columns`` carries extra order columns, such as ``vendor_id``.

    With ``sum_per_po`` the receipts and the invoices of an order are summed first, so partial
    receipts and split billing compare as totals and every order row appears once; ``invoice_id``
    is then the order's smallest invoice id.
    """
    po = orders.select("po_id", to_money("po_amount").alias("po_amount"), *order_columns)
    gr = receipts.select("po_id", to_money("gr_amount").alias("gr_amount"))
    inv = invoices.select(
        "po_id", to_money("invoice_amount").alias("invoice_amount"), "invoice_id"
    )
    if sum_per_po:
        gr = gr.groupBy("po_id").agg(F.sum("gr_amount").cast(MONEY).alias("gr_amount"))
        inv = inv.groupBy("po_id").agg(
            F.sum("invoice_amount").cast(MONEY).alias("invoice_amount"),
            F.min("invoice_id").alias("invoice_id"),
        )
    return (
        po.join(gr, "po_id", "left")
        .join(inv, "po_id", "left")
        .select(*MATCH_COLUMNS, *order_columns)
    )


def match_exceptions(matched: DataFrame, tolerance: float = 0.01, compare_receipt: bool = False) -> DataFrame:
    """Rows whose invoice differs from the order by more than ``tolerance`` (exact in cents: order
    100 with invoice 100.01 matches; 100.02 and 90 do not). Receipt amounts are compared only with
    ``compare_receipt``: then an invoice that differs from a present receipt is an exception too.

    Adds the signed variance and its percent of the order (half-up, 2 places; null for a zero order).
    """
    tol = F.lit(Decimal(str(tolerance)))
    variance = F.col("invoice_amount") - F.col("po_amount")
    off_order = F.col("po_amount").isNotNull() & (F.abs(variance) > tol)
    condition = off_order
    if compare_receipt:
        off_receipt = F.col("gr_amount").isNotNull() & (
            F.abs(F.col("invoice_amount") - F.col("gr_amount")) > tol
        )
        condition = off_order | off_receipt
    extra = [c for c in matched.columns if c not in MATCH_COLUMNS]
    return (
        matched.filter(F.col("invoice_amount").isNotNull() & F.coalesce(condition, F.lit(False)))
        .withColumn("variance_amount", variance.cast(MONEY))
        .withColumn("variance_pct", half_up_ratio("variance_amount", "po_amount"))
        .select(*EXCEPTION_COLUMNS, *extra)
    )


def missing_receipts(matched: DataFrame) -> DataFrame:
    """Match rows with no receipt amount: never received, or received without an amount."""
    return matched.filter(F.col("gr_amount").isNull())


def missing_invoices(matched: DataFrame) -> DataFrame:
    """Match rows with no invoice amount: never billed, or billed without an amount."""
    return matched.filter(F.col("invoice_amount").isNull())


def match_summary(matched: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders, missing-receipt rows, missing-invoice rows and mismatch rows, in one pass over the
    match. Categories overlap. Every order row appears in the match, so its distinct ``po_id``s are
    the orders'."""
    variance = F.abs(F.col("invoice_amount") - F.col("po_amount"))
    mismatch = (
        F.col("invoice_amount").isNotNull()
        & F.col("po_amount").isNotNull()
        & (variance > F.lit(Decimal(str(tolerance))))
    )
    return matched.agg(
        F.count_distinct("po_id").cast("long").alias("total_pos"),
        F.count_if(F.col("gr_amount").isNull()).cast("long").alias("missing_receipt_rows"),
        F.count_if(F.col("invoice_amount").isNull()).cast("long").alias("missing_invoice_rows"),
        F.count_if(mismatch).cast("long").alias("mismatch_rows"),
    )


def top_mismatches(exceptions: DataFrame, k: int = 15) -> DataFrame:
    """The k largest signed variances (underbilling sorts last); ties by invoice, order, receipt."""
    return exceptions.orderBy(
        F.col("variance_amount").desc(),
        F.col("invoice_id").asc_nulls_first(),
        F.col("po_id").asc_nulls_first(),
        F.col("gr_amount").asc_nulls_first(),
    ).limit(k).select(*EXCEPTION_COLUMNS)


def ghost_vendor_invoices(invoices: DataFrame, orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Invoices with no purchase order (null or unknown ``po_id``) or from a vendor flagged
    high-risk, with both reason flags. A vendor missing from the vendor table is not high-risk.

    Order ids are made distinct before the join, so repeated order rows never multiply invoices.
    Invoices without a ``po_id`` cannot match and skip the join: in a join they would all hash to
    the same task, however many there are.
    """
    po_ids = orders.select("po_id").distinct().withColumn("_has_po", F.lit(True))
    keyed = invoices.filter(F.col("po_id").isNotNull()).join(po_ids, "po_id", "left")
    unkeyed = invoices.filter(F.col("po_id").isNull()).withColumn("_has_po", F.lit(None).cast("boolean"))
    risky = (
        vendors.filter(F.col("is_high_risk_flag"))
        .select("vendor_id")
        .distinct()
        .withColumn("_risky", F.lit(True))
    )
    flagged = (
        keyed.unionByName(unkeyed)
        .join(risky, "vendor_id", "left")
        .withColumns(
            {
                "no_po": F.col("_has_po").isNull(),
                "high_risk_vendor": F.coalesce(F.col("_risky"), F.lit(False)),
            }
        )
    )
    return flagged.filter(F.col("no_po") | F.col("high_risk_vendor")).select(
        "invoice_id",
        "po_id",
        "vendor_id",
        "invoice_date",
        to_money("invoice_amount").alias("invoice_amount"),
        "entered_by",
        "no_po",
        "high_risk_vendor",
    )


def mismatch_by_cause(exceptions_with_vendor: DataFrame, vendors: DataFrame) -> DataFrame:
    """Match exceptions per ordering vendor with its name and category (null when unknown):
    exception count, summed variance and how many are overbilled. Aggregated before the vendor
    lookup."""
    per_vendor = exceptions_with_vendor.groupBy("vendor_id").agg(*_variance_aggs())
    dim = vendors.select("vendor_id", "vendor_name", "category")
    return per_vendor.join(dim, "vendor_id", "left").select(
        "vendor_id", "vendor_name", "category", "mismatch_count", "total_variance", "overbilled_count"
    )


def mismatch_by(exceptions_with_order: DataFrame, vendors: DataFrame, by: str = "category") -> DataFrame:
    """Match exceptions grouped by any cause column: an order column carried into the match (such
    as ``approved_by`` or ``requested_by``) or a vendor column (``category``, ``country``, ...).
    Vendor columns are looked up per exception row from the size-checked vendor table."""
    rows = exceptions_with_order
    if by not in rows.columns:
        dim = vendors.select("vendor_id", by)
        rows = rows.join(dim, "vendor_id", "left")
    return rows.groupBy(by).agg(*_variance_aggs())


def _variance_aggs():
    return [
        F.count(F.lit(1)).cast("long").alias("mismatch_count"),
        F.sum("variance_amount").cast(MONEY).alias("total_variance"),
        F.count_if(F.col("variance_amount") > 0).cast("long").alias("overbilled_count"),
    ]


def overbilling_clusters(
    exceptions: DataFrame, vendors: DataFrame, width: int = 5, min_count: int = 5, factor: float = 2.0
) -> DataFrame:
    """Bands of overbilling rates that hold far more of one cause's invoices than the bands beside them.

    ``exceptions`` carry the order's ``vendor_id`` and ``approved_by``; the causes are the vendor, its
    category and the approver. Invoices are first counted by whole percent, so what follows grows with the
    rates that occur and not with the invoices. A band is reported if it holds at least ``min_count``
    invoices and ``factor`` times those of the ``width`` points on either side, and no band overlapping it
    holds more, or as many from a lower start on.
    """
    categories = vendors.select("vendor_id", "category").distinct()
    billed = exceptions.where("variance_pct > 0").dropDuplicates(["invoice_id"]).join(categories, "vendor_id", "left")
    causes = [("vendor", "vendor_id"), ("category", "category"), ("approver", "approved_by")]
    named = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(v).cast("string").alias("cause_value")) for c, v in causes])
    rates = billed.select(F.floor("variance_pct").alias("rate"), F.inline(named)).where("cause_value is not null")
    rates = rates.groupBy("cause", "cause_value", "rate").agg(F.count("*").alias("n"))
    # Every band that holds a rate, or has it in the points just above or just below.
    starts = F.sequence(F.greatest(F.lit(0), F.col("rate") - (2 * width - 1)), F.col("rate") + width)
    place = F.col("rate") - F.col("band_start")
    parts = {"band_count": place.between(0, width - 1), "_above": place >= width, "_below": place < 0}
    bands = rates.withColumn("band_start", F.explode(starts)).groupBy("cause", "cause_value", "band_start")
    bands = bands.agg(*[F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).alias(c) for c, inside in parts.items()])
    overlapping = Window.partitionBy("cause", "cause_value").orderBy("band_start").rangeBetween(1 - width, width - 1)
    best = F.max(F.struct("band_count", -F.col("band_start"))).over(overlapping)
    neighbours = F.greatest("_above", "_below").alias("neighbour_count")
    found = bands.withColumn("_best", -best["col2"]).where(F.col("_best") == F.col("band_start"))
    found = found.select("cause", "cause_value", F.col("band_start").cast("int"), "band_count", neighbours)
    return found.where((F.col("band_count") >= min_count) & (F.col("band_count") >= factor * F.col("neighbour_count")))


# Reference SQL (DuckDB) over views named like the ledger tables; tests compare the operators
# with it.

THREE_WAY_MATCH_SQL = f"""
SELECT p.po_id, {sql_money("p.po_amount")} AS po_amount, {sql_money("g.gr_amount")} AS gr_amount,
       {sql_money("i.invoice_amount")} AS invoice_amount, i.invoice_id
FROM purchase_orders AS p
LEFT JOIN goods_receipts AS g ON g.po_id = p.po_id
LEFT JOIN vendor_invoices AS i ON i.po_id = p.po_id
"""

_SQL_EXCEPTIONS_WITH_VENDOR = f"""
SELECT p.po_id, p.vendor_id, {sql_money("p.po_amount")} AS po_amount,
       {sql_money("g.gr_amount")} AS gr_amount, {sql_money("i.invoice_amount")} AS invoice_amount,
       i.invoice_id
FROM purchase_orders AS p
LEFT JOIN goods_receipts AS g ON g.po_id = p.po_id
LEFT JOIN vendor_invoices AS i ON i.po_id = p.po_id
"""

MATCH_EXCEPTIONS_SQL = f"""
SELECT po_id, po_amount, gr_amount, invoice_amount, invoice_id,
       CAST(invoice_amount - po_amount AS DECIMAL(18,2)) AS variance_amount,
       {sql_half_up_ratio("invoice_amount - po_amount", "po_amount")} AS variance_pct
FROM ({THREE_WAY_MATCH_SQL}) AS m
WHERE invoice_amount IS NOT NULL AND po_amount IS NOT NULL AND abs(invoice_amount - po_amount) > 0.01
"""

MISSING_RECEIPTS_SQL = f"SELECT * FROM ({THREE_WAY_MATCH_SQL}) AS m WHERE gr_amount IS NULL"

MISSING_INVOICES_SQL = f"SELECT * FROM ({THREE_WAY_MATCH_SQL}) AS m WHERE invoice_amount IS NULL"

MATCH_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT po_id) FROM purchase_orders) AS total_pos,
       (SELECT count(*) FROM ({MISSING_RECEIPTS_SQL}) AS a) AS missing_receipt_rows,
       (SELECT count(*) FROM ({MISSING_INVOICES_SQL}) AS b) AS missing_invoice_rows,
       (SELECT count(*) FROM ({MATCH_EXCEPTIONS_SQL}) AS c) AS mismatch_rows
"""

TOP_MISMATCHES_SQL = f"""
SELECT * FROM ({MATCH_EXCEPTIONS_SQL}) AS e
ORDER BY variance_amount DESC, invoice_id ASC NULLS FIRST, po_id ASC NULLS FIRST,
         gr_amount ASC NULLS FIRST
LIMIT 15
"""

GHOST_VENDOR_INVOICES_SQL = f"""
WITH f AS (
  SELECT i.*,
         i.po_id IS NULL OR i.po_id NOT IN (SELECT po_id FROM purchase_orders) AS no_po,
         coalesce(i.vendor_id IN (SELECT vendor_id FROM vendor_master WHERE is_high_risk_flag),
                  false) AS high_risk_vendor
  FROM vendor_invoices AS i
)
SELECT invoice_id, po_id, vendor_id, invoice_date, {sql_money("invoice_amount")} AS invoice_amount,
       entered_by, no_po, high_risk_vendor
FROM f WHERE no_po OR high_risk_vendor
"""

MISMATCH_BY_CAUSE_SQL = f"""
WITH e AS (
  SELECT vendor_id, CAST(invoice_amount - po_amount AS DECIMAL(18,2)) AS variance_amount
  FROM ({_SQL_EXCEPTIONS_WITH_VENDOR}) AS m
  WHERE invoice_amount IS NOT NULL AND po_amount IS NOT NULL
    AND abs(invoice_amount - po_amount) > 0.01
)
SELECT e.vendor_id, v.vendor_name, v.category, count(*) AS mismatch_count,
       CAST(sum(variance_amount) AS DECIMAL(18,2)) AS total_variance,
       count(*) FILTER (WHERE variance_amount > 0) AS overbilled_count
FROM e LEFT JOIN vendor_master AS v ON v.vendor_id = e.vendor_id
GROUP BY e.vendor_id, v.vendor_name, v.category
"""


def duplicate_invoices(invoices: DataFrame, max_days: int = 30) -> DataFrame:
    """Invoices from one vendor for the same amount (at cents) as that vendor's previous invoice of
    that amount, at most ``max_days`` days later: resubmitted copies and repeated billing.

    Invoices of one (vendor, amount) are ordered by date then id; each is compared with its
    predecessor only. The predecessor is found by a range-sorted lag, so one vendor billing the same
    amount a huge number of times is still spread over many tasks.
    """
    amount = to_money("invoice_amount")
    keyed = invoices.withColumn("invoice_amount", amount).filter(
        F.col("vendor_id").isNotNull() & (F.col("invoice_amount") > 0)
    ).withColumn("_key", F.struct("vendor_id", "invoice_amount"))
    with_prev = lag_within_key(
        keyed,
        "_key",
        [F.col("invoice_date").asc_nulls_first(), F.col("invoice_id").asc_nulls_first()],
        ["invoice_id", "po_id", "invoice_date"],
    )
    gap = F.date_diff(F.to_date("invoice_date"), F.to_date("prev_invoice_date"))
    return (
        with_prev.withColumn("days_since_prev", gap)
        .filter(F.col("days_since_prev") <= max_days)
        .select(
            "invoice_id",
            "vendor_id",
            "po_id",
            "invoice_date",
            "invoice_amount",
            "prev_invoice_id",
            "prev_po_id",
            "prev_invoice_date",
            "days_since_prev",
        )
    )


DUPLICATE_INVOICES_SQL = f"""
WITH i AS (
  SELECT invoice_id, vendor_id, po_id, invoice_date, {sql_money("invoice_amount")} AS invoice_amount
  FROM vendor_invoices
),
w AS (
  SELECT *, lag(invoice_id) OVER win AS prev_invoice_id, lag(po_id) OVER win AS prev_po_id,
         lag(invoice_date) OVER win AS prev_invoice_date
  FROM i WHERE vendor_id IS NOT NULL AND invoice_amount > 0
  WINDOW win AS (PARTITION BY vendor_id, invoice_amount
                 ORDER BY invoice_date ASC NULLS FIRST, invoice_id ASC NULLS FIRST)
)
SELECT invoice_id, vendor_id, po_id, invoice_date, invoice_amount, prev_invoice_id, prev_po_id,
       prev_invoice_date,
       CAST(CAST(invoice_date AS DATE) - CAST(prev_invoice_date AS DATE) AS INTEGER) AS days_since_prev
FROM w WHERE CAST(invoice_date AS DATE) - CAST(prev_invoice_date AS DATE) <= 30
"""


MISMATCH_BY_CATEGORY_SQL = f"""
WITH e AS (
  SELECT p.vendor_id, CAST({sql_money("i.invoice_amount")} - {sql_money("p.po_amount")} AS DECIMAL(18,2))
           AS variance_amount
  FROM purchase_orders AS p
  JOIN vendor_invoices AS i ON i.po_id = p.po_id
  LEFT JOIN goods_receipts AS g ON g.po_id = p.po_id
  WHERE {sql_money("i.invoice_amount")} IS NOT NULL AND {sql_money("p.po_amount")} IS NOT NULL
    AND abs({sql_money("i.invoice_amount")} - {sql_money("p.po_amount")}) > 0.01
)
SELECT v.category, count(*) AS mismatch_count, CAST(sum(variance_amount) AS DECIMAL(18,2)) AS total_variance,
       count(*) FILTER (WHERE variance_amount > 0) AS overbilled_count
FROM e LEFT JOIN vendor_master AS v ON v.vendor_id = e.vendor_id
GROUP BY v.category
"""

OVERBILLING_CLUSTERS_SQL = f"""
WITH o AS (SELECT DISTINCT po_id, vendor_id, approved_by FROM purchase_orders),
e AS (SELECT DISTINCT invoice_id, variance_pct, vendor_id, approved_by
      FROM ({MATCH_EXCEPTIONS_SQL}) AS m JOIN o USING (po_id) WHERE variance_pct > 0),
c AS (
  SELECT 'vendor' AS cause, CAST(vendor_id AS VARCHAR) AS cause_value, variance_pct AS rate FROM e
  UNION ALL SELECT 'category', category, variance_pct FROM e JOIN vendor_master USING (vendor_id)
  UNION ALL SELECT 'approver', CAST(approved_by AS VARCHAR), variance_pct FROM e
),
b AS (
  SELECT cause, cause_value, band_start, count(*) FILTER (rate >= band_start AND rate < band_start + 5) AS band_count,
         greatest(count(*) FILTER (rate >= band_start - 5 AND rate < band_start),
                  count(*) FILTER (rate >= band_start + 5 AND rate < band_start + 10)) AS neighbour_count
  FROM c, (SELECT CAST(unnest(range(0, 200)) AS INTEGER) AS band_start) AS s
  WHERE cause_value IS NOT NULL GROUP BY ALL
)
SELECT * FROM b WHERE band_count >= 5 AND band_count >= 2 * neighbour_count AND NOT EXISTS (
  SELECT 1 FROM b AS x WHERE x.cause = b.cause AND x.cause_value = b.cause_value
    AND abs(x.band_start - b.band_start) BETWEEN 1 AND 4
    AND (x.band_count > b.band_count OR (x.band_count = b.band_count AND x.band_start < b.band_start)))
"""
