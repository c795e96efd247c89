"""Ledger screens: timing, round amounts, amounts shaped to stay under an approval limit, and the
per-entry, per-user and per-vendor rows that combine them for review."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcheck.functions.dates import is_night, is_weekend
from spendcheck.functions.money import (
    MONEY,
    cents_multiple_of,
    half_up_ratio,
    sql_half_up_ratio,
    sql_money,
    to_money,
)
from spendcheck.operators.duties import is_self_approved

APPROVAL_LIMIT = 10000
THRESHOLD_BAND = 500
ROUND_UNIT = 1000


def off_hours_postings(journal: DataFrame, night_start: int = 22, night_end: int = 6) -> DataFrame:
    """Entries posted on a weekend or at night (the hour window wraps past midnight), repeats kept,
    with a flag for each. Times are read as written, with no time-zone shift."""
    weekend = F.coalesce(is_weekend("je_datetime"), F.lit(False))
    night = F.coalesce(is_night("je_datetime", night_start, night_end), F.lit(False))
    return (
        journal.withColumns({"is_weekend": weekend, "is_night": night})
        .filter(F.col("is_weekend") | F.col("is_night"))
        .select("je_id", "je_datetime", "account", "amount", "created_by", "source", "is_weekend", "is_night")
    )


def is_round_amount(amount: Column, unit: float = ROUND_UNIT) -> Column:
    """A positive amount, at cents, that is an exact multiple of ``unit``."""
    return (amount > 0) & cents_multiple_of(amount, unit)


def round_amounts(journal: DataFrame, unit: float = ROUND_UNIT) -> DataFrame:
    """Entries whose positive amount is an exact multiple of ``unit`` (default 1,000), repeats kept."""
    amount = to_money("amount")
    return (
        journal.withColumn("amount", amount)
        .filter(F.coalesce(is_round_amount(F.col("amount"), unit), F.lit(False)))
        .select("je_id", "je_datetime", "account", "amount", "created_by", "source")
    )


def just_under(amount: Column, limit: float = APPROVAL_LIMIT, band: float = THRESHOLD_BAND) -> Column:
    """An amount at cents in [limit - band, limit): 9,500.00 is in, 10,000.00 is out."""
    low = F.lit(Decimal(str(limit - band)))
    high = F.lit(Decimal(str(limit)))
    return (amount >= low) & (amount < high)


def under_threshold(
    orders: DataFrame, limit: float = APPROVAL_LIMIT, band: float = THRESHOLD_BAND
) -> DataFrame:
    """Purchase orders priced just under the approval limit, repeats kept, amount at cents."""
    return (
        orders.withColumn("po_amount", to_money("po_amount"))
        .filter(F.coalesce(just_under(F.col("po_amount"), limit, band), F.lit(False)))
        .select("po_id", "vendor_id", "po_date", "po_amount", "requested_by", "approved_by")
    )


def journal_entry_flags(
    journal: DataFrame,
    night_start: int = 22,
    night_end: int = 6,
    round_unit: float = ROUND_UNIT,
    limit: float = APPROVAL_LIMIT,
    band: float = THRESHOLD_BAND,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One screening row per distinct entry: self-approval, weekend, night, round amount and
    just-under-limit flags, and how many are set. A null input makes its flag false.

    Repeated rows of one ``je_id`` are copies; the de-duplication is a partial-then-final
    aggregation, so a heavily repeated entry collapses on each map task before the shuffle.
    """
    amount = to_money("amount")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    flags = {
        "sod": flag(is_self_approved()),
        "is_weekend": flag(is_weekend("je_datetime")),
        "is_night": flag(is_night("je_datetime", night_start, night_end)),
        "is_round": flag(is_round_amount(amount, round_unit)),
        "under_threshold": flag(just_under(amount, limit, band)),
    }
    count = sum((F.col(n).cast("int") for n in flags), F.lit(0))
    return (
        journal.dropDuplicates(["je_id"])
        .withColumn("amount", amount)
        .withColumns(flags)
        .select("je_id", "created_by", "amount", *flags, count.alias("flag_count"), *keep)
    )


def user_risk_profile(journal: DataFrame, users: DataFrame) -> DataFrame:
    """Per creating user: entries, self-approvals, weekend and night postings, round amounts and the
    share of Manual entries. Users missing from the user table keep a row with null name and role."""
    flags = journal_entry_flags(journal, keep=("source",)).filter(F.col("created_by").isNotNull())
    per_user = flags.groupBy("created_by").agg(
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.count_if("sod").cast("long").alias("sod_count"),
        F.count_if("is_weekend").cast("long").alias("weekend_count"),
        F.count_if("is_night").cast("long").alias("night_count"),
        F.count_if("is_round").cast("long").alias("round_count"),
        F.count_if(F.col("source") == "Manual").alias("_manual"),
    )
    dim = users.select(F.col("user_id").alias("created_by"), "user_name", "role")
    return per_user.join(dim, "created_by", "left").select(
        "created_by",
        "user_name",
        "role",
        "entries",
        "sod_count",
        "weekend_count",
        "night_count",
        "round_count",
        half_up_ratio("_manual", "entries").alias("manual_pct"),
    )


def vendor_risk_profile(
    vendors: DataFrame,
    orders: DataFrame,
    invoices: DataFrame,
    exceptions_with_vendor: DataFrame,
    ghost_invoices: DataFrame,
    limit: float = APPROVAL_LIMIT,
    band: float = THRESHOLD_BAND,
) -> DataFrame:
    """One review row per vendor in the vendor table: orders and their spend, invoices, match
    exceptions, orders just under the approval limit, invoices with no order, and the high-risk flag.

    Each measure is aggregated per vendor on its own and then joined on ``vendor_id``; counts are 0
    and spend null when nothing matches.
    """
    distinct_orders = orders.dropDuplicates(["po_id"]).withColumn("po_amount", to_money("po_amount"))
    order_stats = distinct_orders.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("po_count"),
        F.sum("po_amount").cast(MONEY).alias("po_spend"),
        F.count_if(F.coalesce(just_under(F.col("po_amount"), limit, band), F.lit(False))).alias(
            "under_threshold_count"
        ),
    )
    invoice_stats = invoices.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("invoice_count"))
    exception_stats = exceptions_with_vendor.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("mismatch_count")
    )
    orphan_stats = (
        ghost_invoices.filter(F.col("no_po"))
        .groupBy("vendor_id")
        .agg(F.count(F.lit(1)).alias("orphan_invoice_count"))
    )
    out = vendors.select("vendor_id", "vendor_name", "is_high_risk_flag")
    for stats in (order_stats, invoice_stats, exception_stats, orphan_stats):
        out = out.join(stats, "vendor_id", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        "vendor_id",
        "vendor_name",
        "is_high_risk_flag",
        zero("po_count"),
        "po_spend",
        zero("invoice_count"),
        zero("mismatch_count"),
        zero("under_threshold_count"),
        zero("orphan_invoice_count"),
    )


# Reference SQL (DuckDB) over views named like the ledger tables; tests compare the operators
# with it.

_SQL_AMOUNT = sql_money("amount")
_SQL_WEEKEND = "coalesce(isodow(je_datetime) >= 6, false)"
_SQL_NIGHT = "coalesce(hour(je_datetime) >= 22 OR hour(je_datetime) < 6, false)"
_SQL_ROUND = f"coalesce({_SQL_AMOUNT} > 0 AND CAST({_SQL_AMOUNT} * 100 AS HUGEINT) % 100000 = 0, false)"
_SQL_UNDER = f"coalesce({_SQL_AMOUNT} >= 9500 AND {_SQL_AMOUNT} < 10000, false)"
_SQL_SOD = "coalesce(created_by = approved_by, false)"

OFF_HOURS_POSTINGS_SQL = f"""
SELECT je_id, je_datetime, account, amount, created_by, source, {_SQL_WEEKEND} AS is_weekend,
       {_SQL_NIGHT} AS is_night
FROM journal_entries WHERE {_SQL_WEEKEND} OR {_SQL_NIGHT}
"""

ROUND_AMOUNTS_SQL = f"""
SELECT je_id, je_datetime, account, {_SQL_AMOUNT} AS amount, created_by, source
FROM journal_entries WHERE {_SQL_ROUND}
"""

UNDER_THRESHOLD_SQL = f"""
SELECT po_id, vendor_id, po_date, {sql_money("po_amount")} AS po_amount, requested_by, approved_by
FROM purchase_orders
WHERE {sql_money("po_amount")} >= 9500 AND {sql_money("po_amount")} < 10000
"""

_SQL_FLAGS = f"""
SELECT je_id, created_by, {_SQL_AMOUNT} AS amount, {_SQL_SOD} AS sod, {_SQL_WEEKEND} AS is_weekend,
       {_SQL_NIGHT} AS is_night, {_SQL_ROUND} AS is_round, {_SQL_UNDER} AS under_threshold, source
FROM (SELECT DISTINCT * FROM journal_entries) AS j
"""

JOURNAL_ENTRY_FLAGS_SQL = f"""
SELECT je_id, created_by, amount, sod, is_weekend, is_night, is_round, under_threshold,
       CAST(sod AS INTEGER) + CAST(is_weekend AS INTEGER) + CAST(is_night AS INTEGER)
       + CAST(is_round AS INTEGER) + CAST(under_threshold AS INTEGER) AS flag_count
FROM ({_SQL_FLAGS}) AS f
"""

USER_RISK_PROFILE_SQL = f"""
WITH p AS (
  SELECT created_by, count(*) AS entries, count(*) FILTER (WHERE sod) AS sod_count,
         count(*) FILTER (WHERE is_weekend) AS weekend_count,
         count(*) FILTER (WHERE is_night) AS night_count,
         count(*) FILTER (WHERE is_round) AS round_count,
         count(*) FILTER (WHERE source = 'Manual') AS manual
  FROM ({_SQL_FLAGS}) AS f WHERE created_by IS NOT NULL GROUP BY created_by
)
SELECT p.created_by, u.user_name, u.role, entries, sod_count, weekend_count, night_count,
       round_count, {sql_half_up_ratio("manual", "entries")} AS manual_pct
FROM p LEFT JOIN erp_users AS u ON u.user_id = p.created_by
"""

VENDOR_RISK_PROFILE_SQL = f"""
WITH o AS (SELECT DISTINCT po_id, vendor_id, {sql_money("po_amount")} AS po_amount
           FROM purchase_orders),
os AS (SELECT vendor_id, count(*) AS po_count, CAST(sum(po_amount) AS DECIMAL(18,2)) AS po_spend,
              count(*) FILTER (WHERE po_amount >= 9500 AND po_amount < 10000) AS under_count
       FROM o GROUP BY vendor_id),
inv AS (SELECT vendor_id, count(*) AS invoice_count FROM vendor_invoices GROUP BY vendor_id),
ex AS (
  SELECT p.vendor_id, count(*) AS mismatch_count
  FROM purchase_orders AS p
  JOIN vendor_invoices AS i ON i.po_id = p.po_id
  LEFT JOIN goods_receipts AS g ON g.po_id = p.po_id
  WHERE {sql_money("i.invoice_amount")} IS NOT NULL AND {sql_money("p.po_amount")} IS NOT NULL
    AND abs({sql_money("i.invoice_amount")} - {sql_money("p.po_amount")}) > 0.01
  GROUP BY p.vendor_id
),
orphan AS (
  SELECT vendor_id, count(*) AS orphan_invoice_count FROM vendor_invoices
  WHERE po_id IS NULL OR po_id NOT IN (SELECT po_id FROM purchase_orders) GROUP BY vendor_id
)
SELECT v.vendor_id, v.vendor_name, v.is_high_risk_flag, coalesce(po_count, 0) AS po_count, po_spend,
       coalesce(invoice_count, 0) AS invoice_count, coalesce(mismatch_count, 0) AS mismatch_count,
       coalesce(under_count, 0) AS under_threshold_count,
       coalesce(orphan_invoice_count, 0) AS orphan_invoice_count
FROM vendor_master AS v
LEFT JOIN os USING (vendor_id) LEFT JOIN inv USING (vendor_id) LEFT JOIN ex USING (vendor_id)
LEFT JOIN orphan USING (vendor_id)
"""


def split_purchase_orders(
    orders: DataFrame, limit: float = APPROVAL_LIMIT, days: int = 7, min_orders: int = 2
) -> DataFrame:
    """Possible split purchases: for one requester and one vendor, orders each under the approval
    limit whose amounts, over ``days`` consecutive calendar days ending on a day with such an
    order, add up to the limit or more across at least ``min_orders`` orders.

    One row per flagged (requester, vendor, window end day). Orders are first summed per
    requester, vendor and day (a partial aggregation, so a busy pair is reduced on every map task);
    the rolling window then runs over that daily table, whose size per pair is bounded by the
    number of calendar days, not by the number of orders.
    """
    amount = to_money("po_amount")
    daily = (
        orders.dropDuplicates(["po_id"])
        .withColumn("po_amount", amount)
        .filter((F.col("po_amount") > 0) & (F.col("po_amount") < F.lit(Decimal(str(limit)))))
        .groupBy("requested_by", "vendor_id", F.to_date("po_date").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("po_amount").alias("_total"))
        .withColumn("_day", F.unix_date("order_day"))
    )
    window = (
        Window.partitionBy("requested_by", "vendor_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    )
    rolled = daily.select(
        "requested_by",
        "vendor_id",
        F.date_sub("order_day", days - 1).alias("window_start"),
        F.col("order_day").alias("window_end"),
        F.sum("_n").over(window).cast("long").alias("orders"),
        F.sum("_total").over(window).cast(MONEY).alias("total_amount"),
    )
    return rolled.filter(
        (F.col("orders") >= min_orders) & (F.col("total_amount") >= F.lit(Decimal(str(limit))))
    )


SPLIT_PURCHASE_ORDERS_SQL = f"""
WITH o AS (
  SELECT DISTINCT ON (po_id) po_id, requested_by, vendor_id, CAST(po_date AS DATE) AS order_day,
         {sql_money("po_amount")} AS po_amount
  FROM purchase_orders
),
d AS (
  SELECT requested_by, vendor_id, order_day, count(*) AS n, sum(po_amount) AS total
  FROM o WHERE po_amount > 0 AND po_amount < 10000 GROUP BY ALL
),
r AS (
  SELECT requested_by, vendor_id, CAST(order_day - INTERVAL 6 DAY AS DATE) AS window_start,
         order_day AS window_end,
         sum(n) OVER win AS orders, CAST(sum(total) OVER win AS DECIMAL(18,2)) AS total_amount
  FROM d
  WINDOW win AS (PARTITION BY requested_by, vendor_id ORDER BY order_day
                 RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
)
SELECT requested_by, vendor_id, window_start, window_end, CAST(orders AS BIGINT) AS orders,
       total_amount
FROM r WHERE orders >= 2 AND total_amount >= 10000
"""
