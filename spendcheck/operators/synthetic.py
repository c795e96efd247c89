"""Labelled test populations: procure-to-pay and ledger tables of any size.

Real general-ledger data is confidential, so the ledger tests are measured on generated tables.
Rows come from ``spark.range`` and every random value is a hash of (seed, purpose, row id), so a
table is the same whatever the partitioning and can be generated in parallel at any size. The
distributions follow the laws documented on each function; individual rows are not meant to
reproduce any other generator's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcheck.functions.draws import choice, uniform, uniform_int

# Vendor categories, user roles and departments, and ledger accounts of the generated tables.
CATEGORIES = ("Raw Materials", "IT Services", "Logistics", "Professional Services", "Facilities")
ROLES = ("Buyer", "AP Clerk", "GL Accountant", "Controller", "Approver")
DEPARTMENTS = ("Procurement", "Accounts Payable", "General Ledger", "Finance Controlling")
ACCOUNTS = (
    "Revenue",
    "COGS",
    "Accrued Liabilities",
    "Prepaid Expenses",
    "Accounts Payable",
    "Accounts Receivable",
    "Payroll Expense",
    "Other Income",
)

# Small vocabularies for readable generated names and memos.
_NAME_STEMS = ("North", "Blue", "Iron", "Silver", "Cedar", "Harbor", "Summit", "Prairie", "Granite", "Crescent")
_NAME_ROOTS = ("field", "stone", "bridge", "wood", "gate", "brook", "ridge", "point", "crest", "vale")
_INDUSTRIES = ("Supply", "Systems", "Logistics", "Consulting", "Industries", "Partners", "Services", "Labs")
_LEGAL_FORMS = ("Inc", "LLC", "Corp", "Ltd", "Group", "Co")
_COUNTRIES = (
    "United States", "Canada", "Mexico", "Germany", "France", "United Kingdom", "India", "Japan",
    "Brazil", "Australia", "Netherlands", "Singapore",
)
_FIRST_NAMES = ("Alex", "Sam", "Jordan", "Taylor", "Morgan", "Casey", "Riley", "Jamie", "Avery", "Quinn")
_LAST_NAMES = ("Reed", "Patel", "Garcia", "Kim", "Novak", "Okafor", "Silva", "Larsen", "Haddad", "Moreau")
_MEMO_VERBS = ("Record", "Adjust", "Accrue", "Reverse", "Allocate", "Reclass", "Settle", "Post")
_MEMO_OBJECTS = ("vendor payment", "monthly accrual", "payroll batch", "freight charge", "service fee",
                 "inventory receipt", "customer refund", "prepaid rent")

YEAR_START = "2025-01-01"
DAYS_IN_YEAR = 365


def _ids(spark: SparkSession, n: int, name: str, partitions: int | None = None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", name)


def business_hours_time(seed: int, purpose: str, key: str) -> Column:
    """A timestamp on any day of 2025 between 08:00 and 18:59, whole minutes."""
    day = uniform_int(seed, f"{purpose}.day", 0, DAYS_IN_YEAR - 1, key)
    date = F.date_add(F.to_date(F.lit(YEAR_START)), day.cast("int"))
    hour = uniform_int(seed, f"{purpose}.hour", 8, 18, key)
    minute = uniform_int(seed, f"{purpose}.minute", 0, 59, key)
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hour, minute, F.lit(0))


def synth_vendors(
    spark: SparkSession,
    n: int = 150,
    seed: int = 42,
    high_risk_rate: float = 0.05,
    partitions: int | None = None,
) -> DataFrame:
    """A vendor dimension: ids 1..n, names, country, category, score in [0, 1] at two decimals,
    and about ``high_risk_rate`` of vendors flagged high-risk, whose names end in ``Trading LLC``."""
    key = "vendor_id"
    high = uniform(seed, "vendor.high_risk", key) < high_risk_rate
    base = F.concat_ws(
        " ",
        F.concat(choice(seed, "vendor.stem", _NAME_STEMS, key), choice(seed, "vendor.root", _NAME_ROOTS, key)),
        choice(seed, "vendor.industry", _INDUSTRIES, key),
    )
    name = F.when(high, F.concat(base, F.lit(" Trading LLC"))).otherwise(
        F.concat_ws(" ", base, choice(seed, "vendor.form", _LEGAL_FORMS, key))
    )
    return _ids(spark, n, key, partitions).select(
        key,
        name.alias("vendor_name"),
        choice(seed, "vendor.country", _COUNTRIES, key).alias("country"),
        choice(seed, "vendor.category", CATEGORIES, key).alias("category"),
        high.alias("is_high_risk_flag"),
        (uniform_int(seed, "vendor.score", 0, 100, key) / F.lit(100.0)).alias("baseline_risk_score"),
    )


def synth_users(spark: SparkSession, n: int = 60, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """A user dimension: ids 1..n, a name, and a role and department drawn independently."""
    key = "user_id"
    return _ids(spark, n, key, partitions).select(
        key,
        F.concat_ws(
            " ", choice(seed, "user.first", _FIRST_NAMES, key), choice(seed, "user.last", _LAST_NAMES, key)
        ).alias("user_name"),
        choice(seed, "user.role", ROLES, key).alias("role"),
        choice(seed, "user.department", DEPARTMENTS, key).alias("department"),
    )


def _amount_in(seed: int, purpose: str, low: float, high: float, key) -> Column:
    """An amount uniform over the cents in [low, high]."""
    cents = uniform_int(seed, purpose, int(round(low * 100)), int(round(high * 100)), key)
    return (cents / F.lit(100.0)).cast("double")


def synth_purchase_orders(
    spark: SparkSession,
    n: int = 20000,
    n_vendors: int = 150,
    n_users: int = 60,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """Purchase orders 1..n: uniform vendor, requester and approver; amount uniform in
    [200, 60000] at cents; 2025 business-hour dates. No anomalies are planted."""
    key = "po_id"
    return _ids(spark, n, key, partitions).select(
        key,
        uniform_int(seed, "po.vendor", 1, n_vendors, key).alias("vendor_id"),
        business_hours_time(seed, "po.date", key).alias("po_date"),
        _amount_in(seed, "po.amount", 200, 60000, key).alias("po_amount"),
        uniform_int(seed, "po.requester", 1, n_users, key).alias("requested_by"),
        uniform_int(seed, "po.approver", 1, n_users, key).alias("approved_by"),
    )


def synth_journal(
    spark: SparkSession, n: int = 40000, n_users: int = 60, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """Journal entries 1..n: exponential amounts with mean 4,000 at cents, eight accounts, 70%
    System source, independent creator and approver, 2025 business-hour times, short memos."""
    key = "je_id"
    u = uniform(seed, "je.amount", key)
    amount = F.round(-F.lit(4000.0) * F.log1p(-u), 2)
    memo = F.concat_ws(
        " ", choice(seed, "je.memo.verb", _MEMO_VERBS, key), choice(seed, "je.memo.object", _MEMO_OBJECTS, key)
    )
    return _ids(spark, n, key, partitions).select(
        key,
        business_hours_time(seed, "je.time", key).alias("je_datetime"),
        choice(seed, "je.account", ACCOUNTS, key).alias("account"),
        amount.alias("amount"),
        uniform_int(seed, "je.creator", 1, n_users, key).alias("created_by"),
        uniform_int(seed, "je.approver", 1, n_users, key).alias("approved_by"),
        F.when(uniform(seed, "je.source", key) < 0.7, F.lit("System")).otherwise(F.lit("Manual")).alias("source"),
        memo.alias("description"),
    )


def derive_receipts(
    orders: DataFrame,
    keep: float = 0.97,
    lag_days: tuple[int, int] = (1, 20),
    n_users: int = 60,
    seed: int = 42,
) -> DataFrame:
    """At most one goods receipt per order (repeated order rows count once): kept with
    probability ``keep``, same amount, ``lag_days`` later, received by a random user."""
    key = "po_id"
    lag = uniform_int(seed, "receipt.lag", lag_days[0], lag_days[1], key)
    return (
        orders.dropDuplicates([key])
        .filter(uniform(seed, "receipt.keep", key) < keep)
        .select(
            F.col(key).alias("gr_id"),
            key,
            F.timestamp_add("DAY", lag, F.col("po_date")).alias("gr_date"),
            F.col("po_amount").alias("gr_amount"),
            uniform_int(seed, "receipt.user", 1, n_users, key).alias("received_by"),
        )
    )


def derive_invoices(
    orders: DataFrame,
    keep: float = 0.985,
    lag_days: tuple[int, int] = (2, 25),
    n_users: int = 60,
    seed: int = 42,
) -> DataFrame:
    """At most one invoice per order: kept with probability ``keep``, same vendor and amount,
    ``lag_days`` later, entered by a random user."""
    key = "po_id"
    lag = uniform_int(seed, "invoice.lag", lag_days[0], lag_days[1], key)
    return (
        orders.dropDuplicates([key])
        .filter(uniform(seed, "invoice.keep", key) < keep)
        .select(
            F.col(key).alias("invoice_id"),
            key,
            "vendor_id",
            F.timestamp_add("DAY", lag, F.col("po_date")).alias("invoice_date"),
            F.col("po_amount").alias("invoice_amount"),
            uniform_int(seed, "invoice.user", 1, n_users, key).alias("entered_by"),
        )
    )
