"""Recall of the audit checks against anomalies planted into the ledger tables.

Each check runs unchanged on the planted tables. A planted row counts as found when the check
returns it: the row-level checks are evaluated with the very predicates the checks filter on, and
the match exceptions are matched to planted invoices by ``invoice_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.dates import is_night, is_weekend
from spendcheck.functions.money import half_up_ratio, to_money
from spendcheck.operators import matching, planting
from spendcheck.operators.duties import is_self_approved
from spendcheck.operators.screens import is_round_amount, just_under


def _row_check(name: str, df: DataFrame, label: str, returned: Column) -> DataFrame:
    hit = F.coalesce(returned, F.lit(False))
    return df.agg(
        F.count_if(F.col(label)).alias("planted"),
        F.count_if(F.col(label) & hit).alias("found"),
        F.count_if(hit).alias("flagged"),
    ).select(F.lit(name).alias("check_name"), "planted", "found", "flagged")


def check_recall(
    orders: DataFrame, receipts: DataFrame, invoices: DataFrame, journal: DataFrame, seed: int = 42
) -> DataFrame:
    """One row per check: planted rows, planted rows found, recall (half-up, 4 places; null when
    nothing was planted) and all rows the check flags."""
    planted_orders = planting.plant_threshold_cluster(orders, seed=seed)
    planted_invoices = planting.plant_overbilling(invoices, seed=seed)
    planted_journal = planting.plant_round_amounts(
        planting.plant_off_hours(planting.plant_self_approval(journal, seed=seed), seed=seed), seed=seed
    )
    ts = F.col("je_datetime")
    checks = [
        _row_check(
            "under_threshold", planted_orders, "planted_threshold", just_under(to_money("po_amount"))
        ),
        _row_check("sod_conflicts", planted_journal, "planted_sod", is_self_approved()),
        _row_check(
            "off_hours_postings",
            planted_journal,
            "planted_off_hours",
            F.coalesce(is_weekend(ts), F.lit(False)) | F.coalesce(is_night(ts), F.lit(False)),
        ),
        _row_check("round_amounts", planted_journal, "planted_round", is_round_amount(to_money("amount"))),
    ]
    exceptions = matching.match_exceptions(
        matching.three_way_match(orders, receipts, planted_invoices.drop("_is_planted_mismatch"))
    )
    returned_ids = exceptions.select("invoice_id").distinct().withColumn("_returned", F.lit(True))
    labelled = planted_invoices.select("invoice_id", "_is_planted_mismatch").join(
        returned_ids, "invoice_id", "left"
    )
    match_row = (
        labelled.agg(
            F.count_if("_is_planted_mismatch").alias("planted"),
            F.count_if(F.col("_is_planted_mismatch") & F.col("_returned").isNotNull()).alias("found"),
        )
        .select(
            F.lit("match_exceptions").alias("check_name"),
            "planted",
            "found",
            exceptions.agg(F.count(F.lit(1))).scalar().alias("flagged"),
        )
    )
    out = match_row
    for c in checks:
        out = out.unionByName(c)
    return out.select(
        "check_name",
        F.col("planted").cast("long"),
        F.col("found").cast("long"),
        F.when(F.col("planted") > 0, half_up_ratio("found", "planted", scale=1, places=4)).alias("recall"),
        F.col("flagged").cast("long"),
    )
