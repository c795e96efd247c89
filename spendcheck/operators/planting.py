"""Planting labelled anomalies into a table, to measure how many of them an audit check finds.

Each function keeps every row and column and adds a boolean label. A row is chosen with
probability ``rate`` by a hash of (seed, purpose, row key), so copies of one row are treated alike
and the choice does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.draws import choice, uniform, uniform_int

# Hours of the planted off-hours postings, and the round amounts planted into the journal.
OFF_HOURS = (23, 0, 1, 2)
ROUND_VALUES = (5000, 10000, 15000, 20000, 25000, 50000)
SATURDAY = 5  # weekday(): Monday is 0


def plant_threshold_cluster(
    orders: DataFrame, rate: float = 0.04, low: float = 9500, high: float = 9999, seed: int = 42
) -> DataFrame:
    """Chosen orders get an amount uniform over the cents in [low, high]; label ``planted_threshold``."""
    chosen = uniform(seed, "plant.threshold", "po_id") < rate
    cents = uniform_int(seed, "plant.threshold.amount", int(low * 100), int(high * 100), "po_id")
    return orders.withColumns(
        {
            "po_amount": F.when(chosen, (cents / F.lit(100.0)).cast("double")).otherwise(F.col("po_amount")),
            "planted_threshold": chosen,
        }
    )


def plant_overbilling(
    invoices: DataFrame, rate: float = 0.02, factor: tuple[float, float] = (1.05, 1.40), seed: int = 42
) -> DataFrame:
    """Chosen invoices with an amount get it multiplied by a factor uniform in ``factor``, rounded
    half-up to cents; the answer key ``_is_planted_mismatch`` marks them."""
    chosen = (uniform(seed, "plant.overbilling", "invoice_id") < rate) & F.col("invoice_amount").isNotNull()
    f = F.lit(factor[0]) + uniform(seed, "plant.overbilling.factor", "invoice_id") * F.lit(factor[1] - factor[0])
    return _without_answer_key(invoices).withColumns(
        {
            "invoice_amount": F.when(chosen, F.round(F.col("invoice_amount") * f, 2)).otherwise(
                F.col("invoice_amount")
            ),
            "_is_planted_mismatch": chosen,
        }
    )


def _without_answer_key(df: DataFrame) -> DataFrame:
    """Drop an existing answer key, so planting twice does not leave two label columns."""
    return df.drop("_is_planted_mismatch") if "_is_planted_mismatch" in df.columns else df


def plant_self_approval(journal: DataFrame, rate: float = 0.015, seed: int = 42) -> DataFrame:
    """Chosen entries get their creator as approver; label ``planted_sod``."""
    chosen = uniform(seed, "plant.sod", "je_id") < rate
    return journal.withColumns(
        {
            "approved_by": F.when(chosen, F.col("created_by")).otherwise(F.col("approved_by")),
            "planted_sod": chosen,
        }
    )


def plant_off_hours(
    journal: DataFrame, rate: float = 0.03, hours: tuple[int, ...] = OFF_HOURS, seed: int = 42
) -> DataFrame:
    """Chosen entries move to an hour drawn from ``hours`` on the same date (minutes and seconds
    kept), then forward 0 to 6 days to the next Saturday; label ``planted_off_hours``."""
    chosen = (uniform(seed, "plant.off_hours", "je_id") < rate) & F.col("je_datetime").isNotNull()
    hour = choice(seed, "plant.off_hours.hour", hours, "je_id")
    at_hour = F.timestamp_add("HOUR", hour - F.hour("je_datetime"), F.col("je_datetime"))
    to_saturday = F.pmod(F.lit(SATURDAY) - F.weekday("je_datetime"), F.lit(7))
    moved = F.timestamp_add("DAY", to_saturday, at_hour)
    return journal.withColumns(
        {
            "je_datetime": F.when(chosen, moved).otherwise(F.col("je_datetime")),
            "planted_off_hours": chosen,
        }
    )


def plant_round_amounts(
    journal: DataFrame, rate: float = 0.04, values: tuple[float, ...] = ROUND_VALUES, seed: int = 42
) -> DataFrame:
    """Chosen entries get an amount drawn from ``values``; label ``planted_round``."""
    chosen = uniform(seed, "plant.round", "je_id") < rate
    value = choice(seed, "plant.round.value", [float(v) for v in values], "je_id")
    return journal.withColumns(
        {
            "amount": F.when(chosen, value).otherwise(F.col("amount")),
            "planted_round": chosen,
        }
    )
