"""Approximate answers from mergeable sketches, for populations too large to count exactly.

The sketches (theta sketches for distinct counts, quantile summaries for percentiles) are built per
partition and merged, so a dominant key or a huge table costs one small buffer per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.draws import uniform
from spendcheck.functions.money import half_up_ratio, to_money
from spendcheck.functions.names import normalize_entity_name
from spendcheck.operators.duties import is_self_approved

def approx_distinct_recipients(bronze: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct clean recipient names (among rows that survive cleaning) and distinct raw spellings,
    estimated in one pass over bronze with theta sketches of ``2 ** log_entries`` hashes: exact up
    to about that many names, within about 1% beyond."""
    amount = to_money("award_amount")
    clean = normalize_entity_name("recipient_name")
    valid = amount.isNotNull() & (amount > 0) & clean.isNotNull() & (clean != "")
    shaped = bronze.select(F.when(valid, clean).alias("clean_names"), F.col("recipient_name").alias("raw_names"))
    return shaped.agg(
        *[F.theta_sketch_estimate(F.theta_sketch_agg(c, log_entries)).alias(c) for c in shaped.columns]
    )


def approx_amount_quantiles(journal: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per account (exact text, nulls out): entries with an amount, and the 25th, 50th, 75th and
    99th percentiles, each within ``1 / accuracy`` of the population in rank."""
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        journal.filter(F.col("account").isNotNull() & F.col("amount").isNotNull())
        .groupBy("account")
        .agg(F.count(F.lit(1)).cast("long").alias("entries"), q.alias("_q"))
        .select(
            "account",
            "entries",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
            F.col("_q")[3].alias("q99"),
        )
    )


def approx_sod_rate_by_day(journal: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Daily self-approval percent estimated from a hash sample keeping each entry with probability
    ``fraction`` (the same entries for the same seed, whatever the partitioning)."""
    kept = uniform(seed, "sample.sod", "je_id", "je_datetime") < fraction
    return (
        journal.withColumns({"posting_date": F.to_date("je_datetime"), "_kept": kept})
        .groupBy("posting_date")
        .agg(
            F.count_if("_kept").cast("long").alias("sampled"),
            F.count_if(F.col("_kept") & is_self_approved()).alias("_conflicts"),
        )
        .select("posting_date", "sampled", half_up_ratio("_conflicts", "sampled").alias("est_conflict_pct"))
    )
