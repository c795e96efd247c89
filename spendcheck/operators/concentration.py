"""Vendor concentration: how much of all award spend sits with the largest recipients.

A high share with few recipients is a dependency risk worth a closer look; it is a lead for
review, not evidence of wrongdoing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcheck.functions.money import MONEY, half_up_ratio, sql_half_up_ratio
from spendcheck.operators.cleaning import AWARDS_CTES_SQL
from spendcheck.operators.ranking import global_row_number


def vendor_totals(silver: DataFrame, name_col: str = "recipient_name_clean") -> DataFrame:
    """Total spend and award count per clean recipient name (partial sums before the shuffle, so a
    dominant recipient costs one row per map task)."""
    return silver.groupBy(name_col).agg(
        F.sum("award_amount").alias("total_spend"),
        F.count(F.lit(1)).alias("award_count"),
    )


def vendor_share_rank(totals: DataFrame, name_col: str = "recipient_name_clean") -> DataFrame:
    """Per-recipient totals with their percent of all spend (half-up, 2 places) and rank
    (1 = largest; equal spend ranks by name, so ranks are 1..n without ties).

    The ranking is distributed (``global_row_number``); the grand total is a scalar subquery over
    the per-recipient totals that the ranking stores, evaluated once and used as a value.
    """
    ranked = global_row_number(
        totals, [F.col("total_spend").desc(), F.col(name_col).asc()], name="rank"
    )
    grand_total = ranked.agg(F.sum("total_spend")).scalar()
    return ranked.withColumn("pct_of_total_spend", half_up_ratio("total_spend", grand_total))


def concentration_tiers(ranked: DataFrame, high: float = 5.0, medium: float = 2.0) -> DataFrame:
    """``risk_flag`` HIGH when the rounded percent is at least ``high``, MEDIUM when at least
    ``medium``, else LOW; comparing the rounded value makes 4.996% HIGH."""
    pct = F.col("pct_of_total_spend")
    tier = (
        F.when(pct >= F.lit(high), F.lit("HIGH"))
        .when(pct >= F.lit(medium), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    return ranked.withColumn("risk_flag", tier)


def vendor_concentration(
    silver: DataFrame, high: float = 5.0, medium: float = 2.0, name_col: str = "recipient_name_clean"
) -> DataFrame:
    """Every recipient with total spend, award count, percent of all spend, rank and risk tier."""
    tiered = concentration_tiers(vendor_share_rank(vendor_totals(silver, name_col), name_col), high, medium)
    return tiered.select(
        name_col,
        F.col("total_spend").cast(MONEY).alias("total_spend"),
        F.col("award_count").cast("long"),
        "pct_of_total_spend",
        F.col("rank").cast("int"),
        "risk_flag",
    )


def top_share(concentration: DataFrame, fraction: float = 0.05) -> DataFrame:
    """Share of all spend held by the top ``max(1, floor(n * fraction))`` recipients by rank."""
    n = concentration.agg(F.count(F.lit(1))).scalar()
    top_count = F.greatest(F.lit(1), F.floor(n * F.lit(Decimal(str(fraction))))).cast("long")
    in_top = F.col("rank") <= top_count
    return concentration.agg(
        F.count(F.lit(1)).alias("vendor_count"),
        F.sum(F.when(in_top, F.col("total_spend"))).alias("top_spend"),
        F.sum("total_spend").alias("total_spend"),
    ).select(
        F.col("vendor_count").cast("long"),
        top_count.alias("top_count"),
        F.col("top_spend").cast(MONEY).alias("top_spend"),
        F.col("total_spend").cast(MONEY).alias("total_spend"),
        half_up_ratio("top_spend", "total_spend").alias("top_share_pct"),
    )


def top_vendors(concentration: DataFrame, k: int = 15) -> DataFrame:
    """The recipients ranked 1..k (the dashboard widget shows 10)."""
    return concentration.filter(F.col("rank") <= k).select(
        "rank", "recipient_name_clean", "total_spend", "award_count", "pct_of_total_spend"
    )


def largest_vendors(silver: DataFrame, k: int = 15, name_col: str = "recipient_name_clean") -> DataFrame:
    """The k largest recipients with the same rank and share as ``vendor_concentration``, without
    ranking everyone: a distributed top-k (each task keeps k rows) and a numbering of those k rows."""
    totals = vendor_totals(silver, name_col)
    grand_total = silver.agg(F.sum("award_amount")).scalar()
    order = [F.col("total_spend").desc(), F.col(name_col).asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        name_col,
        F.col("total_spend").cast(MONEY).alias("total_spend"),
        F.col("award_count").cast("long"),
        half_up_ratio("total_spend", grand_total).alias("pct_of_total_spend"),
    )


def approx_top_share(silver: DataFrame, fraction: float = 0.05, accuracy: int = 100_000) -> DataFrame:
    """Estimate of the top recipients' share of spend without ranking everyone.

    The spend threshold of the top ``top_count`` recipients is read from a quantile sketch of the
    per-recipient totals (a mergeable aggregate, no global sort); recipients at or above it form the
    estimated top group. With ``accuracy`` A the threshold's rank is off by at most n / A.
    """
    totals = vendor_totals(silver)
    # The recipient count is one number; the quantile sketch needs its percentage as a constant.
    n = totals.count()
    top = max(1, int(n * Decimal(str(fraction))))
    top_count = F.lit(top).cast("long")
    # The top_count-th largest total is the quantile of the negated totals half
    # a rank below top_count / n, which rounding cannot move to the next one.
    threshold = (-F.percentile_approx(-F.col("total_spend"), (top - 0.5) / n if n else 0.0, accuracy)).cast(MONEY)
    threshold_value = totals.agg(threshold).scalar()
    return totals.agg(
        F.count(F.lit(1)).alias("vendor_count"),
        F.sum(F.when(F.col("total_spend") >= threshold_value, F.col("total_spend"))).alias("top_spend"),
        F.sum("total_spend").alias("all_spend"),
    ).select(
        F.col("vendor_count").cast("long"),
        top_count.alias("top_count"),
        half_up_ratio("top_spend", "all_spend").alias("top_share_pct"),
        threshold_value.alias("threshold_spend"),
    )


# Reference SQL (DuckDB) over a view ``award_pages``; tests compare the operators with it.

VENDOR_CONCENTRATION_SQL = f"""
WITH {AWARDS_CTES_SQL},
totals AS (
  SELECT recipient_name_clean, sum(award_amount) AS total_spend, count(*) AS award_count
  FROM silver GROUP BY recipient_name_clean
),
shared AS (
  SELECT *, {sql_half_up_ratio("total_spend", "(SELECT sum(award_amount) FROM silver)")}
              AS pct_of_total_spend,
         row_number() OVER (ORDER BY total_spend DESC, recipient_name_clean ASC) AS rank
  FROM totals
)
SELECT recipient_name_clean, CAST(total_spend AS DECIMAL(18,2)) AS total_spend, award_count,
       pct_of_total_spend, CAST(rank AS INTEGER) AS rank,
       CASE WHEN pct_of_total_spend >= 5.0 THEN 'HIGH' WHEN pct_of_total_spend >= 2.0 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_flag
FROM shared
"""

TOP_SHARE_SQL = f"""
WITH c AS ({VENDOR_CONCENTRATION_SQL}),
n AS (SELECT count(*) AS vendor_count,
             CAST(greatest(1, floor(count(*) * 0.05)) AS BIGINT) AS top_count FROM c),
agg AS (
  SELECT n.vendor_count, n.top_count,
         sum(CASE WHEN c.rank <= n.top_count THEN c.total_spend END) AS top_spend,
         sum(c.total_spend) AS total_spend
  FROM n LEFT JOIN c ON true GROUP BY n.vendor_count, n.top_count
)
SELECT vendor_count, top_count, CAST(top_spend AS DECIMAL(18,2)) AS top_spend,
       CAST(total_spend AS DECIMAL(18,2)) AS total_spend,
       {sql_half_up_ratio("top_spend", "total_spend")} AS top_share_pct
FROM agg
"""

TOP_VENDORS_SQL = f"""
SELECT rank, recipient_name_clean, total_spend, award_count, pct_of_total_spend
FROM ({VENDOR_CONCENTRATION_SQL}) AS c WHERE rank <= 15
"""
