"""Fiscal year-end timing: is award activity bunched into the fiscal year's last month?

Spending pressure before budgets lapse ("use it or lose it") is associated with lighter review, so
year-end awards are a population to sample, not a finding in themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.money import (
    MONEY,
    half_up_mean,
    half_up_ratio,
    sql_half_up_mean,
    sql_half_up_ratio,
)
from spendcheck.operators.cleaning import AWARDS_CTES_SQL


def timing_risk(silver: DataFrame, end_month: int = 9) -> DataFrame:
    """Awards whose start date falls in month ``end_month`` of any year, with month, day of month
    and the period flag added. Null dates are out."""
    month = F.month("start_date_parsed")
    return silver.filter(month == end_month).withColumns(
        {
            "award_month": month,
            "award_day": F.dayofmonth("start_date_parsed"),
            "is_fy_end_period": F.lit(True),
        }
    )


def monthly_spend(silver: DataFrame) -> DataFrame:
    """Spend and award count per calendar month, years pooled; undated awards form a null month."""
    return (
        silver.groupBy(F.month("start_date_parsed").alias("month"))
        .agg(
            F.sum("award_amount").cast(MONEY).alias("total_spend"),
            F.count(F.lit(1)).alias("award_count"),
        )
    )


def year_end_spike(monthly: DataFrame, end_month: int = 9) -> DataFrame:
    """Year-end month spend over the mean monthly spend (months present, undated row left out),
    rounded half-up to 2 places. A missing year-end month gives a null ratio."""
    dated = monthly.filter(F.col("month").isNotNull())
    agg = dated.agg(
        F.sum(F.when(F.col("month") == end_month, F.col("total_spend"))).alias("year_end_spend"),
        F.sum("total_spend").alias("all_spend"),
        F.count(F.lit(1)).alias("months"),
    )
    ratio = half_up_ratio(
        F.col("year_end_spend") * F.col("months"), F.col("all_spend"), scale=1, places=2
    )
    return agg.select(
        F.lit(end_month).alias("end_month"),
        F.col("year_end_spend").cast(MONEY).alias("year_end_spend"),
        half_up_mean("all_spend", "months").alias("mean_month_spend"),
        F.when(F.col("year_end_spend").isNotNull(), ratio).alias("spike_ratio"),
    )


def spend_trend(silver: DataFrame, grain: str = "month") -> DataFrame:
    """Spend and award count per period of start date (``week``, ``month``, ``quarter`` or ``year``, by its
    first day); undated awards are left out."""
    return (
        silver.filter(F.col("start_date_parsed").isNotNull())
        .groupBy(F.trunc("start_date_parsed", grain).alias("period_start"))
        .agg(
            F.sum("award_amount").cast(MONEY).alias("total_spend"),
            F.count(F.lit(1)).alias("award_count"),
        )
    )


def review_sample(year_end: DataFrame, n: int = 25, seed: int = 42) -> DataFrame:
    """A repeatable sample of n year-end awards: every row gets a hash of the seed and its content,
    and the n smallest hashes are kept (a distributed top-n, so no row order or partitioning enters)."""
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in year_end.columns])
    return (
        year_end.withColumn("_draw", key)
        .orderBy("_draw", *[F.col(c).asc_nulls_first() for c in year_end.columns])
        .limit(n)
        .select("award_id", "recipient_name_clean", "start_date_parsed", "award_amount")
    )


# Reference SQL (DuckDB) over a view ``award_pages``; tests compare the operators with it.

TIMING_RISK_SQL = f"""
WITH {AWARDS_CTES_SQL}
SELECT *, CAST(month(start_date_parsed) AS INTEGER) AS award_month,
       CAST(day(start_date_parsed) AS INTEGER) AS award_day, true AS is_fy_end_period
FROM silver WHERE month(start_date_parsed) = 9
"""

MONTHLY_SPEND_SQL = f"""
WITH {AWARDS_CTES_SQL}
SELECT CAST(month(start_date_parsed) AS INTEGER) AS month,
       CAST(sum(award_amount) AS DECIMAL(18,2)) AS total_spend, count(*) AS award_count
FROM silver GROUP BY 1
"""

YEAR_END_SPIKE_SQL = f"""
WITH m AS ({MONTHLY_SPEND_SQL}),
a AS (SELECT sum(CASE WHEN month = 9 THEN total_spend END) AS year_end_spend,
             sum(total_spend) AS all_spend, count(*) AS months
      FROM m WHERE month IS NOT NULL)
SELECT 9 AS end_month, CAST(year_end_spend AS DECIMAL(18,2)) AS year_end_spend,
       {sql_half_up_mean("all_spend", "months")} AS mean_month_spend,
       CASE WHEN year_end_spend IS NOT NULL
            THEN {sql_half_up_ratio("year_end_spend * months", "all_spend", scale=1)} END AS spike_ratio
FROM a
"""

SPEND_TREND_SQL = f"""
WITH {AWARDS_CTES_SQL}
SELECT CAST(date_trunc('month', start_date_parsed) AS DATE) AS period_start,
       CAST(sum(award_amount) AS DECIMAL(18,2)) AS total_spend, count(*) AS award_count
FROM silver WHERE start_date_parsed IS NOT NULL GROUP BY 1
"""
