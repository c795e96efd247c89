"""The award tests year by year, and year-end awards beside the rest of their year."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.money import MONEY, half_up_ratio, sql_half_up_ratio
from spendcheck.operators.cleaning import AWARDS_CTES_SQL
from spendcheck.operators.duplicates import DUPLICATE_AWARDS_SQL, duplicate_awards, previous_award, within_pct
from spendcheck.operators.ranking import global_row_number


def fiscal_year(day: str, end_month: int = 9) -> Column:
    """The fiscal year of a date, named by the calendar year in which it ends."""
    return (F.year(day) + (F.month(day) > end_month).cast("int")).cast("int")


def yearly_audit(silver: DataFrame, fraction: float = 0.05, end_month: int = 9) -> DataFrame:
    """One row per fiscal year with its size, concentration, near-duplicates and year-end ratio.

    Recipients are summed per year first. All years are then ranked in one distributed sort, so a year with
    very many recipients is never gathered in one task.
    """
    year = fiscal_year("start_date_parsed", end_month).alias("fiscal_year")
    dated = silver.where("start_date_parsed is not null").select(year, "recipient_name_clean", "award_amount", F.month("start_date_parsed").alias("month"))
    spend = F.sum("award_amount").cast(MONEY)
    held = dated.groupBy("fiscal_year", "recipient_name_clean").agg(spend.alias("spend"), F.count("*").alias("awards"))
    order = [F.col("fiscal_year").asc(), F.col("spend").desc(), F.col("recipient_name_clean").asc()]
    ranked = global_row_number(held, order, "place")
    sizes = ranked.groupBy("fiscal_year").agg(F.count("*").alias("recipient_count"), F.min("place").alias("first"))
    ranked = ranked.join(F.broadcast(sizes), "fiscal_year").withColumn("rank", F.col("place") - F.col("first") + 1)
    top = F.greatest(F.lit(1), F.floor(F.col("recipient_count") * F.lit(Decimal(str(fraction)))))
    years = ranked.groupBy("fiscal_year", "recipient_count").agg(
        F.sum("awards").alias("award_count"),
        F.sum("spend").cast(MONEY).alias("total_spend"),
        F.sum(F.when(F.col("rank") <= top, F.col("spend"))).cast(MONEY).alias("top"),
        F.max(F.when(F.col("rank") == 1, F.col("recipient_name_clean"))).alias("largest_recipient"),
    )
    first = held.groupBy("recipient_name_clean").agg(F.min("fiscal_year").alias("fiscal_year"))
    first = first.groupBy("fiscal_year").agg(F.count("*").alias("new_recipients"))
    months = dated.groupBy("fiscal_year", "month").agg(spend.alias("spend")).groupBy("fiscal_year")
    months = months.agg(F.count("*").alias("months"), F.sum(F.when(F.col("month") == end_month, F.col("spend"))).alias("late"))
    near = duplicate_awards(previous_award(silver)).groupBy(year).agg(F.count("*").alias("near_duplicates"))
    for part in (first, months, near):
        years = years.join(part, "fiscal_year", "left")
    return years.select(
        "fiscal_year", "award_count", "total_spend", "recipient_count",
        F.coalesce("new_recipients", F.lit(0)).alias("new_recipients"),
        half_up_ratio("top", "total_spend").alias("top5_share_pct"),
        "largest_recipient",
        F.coalesce("near_duplicates", F.lit(0)).alias("near_duplicates"),
        half_up_ratio(F.col("late") * F.col("months"), "total_spend", scale=1).alias("year_end_ratio"),
    )


def year_end_rigor(silver: DataFrame, actions: DataFrame, end_month: int = 9, max_days: int = 90) -> DataFrame:
    """Signs of hasty review among awards of the fiscal year's last month, and among the year's other awards.

    An award counts as changed if an action other than its signing follows its start within ``max_days``.
    Changes are reduced to one row per award and start before they meet the awards.
    """
    awards = previous_award(silver).where("start_date_parsed is not null")
    near = (F.col("days_since_prev") <= 30) & within_pct(F.col("award_amount"), F.col("prev_amount"), 2.0)
    later = actions.where("action_type <> 'NEW'").select("award_id", F.to_date("action_date").alias("day")).distinct()
    starts = silver.select("award_id", "start_date_parsed").distinct()
    changed = starts.join(later, "award_id").where(F.datediff("day", "start_date_parsed").between(1, max_days))
    changed = changed.select("award_id", "start_date_parsed").distinct().withColumn("changed", F.lit(True))
    flags = {
        "near_duplicate_pct": near,
        "changed_pct": F.col("changed"),
        "bad_term_pct": F.col("end_date_parsed").isNull() | (F.col("end_date_parsed") < F.col("start_date_parsed")),
    }
    late = (F.month("start_date_parsed") == end_month).alias("is_year_end")
    counts = awards.join(changed, ["award_id", "start_date_parsed"], "left")
    counts = counts.groupBy(fiscal_year("start_date_parsed", end_month).alias("fiscal_year"), late).agg(
        F.count("*").alias("award_count"),
        F.sum("award_amount").cast(MONEY).alias("total_spend"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
    )
    shares = [half_up_ratio(name, "award_count").alias(name) for name in flags]
    return counts.select("fiscal_year", "is_year_end", "award_count", "total_spend", *shares)


# Reference SQL (DuckDB) over views named like the input tables; tests compare the operators with it.

_YEAR = "CAST(year(start_date_parsed) + CAST(month(start_date_parsed) > 9 AS INTEGER) AS INTEGER)"

YEARLY_AUDIT_SQL = f"""
WITH {AWARDS_CTES_SQL},
d AS (SELECT *, {_YEAR} AS fiscal_year FROM silver WHERE start_date_parsed IS NOT NULL),
h AS (SELECT fiscal_year, recipient_name_clean, sum(award_amount) AS spend, count(*) AS awards FROM d GROUP BY ALL),
v AS (SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY spend DESC, recipient_name_clean) AS rank,
             count(*) OVER (PARTITION BY fiscal_year) AS n,
             min(fiscal_year) OVER (PARTITION BY recipient_name_clean) AS first_year
      FROM h),
m AS (SELECT fiscal_year, count(DISTINCT month(start_date_parsed)) AS months,
             sum(award_amount) FILTER (month(start_date_parsed) = 9) AS late FROM d GROUP BY ALL),
n AS (SELECT {_YEAR} AS fiscal_year, count(*) AS near FROM ({DUPLICATE_AWARDS_SQL}) AS x GROUP BY ALL),
y AS (SELECT fiscal_year, CAST(sum(awards) AS BIGINT) AS award_count, CAST(sum(spend) AS DECIMAL(18,2)) AS total_spend,
             count(*) AS recipient_count, count(*) FILTER (first_year = fiscal_year) AS new_recipients,
             sum(spend) FILTER (rank <= greatest(1, floor(n * 0.05))) AS top,
             min(recipient_name_clean) FILTER (rank = 1) AS largest_recipient
      FROM v GROUP BY ALL)
SELECT fiscal_year, award_count, total_spend, recipient_count, new_recipients,
       {sql_half_up_ratio("top", "total_spend")} AS top5_share_pct, largest_recipient,
       coalesce(near, 0) AS near_duplicates, {sql_half_up_ratio("late * months", "total_spend", scale=1)} AS year_end_ratio
FROM y JOIN m USING (fiscal_year) LEFT JOIN n USING (fiscal_year)
"""

YEAR_END_RIGOR_SQL = f"""
WITH {AWARDS_CTES_SQL},
d AS (SELECT *, {_YEAR} AS fiscal_year, month(start_date_parsed) = 9 AS is_year_end,
             EXISTS (SELECT 1 FROM award_actions a WHERE a.award_id = silver.award_id AND a.action_type <> 'NEW'
                     AND CAST(a.action_date AS DATE) - start_date_parsed BETWEEN 1 AND 90) AS changed
      FROM silver WHERE start_date_parsed IS NOT NULL),
n AS (SELECT {_YEAR} AS fiscal_year, month(start_date_parsed) = 9 AS is_year_end, count(*) AS near
      FROM ({DUPLICATE_AWARDS_SQL}) AS x GROUP BY ALL),
c AS (SELECT fiscal_year, is_year_end, count(*) AS award_count, CAST(sum(award_amount) AS DECIMAL(18,2)) AS total_spend,
             count(*) FILTER (changed) AS changed,
             count(*) FILTER (end_date_parsed IS NULL OR end_date_parsed < start_date_parsed) AS bad
      FROM d GROUP BY ALL)
SELECT fiscal_year, is_year_end, award_count, total_spend,
       {sql_half_up_ratio("coalesce(near, 0)", "award_count")} AS near_duplicate_pct,
       {sql_half_up_ratio("changed", "award_count")} AS changed_pct,
       {sql_half_up_ratio("bad", "award_count")} AS bad_term_pct
FROM c LEFT JOIN n USING (fiscal_year, is_year_end)
"""
