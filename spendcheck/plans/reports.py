"""Report tables for the dashboard: the executive summary and findings by category.

Each figure is a one-row aggregate; the summary places them side by side as scalar subqueries, so
no rows are joined and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcheck.functions.money import MONEY
from spendcheck.operators import benford, cleaning, concentration, duplicates, duties, matching, timing
from spendcheck.plans import jobs
from spendcheck.sources.tables import materialize, read_table


def findings_by_category(
    concentration_df: DataFrame, duplicate_df: DataFrame, year_end_df: DataFrame
) -> DataFrame:
    """Flagged counts of the three award tests: recipients tiered HIGH or MEDIUM, near-duplicate
    awards, and year-end awards."""
    parts = [
        ("concentration", concentration_df.filter(F.col("risk_flag").isin("HIGH", "MEDIUM"))),
        ("near_duplicate", duplicate_df),
        ("year_end", year_end_df),
    ]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).cast("long").alias("flagged_count")).select(
            F.lit(name).alias("category"), "flagged_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def executive_summary(
    spark: SparkSession,
    silver: DataFrame,
    concentration_df: DataFrame,
    duplicate_df: DataFrame,
    journal: DataFrame,
    exceptions: DataFrame,
) -> DataFrame:
    """One row of headline figures across the award and ledger modules."""
    spike = timing.year_end_spike(timing.monthly_spend(silver))
    analysis = benford.benford_analysis(journal)
    rate = duties.sod_rate(journal)
    figures = {
        "clean_award_rows": silver.agg(F.count(F.lit(1)).cast("long")),
        "total_spend": silver.agg(F.sum("award_amount").cast(MONEY)),
        "top5_share_pct": concentration.top_share(concentration_df).select("top_share_pct"),
        "largest_vendor_pct": concentration_df.filter(F.col("rank") == 1).select("pct_of_total_spend"),
        "near_duplicates": duplicate_df.agg(F.count(F.lit(1)).cast("long")),
        "year_end_ratio": spike.select("spike_ratio"),
        "benford_population": analysis.agg(F.sum("count").cast("long")),
        "benford_flagged_digits": benford.benford_test(analysis).agg(
            F.count_if("flagged").cast("long")
        ),
        "sod_conflicts": rate.select("conflicts"),
        "sod_pct": rate.select("conflict_pct"),
        "match_exceptions": exceptions.agg(F.count(F.lit(1)).cast("long")),
    }
    return spark.range(1).select(*[df.scalar().alias(name) for name, df in figures.items()])


def executive_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The executive summary from the input tables, default parameters throughout."""
    silver = materialize(jobs.silver_awards(spark, tables_dir))
    conc = concentration.vendor_concentration(silver)
    dups = duplicates.duplicate_awards(duplicates.previous_award(silver))
    journal = read_table(spark, tables_dir, "journal_entries")
    exceptions = matching.match_exceptions(
        matching.three_way_match(
            read_table(spark, tables_dir, "purchase_orders"),
            read_table(spark, tables_dir, "goods_receipts"),
            read_table(spark, tables_dir, "vendor_invoices"),
        )
    )
    return executive_summary(spark, silver, conc, dups, journal, exceptions)


def findings_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged counts of the three award tests from the input tables."""
    silver = materialize(jobs.silver_awards(spark, tables_dir))
    return findings_by_category(
        concentration.vendor_concentration(silver),
        duplicates.duplicate_awards(duplicates.previous_award(silver)),
        timing.timing_risk(silver),
    )


# Reference SQL (DuckDB) over views named like the input tables; tests compare the reports with it.

EXECUTIVE_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({cleaning.CLEAN_AWARDS_SQL}) AS s) AS clean_award_rows,
       (SELECT CAST(sum(award_amount) AS DECIMAL(18,2)) FROM ({cleaning.CLEAN_AWARDS_SQL}) AS s)
         AS total_spend,
       (SELECT top_share_pct FROM ({concentration.TOP_SHARE_SQL}) AS t) AS top5_share_pct,
       (SELECT pct_of_total_spend FROM ({concentration.VENDOR_CONCENTRATION_SQL}) AS c
         WHERE rank = 1) AS largest_vendor_pct,
       (SELECT count(*) FROM ({duplicates.DUPLICATE_AWARDS_SQL}) AS d) AS near_duplicates,
       (SELECT spike_ratio FROM ({timing.YEAR_END_SPIKE_SQL}) AS y) AS year_end_ratio,
       (SELECT CAST(sum(count) AS BIGINT) FROM ({benford.BENFORD_ANALYSIS_SQL}) AS b)
         AS benford_population,
       (SELECT count(*) FILTER (WHERE flagged) FROM ({benford.BENFORD_TEST_SQL}) AS b)
         AS benford_flagged_digits,
       (SELECT conflicts FROM ({duties.SOD_RATE_SQL}) AS r) AS sod_conflicts,
       (SELECT conflict_pct FROM ({duties.SOD_RATE_SQL}) AS r) AS sod_pct,
       (SELECT count(*) FROM ({matching.MATCH_EXCEPTIONS_SQL}) AS m) AS match_exceptions
"""

FINDINGS_BY_CATEGORY_SQL = f"""
SELECT 'concentration' AS category, count(*) AS flagged_count
FROM ({concentration.VENDOR_CONCENTRATION_SQL}) AS c WHERE risk_flag IN ('HIGH', 'MEDIUM')
UNION ALL
SELECT 'near_duplicate', count(*) FROM ({duplicates.DUPLICATE_AWARDS_SQL}) AS d
UNION ALL
SELECT 'year_end', count(*) FROM ({timing.TIMING_RISK_SQL}) AS t
"""
