"""Findings of the audit tests in a common shape: compared between runs, listed together, counted at other limits."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcheck.functions.money import MONEY, to_money
from spendcheck.operators import benford, cleaning, concentration, duplicates, duties, matching, screens, timing
from spendcheck.plans import jobs
from spendcheck.sources.award_pages import flatten_award_pages
from spendcheck.sources.tables import materialize, read_table, write_table

AWARD_FINDINGS = "award_findings"

# Limits at which the tests are counted by default.
SWEEP_DAYS = (7, 15, 30, 60)
SWEEP_PCT = (0, 1, 2, 5)
SWEEP_SHARE = (1, 2, 5, 10)
SWEEP_POINTS = (1, 2, 3, 5)
SWEEP_TOLERANCE = ("0.01", 1, 10, 100)
SWEEP_BAND = (100, 250, 500, 1000)


def _flagged_awards(silver: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Concentrated recipients, near-duplicates and year-end awards of stored clean awards."""
    tiers = concentration.vendor_concentration(silver)
    near = duplicates.duplicate_awards(duplicates.previous_award(silver))
    return tiers.where(F.col("risk_flag").isin("HIGH", "MEDIUM")), near, timing.timing_risk(silver)


def award_findings(silver: DataFrame) -> DataFrame:
    """The different findings (category, recipient_name_clean, award_id) of the three award tests."""
    tiers, near, late = _flagged_awards(silver)
    named = {"near_duplicate": near, "year_end": late}
    out = tiers.select(F.lit("concentration").alias("category"), "recipient_name_clean", F.lit(None).cast("string").alias("award_id"))
    for category, df in named.items():
        out = out.unionByName(df.select(F.lit(category).alias("category"), "recipient_name_clean", "award_id"))
    return out.distinct()


def new_findings(before: DataFrame, now: DataFrame) -> DataFrame:
    """Findings that only one of two runs has: ``new`` if only ``now`` has them, ``gone`` if only ``before`` has."""
    new = now.subtract(before).withColumn("change", F.lit("new"))
    return new.unionByName(before.subtract(now).withColumn("change", F.lit("gone")))


def new_findings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the newest pull changed in the findings of the award tests.

    The findings without that pull and with it are stored as two versions of one table, so that the earlier
    ones stay readable beside the new ones.
    """
    pages = read_table(spark, tables_dir, "award_pages")
    newest = pages.agg(F.max(F.struct("landed_at", "pull_id")).alias("last")).select("last.pull_id").first()[0]

    def stored_findings(landed: DataFrame) -> DataFrame:
        silver = materialize(cleaning.clean_awards(flatten_award_pages(landed)))
        return write_table(award_findings(silver), AWARD_FINDINGS)

    before = stored_findings(pages.where(~F.col("pull_id").eqNullSafe(F.lit(newest))))
    return new_findings(before, stored_findings(pages))


def award_case_files(near: DataFrame, late: DataFrame, pages: DataFrame, actions: DataFrame) -> DataFrame:
    """For each award that the near-duplicate or the year-end test lists: how its raw record landed, and what was done since.

    Only entries and actions of listed awards are grouped. Raw entries count as often as their pages landed.
    """
    listed = near.select("award_id", F.lit(True).alias("near"), F.lit(False).alias("late"))
    listed = listed.unionByName(late.select("award_id", F.lit(False).alias("near"), F.lit(True).alias("late")))
    listed = listed.where("award_id is not null").groupBy("award_id").agg(F.max("near").alias("near_duplicate"), F.max("late").alias("year_end"))
    listed = materialize(listed)
    entries = pages.select("file_name", "landed_at", F.explode("results").alias("entry"))
    entries = entries.select("file_name", "landed_at", F.col("entry.Award ID").alias("award_id"), F.col("entry.Recipient Name").alias("name"))
    landed = entries.join(listed, "award_id", "left_semi").groupBy("award_id").agg(
        F.count("*").alias("listings"),
        F.count_distinct("name").alias("spellings"),
        F.min(F.struct("landed_at", "file_name")).alias("first"),
    )
    done = actions.join(listed, "award_id", "left_semi").groupBy("award_id").agg(
        F.count("*").alias("action_count"),
        F.count_if(F.col("action_type") == "EXTENSION").alias("extension_count"),
        F.to_date(F.max("action_date")).alias("latest_action_date"),
    )
    return listed.join(landed, "award_id").join(done, "award_id", "left").select(
        "award_id", "near_duplicate", "year_end", "listings", "spellings", F.col("first.file_name").alias("first_file"),
        F.coalesce("action_count", F.lit(0)).alias("action_count"),
        F.coalesce("extension_count", F.lit(0)).alias("extension_count"),
        "latest_action_date",
    )


def award_case_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence for each award that the near-duplicate or the year-end test lists."""
    silver = materialize(jobs.silver_awards(spark, tables_dir))
    near = duplicates.duplicate_awards(duplicates.previous_award(silver))
    sources = [read_table(spark, tables_dir, n) for n in ("award_pages", "award_actions")]
    return award_case_files(near, timing.timing_risk(silver), *sources)


def findings_register(
    tiers: DataFrame, near: DataFrame, late: DataFrame, digits: DataFrame, conflicts: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """All findings of the six tests as (test, subject, party, amount, finding_date, party_findings).

    ``digits`` are the flagged rows of Benford's test, ``exceptions`` carry the order's ``vendor_id``. The
    findings of a party are counted before they are joined back, so that one with very many is never
    gathered in one task.
    """
    none = F.lit(None)
    shapes = [
        ("concentration", tiers, "recipient_name_clean", "recipient_name_clean", F.col("total_spend"), none),
        ("near_duplicate", near, "award_id", "recipient_name_clean", F.col("award_amount"), F.col("start_date_parsed")),
        ("year_end", late, "award_id", "recipient_name_clean", F.col("award_amount"), F.col("start_date_parsed")),
        ("benford", digits, "leading_digit", None, none, none),
        ("self_approval", conflicts, "je_id", "created_by", to_money("amount"), F.to_date("je_datetime")),
        ("three_way_match", exceptions, "invoice_id", "vendor_id", F.col("variance_amount"), none),
    ]
    out = None
    for test, df, subject, party, amount, day in shapes:
        rows = df.select(
            F.lit(test).alias("test"),
            F.col(subject).cast("string").alias("subject"),
            (F.col(party) if party else none).cast("string").alias("party"),
            amount.cast(MONEY).alias("amount"),
            day.cast("date").alias("finding_date"),
        )
        out = rows if out is None else out.unionByName(rows)
    out = materialize(out)
    counts = out.where("party is not null").groupBy("test", "party").agg(F.count("*").alias("party_findings"))
    # Findings without a party skip the join, in which they would all meet in one task.
    alone = out.where("party is null").withColumn("party_findings", none.cast("long"))
    return out.join(counts, ["test", "party"]).select(*out.columns, "party_findings").unionByName(alone)


def _match(spark: SparkSession, tables_dir: str, *order_columns: str) -> DataFrame:
    names = ("purchase_orders", "goods_receipts", "vendor_invoices")
    return matching.three_way_match(*[read_table(spark, tables_dir, n) for n in names], order_columns=order_columns)


def findings_register_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One work list of the findings of all six audit tests."""
    silver = materialize(jobs.silver_awards(spark, tables_dir))
    journal = read_table(spark, tables_dir, "journal_entries")
    digits = benford.benford_test(benford.benford_analysis(journal)).where("flagged")
    exceptions = matching.match_exceptions(_match(spark, tables_dir, "vendor_id"))
    return findings_register(*_flagged_awards(silver), digits, duties.sod_conflicts(journal), exceptions)


def count_at_limits(df: DataFrame, tests: dict[str, tuple[Iterable, Callable[[Column], Column]]]) -> DataFrame:
    """(test, setting, flagged_count): how many rows of ``df`` each test flags at each of its settings, in one pass."""
    asked = [(test, Decimal(str(s)), flagged) for test, (settings, flagged) in tests.items() for s in settings]
    counts = df.agg(*[F.count_if(flagged(F.lit(s))).alias(f"n{i}") for i, (_, s, flagged) in enumerate(asked)])
    rows = [
        F.struct(F.lit(test).alias("test"), F.lit(s).cast(MONEY).alias("setting"), F.col(f"n{i}").cast("long").alias("flagged_count"))
        for i, (test, s, _) in enumerate(asked)
    ]
    return counts.select(F.inline(F.array(*rows)))


def threshold_sweep(
    previous: DataFrame, tiers: DataFrame, digits: DataFrame, matched: DataFrame, orders: DataFrame,
    days=SWEEP_DAYS, pct=SWEEP_PCT, share=SWEEP_SHARE, points=SWEEP_POINTS, tolerance=SWEEP_TOLERANCE, band=SWEEP_BAND,
) -> DataFrame:
    """How many findings the tests give at several settings of their limits, each table read in one pass.

    The inputs are those of the tests: awards with their previous one, recipients with their share, Benford's
    digits, the three-way match and the purchase orders.
    """
    gap, change = F.col("days_since_prev"), F.abs(F.col("award_amount") - F.col("prev_amount")) * F.lit(100)
    near = {
        "near_duplicate_days": (days, lambda s: (gap <= s) & (change <= F.lit(2) * F.col("prev_amount"))),
        "near_duplicate_pct": (pct, lambda s: (gap <= 30) & (change <= s * F.col("prev_amount"))),
    }
    variance = F.abs(F.col("invoice_amount") - F.col("po_amount"))
    amount = to_money("po_amount")
    limit = F.lit(screens.APPROVAL_LIMIT)
    found = [
        count_at_limits(previous, near),
        count_at_limits(tiers, {"concentration": (share, lambda s: F.col("pct_of_total_spend").cast("decimal(5,2)") >= s)}),
        count_at_limits(digits, {"benford": (points, lambda s: F.abs(F.col("deviation")).cast("decimal(5,2)") > s)}),
        count_at_limits(matched, {"three_way_match": (tolerance, lambda s: variance > s)}),
        count_at_limits(orders, {"under_threshold": (band, lambda s: (amount >= limit - s) & (amount < limit))}),
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def threshold_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of the audit tests at four settings of each limit."""
    silver = materialize(jobs.silver_awards(spark, tables_dir))
    digits = benford.benford_test(benford.benford_analysis(read_table(spark, tables_dir, "journal_entries")))
    return threshold_sweep(
        duplicates.previous_award(silver), concentration.vendor_concentration(silver), digits,
        _match(spark, tables_dir), read_table(spark, tables_dir, "purchase_orders"),
    )


# Reference SQL (DuckDB) over views named like the input tables; tests compare the jobs with it.

_MATCH_WITH_VENDOR_SQL = f"""
SELECT m.*, (SELECT any_value(vendor_id) FROM purchase_orders p WHERE p.po_id = m.po_id) AS vendor_id
FROM ({matching.MATCH_EXCEPTIONS_SQL}) AS m
"""

FINDINGS_REGISTER_SQL = f"""
WITH f AS (
  SELECT 'concentration' AS test, recipient_name_clean AS subject, recipient_name_clean AS party,
         total_spend AS amount, CAST(NULL AS DATE) AS finding_date
  FROM ({concentration.VENDOR_CONCENTRATION_SQL}) AS c WHERE risk_flag IN ('HIGH', 'MEDIUM')
  UNION ALL
  SELECT 'near_duplicate', award_id, recipient_name_clean, award_amount, start_date_parsed
  FROM ({duplicates.DUPLICATE_AWARDS_SQL}) AS d
  UNION ALL
  SELECT 'year_end', award_id, recipient_name_clean, award_amount, start_date_parsed
  FROM ({timing.TIMING_RISK_SQL}) AS t
  UNION ALL
  SELECT 'benford', CAST(leading_digit AS VARCHAR), NULL, NULL, NULL
  FROM ({benford.BENFORD_TEST_SQL}) AS b WHERE flagged
  UNION ALL
  SELECT 'self_approval', CAST(je_id AS VARCHAR), CAST(created_by AS VARCHAR),
         CASE WHEN isfinite(amount) THEN TRY_CAST(amount AS DECIMAL(18,2)) END, CAST(je_datetime AS DATE)
  FROM ({duties.SOD_CONFLICTS_SQL}) AS s
  UNION ALL
  SELECT 'three_way_match', CAST(invoice_id AS VARCHAR), CAST(vendor_id AS VARCHAR), variance_amount, NULL
  FROM ({_MATCH_WITH_VENDOR_SQL}) AS m
)
SELECT *, CASE WHEN party IS NOT NULL THEN count(*) OVER (PARTITION BY test, party) END AS party_findings FROM f
"""


def _sweep_sql(test: str, settings: Iterable, rows: str, flagged: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{test}' AS test, CAST({s} AS DECIMAL(18,2)) AS setting, count(*) AS flagged_count "
        f"FROM ({rows}) AS r WHERE {flagged.format(s)}"
        for s in settings
    )


_CHANGE = "abs(award_amount - prev_amount) * 100 <= {} * prev_amount"

THRESHOLD_SWEEP_SQL = " UNION ALL ".join([
    _sweep_sql("near_duplicate_days", SWEEP_DAYS, duplicates.PREVIOUS_AWARD_SQL, "days_since_prev <= {} AND " + _CHANGE.format(2)),
    _sweep_sql("near_duplicate_pct", SWEEP_PCT, duplicates.PREVIOUS_AWARD_SQL, "days_since_prev <= 30 AND " + _CHANGE),
    _sweep_sql("concentration", SWEEP_SHARE, concentration.VENDOR_CONCENTRATION_SQL, "pct_of_total_spend >= {}"),
    _sweep_sql("benford", SWEEP_POINTS, benford.BENFORD_TEST_SQL, "abs(deviation) > {}"),
    _sweep_sql("three_way_match", SWEEP_TOLERANCE, matching.THREE_WAY_MATCH_SQL, "abs(invoice_amount - po_amount) > {}"),
    _sweep_sql("under_threshold", SWEEP_BAND, "SELECT CAST(po_amount AS DECIMAL(18,2)) AS a FROM purchase_orders", "a >= 10000 - {} AND a < 10000"),
])


def _findings_sql(pages: str) -> str:
    """The different award findings over the landed pages that the condition ``pages`` keeps."""
    parts = [
        f"SELECT 'concentration' AS category, recipient_name_clean, NULL AS award_id FROM ({concentration.VENDOR_CONCENTRATION_SQL}) AS c WHERE risk_flag <> 'LOW'",
        f"SELECT 'near_duplicate', recipient_name_clean, award_id FROM ({duplicates.DUPLICATE_AWARDS_SQL}) AS d",
        f"SELECT 'year_end', recipient_name_clean, award_id FROM ({timing.TIMING_RISK_SQL}) AS t",
    ]
    landed = f"(SELECT * FROM award_pages WHERE {pages})"
    return " UNION ".join(parts).replace("FROM award_pages", f"FROM {landed} AS award_pages")


_NEWEST = "pull_id = (SELECT arg_max(pull_id, (landed_at, pull_id)) FROM all_pages)"

NEW_FINDINGS_SQL = f"""
WITH all_pages AS (SELECT pull_id, landed_at FROM award_pages),
before AS ({_findings_sql("NOT " + _NEWEST)}), now AS ({_findings_sql("true")})
SELECT *, 'new' AS change FROM (SELECT * FROM now EXCEPT SELECT * FROM before) AS n
UNION ALL
SELECT *, 'gone' FROM (SELECT * FROM before EXCEPT SELECT * FROM now) AS g
"""

AWARD_CASE_FILES_SQL = f"""
WITH near AS (SELECT DISTINCT award_id FROM ({duplicates.DUPLICATE_AWARDS_SQL}) AS d),
late AS (SELECT DISTINCT award_id FROM ({timing.TIMING_RISK_SQL}) AS t),
ids AS (SELECT award_id FROM near UNION SELECT award_id FROM late),
e AS (SELECT file_name, landed_at, unnest(results) AS r FROM award_pages),
l AS (SELECT r."Award ID" AS award_id, count(*) AS listings, count(DISTINCT r."Recipient Name") AS spellings,
             arg_min(file_name, (landed_at, file_name)) AS first_file FROM e GROUP BY 1),
a AS (SELECT award_id, count(*) AS action_count, count(*) FILTER (action_type = 'EXTENSION') AS extension_count,
             CAST(max(action_date) AS DATE) AS latest_action_date FROM award_actions GROUP BY 1)
SELECT award_id, award_id IN (SELECT award_id FROM near WHERE award_id IS NOT NULL) AS near_duplicate,
       award_id IN (SELECT award_id FROM late WHERE award_id IS NOT NULL) AS year_end, listings, spellings, first_file,
       coalesce(action_count, 0) AS action_count, coalesce(extension_count, 0) AS extension_count, latest_action_date
FROM ids JOIN l USING (award_id) LEFT JOIN a USING (award_id)
"""
