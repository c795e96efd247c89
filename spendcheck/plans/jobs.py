"""Jobs: each reads the input tables from a folder, runs the audit operators and returns the result.

Every job takes ``(spark, tables_dir)``. Jobs that produce a layer table of the audit (bronze,
silver or gold) also write it, replacing it whole, under the session's output root
(``spendcheck.output.dir``, else the warehouse), and return it as read back from storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcheck.operators import (
    approx,
    benford,
    cleaning,
    concentration,
    duplicates,
    duties,
    fiscal_years,
    integrity,
    matching,
    outliers,
    planting,
    recall,
    screens,
    settlement,
    similar_names,
    synthetic,
    timing,
)
from spendcheck.plans import incremental
from spendcheck.sources import award_pages as pages_src
from spendcheck.sources import award_responses
from spendcheck.sources.tables import (
    INPUT_TABLES,
    LEDGER_TABLES,
    materialize,
    ordered_preview as _ordered_preview,
    output_root,
    read_table,
    spread_if_narrow,
    table_row_counts as _table_row_counts,
    write_table,
)

# Names of the tables the audit writes.
BRONZE_AWARDS = "bronze_awards"
SILVER_AWARDS = "silver_awards"
REJECTED_AWARDS = "rejected_awards"
GOLD_VENDOR_CONCENTRATION = "gold_vendor_concentration"
GOLD_DUPLICATE_AWARDS = "gold_duplicate_awards"
GOLD_TIMING_RISK = "gold_timing_risk"
GOLD_BENFORD_ANALYSIS = "gold_benford_analysis"
GOLD_SOD_CONFLICTS = "gold_sod_conflicts"
GOLD_MATCH_EXCEPTIONS = "gold_3way_match_exceptions"


# ---------------------------------------------------------------------------------------------
# Shared inputs


def bronze_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed pages flattened to one row per award (not written). Pages are spread over the
    cores first when the landing folder reads as too few partitions, since cleaning is per-row
    work on every award."""
    pages = spread_if_narrow(read_table(spark, tables_dir, "award_pages"))
    return pages_src.flatten_award_pages(pages)


def silver_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean awards computed from the landed pages (not written)."""
    return cleaning.clean_awards(bronze_awards(spark, tables_dir))


def _journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "journal_entries")


def _match(spark: SparkSession, tables_dir: str, order_columns=()) -> DataFrame:
    return matching.three_way_match(
        read_table(spark, tables_dir, "purchase_orders"),
        read_table(spark, tables_dir, "goods_receipts"),
        read_table(spark, tables_dir, "vendor_invoices"),
        order_columns=order_columns,
    )


# ---------------------------------------------------------------------------------------------
# Sources, bronze and silver


def land_award_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten every landed page into the bronze awards table and write it whole."""
    return write_table(bronze_awards(spark, tables_dir), BRONZE_AWARDS)


def page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed page: records, running total in its pull, cap, gaps, pulls that stopped early."""
    return pages_src.page_manifest(read_table(spark, tables_dir, "award_pages"))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every input table and of the flattened awards, as the load check."""
    tables = {name: read_table(spark, tables_dir, name) for name in INPUT_TABLES}
    # Awards are counted from the list sizes, without flattening the pages.
    awards = tables["award_pages"].agg(F.sum(F.size("results")).cast("long").alias("row_count"))
    return _table_row_counts(tables).unionByName(
        awards.select(F.lit("awards").alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"))
    )


def ordered_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 journal entries by ``je_id`` (then every other column), for quick inspection."""
    return _ordered_preview(_journal(spark, tables_dir), n=10, order_by=["je_id"])


def clean_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed awards into silver and write it whole."""
    return write_table(silver_awards(spark, tables_dir), SILVER_AWARDS)


def rejected_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the invalid bronze rows, with reasons, apart from silver."""
    return write_table(cleaning.rejected_awards(bronze_awards(spark, tables_dir)), REJECTED_AWARDS)


def recipient_name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw recipient spelling with its canonical name and row count."""
    return cleaning.recipient_name_map(bronze_awards(spark, tables_dir))


def distinct_raw_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 distinct raw recipient names."""
    return cleaning.distinct_raw_names(bronze_awards(spark, tables_dir))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct names before and after cleaning."""
    bronze = bronze_awards(spark, tables_dir)
    return cleaning.cleaning_report(bronze, cleaning.clean_awards(bronze))


def scope_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean awards of the audited types, agency and date range."""
    return cleaning.scope_population(silver_awards(spark, tables_dir))


def audit_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean contract awards whose latest action falls in the audited fiscal years."""
    return cleaning.audit_population(silver_awards(spark, tables_dir), read_table(spark, tables_dir, "award_actions"))


def incremental_clean_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the pages not yet processed into the incrementally kept silver awards.

    The kept table belongs to its source folder and to the cleaning rules (a hash of both names
    it), so sources never mix and rows cleaned under older rules are never mixed with new ones; a
    rerun over the same landed pages finds nothing new and changes nothing.
    """
    rules = "|".join([tables_dir.rstrip("/"), cleaning.SILVER_SCHEMA, cleaning.CLEAN_AWARDS_SQL])
    source_key = hashlib.sha1(rules.encode()).hexdigest()[:16]
    root = f"{output_root(spark)}/silver_awards_incremental/{source_key}"
    return incremental.merge_new_pages(spark, read_table(spark, tables_dir, "award_pages"), root)


def promote_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six silver ledger tables; return the silver vendor table."""
    silver = cleaning.promote_ledger({n: read_table(spark, tables_dir, n) for n in LEDGER_TABLES})
    written = {name: write_table(df, name) for name, df in silver.items()}
    return written["silver_vendor_master"]


# ---------------------------------------------------------------------------------------------
# Vendor concentration


def _concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration.vendor_concentration(silver_awards(spark, tables_dir))


def vendor_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, share, rank and tier for every clean recipient; writes the gold table."""
    return write_table(_concentration(spark, tables_dir), GOLD_VENDOR_CONCENTRATION)


def top_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of spend held by the top 5% of recipients."""
    return concentration.top_share(_concentration(spark, tables_dir))


def top_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 largest recipients by spend (a top-k, not a full ranking)."""
    return concentration.largest_vendors(silver_awards(spark, tables_dir))


def similar_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipients that may be one company under misspelt names, with the spend they hold together."""
    return similar_names.similar_recipients(materialize(_concentration(spark, tables_dir)))


def approx_top_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated top-5% share from a quantile sketch, without ranking every recipient."""
    return concentration.approx_top_share(silver_awards(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Near-duplicates


def _stored_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean awards computed once and checkpointed, for jobs that read them more than once."""
    return materialize(silver_awards(spark, tables_dir))


def previous_award(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean award with its recipient's previous award."""
    return duplicates.previous_award(_stored_silver(spark, tables_dir))


def _duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_awards(duplicates.previous_award(_stored_silver(spark, tables_dir)))


def duplicate_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate awards (30 days, 2%); writes the gold table."""
    return write_table(_duplicates(spark, tables_dir), GOLD_DUPLICATE_AWARDS)


def top_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 largest flagged near-duplicates."""
    return duplicates.top_near_duplicates(_duplicates(spark, tables_dir))


def hidden_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates that other awards of the same recipient separate."""
    return duplicates.hidden_duplicates(silver_awards(spark, tables_dir))


def duplicate_instalments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate awards, those that look like instalments last in review."""
    silver = _stored_silver(spark, tables_dir)
    return duplicates.duplicate_instalments(duplicates.duplicate_awards(duplicates.previous_award(silver)), silver)


def duplicate_exposure_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged near-duplicates per recipient and their share of its spend."""
    silver = _stored_silver(spark, tables_dir)
    flagged = duplicates.duplicate_awards(duplicates.previous_award(silver))
    totals = concentration.vendor_totals(silver).withColumn(
        "total_spend", F.col("total_spend").cast("decimal(18,2)")
    )
    return duplicates.duplicate_exposure_by_vendor(flagged, totals)


# ---------------------------------------------------------------------------------------------
# Year-end timing


def timing_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean awards starting in September; writes the gold table."""
    return write_table(timing.timing_risk(silver_awards(spark, tables_dir)), GOLD_TIMING_RISK)


def monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and count per calendar month, years pooled."""
    return timing.monthly_spend(silver_awards(spark, tables_dir))


def year_end_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """September spend over the mean month."""
    return timing.year_end_spike(timing.monthly_spend(silver_awards(spark, tables_dir)))


def yearly_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The award tests for each fiscal year over all landed pages and raw responses."""
    responses = award_responses.flatten_responses(read_table(spark, tables_dir, "award_responses")).drop("file_name")
    landed = bronze_awards(spark, tables_dir).unionByName(responses)
    return fiscal_years.yearly_audit(materialize(cleaning.clean_awards(landed)))


def year_end_rigor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signs of hasty review among year-end awards and among the year's other awards."""
    return fiscal_years.year_end_rigor(_stored_silver(spark, tables_dir), read_table(spark, tables_dir, "award_actions"))


def spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and count per year-month."""
    return timing.spend_trend(silver_awards(spark, tables_dir))


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable sample of 25 year-end awards."""
    return timing.review_sample(timing.timing_risk(silver_awards(spark, tables_dir)))


# ---------------------------------------------------------------------------------------------
# Benford


def leading_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every journal entry of the Benford population with its leading digit."""
    return benford.leading_digits(_journal(spark, tables_dir))


def benford_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading-digit counts and percents; writes the gold table."""
    return write_table(benford.benford_analysis(_journal(spark, tables_dir)), GOLD_BENFORD_ANALYSIS)


def benford_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading-digit deviations from Benford's law, flagged beyond 3 points."""
    return benford.benford_test(benford.benford_analysis(_journal(spark, tables_dir)))


def benford_second_digit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-digit Benford test on journal amounts of at least 10."""
    return benford.benford_second_digit(_journal(spark, tables_dir))


def benford_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Benford test per journal account with at least 100 entries."""
    return benford.benford_by_segment(_journal(spark, tables_dir))


def benford_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Benford test per creating user with at least 100 entries, where manipulation by one
    person shows that the pooled test dilutes."""
    return benford.benford_by_segment(_journal(spark, tables_dir), by="created_by")


# ---------------------------------------------------------------------------------------------
# Segregation of duties


def sod_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self-approved journal entries; writes the gold table."""
    return write_table(duties.sod_conflicts(_journal(spark, tables_dir)), GOLD_SOD_CONFLICTS)


def sod_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and percent of self-approved entries."""
    return duties.sod_rate(_journal(spark, tables_dir))


def sod_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 users with most self-approvals."""
    return duties.sod_by_user(_journal(spark, tables_dir), read_table(spark, tables_dir, "erp_users"))


def sod_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users with self-approvals in follow-up order."""
    return duties.sod_priority(_journal(spark, tables_dir), read_table(spark, tables_dir, "erp_users"))


# ---------------------------------------------------------------------------------------------
# Three-way match


def three_way_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their receipt and invoice amounts side by side."""
    return _match(spark, tables_dir)


def match_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices not tying to their order; writes the gold table."""
    return write_table(matching.match_exceptions(_match(spark, tables_dir)), GOLD_MATCH_EXCEPTIONS)


def missing_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rows with no receipt amount."""
    return matching.missing_receipts(_match(spark, tables_dir))


def missing_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rows with no invoice amount."""
    return matching.missing_invoices(_match(spark, tables_dir))


def match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, missing receipts, missing invoices and mismatches in one row."""
    return matching.match_summary(_match(spark, tables_dir))


def top_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 largest signed invoice-over-order variances."""
    return matching.top_mismatches(matching.match_exceptions(_match(spark, tables_dir)))


def ghost_vendor_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices with no order or from a high-risk vendor."""
    return matching.ghost_vendor_invoices(
        read_table(spark, tables_dir, "vendor_invoices"),
        read_table(spark, tables_dir, "purchase_orders"),
        read_table(spark, tables_dir, "vendor_master"),
    )


def mismatch_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match exceptions per ordering vendor."""
    exceptions = matching.match_exceptions(_match(spark, tables_dir, order_columns=("vendor_id",)))
    return matching.mismatch_by_cause(exceptions, read_table(spark, tables_dir, "vendor_master"))


def overbilling_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of overbilling rates that pile up at one vendor, category or approver."""
    exceptions = matching.match_exceptions(_match(spark, tables_dir, order_columns=("vendor_id", "approved_by")))
    return matching.overbilling_clusters(exceptions, read_table(spark, tables_dir, "vendor_master"))


def mismatch_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match exceptions per vendor category (null for vendors not in the vendor table)."""
    exceptions = matching.match_exceptions(_match(spark, tables_dir, order_columns=("vendor_id",)))
    return matching.mismatch_by(exceptions, read_table(spark, tables_dir, "vendor_master"), by="category")


def vendor_master_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors listed under more than one id with the same canonical name."""
    return cleaning.vendor_master_duplicates(read_table(spark, tables_dir, "vendor_master"))


def vendor_company_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors listed under more than one id for the same company, whatever its legal form."""
    return cleaning.vendor_company_duplicates(read_table(spark, tables_dir, "vendor_master"))


def duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices repeating a vendor's previous invoice amount within 30 days."""
    return matching.duplicate_invoices(read_table(spark, tables_dir, "vendor_invoices"))


# ---------------------------------------------------------------------------------------------
# Ledger screens


def split_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requester-vendor pairs whose under-limit orders within 7 days add up to the limit."""
    return screens.split_purchase_orders(read_table(spark, tables_dir, "purchase_orders"))


def off_hours_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal entries posted on a weekend or at night."""
    return screens.off_hours_postings(_journal(spark, tables_dir))


def round_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal entries with positive amounts that are multiples of 1,000."""
    return screens.round_amounts(_journal(spark, tables_dir))


def under_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase orders priced in [9,500, 10,000)."""
    return screens.under_threshold(read_table(spark, tables_dir, "purchase_orders"))


def journal_entry_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of screening flags per journal entry."""
    return screens.journal_entry_flags(_journal(spark, tables_dir))


def user_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening counts per creating user."""
    return screens.user_risk_profile(_journal(spark, tables_dir), read_table(spark, tables_dir, "erp_users"))


def vendor_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One review row per vendor combining the procure-to-pay screens."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    invoices = read_table(spark, tables_dir, "vendor_invoices")
    vendors = read_table(spark, tables_dir, "vendor_master")
    exceptions = matching.match_exceptions(_match(spark, tables_dir, order_columns=("vendor_id",)))
    ghosts = matching.ghost_vendor_invoices(invoices, orders, vendors)
    return screens.vendor_risk_profile(vendors, orders, invoices, exceptions, ghosts)


# ---------------------------------------------------------------------------------------------
# Approximate answers


def approx_distinct_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clean names and raw spellings, in one pass over the landed awards."""
    return approx.approx_distinct_recipients(bronze_awards(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of journal amounts per account."""
    return approx.approx_amount_quantiles(_journal(spark, tables_dir))


def approx_sod_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily self-approval rate from a 10% hash sample of the journal."""
    return approx.approx_sod_rate_by_day(_journal(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Labelled test populations, derived from the given tables.


def derive_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most one generated receipt per purchase order."""
    return synthetic.derive_receipts(read_table(spark, tables_dir, "purchase_orders"))


def derive_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most one generated invoice per purchase order."""
    return synthetic.derive_invoices(read_table(spark, tables_dir, "purchase_orders"))


def plant_threshold_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase orders with labelled just-under-threshold amounts planted."""
    return planting.plant_threshold_cluster(read_table(spark, tables_dir, "purchase_orders"))


def plant_overbilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices with labelled overbilling planted."""
    return planting.plant_overbilling(read_table(spark, tables_dir, "vendor_invoices"))


def plant_self_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal entries with labelled self-approvals planted."""
    return planting.plant_self_approval(_journal(spark, tables_dir))


def plant_off_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal entries with labelled Saturday-night postings planted."""
    return planting.plant_off_hours(_journal(spark, tables_dir))


def plant_round_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal entries with labelled round amounts planted."""
    return planting.plant_round_amounts(_journal(spark, tables_dir))


def check_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and flag volume of five checks against anomalies planted into the ledger tables."""
    return recall.check_recall(
        read_table(spark, tables_dir, "purchase_orders"),
        read_table(spark, tables_dir, "goods_receipts"),
        read_table(spark, tables_dir, "vendor_invoices"),
        _journal(spark, tables_dir),
    )


# ---------------------------------------------------------------------------------------------
# Outliers


def isolation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolation Forest score for every journal entry. Scoring is per-row work in Python workers,
    so a journal that reads as too few partitions is spread over the cores first."""
    return outliers.isolation_scores(spread_if_narrow(_journal(spark, tables_dir)))


def isolation_top_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 journal entries with the highest Isolation Forest scores."""
    return outliers.isolation_top_outliers(isolation_scores(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Raw responses, key links and settlement


def response_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw API response landed, failed or is malformed, with its number of awards."""
    return award_responses.response_outcomes(read_table(spark, tables_dir, "award_responses"))


def key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unknown keys on every link between the ledger tables."""
    return integrity.key_integrity({n: read_table(spark, tables_dir, n) for n in LEDGER_TABLES})


def order_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order against the sums of its receipts and invoices."""
    names = ("purchase_orders", "goods_receipts", "vendor_invoices")
    return settlement.order_settlement(*[read_table(spark, tables_dir, n) for n in names])


def procurement_duty_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders on which one person holds two or more procurement duties."""
    names = ("purchase_orders", "goods_receipts", "vendor_invoices", "erp_users")
    return settlement.procurement_duty_conflicts(*[read_table(spark, tables_dir, n) for n in names])
