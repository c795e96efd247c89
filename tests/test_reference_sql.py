"""Each job against its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import pytest

import compare
from spendcheck.operators import (
    benford,
    cleaning,
    concentration,
    duplicates,
    duties,
    matching,
    screens,
    timing,
)
from spendcheck.plans import jobs
from spendcheck.sources import award_pages, tables

CASES = {
    "land_award_pages": cleaning.LAND_AWARD_PAGES_SQL,
    "page_manifest": award_pages.PAGE_MANIFEST_SQL,
    "clean_awards": cleaning.CLEAN_AWARDS_SQL,
    "rejected_awards": cleaning.REJECTED_AWARDS_SQL,
    "recipient_name_map": cleaning.RECIPIENT_NAME_MAP_SQL,
    "distinct_raw_names": cleaning.DISTINCT_RAW_NAMES_SQL,
    "cleaning_report": cleaning.CLEANING_REPORT_SQL,
    "scope_population": cleaning.SCOPE_POPULATION_SQL,
    "audit_population": cleaning.AUDIT_POPULATION_SQL,
    "promote_ledger": cleaning.PROMOTED_VENDORS_SQL,
    "vendor_concentration": concentration.VENDOR_CONCENTRATION_SQL,
    "top_share": concentration.TOP_SHARE_SQL,
    "top_vendors": concentration.TOP_VENDORS_SQL,
    "previous_award": duplicates.PREVIOUS_AWARD_SQL,
    "duplicate_awards": duplicates.DUPLICATE_AWARDS_SQL,
    "top_near_duplicates": duplicates.TOP_NEAR_DUPLICATES_SQL,
    "duplicate_exposure_by_vendor": duplicates.DUPLICATE_EXPOSURE_BY_VENDOR_SQL,
    "duplicate_instalments": duplicates.DUPLICATE_INSTALMENTS_SQL,
    "hidden_duplicates": duplicates.HIDDEN_DUPLICATES_SQL,
    "timing_risk": timing.TIMING_RISK_SQL,
    "monthly_spend": timing.MONTHLY_SPEND_SQL,
    "year_end_spike": timing.YEAR_END_SPIKE_SQL,
    "spend_trend": timing.SPEND_TREND_SQL,
    "leading_digits": benford.LEADING_DIGITS_SQL,
    "benford_analysis": benford.BENFORD_ANALYSIS_SQL,
    "benford_test": benford.BENFORD_TEST_SQL,
    "benford_by_segment": benford.BENFORD_BY_SEGMENT_SQL,
    "sod_conflicts": duties.SOD_CONFLICTS_SQL,
    "sod_rate": duties.SOD_RATE_SQL,
    "sod_by_user": duties.SOD_BY_USER_SQL,
    "sod_priority": duties.SOD_PRIORITY_SQL,
    "three_way_match": matching.THREE_WAY_MATCH_SQL,
    "match_exceptions": matching.MATCH_EXCEPTIONS_SQL,
    "missing_receipts": matching.MISSING_RECEIPTS_SQL,
    "missing_invoices": matching.MISSING_INVOICES_SQL,
    "match_summary": matching.MATCH_SUMMARY_SQL,
    "top_mismatches": matching.TOP_MISMATCHES_SQL,
    "ghost_vendor_invoices": matching.GHOST_VENDOR_INVOICES_SQL,
    "mismatch_by_cause": matching.MISMATCH_BY_CAUSE_SQL,
    "off_hours_postings": screens.OFF_HOURS_POSTINGS_SQL,
    "round_amounts": screens.ROUND_AMOUNTS_SQL,
    "under_threshold": screens.UNDER_THRESHOLD_SQL,
    "journal_entry_flags": screens.JOURNAL_ENTRY_FLAGS_SQL,
    "user_risk_profile": screens.USER_RISK_PROFILE_SQL,
    "vendor_risk_profile": screens.VENDOR_RISK_PROFILE_SQL,
    "duplicate_invoices": matching.DUPLICATE_INVOICES_SQL,
    "split_purchase_orders": screens.SPLIT_PURCHASE_ORDERS_SQL,
    "overbilling_clusters": matching.OVERBILLING_CLUSTERS_SQL,
    "mismatch_by_category": matching.MISMATCH_BY_CATEGORY_SQL,
    "vendor_master_duplicates": cleaning.VENDOR_MASTER_DUPLICATES_SQL,
    "vendor_company_duplicates": cleaning.VENDOR_COMPANY_DUPLICATES_SQL,
    "benford_by_user": benford.BENFORD_BY_USER_SQL,
    "table_row_counts": tables.TABLE_ROW_COUNTS_SQL,
    "ordered_preview": tables.ORDERED_PREVIEW_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, sql_rows = compare.run_sql(tables_dir, CASES[name])
    assert compare.diff(df.columns, rows, cols, sql_rows) == ""


RANGE_SORTED = [
    "page_manifest",
    "vendor_concentration",
    "top_share",
    "previous_award",
    "duplicate_awards",
    "duplicate_instalments",
    "hidden_duplicates",
    "duplicate_invoices",
    "sod_priority",
]


@pytest.mark.parametrize("name", RANGE_SORTED)
def test_range_sorted_jobs_across_partition_boundaries(spark, uncoalesced, data_root, name):
    tables_dir = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, tables_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, sql_rows = compare.run_sql(tables_dir, CASES[name])
    assert compare.diff(df.columns, rows, cols, sql_rows) == ""
