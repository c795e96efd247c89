"""Hand-made boundary cases for the audit operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import compare

from spendcheck.functions.names import normalize_entity_name, normalize_vendor_name
from spendcheck.operators import benford, cleaning, concentration, duplicates, duties, matching, timing
from spendcheck.sources.award_pages import BRONZE_COLUMNS, page_manifest

BRONZE_DDL = ", ".join(
    f"{c} double" if c == "award_amount" else f"{c} string" for c in BRONZE_COLUMNS
)


def bronze(spark, rows):
    """Bronze award rows from (award_id, recipient_name, start_date, award_amount) tuples."""
    full = [
        (aid, name, start, None, amount, "Agency", "Sub", "DELIVERY ORDER", "Agency", "Sub")
        for aid, name, start, amount in rows
    ]
    return spark.createDataFrame(full, BRONZE_DDL)


@pytest.mark.parametrize(
    "raw, clean",
    [
        ("Acme, Inc.", "ACME"),
        ("acme L.L.C.", "ACME"),
        ("Acme Corporation", "ACME"),
        ("Acme Co., Ltd.", "ACME CO"),
        ("Acmeco", "ACMECO"),
        ("Acme Incorporated", "ACME INCORPORATED"),
        ("Inc Acme", "INC ACME"),
        ("Acme,Inc.", "ACMEINC"),
        ("Acme-Co", "ACME-"),
        ("  Acme \t  Widgets\tLLC \t", "ACME WIDGETS"),
        ("Straße Holdings", "STRASSE HOLDINGS"),
        ("Acme Widgets", "ACME WIDGETS"),
        ("Inc.", ""),
        (None, None),
    ],
)
def test_entity_name(spark, raw, clean):
    df = spark.createDataFrame([(raw,)], "n string")
    assert df.select(normalize_entity_name("n")).first()[0] == clean


def test_vendor_name_keeps_suffix(spark):
    df = spark.createDataFrame([("Acme, Inc.",)], "n string")
    assert df.select(normalize_vendor_name("n")).first()[0] == "ACME INC"


def test_clean_awards_rows(spark):
    rows = [
        ("A1", "Acme Inc", "2024-13-45", 100.0),  # bad date: row stays with null date
        ("A2", "Acme Inc", "2024-01-05 10:00", 100.0),  # trailing time: null date
        ("A3", "Inc.", "2024-01-05", 100.0),  # name is only a suffix
        ("A4", None, "2024-01-05", 100.0),
        ("A5", "Acme Inc", "2024-01-05", None),
        ("A6", "Acme Inc", "2024-01-05", 0.0),
        ("A7", "Acme Inc", "2024-01-05", -5.0),
        ("A8", "Acme Inc", "2024-01-05", float("nan")),
        ("A9", "Acme Inc", "2024-01-05", 10.0),
        ("A9", "ACME, INC.", "2024-01-05", 10.0),  # two spellings of one award
        ("A9", "ACME, INC.", "2024-01-05", 10.0),  # exact copy
    ]
    b = bronze(spark, rows)
    silver = cleaning.clean_awards(b)
    got = sorted((r.award_id, r.recipient_name, r.start_date_parsed) for r in silver.collect())
    assert got == [
        ("A1", "Acme Inc", None),
        ("A2", "Acme Inc", None),
        ("A9", "ACME, INC.", dt.date(2024, 1, 5)),
        ("A9", "Acme Inc", dt.date(2024, 1, 5)),
    ]
    reasons = dict((r.award_id, r.reason) for r in cleaning.rejected_awards(b).collect())
    assert reasons == {
        "A3": "name_empty",
        "A4": "name_empty",
        "A5": "amount_missing",
        "A6": "amount_not_positive",
        "A7": "amount_not_positive",
        "A8": "amount_missing",
    }


def _silver(spark, rows):
    return cleaning.clean_awards(bronze(spark, rows))


@pytest.mark.parametrize("n, top", [(19, 1), (39, 1), (40, 2)])
def test_top_count(spark, n, top):
    rows = [(f"A{i}", f"Vendor {i:03d}", "2024-01-05", float(100 + i)) for i in range(n)]
    conc = concentration.vendor_concentration(_silver(spark, rows))
    assert concentration.top_share(conc).first().top_count == top


def test_concentration_tiers_use_rounded_share(spark):
    amounts = {"V1": 4996.0, "V2": 4994.0, "V3": 1996.0, "V4": 1994.0, "V5": 86020.0}
    rows = [(k, k, "2024-01-05", v) for k, v in amounts.items()]
    conc = concentration.vendor_concentration(_silver(spark, rows))
    tiers = {r.recipient_name_clean: (r.risk_flag, r.pct_of_total_spend, r.rank) for r in conc.collect()}
    assert tiers["V1"] == ("HIGH", 5.0, 2)
    assert tiers["V2"][0] == "MEDIUM"
    assert tiers["V3"][0] == "MEDIUM"
    assert tiers["V4"][0] == "LOW"
    assert tiers["V5"] == ("HIGH", 86.02, 1)


def test_equal_spend_ranks_by_name(spark):
    rows = [("A1", "Beta", "2024-01-05", 10.0), ("A2", "Alpha", "2024-01-05", 10.0)]
    conc = concentration.vendor_concentration(_silver(spark, rows))
    assert {r.recipient_name_clean: r.rank for r in conc.collect()} == {"ALPHA": 1, "BETA": 2}


def _flagged(spark, pairs):
    """Flagged award ids for a list of (id, vendor, date, amount)."""
    prev = duplicates.previous_award(_silver(spark, pairs))
    return sorted(r.award_id for r in duplicates.duplicate_awards(prev).collect())


def test_near_duplicate_boundaries(spark):
    assert _flagged(spark, [("a", "V", "2024-01-01", 100.0), ("b", "V", "2024-01-31", 102.0)]) == ["b"]
    assert _flagged(spark, [("a", "V", "2024-01-01", 100.0), ("b", "V", "2024-01-02", 102.01)]) == []
    assert _flagged(spark, [("a", "V", "2024-01-01", 100.0), ("b", "V", "2024-02-01", 100.0)]) == []
    assert _flagged(spark, [("a", "V", "2024-01-01", 100.0), ("b", "V", "2024-01-02", 98.0)]) == ["b"]
    assert _flagged(spark, [("a", "V", "2024-01-01", 98.0), ("b", "V", "2024-01-02", 100.0)]) == []
    assert (
        _flagged(
            spark,
            [("a", "V", "2024-01-01", 100.0), ("b", "V", "2024-01-02", 500.0), ("c", "V", "2024-01-03", 100.0)],
        )
        == []
    )
    assert (
        _flagged(
            spark,
            [("a", "V", "2024-01-01", 100.0), ("b", "V", "2024-01-02", 100.0), ("c", "V", "2024-01-03", 100.0)],
        )
        == ["b", "c"]
    )


def test_year_end_spike(spark):
    rows = [(f"A{m}", "V", f"2024-{m:02d}-10", 220.0 if m == 9 else 100.0) for m in range(1, 13)]
    spike = timing.year_end_spike(timing.monthly_spend(_silver(spark, rows))).first()
    assert spike.spike_ratio == 2.0
    assert spike.mean_month_spend == Decimal("110.00")
    no_sept = [r for r in rows if r[0] != "A9"]
    assert timing.year_end_spike(timing.monthly_spend(_silver(spark, no_sept))).first().spike_ratio is None


def _journal(spark, rows):
    return spark.createDataFrame(
        rows,
        "je_id bigint, je_datetime timestamp_ntz, account string, amount double, created_by bigint, "
        "approved_by bigint, source string, description string",
    )


def _je(i, amount, created=1, approved=2):
    return (i, dt.datetime(2025, 3, 3, 10, 0), "COGS", amount, created, approved, "Manual", "memo")


def test_leading_digit_population(spark):
    j = _journal(spark, [_je(1, 0.99), _je(2, 0.0), _je(3, -5.0), _je(4, None), _je(5, 1.0), _je(6, 99999999.99)])
    got = sorted((r.je_id, r.leading_digit) for r in benford.leading_digits(j).collect())
    assert got == [(5, 1), (6, 9)]


def test_benford_single_digit_flags_all(spark):
    j = _journal(spark, [_je(i, 1.0 + i / 100) for i in range(50)])
    tested = benford.benford_test(benford.benford_analysis(j)).collect()
    assert len(tested) == 9
    assert all(r.flagged for r in tested)
    assert {r.leading_digit: r["count"] for r in tested}[1] == 50


def test_benford_threshold_is_strict(spark):
    analysis = spark.createDataFrame([(1, 10, 33.1), (2, 10, 14.6)], "leading_digit int, count bigint, actual_pct double")
    flags = {r.leading_digit: (r.deviation, r.flagged) for r in benford.benford_test(analysis).collect()}
    assert flags == {1: (3.0, False), 2: (-3.0, False)}


def test_self_approval_nulls_and_unknown_users(spark):
    j = _journal(
        spark,
        [_je(1, 10.0, None, None), _je(2, 10.0, 5, 5), _je(3, 10.0, 99, 99), _je(4, 10.0, 5, None)],
    )
    assert sorted(r.je_id for r in duties.sod_conflicts(j).collect()) == [2, 3]
    rate = duties.sod_rate(j).first()
    assert (rate.conflicts, rate.total_entries, rate.conflict_pct) == (2, 4, 50.0)
    users = spark.createDataFrame([(5, "Ann", "Controller", "Finance")], "user_id bigint, user_name string, role string, department string")
    by_user = duties.sod_by_user(j, users).collect()
    assert [(r.user_id, r.conflict_count) for r in by_user] == [(5, 1)]


def _orders(spark, rows):
    return spark.createDataFrame(
        rows, "po_id bigint, vendor_id bigint, po_date timestamp_ntz, po_amount double, requested_by bigint, approved_by bigint"
    )


def _receipts(spark, rows):
    return spark.createDataFrame(rows, "gr_id bigint, po_id bigint, gr_date timestamp_ntz, gr_amount double, received_by bigint")


def _invoices(spark, rows):
    return spark.createDataFrame(
        rows,
        "invoice_id bigint, po_id bigint, vendor_id bigint, invoice_date timestamp_ntz, invoice_amount double, entered_by bigint",
    )


T0 = dt.datetime(2025, 1, 1, 9, 0)


def test_match_tolerance_is_exact(spark):
    po = _orders(spark, [(p, 1, T0, 100.0, 1, 2) for p in (1, 2, 3)])
    gr = _receipts(spark, [(p, p, T0, 100.0, 3) for p in (1, 2, 3)])
    inv = _invoices(spark, [(1, 1, 1, T0, 100.01, 4), (2, 2, 1, T0, 100.02, 4), (3, 3, 1, T0, 90.0, 4)])
    ex = matching.match_exceptions(matching.three_way_match(po, gr, inv)).collect()
    assert sorted((r.po_id, r.variance_amount, r.variance_pct) for r in ex) == [
        (2, Decimal("0.02"), 0.02),
        (3, Decimal("-10.00"), -10.0),
    ]


def test_match_row_multiplication_and_overlap(spark):
    po = _orders(spark, [(1, 1, T0, 100.0, 1, 2), (2, 1, T0, 50.0, 1, 2)])
    gr = _receipts(spark, [(10, 1, T0, 40.0, 3), (11, 1, T0, 60.0, 3), (12, 99, T0, 5.0, 3)])
    inv = _invoices(spark, [(20, 1, 1, T0, 100.0, 4), (21, 1, 1, T0, 100.0, 4), (22, None, 1, T0, 7.0, 4)])
    matched = matching.three_way_match(po, gr, inv)
    assert matched.filter("po_id = 1").count() == 4
    summary = matching.match_summary(matched).first()
    assert (summary.total_pos, summary.missing_receipt_rows, summary.missing_invoice_rows) == (2, 1, 1)


def test_pull_that_stopped_early_is_incomplete(spark):
    pages = spark.createDataFrame(
        [
            ("p1.json", "pull-a", dt.datetime(2024, 1, 1), [], (1, True)),
            ("p2.json", "pull-a", dt.datetime(2024, 1, 1), [], (2, True)),
            ("p4.json", "pull-a", dt.datetime(2024, 1, 1), [], (4, True)),
            ("q1.json", "pull-b", dt.datetime(2024, 1, 2), [], (1, False)),
        ],
        "file_name string, pull_id string, landed_at timestamp_ntz, results array<struct<x: string>>, "
        "page_metadata struct<page: bigint, hasNext: boolean>",
    )
    rows = {r.file_name: r for r in page_manifest(pages).collect()}
    assert rows["p4.json"].incomplete and rows["p4.json"].gap_before
    assert not rows["p2.json"].incomplete and not rows["p2.json"].gap_before
    assert not rows["q1.json"].incomplete
    assert rows["p4.json"].running_total == 0


def test_null_dates_sort_first_in_previous_award(spark):
    rows = [("a", "V", None, 100.0), ("b", "V", "2024-01-01", 101.0)]
    prev = {r.award_id: r for r in duplicates.previous_award(_silver(spark, rows)).collect()}
    assert prev["a"].prev_amount is None
    assert prev["b"].prev_amount == Decimal("100.00") and prev["b"].days_since_prev is None


def test_scope_population_is_exact(spark):
    df = _silver(spark, [("a", "V", "2023-01-01", 1.0)]).withColumn("awarding_agency", F.lit("Office of Defense Acquisition "))
    assert cleaning.scope_population(df).count() == 0


def test_duplicate_invoice_and_split_order_boundaries(spark):
    from spendcheck.operators.screens import split_purchase_orders

    inv = _invoices(
        spark,
        [
            (1, 10, 7, dt.datetime(2025, 1, 1), 500.0, 4),
            (2, 11, 7, dt.datetime(2025, 1, 31), 500.0, 4),  # 30 days later: flagged
            (3, 12, 7, dt.datetime(2025, 3, 3), 500.0, 4),  # 31 days later: not flagged
            (4, 13, 8, dt.datetime(2025, 1, 2), 500.0, 4),  # another vendor
            (5, None, 7, dt.datetime(2025, 1, 5), 500.01, 4),
        ],
    )
    got = sorted((r.invoice_id, r.prev_invoice_id, r.days_since_prev) for r in matching.duplicate_invoices(inv).collect())
    assert got == [(2, 1, 30)]
    po = _orders(
        spark,
        [
            (1, 5, dt.datetime(2025, 1, 1, 9), 6000.0, 3, 2),
            (2, 5, dt.datetime(2025, 1, 7, 9), 4000.0, 3, 2),  # day 7 of the window: 10,000 reached
            (3, 5, dt.datetime(2025, 1, 20, 9), 9999.99, 3, 2),  # alone: not flagged
            (4, 6, dt.datetime(2025, 1, 1, 9), 10000.0, 3, 2),  # at the limit: not a split candidate
        ],
    )
    rows = split_purchase_orders(po).collect()
    assert [(r.vendor_id, r.window_end, r.orders, r.total_amount) for r in rows] == [
        (5, dt.date(2025, 1, 7), 2, Decimal("10000.00"))
    ]


def test_match_options(spark):
    po = _orders(spark, [(1, 1, T0, 100.0, 1, 2)])
    gr = _receipts(spark, [(10, 1, T0, 50.0, 3)])
    inv = _invoices(spark, [(20, 1, 1, T0, 100.0, 4)])
    matched = matching.three_way_match(po, gr, inv)
    assert matching.match_exceptions(matched).count() == 0
    assert matching.match_exceptions(matched, compare_receipt=True).count() == 1

    gr2 = _receipts(spark, [(10, 1, T0, 40.0, 3), (11, 1, T0, 60.0, 3)])
    inv2 = _invoices(spark, [(20, 1, 1, T0, 30.0, 4), (21, 1, 1, T0, 70.0, 4)])
    assert matching.three_way_match(po, gr2, inv2).count() == 4
    summed = matching.three_way_match(po, gr2, inv2, sum_per_po=True).collect()
    assert [(r.gr_amount, r.invoice_amount, r.invoice_id) for r in summed] == [
        (Decimal("100.00"), Decimal("100.00"), 20)
    ]


def test_second_digit_expectations_sum_to_one_hundred(spark):
    total = sum(benford.expected_second_digit_pct(d) for d in range(10))
    assert abs(total - 100) < 1e-9
    assert round(benford.expected_second_digit_pct(0), 2) == 11.97
    j = _journal(spark, [_je(1, 9.99), _je(2, 10.0), _je(3, 123.0), _je(4, 1999.5)])
    rows = {r.second_digit: r["count"] for r in benford.benford_second_digit(j).collect()}
    assert len(rows) == 10 and rows[0] == 1 and rows[2] == 1 and rows[9] == 1


def test_command_line_lists_jobs(capsys):
    from spendcheck.__main__ import main

    main(["list"])
    names = capsys.readouterr().out.split()
    assert "vendor_concentration" in names and "executive_summary" in names


def test_two_spellings_of_one_award_both_stay_and_one_is_flagged(spark):
    flagged = _flagged(spark, [("A9", "Acme Inc", "2024-01-05", 10.0), ("A9", "ACME, INC.", "2024-01-05", 10.0)])
    assert flagged == ["A9"]


def test_mismatches_by_approver_and_category(spark):
    po = _orders(spark, [(1, 5, T0, 100.0, 1, 2), (2, 6, T0, 100.0, 1, 3), (3, 6, T0, 100.0, 1, 3)])
    gr = _receipts(spark, [(10, 1, T0, 100.0, 3)])
    inv = _invoices(spark, [(20, 1, 5, T0, 120.0, 4), (21, 2, 6, T0, 90.0, 4), (22, 3, 6, T0, 130.0, 4)])
    vendors = spark.createDataFrame(
        [(5, "Acme", "US", "Logistics", False, 0.1)],
        "vendor_id bigint, vendor_name string, country string, category string, is_high_risk_flag boolean, "
        "baseline_risk_score double",
    )
    ex = matching.match_exceptions(matching.three_way_match(po, gr, inv, order_columns=("vendor_id", "approved_by")))
    by_approver = {r.approved_by: (r.mismatch_count, r.total_variance, r.overbilled_count) for r in matching.mismatch_by(ex, vendors, by="approved_by").collect()}
    assert by_approver == {2: (1, Decimal("20.00"), 1), 3: (2, Decimal("20.00"), 1)}
    by_category = {r.category: r.mismatch_count for r in matching.mismatch_by(ex, vendors, by="category").collect()}
    assert by_category == {"Logistics": 1, None: 2}


def test_write_table_round_trip_replaces_whole(spark, tmp_path):
    from spendcheck.sources.tables import current_table, write_table

    df = _journal(spark, [_je(i, float(i)) for i in range(1, 6)] + [_je(9, None, None, None)])
    back = write_table(df, "journal_copy", root=str(tmp_path))
    assert compare.normalized(back.select(*df.columns).collect()) == compare.normalized(df.collect())
    smaller = write_table(df.filter("je_id < 3"), "journal_copy", root=str(tmp_path))
    assert smaller.count() == 2
    assert back.count() == 6  # the version handed out before is still there
    (tmp_path / "journal_copy" / "v9-stopped").mkdir()  # a run that stopped before its files were complete
    assert current_table(spark, "journal_copy", root=str(tmp_path)).count() == 2
    parted = write_table(df, "journal_by_source", root=str(tmp_path), partition_by=["source"])
    assert sorted(parted.columns) == sorted(df.columns) and parted.count() == 6


def test_catalog_tables_round_trip(spark):
    from spendcheck.sources.tables import read_catalog_table, write_table

    df = _journal(spark, [_je(i, float(i)) for i in range(1, 4)])
    written = write_table(df, "journal_catalog_copy", catalog=True)
    assert written.count() == 3
    write_table(df.filter("je_id = 1"), "journal_catalog_copy", catalog=True)
    assert read_catalog_table(spark, "journal_catalog_copy").count() == 1
    spark.sql("DROP TABLE journal_catalog_copy")


@pytest.mark.parametrize(
    "raw, key",
    [
        ("  Kalell  Catering  GmbH ", "KALELL CATERING"),
        ("KALELL CATERING CORP.", "KALELL CATERING"),
        ("Acme Co., Ltd.", "ACME"),
        ("Vaksk Textiles S.A.", "VAKSK TEXTILES"),
        ("Sagami KK Holdings", "SAGAMI KK HOLDINGS"),
        ("GmbH", ""),
    ],
)
def test_company_key(spark, raw, key):
    from spendcheck.functions.names import company_key

    df = spark.createDataFrame([(raw,)], "n string")
    assert df.select(company_key("n")).first()[0] == key
