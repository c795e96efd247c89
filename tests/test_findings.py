"""Findings across runs and tests, pairs of awards and names against plain loops, and published tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

import compare
from spendcheck.operators import cleaning, duplicates, fiscal_years, matching, similar_names
from spendcheck.plans import audit, findings, jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (findings.new_findings_job, findings.NEW_FINDINGS_SQL),
        (findings.findings_register_job, findings.FINDINGS_REGISTER_SQL),
        (findings.threshold_sweep_job, findings.THRESHOLD_SWEEP_SQL),
        (findings.award_case_files_job, findings.AWARD_CASE_FILES_SQL),
        (jobs.year_end_rigor, fiscal_years.YEAR_END_RIGOR_SQL),
    ],
)
def test_findings_match_sql(spark, data_root, job, sql, folder):
    df = job(spark, f"{data_root}/{folder}")
    cols, rows = compare.run_sql(f"{data_root}/{folder}", sql)
    assert compare.diff(df.columns, [tuple(r) for r in df.collect()], cols, rows) == ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_years_of_the_landed_pages_match_sql(spark, data_root, folder):
    df = fiscal_years.yearly_audit(jobs.silver_awards(spark, f"{data_root}/{folder}"))
    cols, rows = compare.run_sql(f"{data_root}/{folder}", fiscal_years.YEARLY_AUDIT_SQL)
    assert compare.diff(df.columns, [tuple(r) for r in df.collect()], cols, rows) == ""


def test_years_count_every_dated_award_of_pages_and_responses(spark, data_root):
    years = jobs.yearly_audit(spark, f"{data_root}/sf0.001").collect()
    pages = jobs.silver_awards(spark, f"{data_root}/sf0.001").where("start_date_parsed is not null").count()
    assert sum(r.award_count for r in years) > pages and 2025 in {r.fiscal_year for r in years}


def _awards(spark, rows):
    """Clean awards (award_id, recipient, day of 2024, amount) with the other columns empty."""
    start = dt.date(2024, 1, 1)
    full = []
    for award, name, day, amount in rows:
        values = dict.fromkeys(cleaning.SILVER_COLUMNS) | {"award_id": award, "recipient_name_clean": name, "award_amount": Decimal(amount)}
        full.append(tuple((values | {"start_date_parsed": None if day is None else start + dt.timedelta(day)}).values()))
    return spark.createDataFrame(full, cleaning.SILVER_SCHEMA)


def test_a_recipient_with_most_awards_is_split_and_keeps_its_last_matches(spark, uncoalesced, monkeypatch):
    monkeypatch.setattr(duplicates, "PORTION", 500)
    random.seed(5)
    rows = [(f"a{i:04}", random.choice(["HOT"] * 9 + ["B", "C"]), random.choice([None, *range(200)]), random.randint(90, 130)) for i in range(2000)]
    found = {r.award_id: (r.match_award_id, r.days_since_match) for r in duplicates.hidden_duplicates(_awards(spark, rows)).collect()}
    want = {}
    rows.sort(key=lambda r: (r[1], r[2] is not None, r[2] or 0, r[0]))
    for i, (award, name, day, amount) in enumerate(rows):
        if day is None:
            continue
        for j in range(i - 1, -1, -1):
            other, its_name, its_day, its_amount = rows[j]
            if its_name != name or its_day is None or day - its_day > 30:
                break
            if abs(amount - its_amount) * 100 <= 2 * its_amount:
                if j < i - 1:
                    want[award] = (other, day - its_day)
                break
    assert len(want) > 500 and found == want


def test_equal_payments_in_a_rhythm_are_instalments(spark):
    monthly = [("m1", "A", 60, 100), ("m2", "A", 90, 100), ("m3", "A", 121, 101)]
    one_day = [(f"d{i}", "B", 10, 500) for i in range(3)]
    silver = _awards(spark, monthly + one_day + [("x", "C", 1, 7), ("y", "C", 20, 7)])
    flagged = duplicates.duplicate_awards(duplicates.previous_award(silver), max_days=31)
    found = {r.award_id: (r.is_instalment, r.review_rank) for r in duplicates.duplicate_instalments(flagged, silver).collect()}
    assert found == {"m2": (True, 5), "m3": (True, 4), "d1": (False, 1), "d2": (False, 1), "y": (False, 3)}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_misspelt_name_is_missed(spark):
    random.seed(9)
    names = {"ACME", "ACNE", "", "AAAAAAAAAAAAAAAAAAAAAAAA", "AAAAAAAAAAAAAAAAAAAAAAAAB", "ARORA LOGISTICS", "ARORA\u00a0LOGISTICS"}
    for _ in range(150):
        name = f"{''.join(random.choices('ABEKLORST', k=7))} {random.choice(['MARINE SYSTEMS', 'LOGISTICS', 'SUPPLY'])}"
        at = random.randrange(len(name))
        names |= {name, name[:at] + random.choice(["", "X", "É"]) + name[at + 1 :], name[at:] + name[:at]}
    table = spark.createDataFrame([(n, Decimal(len(n) + 1)) for n in names], "recipient_name_clean string, total_spend decimal(18,2)")
    want = {(a, b, _edits(a, b)) for a in names for b in names if a < b and _edits(a, b) * 10 <= max(len(a), len(b))}
    found = similar_names.similar_recipients(table).collect()
    assert len(want) > 100 and len(found) == len(want) and {(r.name_a, r.name_b, r.distance) for r in found} == want


def test_a_stopped_run_leaves_the_published_tables_in_place(spark, data_root, monkeypatch):
    def profile(folder):
        found = audit.published_table_profile(spark, f"{data_root}/{folder}", database="audit_test")
        return {(r.table_name, r.column_name): (r.row_count, r.null_count) for r in found.collect()}

    before = profile("sf0.001")
    assert before == profile("sf0.001") and len({t for t, _ in before}) == 14

    def broken(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(matching, "match_exceptions", broken)
        with pytest.raises(RuntimeError, match="stopped"):
            profile("odd")
    assert spark.table("audit_test.clean_awards").count() == before["clean_awards", "award_id"][0]
    after = profile("odd")
    assert after["clean_awards", "award_id"][0] == spark.table("audit_test.clean_awards").count() != before["clean_awards", "award_id"][0]
