"""Physical plans: no Python in the hot path, no single-partition window over data rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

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
from spendcheck.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def unpartitioned_windows(text: str) -> list[str]:
    """Window specs whose first argument is already an ordering, i.e. with no partition columns."""
    specs = re.findall(r"windowspecdefinition\(([^,]*)", text)
    return [s for s in specs if re.search(r"\b(ASC|DESC)\b", s)]


def _plans(spark, tables_dir):
    silver = cleaning.clean_awards(jobs.bronze_awards(spark, tables_dir))
    journal = read_table(spark, tables_dir, "journal_entries")
    users = read_table(spark, tables_dir, "erp_users")
    matched = matching.three_way_match(
        read_table(spark, tables_dir, "purchase_orders"),
        read_table(spark, tables_dir, "goods_receipts"),
        read_table(spark, tables_dir, "vendor_invoices"),
    )
    return {
        "clean_awards": silver,
        "vendor_concentration": concentration.vendor_concentration(silver),
        "previous_award": duplicates.previous_award(silver),
        "monthly_spend": timing.monthly_spend(silver),
        "benford_by_segment": benford.benford_by_segment(journal),
        "sod_priority": duties.sod_priority(journal, users),
        "match_exceptions": matching.match_exceptions(matched),
        "journal_entry_flags": screens.journal_entry_flags(journal),
        "user_risk_profile": screens.user_risk_profile(journal, users),
    }


@pytest.fixture(scope="module")
def plans(spark, data_root):
    return {name: plan_text(df) for name, df in _plans(spark, f"{data_root}/sf0.001").items()}


def test_no_python_in_plans(plans):
    for name, text in plans.items():
        assert not [n for n in PYTHON_NODES if n in text], name


def test_windows_over_data_are_partitioned(plans):
    for name, text in plans.items():
        for spec in unpartitioned_windows(text):
            # Only the boundary tables of the range-sorted operations, one row per partition.
            assert spec.strip().startswith("_pid"), (name, spec)


def test_filters_reach_the_scan(plans):
    assert "PushedFilters: [IsNotNull(results)]" in plans["clean_awards"]
    scan = [line for line in plans["journal_entry_flags"].splitlines() if "ReadSchema" in line]
    assert scan and all("description" not in line for line in scan)


def test_window_check_sees_the_boundary_windows(plans):
    assert any(s.strip().startswith("_pid") for s in unpartitioned_windows(plans["vendor_concentration"]))
    brute = "windowspecdefinition(total_spend#1 DESC NULLS LAST, specifiedwindowframe(RowFrame))"
    assert unpartitioned_windows(brute) == ["total_spend#1 DESC NULLS LAST"]
