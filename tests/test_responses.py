"""Raw API responses and JSON pages: what can be used lands, and what cannot is reported."""

from __future__ import annotations

import pytest

import compare
from spendcheck.operators import integrity, settlement
from spendcheck.plans import jobs
from spendcheck.sources import award_responses
from spendcheck.sources.award_pages import flatten_award_pages, read_award_pages

# Bodies made up for the test, with the outcome each must have and its number of awards.
BODIES = [
    (200, '{"results": [{"Award ID": "a", "Award Amount": 5}, {"other": 1}], "page_metadata": {"page": 2}}', "landed", 2),
    (200, ' {"results": null, "page_metadata": {"hasNext": true}}\n', "landed", 0),
    (200, "{}", "landed", 0),
    (200, '{"results": [{"Award ID": "a"}, {"Awa', "malformed", 0),
    (200, '{"results": []} and more', "malformed", 0),
    (200, '{"results": []}{"results": []}', "malformed", 0),
    (200, '{"results": [{"Award ID": "x"}]},"rest":"of another page"', "malformed", 0),
    (200, '{"results": []},"end":true', "malformed", 0),
    (200, '{"results": [1]}', "malformed", 0),
    (200, '{"results": {}}', "malformed", 0),
    (200, "[]", "malformed", 0),
    (200, "<html>busy</html>", "malformed", 0),
    (200, "", "malformed", 0),
    (200, None, "malformed", 0),
    (503, '{"results": [{"Award ID": "a"}]}', "http_error", 0),
]


def test_every_response_is_accounted_for(spark):
    rows = [(f"f{i}", None, status, body) for i, (status, body, _, _) in enumerate(BODIES)]
    responses = spark.createDataFrame(rows, award_responses.RESPONSE_SCHEMA)
    found = {r.file_name: r for r in award_responses.response_outcomes(responses).collect()}
    for i, (_, body, outcome, records) in enumerate(BODIES):
        assert (found[f"f{i}"].outcome, found[f"f{i}"].records) == (outcome, records), body
    assert (found["f0"].page, found["f0"].has_next, found["f1"].has_next, found["f14"].has_next) == (2, False, True, None)
    awards = award_responses.flatten_responses(responses).orderBy("award_id").collect()
    assert [(r.file_name, r.award_id, r.award_amount) for r in awards] == [("f0", None, None), ("f0", "a", 5.0)]
    assert award_responses.unusable_responses(responses).count() == 12


def test_json_pages_are_told_apart_and_a_cut_off_one_is_an_error(spark, tmp_path):
    pull = tmp_path / "pull-7"
    pull.mkdir()
    for i in (1, 2):
        (pull / f"page{i}.json").write_text('{"results": [{"Award ID": "a%d"}], "page_metadata": {"page": %d}}' % (i, i))
    pages = read_award_pages(spark, str(pull), fmt="json")
    assert {(r.pull_id, r.page_metadata.page, r.landed_at is None) for r in pages.collect()} == {("pull-7", 1, False), ("pull-7", 2, False)}
    assert pages.select("file_name").distinct().count() == 2 and flatten_award_pages(pages).count() == 2
    (pull / "page3.json").write_text('{"results": [{"Award ID": "a3"}, {"Awa')
    with pytest.raises(Exception, match="(?i)malformed|failfast"):
        flatten_award_pages(read_award_pages(spark, str(pull), fmt="json")).collect()


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.key_integrity, integrity.KEY_INTEGRITY_SQL),
        (jobs.order_settlement, settlement.ORDER_SETTLEMENT_SQL),
        (jobs.procurement_duty_conflicts, settlement.PROCUREMENT_DUTY_CONFLICTS_SQL),
    ],
)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ledger_links_match_sql(spark, data_root, job, sql, tables):
    tables_dir = f"{data_root}/{tables}"
    df = job(spark, tables_dir)
    cols, rows = compare.run_sql(tables_dir, sql)
    assert compare.diff(df.columns, [tuple(r) for r in df.collect()], cols, rows) == ""


def test_a_missing_and_an_infinite_amount_get_isolation_scores(spark):
    from datetime import datetime

    from spendcheck.operators import outliers
    from spendcheck.sources.tables import SCHEMAS

    amounts = [float(i) for i in range(60)] + [None, float("inf"), float("nan")]
    rows = [(i, datetime(2025, 1, 1, 9), "Revenue", a, 1, 2, "Manual", None) for i, a in enumerate(amounts)]
    features = outliers.isolation_features(spark.createDataFrame(rows, SCHEMAS["journal_entries"]))
    by_id = {r.je_id: r.f_amount for r in features.collect()}
    assert by_id[60] == by_id[62] < by_id[0] < by_id[61] < float("inf")
