"""Generated populations, planted anomalies, recall, sketches and outlier scores."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

import compare
from spendcheck.operators import approx, cleaning, concentration, duties, outliers, planting, screens, synthetic
from spendcheck.plans import jobs
from spendcheck.sources.tables import read_table


def within(share: float, p: float, n: int, k: float = 4.0) -> bool:
    return abs(share - p) <= k * math.sqrt(p * (1 - p) / n)


def test_generators_follow_their_laws(spark):
    n = 20000
    vendors = synthetic.synth_vendors(spark, n=n).cache()
    assert vendors.count() == n and vendors.select("vendor_id").distinct().count() == n
    high = vendors.filter("is_high_risk_flag").count()
    assert within(high / n, 0.05, n)
    assert vendors.filter(F.col("is_high_risk_flag") != F.col("vendor_name").endswith(" Trading LLC")).count() == 0
    assert vendors.filter(~F.col("baseline_risk_score").between(0, 1)).count() == 0
    assert vendors.filter(F.col("category").isin(*synthetic.CATEGORIES)).count() == n

    journal = synthetic.synth_journal(spark, n=n).cache()
    stats = journal.agg(
        F.avg("amount").alias("mean"),
        F.avg((F.col("source") == "System").cast("int")).alias("system"),
        F.min(F.hour("je_datetime")).alias("h0"),
        F.max(F.hour("je_datetime")).alias("h1"),
        F.min("je_datetime").alias("t0"),
        F.max("je_datetime").alias("t1"),
    ).first()
    assert abs(stats.mean - 4000) <= 4 * 4000 / math.sqrt(n)
    assert within(stats.system, 0.7, n)
    assert (stats.h0, stats.h1) == (8, 18)
    assert stats.t0 >= dt.datetime(2025, 1, 1) and stats.t1 < dt.datetime(2026, 1, 1)

    orders = synthetic.synth_purchase_orders(spark, n=n)
    receipts = synthetic.derive_receipts(orders).cache()
    assert within(receipts.count() / n, 0.97, n)
    lags = receipts.join(orders, "po_id").select(F.datediff("gr_date", "po_date").alias("d"))
    assert lags.agg(F.min("d"), F.max("d")).first() == (1, 20)


def test_generators_do_not_depend_on_partitioning(spark):
    one = synthetic.synth_journal(spark, n=3000, partitions=1)
    many = synthetic.synth_journal(spark, n=3000, partitions=7)
    assert compare.normalized(one.collect()) == compare.normalized(many.collect())


def test_planted_rows_are_found_by_their_checks(spark, data_root):
    journal = read_table(spark, f"{data_root}/odd", "journal_entries")
    sod = planting.plant_self_approval(journal)
    assert sod.filter("planted_sod AND created_by IS NOT NULL").join(
        duties.sod_conflicts(sod).select("je_id").distinct(), "je_id", "left_anti"
    ).count() == 0
    late = planting.plant_off_hours(journal).filter("planted_off_hours")
    assert late.count() > 0
    assert late.filter((F.weekday("je_datetime") != 5) | ~F.hour("je_datetime").isin(23, 0, 1, 2)).count() == 0
    rounded = planting.plant_round_amounts(journal)
    assert rounded.filter("planted_round").join(
        screens.round_amounts(rounded).select("je_id").distinct(), "je_id", "left_anti"
    ).count() == 0
    orders = planting.plant_threshold_cluster(read_table(spark, f"{data_root}/odd", "purchase_orders"))
    assert orders.filter("planted_threshold AND NOT po_amount BETWEEN 9500 AND 9999").count() == 0


def test_check_recall(spark, data_root):
    rows = {r.check_name: r for r in jobs.check_recall(spark, f"{data_root}/sf0.01").collect()}
    assert set(rows) == {"under_threshold", "match_exceptions", "sod_conflicts", "off_hours_postings", "round_amounts"}
    for name in ("under_threshold", "sod_conflicts", "off_hours_postings", "round_amounts"):
        assert rows[name].planted > 0 and rows[name].recall == 1.0, name
    assert rows["match_exceptions"].recall >= 0.95


def test_sketches_stay_within_their_bounds(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    journal = read_table(spark, tables_dir, "journal_entries")
    quant = {r.account: r for r in approx.approx_amount_quantiles(journal).collect()}
    exact = journal.filter("account IS NOT NULL AND amount IS NOT NULL").groupBy("account").agg(
        F.sort_array(F.collect_list("amount")).alias("v")
    )
    for r in exact.collect():
        values, n = r.v, len(r.v)
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
            got = getattr(quant[r.account], col)
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1

    est = jobs.approx_top_share(spark, tables_dir).first()
    top = jobs.top_share(spark, tables_dir).first()
    assert (est.vendor_count, est.top_count) == (top.vendor_count, top.top_count)
    assert abs(est.top_share_pct - top.top_share_pct) <= 0.5

    names = jobs.approx_distinct_recipients(spark, tables_dir).first()
    report = jobs.cleaning_report(spark, tables_dir).first()
    for got, want in ((names.clean_names, report.clean_names), (names.raw_names, report.raw_names)):
        assert got == want if want < 1000 else abs(got - want) <= 0.05 * want


def test_sampled_daily_rate_is_close(spark, data_root):
    journal = read_table(spark, f"{data_root}/sf0.1", "journal_entries")
    est = approx.approx_sod_rate_by_day(journal)
    exact = journal.groupBy(F.to_date("je_datetime").alias("posting_date")).agg(
        F.avg(duties.is_self_approved().cast("double")).alias("p")
    )
    rows = est.join(exact, "posting_date").filter("sampled > 0").collect()
    outside = 0
    for r in rows:
        se = math.sqrt(max(r.p * (1 - r.p), 1e-9) / r.sampled)
        outside += abs(r.est_conflict_pct / 100 - r.p) > 3 * se + 0.005
    assert outside <= 0.02 * len(rows)


def test_isolation_forest_ranks_planted_outliers_first(spark):
    journal = synthetic.synth_journal(spark, n=5000)
    # Made-up extreme postings for the test: huge amounts on a Sunday at 3 a.m.
    odd = spark.createDataFrame(
        [(100000 + i, dt.datetime(2025, 6, 1, 3, 0), "Suspense", 9.9e7 + i, 1, 1, "Manual", "x") for i in range(5)],
        journal.schema,
    )
    scored = outliers.isolation_scores(journal.unionByName(odd), trees=100, sample=256)
    top = [r.je_id for r in outliers.isolation_top_outliers(scored, k=50).collect()]
    assert all(100000 + i in top for i in range(5))  # within the top 1% of 5,005 entries


def test_each_tree_draws_its_own_rows(spark):
    drawn = outliers.tree_samples(spark.range(5000).withColumnRenamed("id", "je_id"), trees=20, sample=256, seed=42)
    rows = [set() for _ in range(20)]
    for r in drawn.collect():
        rows[r["_tree"]].add(r.je_id)
    assert all(180 < len(own) < 340 for own in rows)
    assert all(len(a & b) < 40 for a, b in zip(rows, rows[1:], strict=False))  # 13 on average


def test_top_vendors_match_ranks(spark, data_root):
    silver = cleaning.clean_awards(jobs.bronze_awards(spark, f"{data_root}/sf0.001"))
    conc = concentration.vendor_concentration(silver)
    assert sorted(r["rank"] for r in conc.collect()) == list(range(1, conc.count() + 1))


def test_match_exceptions_recover_exactly_the_planted_invoices(spark):
    orders = synthetic.synth_purchase_orders(spark, n=5000)
    receipts = synthetic.derive_receipts(orders)
    invoices = planting.plant_overbilling(synthetic.derive_invoices(orders)).cache()
    planted = {r.invoice_id for r in invoices.filter("_is_planted_mismatch").collect()}
    found = matching_exceptions_ids(orders, receipts, invoices.drop("_is_planted_mismatch"))
    assert planted and found == planted


def matching_exceptions_ids(orders, receipts, invoices) -> set:
    from spendcheck.operators import matching

    ex = matching.match_exceptions(matching.three_way_match(orders, receipts, invoices))
    return {r.invoice_id for r in ex.collect()}


def test_json_pages_round_trip(spark, tmp_path):
    from spendcheck.sources.award_pages import flatten_award_pages, read_award_pages

    # Made-up API responses for the test: an integer amount, a missing key and an extra key.
    (tmp_path / "p1.json").write_text(
        '{"file_name": "p1.json", "pull_id": "x", "landed_at": "2024-10-04T00:00:00",'
        ' "results": [{"Award ID": "A1", "Recipient Name": "Acme Inc", "Award Amount": 100,'
        ' "Extra Field": "ignored"}], "page_metadata": {"page": 1, "hasNext": false}}'
    )
    pages = read_award_pages(spark, str(tmp_path), fmt="json")
    row = flatten_award_pages(pages).first()
    assert (row.award_id, row.recipient_name, row.award_amount, row.start_date) == ("A1", "Acme Inc", 100.0, None)
    assert "Extra Field" not in flatten_award_pages(pages).columns


def test_review_sample_is_repeatable_and_drawn_from_year_end(spark, data_root):
    from spendcheck.operators import timing

    silver = cleaning.clean_awards(jobs.bronze_awards(spark, f"{data_root}/sf0.01"))
    year_end = timing.timing_risk(silver)
    one = timing.review_sample(year_end.coalesce(1), n=25, seed=7).collect()
    many = timing.review_sample(year_end.repartition(13), n=25, seed=7).collect()
    assert compare.normalized(one) == compare.normalized(many)
    assert len(one) == 25 and len({tuple(r) for r in one}) == 25
    ids = {r.award_id for r in year_end.select("award_id").collect()}
    assert all(r.award_id in ids for r in one)
    other = timing.review_sample(year_end, n=25, seed=8).collect()
    assert compare.normalized(other) != compare.normalized(one)
    assert len(timing.review_sample(year_end.limit(3), n=25).collect()) == 3


def test_run_audit_writes_every_layer(spark, data_root, tmp_path):
    from spendcheck.plans import audit

    tables_dir = f"{data_root}/sf0.001"
    counts = {r.table_name: r.row_count for r in audit.run_audit(spark, tables_dir, str(tmp_path)).collect()}
    assert counts["clean_awards"] == jobs.silver_awards(spark, tables_dir).count()
    assert counts["match_exceptions"] == jobs.match_exceptions(spark, tables_dir).count()
    assert counts["silver_journal_entries"] == read_table(spark, tables_dir, "journal_entries").count()
    assert len(counts) == 14
    again = {r.table_name: r.row_count for r in audit.run_audit(spark, tables_dir, str(tmp_path)).collect()}
    assert again == counts


def test_second_digit_counts_match_python(spark, data_root):
    from spendcheck.operators import benford

    journal = read_table(spark, f"{data_root}/odd", "journal_entries")
    amounts = [r.amount for r in journal.select("amount").collect()]
    expected = [0] * 10
    for a in amounts:
        if a is not None and a == a and a >= 10 and a != float("inf"):
            expected[int(str(int(a))[1])] += 1
    got = {r.second_digit: r["count"] for r in benford.benford_second_digit(journal).collect()}
    assert [got[d] for d in range(10)] == expected
