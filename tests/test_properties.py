"""Properties of the distributed building blocks, checked against brute-force versions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

import compare

from spendcheck.functions.money import half_up_mean, half_up_ratio
from spendcheck.operators import cleaning, concentration, duplicates
from spendcheck.operators.ranking import global_row_number
from spendcheck.sources.award_pages import BRONZE_COLUMNS

BRONZE_DDL = ", ".join(f"{c} double" if c == "award_amount" else f"{c} string" for c in BRONZE_COLUMNS)


def test_global_row_number_matches_single_partition_window(spark, uncoalesced):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 30), f"k{rnd.randint(0, 5)}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score int, tag string").repartition(13)
    order = [F.col("score").desc(), F.col("tag").asc(), F.col("id").asc()]
    ours = {r.id: r.rank for r in global_row_number(df, order).collect()}
    brute = {r.id: r.rank for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert ours == brute


def _hot_vendor_bronze(spark):
    """Awards where one recipient holds most rows, many on the same day, some undated."""
    rnd = random.Random(11)
    rows = []
    for i in range(2500):
        vendor = "HOT VENDOR" if rnd.random() < 0.6 else f"Vendor {rnd.randint(1, 40)}"
        day = rnd.choice([None, "2024-01-01", "2024-01-02", "2024-02-15"] + [f"2024-03-{d:02d}" for d in range(1, 29)])
        amount = float(rnd.choice([100, 101, 102, 250, 1000])) + rnd.choice([0, 0.01, 0.5])
        rows.append((f"A{i % 2000}", vendor, day, None, amount, "Agency", "Sub", "BPA CALL", "Agency", "Sub"))
    return spark.createDataFrame(rows, BRONZE_DDL).repartition(9)


def test_previous_award_matches_plain_window(spark, uncoalesced):
    """The range-sorted lag equals a plain per-recipient window."""
    silver = cleaning.clean_awards(_hot_vendor_bronze(spark))
    ours = compare.normalized(duplicates.previous_award(silver).collect())
    order = [F.col(c).asc_nulls_first() for c in duplicates.AWARD_ORDER]
    w = Window.partitionBy("recipient_name_clean").orderBy(*order)
    brute = silver.select(
        *duplicates.PREVIOUS_AWARD_COLUMNS[:8],
        F.lag("award_amount").over(w).alias("prev_amount"),
        F.lag("start_date_parsed").over(w).alias("prev_date"),
    ).select(
        "*",
        F.datediff("start_date_parsed", "prev_date").alias("days_since_prev"),
        (F.abs(F.col("award_amount") - F.col("prev_amount")).cast("double") / F.col("prev_amount").cast("double") * 100).alias(
            "pct_amount_diff"
        ),
    )
    assert ours == compare.normalized(brute.collect())


def test_results_do_not_depend_on_partitioning(spark):
    bronze = _hot_vendor_bronze(spark)
    one = concentration.vendor_concentration(cleaning.clean_awards(bronze.coalesce(1)))
    many = concentration.vendor_concentration(cleaning.clean_awards(bronze.repartition(17)))
    assert compare.normalized(one.collect()) == compare.normalized(many.collect())


def test_half_up_ratio_is_exact(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randint(-10**9, 10**9) / 100, rnd.randint(1, 10**9) / 100) for _ in range(2000)]
    pairs += [(1.005, 1.0), (2.675, 100.0), (-0.125, 1.0), (0.0, 3.0), (5.0, 0.0)]
    df = spark.createDataFrame(pairs, "n double, d double").select(
        F.col("n").cast("decimal(18,2)").alias("n"), F.col("d").cast("decimal(18,2)").alias("d")
    )
    got = df.select("n", "d", half_up_ratio("n", "d").alias("pct")).collect()
    for r in got:
        if r.d == 0:
            assert r.pct is None
            continue
        exact = (Decimal(100) * r.n / r.d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert Decimal(str(r.pct)) == exact, (r.n, r.d, r.pct, exact)


def test_half_up_mean(spark):
    df = spark.createDataFrame([(Decimal("100.00"), 3), (Decimal("-0.05"), 2), (Decimal("1.00"), 0)], "t decimal(28,2), c long")
    got = [r.m for r in df.select(half_up_mean("t", "c").alias("m")).collect()]
    assert got == [Decimal("33.33"), Decimal("-0.03"), None]


def test_lag_within_key_splits_one_hot_key(spark, uncoalesced):
    """All rows share one key and one day, so the range sort cuts inside the key."""
    from spendcheck.operators.ranking import lag_within_key

    rnd = random.Random(5)
    rows = [("HOT", f"A{i:05d}", rnd.randint(1, 9) * 1.0) for i in range(4000)]
    rows += [(None, f"N{i}", 1.0) for i in range(30)] + [("COLD", "C1", 2.0)]
    df = spark.createDataFrame(rows, "k string, id string, v double").repartition(11)
    order = [F.col("id").asc()]
    ours = lag_within_key(df, "k", order, ["v", "id"], prefix="p_")
    w = Window.partitionBy("k").orderBy("id")
    brute = df.select("*", F.lag("v").over(w).alias("p_v"), F.lag("id").over(w).alias("p_id"))
    assert compare.normalized(ours.select("k", "id", "v", "p_v", "p_id").collect()) == compare.normalized(
        brute.collect()
    )


def test_cumulative_sum_within_key_matches_window(spark, uncoalesced):
    from spendcheck.operators.ranking import cumulative_sum_within_key

    rnd = random.Random(9)
    rows = [("HOT" if rnd.random() < 0.7 else f"k{rnd.randint(1, 20)}", i, rnd.randint(0, 100)) for i in range(5000)]
    rows += [(None, 10000 + i, 1) for i in range(700)]  # a null key large enough to span partitions
    df = spark.createDataFrame(rows, "k string, pos long, v long").repartition(7)
    ours = cumulative_sum_within_key(df, "k", [F.col("pos").asc()], "v", "run")
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    brute = df.withColumn("run", F.sum("v").over(w))
    assert compare.normalized(ours.select("k", "pos", "v", "run").collect()) == compare.normalized(brute.collect())


def test_totals_are_conserved(spark, data_root):
    from spendcheck.operators import benford
    from spendcheck.plans import jobs
    from spendcheck.sources.tables import read_table

    tables_dir = f"{data_root}/odd"
    silver = cleaning.clean_awards(jobs.bronze_awards(spark, tables_dir))
    conc = concentration.vendor_concentration(silver)
    assert conc.agg(F.sum("total_spend")).first()[0] == silver.agg(F.sum("award_amount")).first()[0]
    assert conc.agg(F.sum("award_count")).first()[0] == silver.count()
    journal = read_table(spark, tables_dir, "journal_entries")
    digits = benford.benford_analysis(journal)
    assert digits.agg(F.sum("count")).first()[0] == benford.leading_digits(journal).count()
    assert abs(digits.agg(F.sum("actual_pct")).first()[0] - 100) < 0.05


def test_a_key_with_half_the_rows_is_split_over_tasks(spark, uncoalesced):
    """The rows of a dominant key lie in several sorted partitions, none of which holds most of them."""
    from spendcheck.operators.ranking import _sorted_and_pinned

    df = spark.createDataFrame([("HOT" if i % 2 else f"k{i}", i) for i in range(8000)], "k string, i long")
    pinned = _sorted_and_pinned(df.repartition(6), [F.col("k"), F.col("i")])
    parts = [r["count"] for r in pinned.where("k = 'HOT'").groupBy("_pid").count().collect()]
    assert len(parts) > 1 and max(parts) < 3000


def test_small_inputs_sort_into_several_partitions(spark, uncoalesced):
    """Guards the tests above: their range sorts must really produce partition boundaries."""
    from spendcheck.operators.ranking import _sorted_and_pinned

    df = spark.createDataFrame([("HOT", i) for i in range(4000)], "k string, i long").repartition(11)
    pinned = _sorted_and_pinned(df, [F.col("k"), F.col("i")])
    assert pinned.select("_pid").distinct().count() > 1


def test_company_key_is_coarser_than_the_recipient_name(spark, data_root):
    from spendcheck.sources.tables import read_table

    vendors = read_table(spark, f"{data_root}/sf0.1", "vendor_master")
    by_name = {r.vendor_id for r in cleaning.vendor_master_duplicates(vendors).collect()}
    by_company = {r.vendor_id for r in cleaning.vendor_company_duplicates(vendors).collect()}
    assert by_name and by_name <= by_company
