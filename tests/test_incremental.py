"""The incrementally kept silver awards equal a full clean over every page landed so far."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import compare
from spendcheck.operators.cleaning import clean_awards
from spendcheck.plans.incremental import merge_new_pages
from spendcheck.sources.award_pages import flatten_award_pages
from spendcheck.sources.tables import read_table


def _same(a, b) -> bool:
    return compare.normalized(a.collect()) == compare.normalized(b.collect())


def test_batches_reruns_and_a_partial_batch(spark, data_root):
    pages = read_table(spark, f"{data_root}/odd", "award_pages")
    root = tempfile.mkdtemp(prefix="incremental-")
    cuts = [r[0] for r in pages.select("landed_at").distinct().orderBy("landed_at").collect()]
    first, second = cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3]

    landed_1 = pages.filter(F.col("landed_at") < first)
    got = merge_new_pages(spark, landed_1, root)
    assert _same(got, clean_awards(flatten_award_pages(landed_1)))

    # Running the same batch again changes nothing.
    again = merge_new_pages(spark, landed_1, root)
    assert _same(again, got)

    # A run that wrote its rows but stopped before recording its pages is simply run again.
    landed_2 = pages.filter(F.col("landed_at") < second)
    partial = clean_awards(flatten_award_pages(landed_2))
    partial.write.mode("overwrite").parquet(f"{root}/rows/batch_id=1")
    got = merge_new_pages(spark, landed_2, root)
    assert _same(got, clean_awards(flatten_award_pages(landed_2)))

    got = merge_new_pages(spark, pages, root)
    assert _same(got, clean_awards(flatten_award_pages(pages)))
