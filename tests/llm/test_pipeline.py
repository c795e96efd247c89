"""The corpus pipeline's steps on rows that repeat an id or have none."""

from __future__ import annotations

import random

import corpus_pipeline
from spendcheck.llm import simhash
from spendcheck.llm.storage import with_row_numbers

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def test_each_step_decides_by_row(spark, tmp_path):
    passage = _prose(1000, 20)
    texts = {
        "good": [(i, _prose(i)) for i in range(30)],
        "copies": [(5, _prose(5)), (5, _prose(5)), (None, _prose(5)), (None, _prose(6))],
        "leaks": [(200, f"{_prose(200)} {passage} {_prose(201)}"), (None, f"{_prose(202)} {passage}")],
        "poor": [(300 + i, "$$$ !!! ### " * (10 + i)) for i in range(30)] + [(None, "$$$ !!! ### " * 50)],
    }
    rows = [(i, t, "en", "web", len(t)) for group in texts.values() for i, t in group]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "rows"))
    docs = spark.read.parquet(str(tmp_path / "rows"))
    labels = [(i, int(name != "poor")) for name, group in texts.items() for i, _ in group if i is not None and name != "leaks"]
    spark.createDataFrame(sorted(set(labels)), "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def step(place, docs):
        kept = corpus_pipeline.STAGES[place][1](spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(str(tmp_path / f"step-{place}"))
        kept = spark.read.parquet(str(tmp_path / f"step-{place}"))
        return kept, sorted(r.text for r in kept.collect())

    docs, kept = step(0, docs)
    assert kept == sorted(t for name, group in texts.items() if name != "poor" for _, t in group)
    docs, kept = step(1, docs)
    assert kept == sorted({t for name, group in texts.items() if name != "poor" for _, t in group})
    docs, after = step(2, docs)
    prints = {t: simhash.fingerprint(t) for t in kept}
    assert all((prints[a] ^ prints[b]).bit_count() > 2 for a in kept for b in kept if a < b) and after == kept
    docs, kept = step(3, docs)
    assert kept == sorted(t for _, t in texts["good"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {r.doc_id for r in docs.collect()}


def test_rows_keep_their_number_whenever_they_are_read(spark, tmp_path):
    spark.range(1000).selectExpr("id % 7 id", "id text").repartition(5).write.parquet(str(tmp_path / "rows"))
    numbers = with_row_numbers(spark.read.parquet(str(tmp_path / "rows")), "at")
    first = {r.text: r.at for r in numbers.collect()}
    assert sorted(first.values()) == list(range(1000))
    assert all(first[r.text] == r.at for r in numbers.where("id = 3").repartition(3).collect())
