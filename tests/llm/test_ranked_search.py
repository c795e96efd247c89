"""Ranked search against scoring every document, item by item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from spendcheck.llm import ranked_search

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def _ranked(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n_docs, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    for name, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 25 + 25 * c.total() * n_docs // length
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in _terms(text)}
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text))
            scores.append((-score, i is not None, i or 0))
        for rank, (score, named, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1):
            yield name, rank, i if named else None, -score


ITEMS = [(1, "The small red BIRD, the bird!"), (2, "two words"), (2, "two words"), (3, None), (4, ""), (None, "Äpfel 10"), (5, "nowhere"), (6, "word1 tail1")]


def test_best_documents_of_odd_texts(spark, docs, no_docs, texts):
    items = spark.createDataFrame([(*i, 0) for i in ITEMS], "item_id long, text string, rank int")
    found = ranked_search.rank_documents(docs, items, 4)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_ranked(texts, ITEMS, 4), key=str)
    assert ranked_search.rank_documents(no_docs, items).count() == 0
    assert ranked_search.rank_documents(docs, items.where("false")).count() == 0


def test_branches_that_are_left_out_hold_no_better_document(spark, monkeypatch):
    random.seed(11)
    words = [f"w{int(random.paretovariate(0.7))}" for _ in range(60_000)]
    rows = [(i, " ".join(random.choices(words, k=random.randint(1, 40)))) for i in range(3000)]
    rows += [(i, rows[i % 7][1]) for i in range(3000, 3400)]
    items = [(i, " ".join(random.choices(words, k=12))) for i in range(40)]
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 200)  # several blocks of items
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = ranked_search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(rows, items, 20))
