"""Whitened vectors against a decomposition of the whole table at once."""

from __future__ import annotations

import numpy as np
import pytest

from spendcheck.llm import whitening


def test_components_equal_those_of_the_whole_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 500)  # many blocks
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(700, 10)) @ rng.normal(size=(10, 10)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [None] * 10, [float("nan")] * 10, [float("inf")] + [0.0] * 9, [1.0, 2.0], []]
    rows += [(1000 + i, v, 2) for i, v in enumerate(odd)] + [(2000, *rows[5][1:])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, row int")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = sorted(whitening.whitened_embeddings(spark, str(tmp_path)).collect(), key=lambda r: (r.vec_id, r.component))

    x = np.floor(1024 * np.vstack([vectors, vectors[5:6]]).astype(float)).astype(np.int64) + 100_000
    n, shifted = len(x), len(x) * x - x.sum(axis=0)
    values, directions = np.linalg.eigh((shifted / n).T @ (shifted / n) / n)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    assert [r.vec_id for r in found[::8]] == [*range(700), 2000] and [r.component for r in found[:8]] == [*range(1, 9)]
    assert [r.deviation for r in found[::8]] == [sum(int(v) ** 2 for v in row) for row in shifted]
    whitened = np.array([r.whitened for r in found]).reshape(n, 8)
    want = shifted / n @ directions / np.sqrt(values)
    signs = np.sign((whitened * want).sum(axis=0))
    assert np.abs(whitened * signs - want).max() < 1e-8
    assert [r.explained for r in found[:8]] == pytest.approx((values / np.trace((shifted / n).T @ (shifted / n) / n)).tolist(), rel=1e-9)
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_vectors_without_variance(spark):
    schema = "vec_id long, vector array<long>"
    for rows in ([], [(1, None)], [(1, [4, 5])], [(1, [4, 5]), (None, [4, 5])], [(1, []), (2, [])]):
        found = whitening.whiten(spark.createDataFrame(rows, schema)).collect()
        assert [r.whitened for r in found] == [[] for _, v in rows if v is not None]
    flat = whitening.whiten(spark.createDataFrame([(i, [i, 7]) for i in range(5)], schema)).collect()
    assert all(len(r.whitened) == 1 for r in flat)
