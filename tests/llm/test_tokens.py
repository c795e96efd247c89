"""Encoding, shards and packing give back every id of every text."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from spendcheck.llm import packing, wavelet
from spendcheck.llm.encoding import TextEncoder, tokenizer_path


def _ids(texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in texts}


def test_encoder_equals_the_tokenizer_on_odd_white_space():
    texts = ["a   b", "  x", "x  ", "", None, " \n \n b", "foo\n \nbar", "it's\t\t x é   z", "a \n", "a\n b", "\n", " ", "a\xa0 \xa0b"]
    encoder = TextEncoder(tokenizer_path(), remembered=3)
    for _ in range(2):
        ids, offsets = encoder.encode(texts)
        for i, t in enumerate(texts):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == encoder._tokenizer.encode(t or "", add_special_tokens=False).ids


def test_encoder_splits_words_like_the_tokenizer():
    rng = random.Random(4)
    parts = ["'", "'s", "'re", "'ll", "'S", "s", "l", "e", "a", "B", "7", " ", "  ", "\n", "\t", "\xa0", "²", "é", "中", "\u0301", "😀", ".", "<|endoftext|>"]
    encoder = TextEncoder(tokenizer_path(), remembered=300)
    for n in [9, 13, len(parts)] * 300:
        texts = ["".join(rng.choices(parts[-n:] if n % 2 else parts[:n], k=rng.randint(0, 12))) for _ in range(rng.randint(0, 8))]
        ids, offsets = encoder.encode(texts)
        for i, t in enumerate(texts):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == encoder._tokenizer.encode(t, add_special_tokens=False).ids, texts


def test_a_known_word_is_not_merged_again_beside_other_marks(monkeypatch):
    merged, merge = [], TextEncoder._merge
    monkeypatch.setattr(TextEncoder, "_merge", lambda self, word: merged.append(word) or merge(self, word))
    encoder = TextEncoder(tokenizer_path(), remembered=40)
    words = [f" {a}{b}" for a in "abcde" for b in "vwxyz"]
    for mark in (".", ",", ";"):
        encoder.encode([mark.join(words)])
    assert all(merged.count(w) == 1 for w in words)


def test_wavelet_matrix_answers_like_the_plain_sequence():
    rng = np.random.default_rng(5)
    for n, top in ((0, 1), (1, 1), (511, 2), (512, 9), (5000, 70_000)):
        ids = rng.integers(0, top, n).astype(np.uint32)
        m = wavelet.WaveletMatrix.build(ids)
        assert (m.decode() == ids).all() and (m.access(np.arange(n)) == ids).all()
        for token in {*ids[:3].tolist(), top + 1}:
            assert m.locate(token).tolist() == np.flatnonzero(ids == token).tolist()
            assert m.rank(token, n // 2) == (ids[: n // 2] == token).sum()


def test_shards_hold_all_documents_in_order(spark, docs, no_docs, texts, tmp_path):
    wavelet.write_token_shards(docs, tokenizer_path(), str(tmp_path / "shards"), shard_tokens=5000)
    found = wavelet.read_documents(spark, str(tmp_path / "shards")).orderBy("start").collect()
    want, start = _ids(texts, 2), 0
    assert [r.doc_id for r in found] == sorted(want, key=lambda i: (i is not None, i))
    for r in found:
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id]
        start += len(want[r.doc_id])
    common = want[11][0]
    places = wavelet.find_token(spark, str(tmp_path / "shards"), common).collect()
    assert sorted(map(str, places)) == sorted(f"Row(doc_id={i}, place={k})" for i, ids in want.items() for k, t in enumerate(ids) if t == common)
    counts = wavelet.count_tokens(spark, str(tmp_path / "shards"), [common, common, 2, 49_999]).collect()
    assert dict(counts) == {t: sum(ids.count(t) for ids in want.values()) for t in (common, 2, 49_999)}
    wavelet.write_token_shards(no_docs, tokenizer_path(), str(tmp_path / "none"))
    assert wavelet.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_packing_loses_and_repeats_nothing(docs, no_docs, texts):
    pieces = packing.pack_documents(docs, tokenizer_path(), length=64).collect()
    want = _ids(texts, 0)
    for name, ids in want.items():
        own = sorted((p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.doc_id == name)
        assert [i for _, part in own for i in part] == ids
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(no_docs, tokenizer_path()).count() == 0


def test_cuts_cost_no_more_than_any_other_choice():
    rng = np.random.default_rng(2)
    for _ in range(50):
        places = np.cumsum(rng.integers(1, 6, 12))
        penalties = rng.integers(0, 9, 12)
        cost = {int(p): int(c) for p, c in zip(places, penalties, strict=True)}
        best = {0: 0}
        for p in cost:
            best[p] = min(best[q] + 10 - (p - q) for q in best if p - q <= 10) + cost[p]
        cuts = packing.choose_cuts(places, penalties, 10).tolist()
        spent = sum(10 - (b - a) + cost[b] for a, b in zip([0, *cuts], cuts, strict=False))
        assert cuts[-1] == places[-1] and spent == best[int(places[-1])]
