"""Merge-type pieces against the library, through every layer up to the digests."""

from __future__ import annotations

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from spendcheck.llm import pieces
from spendcheck.llm.encoding import tokenizer_path

MODEL = tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_agenda_merges_like_the_library(library):
    random.seed(7)
    texts = ["".join(random.choice(" ▁ ab\n\tcthe.é世😀\0<s>") for _ in range(random.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", " ", "   ", "▁", "a▁ b", "x" * 20_000, " " * 2000, "</s>"]
    encoder = pieces.PieceEncoder(MODEL, remembered=50)
    for _ in range(2):
        ids, offsets = encoder.encode(texts)
        for i, t in enumerate(texts):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == library.encode(t or ""), t


def test_documents_come_back_as_the_library_decodes_them(docs, no_docs, texts, library):
    found = pieces.encode_pieces(docs, MODEL).collect()
    want = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in texts]
    assert sorted(map(str, found)) == sorted(f"Row(doc_id={i}, ids={ids}, decoded={text!r})" for i, ids, text in want)
    assert pieces.encode_pieces(no_docs, MODEL).count() == 0


def test_digests_of_documents(spark, docs, texts, library, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = []
    for i, t in texts:
        ids = library.encode(t or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        want.append((i, len(ids), *digests))
    assert sorted(map(tuple, pieces.encoded_documents(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)
