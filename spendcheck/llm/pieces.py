"""Encoding and decoding with SentencePiece vocabularies of the merge type.

Such a vocabulary scores its pieces. A text starts as single characters; an agenda holds the adjacent
pairs whose union is a piece, best score first and then leftmost, and merges them until no pair is left.
No piece holds the mark of a blank behind another character, so stretches from one mark to the next are
merged by themselves and remembered. Whatever an Arrow batch adds to them is checked against the library.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from spendcheck.llm.encoding import StretchEncoder, text_batches, tokenizer_path
from spendcheck.llm.storage import corpus_table

BLANK = "▁"
STRETCH = regex.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
SHORT = 64  # characters
_NEVER = 1 << 62  # the rank of a pair that is no piece
ENCODED = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "decoded": pa.string()})


class PieceEncoder(StretchEncoder):
    """A merge-type model's encoder and decoder; ``ValueError`` for a model that works otherwise."""

    blank = BLANK

    def __init__(self, path: str, remembered: int = 400_000):
        super().__init__(remembered)
        self._library = SentencePieceProcessor(model_file=path)
        ids = range(self._library.get_piece_size())
        pieces = [self._library.id_to_piece(i) for i in ids]
        marks = [self._library.is_control(i) or self._library.is_unknown(i) or self._library.is_byte(i) for i in ids]
        self._bytes = [i for i in ids if self._library.is_byte(i)]
        self._piece_ids = {p: i for i, (p, mark) in enumerate(zip(pieces, marks, strict=True)) if not mark}
        scores = {p: self._library.get_score(i) for p, i in self._piece_ids.items()}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._ranks = {p: order[score] for p, score in scores.items()}
        if len(self._bytes) != 256 or any(BLANK in p.lstrip(BLANK) for p in self._piece_ids):
            raise ValueError("the model needs a piece for every byte, and blanks only at the start of pieces")
        # Characters that stand side by side in no piece are never merged: what is between them is remembered too.
        self._neighbours = {p[i : i + 2] for p in self._piece_ids for i in range(len(p) - 1)}
        self._part = lru_cache(remembered // 4)(self._merge_part)

    def merge(self, text: str) -> list[int]:
        """Ids of a normalised text."""
        if text[1:].isalpha():
            return self._merge_part(text)  # a single word, which is remembered with its blank
        ids, start = [], 0
        for at in range(1, len(text)):
            if text[at - 1 : at + 1] not in self._neighbours:
                ids += self._part(text[start:at])
                start = at
        return ids + self._part(text[start:]) if text else ids

    def _merge_part(self, text: str) -> list[int]:
        """Ids of a part of a text, by the agenda."""
        ids = []
        for symbol in self._short_agenda(text) if len(text) <= SHORT else self._long_agenda(text):
            known = self._piece_ids.get(symbol)
            ids += [self._bytes[b] for b in symbol.encode()] if known is None else [known]
        return ids

    def _short_agenda(self, text: str) -> list[str]:
        """The merged symbols of a short text, whose agenda is searched quicker than it is kept in order."""
        symbols, rank = list(text), self._ranks.get
        agenda = [rank(a + b, _NEVER) for a, b in zip(text, text[1:], strict=False)]
        while agenda and (best := min(agenda)) < _NEVER:
            at = agenda.index(best)
            del agenda[at]
            pair = symbols[at] = symbols[at] + symbols.pop(at + 1)
            if at < len(agenda):
                agenda[at] = rank(pair + symbols[at + 1], _NEVER)
            if at:
                agenda[at - 1] = rank(symbols[at - 1] + pair, _NEVER)
        return symbols

    def _long_agenda(self, text: str) -> list[str]:
        """The merged symbols of a text of any length, with the agenda in a heap."""
        symbols: list[str | None] = [*text, None]
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        ranks = self._ranks
        agenda = [(ranks[pair], at) for at in range(len(text) - 1) if (pair := text[at : at + 2]) in ranks]
        heapify(agenda)
        while agenda:
            rank, at = heappop(agenda)
            if (left := symbols[at]) is None or (right := symbols[then := after[at]]) is None:
                continue
            if ranks.get(pair := left + right) != rank:
                continue  # one of the two has been merged with another
            symbols[at], symbols[then] = pair, None
            after[at] = then = after[then]
            if right := symbols[then]:
                before[then] = at
                if (rank := ranks.get(pair + right)) is not None:
                    heappush(agenda, (rank, at))
            if (left := before[at]) >= 0 and (rank := ranks.get(symbols[left] + pair)) is not None:
                heappush(agenda, (rank, left))
        return [s for s in symbols if s]

    def _learn(self, stretches: list[str], opening: bool) -> Iterator[tuple[Iterable[int], bool, bool]]:
        found = [self.merge(s if opening else BLANK + s) for s in stretches]
        if not opening:
            # As a text of its own, a stretch gets its blank from the library.
            for stretch, own, theirs in zip(stretches, found, self._library.encode(stretches, num_threads=1), strict=True):
                if stretch and own != theirs:
                    raise ValueError(f"the library encodes {stretch!r} as {theirs}, not as {own}")
        # A blank with nothing behind it can join the next one.
        return ((ids, not opening, not opening and not s) for s, ids in zip(stretches, found, strict=True))

    def _whole(self, text: str) -> Iterable[int]:
        return [i for stretch in STRETCH.findall(text) for i in self.merge(stretch)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        return super().encode([self._library.normalize(t or "") for t in texts])

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self._library.decode(ids, num_threads=1)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker process's encoder for a model file, kept from task to task."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, decoded) of all ``docs`` (doc_id, text): the ids of the text, and the text they give.

    A null or empty text has no ids and decodes to an empty one; each row of a repeated doc_id is encoded;
    other columns are ignored. ``model`` is a path that every executor can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, texts in text_batches(batches):
            ids, offsets = piece_encoder(model).encode(texts)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            own = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            decoded = pa.array(piece_encoder(model).decode(own), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), lists, decoded], schema=ENCODED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, from_arrow_schema(ENCODED))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text they decode to."""
    found = encode_pieces(corpus_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
