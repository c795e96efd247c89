"""Packing documents into training sequences of a fixed length, in their order.

All documents of a partition form one stream of ids, each closed by an end id. Where the stream is cut
into windows is chosen by dynamic programming over the places where a cut is allowed: document ends
(free), sentence ends (a small penalty) and, every few ids, the inside of a longer sentence (a larger
one). The cost of a cutting is its padding plus its penalties. As padding is linear in both ends of a
window, the best earlier cut is the minimum of a sliding range, which a monotone queue holds.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from spendcheck.llm.encoding import encoder, text_batches, tokenizer_path, with_end
from spendcheck.llm.storage import corpus_table

PIECES = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
SENTENCE_CUT, INNER_CUT, INNER_STEP = 6, 20, 32
_BLOCK = 1 << 20  # ids that are cut together


@lru_cache(maxsize=2)
def _sentence_ends(tokenizer: str) -> np.ndarray:
    """Whether each id of the vocabulary can close a sentence or a line."""
    vocabulary = Tokenizer.from_file(tokenizer).get_vocab()
    ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    for token, i in vocabulary.items():
        ends[i] = token[-1:] in {".", "!", "?", "Ċ"}  # Ċ stands for a line feed in such vocabularies
    return ends


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """Ends of the windows that cover a stream with the least padding plus penalties.

    ``places`` are the allowed cuts, ascending from the first after 0 to the stream's end, never
    more than ``length`` apart; no window is longer than ``length``.
    """
    # least[i] + places[i] is all that a later window needs to know of a cut at i.
    at, cost = [0, *places.tolist()], [0, *penalties.tolist()]
    come_from = [0] * len(at)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - length:
            queue.popleft()
        value, _, i = queue[0]
        come_from[j] = i
        value += cost[j] + length  # the cost up to here plus this place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    ends, j = [], len(at) - 1
    while j:
        ends.append(at[j])
        j = come_from[j]
    return np.array(ends[::-1], np.int64)


def allowed_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stream may be cut, and the penalty of each."""
    penalty = np.zeros(len(ids) + 1, np.int64)
    sentences = np.flatnonzero(sentence_end[np.minimum(ids, len(sentence_end) - 1)]) + 1
    penalty[sentences] = SENTENCE_CUT
    penalty[doc_ends] = -1
    known = np.concatenate([[0], np.flatnonzero(penalty)])
    inner = (np.diff(known) - 1) // INNER_STEP
    step = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    penalty[np.repeat(known[:-1], inner) + step * INNER_STEP] = INNER_CUT
    places = np.flatnonzero(penalty)
    return places, np.maximum(penalty[places], 0)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """The pieces of all ``docs`` (doc_id, text) in sequences of at most ``length`` ids.

    One row per piece: the document, where the piece starts in it, its ids (little-endian unsigned
    32-bit), the document's number of ids, the sequence and the offset there. A null or empty text
    has just ``end_id``. The documents of a partition are packed in the order in which it holds
    them; other columns are ignored; an empty table has no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        names: list[int | None] = []
        held: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        for more, texts in text_batches(batches):
            ids, offsets = with_end(*encoder(tokenizer).encode(texts), end_id)
            names += more
            held.append(ids)
            sizes.append(np.diff(offsets))
            if sum(map(len, held)) >= _BLOCK:
                out, sequence = _pack_stream(names, held, sizes, _sentence_ends(tokenizer), length, sequence)
                yield out
                names, held, sizes = [], [], []
        if names:
            yield _pack_stream(names, held, sizes, _sentence_ends(tokenizer), length, sequence)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, from_arrow_schema(PIECES))


def _pack_stream(
    names: list, held: list, sizes: list, sentence_end: np.ndarray, length: int, sequence: int
) -> tuple[pa.RecordBatch, int]:
    ids, size = np.concatenate(held).astype("<u4"), np.concatenate(sizes)
    doc_ends = np.cumsum(size)
    cuts = choose_cuts(*allowed_cuts(ids, doc_ends, sentence_end), length)
    bounds = np.union1d(doc_ends, cuts)
    begin = np.concatenate([[0], bounds[:-1]])
    doc, window = np.searchsorted(doc_ends, begin, "right"), np.searchsorted(cuts, begin, "right")
    columns = [
        pa.array(names, pa.int64()).take(pa.array(doc)),
        pa.array(begin - (doc_ends - size)[doc]),
        pa.array([ids[a:b].tobytes() for a, b in zip(begin, bounds, strict=True)], pa.binary()),
        pa.array(size[doc]),
        pa.array(window + sequence),
        pa.array(begin - np.concatenate([[0], cuts])[window]),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=PIECES), sequence + len(cuts)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 1,024 ids, with a checksum of its ids."""
    return piece_digests(pack_documents(corpus_table(spark, tables_dir, "documents"), tokenizer_path()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """``pieces`` with length and checksum instead of the ids."""
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    rest = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), *rest)
