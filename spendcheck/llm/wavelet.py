"""Token ids of a corpus in wavelet-matrix files.

A wavelet matrix keeps a sequence of ids as bit planes, highest bit first. Each plane is followed by
a stable split into zeros and ones, so ranks within the planes lead from a position to its id, from
an id to its count and from the n-th occurrence back to its position, without unpacking the rest.

``write_token_shards`` sorts a corpus by document id, encodes it and writes one compressed Parquet
file per shard; ``read_documents`` gives each document's ids back from those files alone, and
``count_tokens`` and ``find_token`` count and find ids in them without decoding the sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendcheck.llm.encoding import encoder, text_batches, tokenizer_path, with_end
from spendcheck.llm.storage import corpus_table, new_folder

_BLOCK = 512  # bits between two stored ranks

SHARDS = pa.schema(
    {
        "part": pa.int32(),
        "part_start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "zeros": pa.list_(pa.int64()),
        "planes": pa.list_(pa.binary()),
        "ranks": pa.list_(pa.binary()),
    }
)
DOCUMENTS = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})
COUNTS = pa.schema({"token": pa.int64(), "n": pa.int64()})
FOUND = pa.schema({"doc_id": pa.int64(), "place": pa.int64()})


class WaveletMatrix:
    """Bit planes of a sequence of unsigned ids, with a rank for every 512 bits."""

    def __init__(self, n: int, zeros: list[int], planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.n, self.zeros, self.planes, self.ranks = n, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for shift in reversed(range(levels)):
            bit = (now >> shift) & 1 > 0
            packed = np.zeros(-(-(len(now) + 1) // _BLOCK) * _BLOCK // 8, np.uint8)
            packed[: -(-len(now) // 8)] = np.packbits(bit, bitorder="little")
            ones = np.bitwise_count(packed.view(np.uint64)).reshape(-1, _BLOCK // 64).sum(1)
            planes.append(packed)
            ranks.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.uint64))
            rest = now.take(np.flatnonzero(~bit))
            zeros.append(len(rest))
            now = np.concatenate([rest, now.take(np.flatnonzero(bit))])
        return cls(len(ids), zeros, planes, ranks)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones among the first ``at`` bits of a plane."""
        words = self.planes[level].view(np.uint64)
        block, word = at // _BLOCK, at // 64
        found = self.ranks[level][block].astype(np.int64)
        for k in range(_BLOCK // 64 - 1):
            before = block * (_BLOCK // 64) + k
            found += np.where(before < word, np.bitwise_count(words[before]), 0)
        part = words[word] & ((np.uint64(1) << (at % 64).astype(np.uint64)) - np.uint64(1))
        return found + np.bitwise_count(part)

    def _select(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Where the ``nth`` (from 0) ones or zeros of a plane stand: its block by the ranks, then its word."""
        ones, per_block = self.ranks[level].astype(np.int64), _BLOCK // 64
        block = np.searchsorted(before := ones if bit else np.arange(len(ones)) * _BLOCK - ones, nth, "right") - 1
        words = self.planes[level].view(np.uint64).reshape(-1, per_block)[block]
        words = words if bit else ~words
        rest, row = nth - before[block], np.arange(len(nth))
        held = np.cumsum(np.bitwise_count(words), 1, dtype=np.int64)
        word = (held <= rest[:, None]).sum(1)
        rest = rest - np.where(word > 0, held[row, word - 1], 0)
        bits = np.unpackbits(words[row, word].astype("<u8")[:, None].view(np.uint8), axis=1, bitorder="little")
        return block * _BLOCK + word * 64 + (np.cumsum(bits, 1, dtype=np.uint8) <= rest[:, None]).sum(1)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        at = np.asarray(positions, np.int64)
        found = np.zeros(at.shape, np.uint32)
        for level, zeros in enumerate(self.zeros):
            bit = self.planes[level][at // 8] >> (at % 8).astype(np.uint8) & 1
            ones = self._ones(level, at)
            found = found << 1 | bit
            at = np.where(bit > 0, zeros + ones, at - ones)
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` among the first ``end`` ids stand below the last plane."""
        levels = len(self.zeros)
        if token < 0 or token >> levels:
            return 0, 0
        span = np.array([0, end], np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, span)
            span = zeros + ones if token >> (levels - 1 - level) & 1 else span - ones
        return int(span[0]), int(span[1])

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs among the first ``end`` ids (default: all)."""
        first, last = self._range(token, self.n if end is None else end)
        return last - first

    def locate(self, token: int) -> np.ndarray:
        """All positions of ``token``, ascending."""
        first, last = self._range(token, self.n)
        at = np.arange(first, last)
        for level in reversed(range(len(self.zeros))):
            one = token >> (len(self.zeros) - 1 - level) & 1
            at = self._select(level, one, at - self.zeros[level] * one)
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence, undoing the splits from the last plane up."""
        now = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for shift, level in enumerate(reversed(range(len(self.zeros)))):
            bit, zeros = self._bits(level), self.zeros[level]
            before = np.empty_like(now)
            before[np.flatnonzero(~bit)] = now[:zeros]
            before[np.flatnonzero(bit)] = now[zeros:] | now.dtype.type(1 << shift)
            now = before
        return now


def matrix_of(row: dict) -> WaveletMatrix:
    """The matrix in one row of the shard files."""
    planes = [np.frombuffer(p, np.uint8) for p in row["planes"]]
    return WaveletMatrix(row["n_tokens"], row["zeros"], planes, [np.frombuffer(r, np.uint64) for r in row["ranks"]])


def write_token_shards(
    docs: DataFrame, tokenizer: str, path: str, end_id: int = 2, shard_tokens: int = 1 << 21
) -> None:
    """Encode ``docs`` (doc_id, text) in ascending order of doc_id and write one file per shard.

    A null text is empty, so it holds just ``end_id``; null ids come first; other columns are
    ignored. A shard ends with the document that brings it to ``shard_tokens`` ids. An empty table
    gives no shards.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        held, doc_ids, sizes, total = [], [], [], 0
        for names, texts in text_batches(batches):
            ids, offsets = with_end(*encoder(tokenizer).encode(texts), end_id)
            first = 0
            for i, name in enumerate(names, 1):
                doc_ids.append(name)
                sizes.append(int(offsets[i] - offsets[i - 1]))
                total += sizes[-1]
                if total >= shard_tokens:
                    held.append(ids[offsets[first] : offsets[i]])
                    yield _shard_row(part, start, np.concatenate(held), doc_ids, sizes)
                    start += total
                    held, doc_ids, sizes, total, first = [], [], [], 0, i
            held.append(ids[offsets[first] :])
        if doc_ids:
            yield _shard_row(part, start, np.concatenate(held), doc_ids, sizes)

    by_id = F.col("doc_id").asc_nulls_first()
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(by_id)
    shards = ordered.sortWithinPartitions(by_id, "text").mapInArrow(encode, from_arrow_schema(SHARDS))
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _shard_row(part: int, start: int, ids: np.ndarray, doc_ids: list, sizes: list[int]) -> pa.RecordBatch:
    m = WaveletMatrix.build(ids)
    planes, ranks = [p.tobytes() for p in m.planes], [r.tobytes() for r in m.ranks]
    row = [part, start, m.n, doc_ids, sizes, m.zeros, planes, ranks]
    return pa.RecordBatch.from_pylist([dict(zip(SHARDS.names, row, strict=True))], schema=SHARDS)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids (little-endian unsigned 32-bit) as the shard files hold them, with
    ``start``, the number of ids of all documents before it."""
    shards = _shards(spark, path)
    # One row per written partition, however large the corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = matrix_of(row).decode().astype("<u4")
                ends = np.cumsum([0, *row["doc_tokens"]])
                for lo in range(0, len(row["doc_ids"]), 2000):
                    cut = ends[lo : lo + 2001]
                    own = [ids[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
                    starts = cut[:-1] + row["part_start"] + row["before"]
                    names = pa.array(row["doc_ids"][lo : lo + 2000], pa.int64())
                    yield pa.RecordBatch.from_arrays([names, pa.array(starts), pa.array(own)], schema=DOCUMENTS)

    return shards.join(F.broadcast(parts), "part").mapInArrow(decode, from_arrow_schema(DOCUMENTS))


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """(token, n): how often each of the different ``tokens`` occurs in all shards, from ranks alone.

    An id that no text has counts 0. Without any shard there are no rows.
    """
    asked = sorted(set(tokens))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = matrix_of(row)
                yield pa.RecordBatch.from_arrays([pa.array(asked, pa.int64()), pa.array(map(matrix.rank, asked), pa.int64())], schema=COUNTS)

    found = _shards(spark, path).mapInArrow(count, from_arrow_schema(COUNTS))
    return found.groupBy("token").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(doc_id, place): every occurrence of ``token`` in the shards, ``place`` counted from 0 in its document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, ends = matrix_of(row).locate(token), np.cumsum([0, *row["doc_tokens"]])
                doc = np.searchsorted(ends, at, "right") - 1
                names = pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([names, pa.array(at - ends[doc], pa.int64())], schema=FOUND)

    return _shards(spark, path).mapInArrow(find, from_arrow_schema(FOUND))


def _shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(SHARDS)).parquet(path)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from freshly written shards."""
    path = new_folder(spark, "token-shards")
    write_token_shards(corpus_table(spark, tables_dir, "documents"), tokenizer_path(), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_documents(spark, path).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
