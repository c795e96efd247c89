"""Ranked lexical search for a stated set of items over all documents.

Documents are reduced to the terms that items ask for. In a task, their term vectors, rarest term first,
are sorted into a trie like an FP-tree: documents that begin alike share a path, and few documents with
little in common share a leaf. Every node knows, over the documents below it, the most often each term
occurs and the least length norm m, which bound the score that any of them can reach. An item's search
goes down the most promising branch first and leaves out branches that can't reach its best documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendcheck.llm.encoding import text_batches
from spendcheck.llm.storage import corpus_table, stored

BLOCK_TERMS = 40_000  # terms, repeats included, of the items searched for together; a longer item comes alone
TREE_DOCUMENTS, TREE_TERMS = 8192, 1 << 21  # of one trie
LEAF = 32

VECTORS = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "terms": pa.list_(pa.int32()), "tfs": pa.list_(pa.int32())})
FOUND = pa.schema({"item": pa.int32(), "doc_id": pa.int64(), "score": pa.int64()})

# Letters A-Z in lower case; every other ASCII character but letters and digits becomes a space.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """A text's runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case; null has none."""
    return (text or "").encode().translate(_FOLD).split()


def gains(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; grows with ``tf`` and falls with ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tfs) of ``docs`` (doc_id, text) with terms: their number, and how often each of ``vocabulary`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, texts in text_batches(batches):
            rows = []
            for name, text in zip(names, texts, strict=True):
                if words := terms(text):
                    codes = np.fromiter((vocabulary.get(w, -1) for w in words), np.int32, len(words))
                    found, tfs = np.unique(codes[codes >= 0], return_counts=True)
                    rows.append((name, len(words), found, tfs))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, VECTORS, strict=True)], schema=VECTORS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, from_arrow_schema(VECTORS))


class DocumentTree:
    """The trie over documents given by their vectors, none of them empty; terms are numbered from the rarest on."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, tfs: np.ndarray, m: np.ndarray, vocabulary: int):
        ends = np.cumsum(sizes)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        by_term = np.lexsort((terms, doc))
        terms, tfs = terms[by_term], tfs[by_term]
        paths = terms.astype(">u4").tobytes()
        keys = [paths[4 * (b - s) : 4 * b] for s, b in zip(sizes.tolist(), ends.tolist(), strict=True)]
        self.order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        self._keys = [keys[i] for i in self.order]
        place = np.empty(len(keys), np.int64)
        place[self.order] = np.arange(len(keys))
        in_order = np.argsort(place[doc], kind="stable")
        doc, terms, tfs = place[doc][in_order], terms[in_order], tfs[in_order]
        m, self._starts = m[self.order], np.concatenate([[0], np.cumsum(sizes[self.order])])
        self._terms, self._gains = terms, gains(tfs, m[doc])

        self.bounds, self.children = [(0, len(keys))], [[]]
        for node, (lo, hi) in enumerate(self.bounds):  # grows on the way
            for part in self._split(lo, hi):
                self.children[node].append(len(self.bounds))
                self.bounds.append(part)
                self.children.append([])
        top_tf = np.zeros((len(self.bounds), vocabulary), np.int32)
        least_m = np.full(len(self.bounds), np.iinfo(np.int64).max)
        leaf = np.zeros(len(keys), np.int64)
        for node, (lo, hi) in enumerate(self.bounds):
            if not self.children[node]:
                leaf[lo:hi] = node
        np.maximum.at(top_tf, (leaf[doc], terms), tfs)
        np.minimum.at(least_m, leaf, m)
        for node in range(len(self.bounds) - 1, -1, -1):
            if below := self.children[node]:
                top_tf[node] = top_tf[below].max(axis=0)
                least_m[node] = least_m[below].min()
        self._limits = np.stack([gains(tf.astype(np.int64), least) for tf, least in zip(top_tf, least_m, strict=True)]).astype(np.int32)

    def _split(self, lo: int, hi: int) -> list[tuple[int, int]]:
        """The branches below the path that the documents from ``lo`` to ``hi`` share, small neighbours together."""
        first, last = self._keys[lo], self._keys[hi - 1]
        if hi - lo <= LEAF or first == last:
            return []
        at = 0
        while first[at : at + 4] == last[at : at + 4]:
            at += 4
        parts, start = [], lo
        while start < hi:
            step, end = self._keys[start][at : at + 4], start + 1
            while end < hi and self._keys[end][at : at + 4] == step:
                end += 1
            if parts and end - parts[-1][0] <= LEAF:
                parts[-1] = parts[-1][0], end
            else:
                parts.append((start, end))
            start = end
        return parts

    def search(self, wanted: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], names: np.ndarray, k: int):
        """The ``k`` best (scores, names) of ``best`` and this trie's documents, called ``names``, by score and then name."""
        limits = self._limits[:, wanted] @ weights
        weight = np.zeros(self._limits.shape[1], np.int64)
        weight[wanted] = weights
        ahead = [0]
        while ahead:
            node = ahead.pop()
            scores, found = best
            if limits[node] == 0 or (len(scores) == k and limits[node] < scores[-1]):
                continue
            if below := self.children[node]:
                ahead += sorted(below, key=limits.__getitem__)
                continue
            lo, hi = self.bounds[node]
            a, b = self._starts[lo], self._starts[hi]
            own = np.add.reduceat(self._gains[a:b] * weight[self._terms[a:b]], self._starts[lo:hi] - a)
            scores, found = np.append(scores, own[own > 0]), np.append(found, names[self.order[lo:hi][own > 0]])
            top = np.lexsort((found, -scores))[:k]
            best = scores[top], found[top]
        return best


def _search_block(docs: DataFrame, items: list[list[bytes]], k: int) -> DataFrame:
    """(item, doc_id, score): for each of ``items`` its best documents, with some that others beat."""
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for item in items for t in item))}
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    count, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = df
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(holding, kind="stable")] = np.arange(len(vocabulary))
    weight = np.floor(1000 * np.log((2 * count + 2) / (2 * holding + 1))).astype(np.int64)
    queries = []
    for item in items:
        codes, repeats = np.unique([vocabulary[t] for t in item], return_counts=True)
        queries.append((rank[codes.astype(np.int64)], repeats * weight[codes.astype(np.int64)]))
    lowest = np.iinfo(np.int64).min  # stands for a document without an id

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for names, n, sizes, terms, tfs in _tree_inputs(batches):
            tree = DocumentTree(sizes, rank[terms], tfs, 100 - 25 + 25 * n * count // length, len(rank))
            best = [tree.search(*q, b, names, k) for q, b in zip(queries, best, strict=True)]
        item = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        scores, found = (np.concatenate(x) for x in zip(*best, strict=True))
        columns = [pa.array(item, pa.int32()), pa.array(found, mask=found == lowest), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, schema=FOUND)

    return vectors.where("size(terms) > 0").mapInArrow(search, from_arrow_schema(FOUND))


def _tree_inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Vectors in portions for a trie each: names, n, numbers of terms, terms and how often they occur."""
    held: list[pa.RecordBatch] = []
    docs = size = 0
    for batch in batches:
        lo = 0
        while lo < batch.num_rows:
            ends = np.cumsum(batch.column(2).slice(lo).value_lengths().to_numpy())
            fits = int(np.searchsorted(ends, TREE_TERMS - size, "right"))
            part = batch.slice(lo, max(1, min(fits, TREE_DOCUMENTS - docs)))
            held.append(part)
            docs, size, lo = docs + part.num_rows, size + int(ends[part.num_rows - 1]), lo + part.num_rows
            if docs >= TREE_DOCUMENTS or size >= TREE_TERMS or lo < batch.num_rows:
                yield _as_arrays(held)
                held, docs, size = [], 0, 0
    if held:
        yield _as_arrays(held)


def _as_arrays(held: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(held).combine_chunks()
    names, n, terms, tfs = (c.combine_chunks() for c in table.columns)
    names = names.fill_null(np.iinfo(np.int64).min).to_numpy()
    return names, n.to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy(), tfs.flatten().to_numpy().astype(np.int64)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): for each of ``items`` (item_id, text) the ``k`` best of ``docs`` (doc_id, text).

    Scores are whole numbers: a term's weight, which grows with its rarity, times a share that grows with
    how often the document holds it and falls with the document's length. Only scores above 0 count; equal
    ones rank by ascending doc_id, a missing one first. Items come to the driver in blocks of
    ``BLOCK_TERMS``, and each block is searched for in all documents. Null, empty and unknown texts find
    nothing; rows that repeat an id are searched for, or found, each by itself; other columns are ignored.
    """
    found, block, size = [], [], 0

    def search() -> None:
        names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"item int, {named}")
        best = _search_block(docs, [words for _, words in block], k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))

    named = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    for name, text in items.select("item_id", "text").toLocalIterator():
        if words := terms(text):
            if block and size + len(words) > BLOCK_TERMS:
                search()
                block, size = [], 0
            block.append((name, words))
            size += len(words)
    if block:
        search()
    out = docs.sparkSession.createDataFrame([], f"{named}, rank int, doc_id long, score long")
    for more in found:
        out = out.unionByName(more)
    return out


def ranked_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that rank highest for every benchmark item."""
    return rank_documents(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
