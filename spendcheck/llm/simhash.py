"""Near-duplicate documents by SimHash, compared in bit planes.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most ``radius`` bits. Cut
into ``radius + 2`` bands, such fingerprints agree in at least two, so each pair of bands gives a
search key under which links are found.

Under a key, fingerprints are compared in blocks of 64 that lie as bit planes: word b of a block holds
bit b of all its members. One XOR then compares a bit of a fingerprint with 64 others, and carry-save
counters in two words keep all 64 distances. A block is left as soon as every distance is beyond the
radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendcheck.llm.components import connected_components
from spendcheck.llm.encoding import text_batches
from spendcheck.llm.storage import corpus_table, stored

FINGERPRINTS = pa.schema({"doc_id": pa.int64(), "fingerprint": pa.int64()})
LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})
CELL = 4096  # fingerprints of one key that are compared in one task's block
_PAIRS = 1 << 18  # (fingerprint, block) pairs that are compared at once


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: a bit is 1 when set in over half the hashes of its word shingles.

    Words are what white space (ASCII) separates, A-Z lower-cased. A text of fewer words than a
    shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: max(0, len(words) - shingle)] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[lo : lo + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of all ``docs``; a fingerprint's 64 bits are read as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, texts in text_batches(batches):
            own = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(own)], schema=FINGERPRINTS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, from_arrow_schema(FINGERPRINTS))


def near_in_blocks(prints: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) that connect what lies within ``radius`` bits in one group.

    ``group`` is ascending. A set that near pairs connect comes back as links to one of its
    members, so the answer has fewer links than fingerprints however alike these are.
    """
    n = len(prints)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)  # 64 planes x blocks
    last = np.searchsorted(group, group, "right") - 1
    blocks = last // 64 - np.arange(n) // 64 + 1
    blocks[last == np.arange(n)] = 0
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    bounds = np.concatenate([[0], np.cumsum(blocks)])
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + _PAIRS, "right")) - 1)
        i = np.repeat(np.arange(lo, hi), blocks[lo:hi])
        word = i // 64 + np.arange(len(i)) - np.repeat(bounds[lo:hi] - bounds[lo], blocks[lo:hi])
        # Members of the block that come after i and belong to its group.
        first, end = np.maximum(i + 1 - word * 64, 0), np.minimum(last[i] + 1 - word * 64, 64)
        member = _ones_below(end) & ~_ones_below(first)
        i, word, near = _within(planes, prints, i, word, member, radius)
        while len(i):
            lowest = near & (~near + np.uint64(1))
            j = word * 64 + np.bitwise_count(lowest - np.uint64(1))
            for a, b in zip(i.tolist(), j.tolist(), strict=True):
                parent[root(b)] = root(a)
            near = near ^ lowest
            i, word, near = i[near > 0], word[near > 0], near[near > 0]
        lo = hi
    linked = np.array([(x, root(x)) for x in list(parent)], np.int64).reshape(-1, 2)
    linked = linked[linked[:, 0] != linked[:, 1]]
    return linked[:, 0], linked[:, 1]


def _ones_below(bits: np.ndarray) -> np.ndarray:
    """Words whose lowest ``bits`` bits are set."""
    bits = np.clip(bits, 0, 64)
    return np.where(bits >= 64, ~np.uint64(0), (np.uint64(1) << (bits % 64).astype(np.uint64)) - np.uint64(1))


def _within(planes, prints, i, word, member, radius):
    """The (fingerprint, block) pairs with members within the radius, and those members."""
    # counters[k] holds bit k of all distances; beyond marks distances past the counters' range.
    size = max(1, radius.bit_length())
    counters = [np.zeros(len(i), np.uint64) for _ in range(size)]
    beyond = ~member
    for bit in range(64):
        own = np.uint64(0) - (prints[i] >> np.uint64(bit) & np.uint64(1))
        carry = planes[bit][word] ^ own
        for k in range(size):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        beyond |= carry
        if bit % 8 == 7:
            open_ = np.flatnonzero(~(beyond | _above(counters, radius)))
            if len(open_) < len(i):
                i, word, beyond = i[open_], word[open_], beyond[open_]
                counters = [c[open_] for c in counters]
    return i, word, ~(beyond | _above(counters, radius))


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the counted distances exceed the radius, compared from the highest bit down."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            above |= equal & counters[k]
            equal = equal & ~counters[k]
    return above


def search_keys(radius: int) -> list[int]:
    """Masks of two of ``radius + 2`` bands: fingerprints within the radius agree under at least one."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    bands = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [a | b for a, b in combinations(bands, 2)]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) that connect all distinct ``prints`` (fingerprint) within ``radius`` bits.

    A key with over ``CELL`` fingerprints is dealt into parts, and every two parts meet in a cell of
    their own, so that no task compares more than two parts at once and no pair is left out.
    """
    signed = [(k, m - (1 << 64) if m >> 63 else m) for k, m in enumerate(search_keys(radius))]
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("v")) for k, m in signed]))
    keyed = prints.select("fingerprint", keys.alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / CELL).cast("int")
    dealt = keyed.join(shared, "key").select("fingerprint", "key", parts.alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = dealt.select("fingerprint", "key", own.alias("own"), other.alias("other"))
    cell = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    cells = dealt.select(cell.alias("cell"), "fingerprint").repartition("cell").sortWithinPartitions("cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            yield near(cell[:whole], prints[:whole])
            cell, prints = cell[whole:], prints[whole:]
        yield near(cell, prints)

    def near(cell: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        i, j = near_in_blocks(prints, cell, radius)
        signed = prints.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signed[i]), pa.array(signed[j])], schema=LINKS)

    return cells.mapInArrow(compare, from_arrow_schema(LINKS))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of all ``docs`` (doc_id, text).

    A component holds the documents that links of at most ``radius`` bits connect, and is named by
    its smallest doc_id. Null and empty texts share fingerprint 0 and so a component; other columns
    are ignored; a null doc_id gets its component's name but never gives it.
    """
    own = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    nodes = connected_components(links(distinct.select("fingerprint"), radius))
    nodes = nodes.withColumnRenamed("node", "fingerprint")
    classes = stored(distinct.join(nodes, "fingerprint", "left"), "classes")
    smallest = classes.where("component is not null").groupBy("component").agg(F.min("first").alias("smallest"))
    named = classes.join(smallest, "component", "left")
    named = named.select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return own.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    found = near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
