"""Personal data in texts, and terms that give it away.

Addresses and numbers are found by their form. Beyond them, a term can reveal whom a text is about: a
nickname that stands next to one e-mail address wherever it occurs says as much as the address. The
corpus tells such terms. For a term t near an entity e, log P(e | t) / P(e) is what t discloses about e;
terms that disclose nearly all there is to know are removed like the entity itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendcheck.llm.encoding import text_batches
from spendcheck.llm.storage import corpus_table, stored

KINDS = ("email", "ip", "card", "phone", "term")  # in the order in which spans at one place are listed
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")

NEAR = 60  # characters on either side of an entity in which terms count as standing near it
DISCLOSED = 0.9  # share of an entity's information from which a term is removed
FILTER_BITS = 1 << 26  # of the filter for terms that may give an entity away: 8 MB

CONTEXTS = pa.schema({"term": pa.string(), "entity": pa.int64(), "context": pa.int64()})
PLACES = pa.schema({"term": pa.string(), "place": pa.int64()})
FOUND = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(pa.string()), "sanitised": pa.string()})


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0  # no address begins before this
    for m in DOMAIN.finditer(text):
        done = max(done, text.rfind("@", done, m.start()) + 1)
        before = text[done : m.start()]
        start = done + len(before.rstrip(LOCAL))
        if start < m.start():
            yield start, m.end()
            done = m.end()


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of addresses and numbers, ascending; ``kind`` is a place in ``KINDS``.

    Of each kind, matches are taken from the left without overlap. IP parts are at most 255, cards
    have 12 to 19 digits and a right check digit, phone numbers 9 to 15 digits.
    """
    found = []
    if "@" in text:
        found += [(a, 0, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def revealing_terms(docs: DataFrame) -> DataFrame:
    """(term, disclosed): the terms that give an entity of ``docs`` (doc_id, text) away.

    ``disclosed`` is log(P(e | t) / P(e)) as a share of -log P(e), from surroundings that differ,
    near the entity and elsewhere: copies of one text count once. P(e | t) leaves one surrounding out,
    as a term seen once near an entity says nothing yet: two surroundings and no other count as 1/2.
    """

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches):
            rows = set()
            for text in texts:
                for start, _, end in personal_data(text or ""):
                    around = _around(text, start, end)
                    entity, context = _digest(text[start:end].lower()), _digest(around)
                    rows.update((t.lower(), entity, context) for t in TERM.findall(around))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CONTEXTS, strict=True)], schema=CONTEXTS)

    text = docs.select(F.lit(0), "text")
    near = stored(text.mapInArrow(surroundings, from_arrow_schema(CONTEXTS)).distinct(), "surroundings")
    places = near.select("entity", "context").distinct()
    entities = places.groupBy("entity").agg(F.count("*").alias("entities"))
    anywhere = near.groupBy("term").agg(F.count("*").alias("anywhere"))
    pairs = near.groupBy("term", "entity").agg(F.count("*").alias("together"))
    pairs = pairs.join(entities, "entity").join(anywhere, "term")
    prior = F.log(F.col("entities") / F.lit(max(1, places.count())))

    def disclosed(occurrences: str) -> Column:
        given = F.log(F.least(F.lit(1.0), (F.col("together") - 1) / F.col(occurrences)))
        return F.when(prior < 0, (given - prior) / -prior)

    # A term that also stands near other entities gives none away, so common words end here.
    pairs = stored(pairs.where(disclosed("anywhere") >= DISCLOSED), "terms-near-entities")
    spoken = _places_of_terms(docs, pairs.select("term").distinct()).groupBy("term").count()
    rated = pairs.join(spoken, "term").withColumn("occurrences", F.greatest("anywhere", "count"))
    rated = rated.groupBy("term").agg(F.max(disclosed("occurrences")).alias("disclosed"))
    return rated.where(F.col("disclosed") >= DISCLOSED)


def _places_of_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, place): the different surroundings in which ``terms`` (term) stand anywhere in ``docs``.

    The texts are read where they lie. A filter of bounded size passes all ``terms`` and few other
    words, which the join then takes out, so only places are shuffled.
    """
    likely = docs.sparkSession.sparkContext.broadcast(_term_filter(terms))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = lru_cache(100_000)(lambda word: _passes(likely.value, word))
        for _, texts in text_batches(batches):
            rows = set()
            for text in filter(None, texts):
                used = set(filter(passes, set(map(str.lower, TERM.findall(text)))))
                if used:
                    rows.update(_places(text, used))
            columns = list(zip(*rows, strict=True)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PLACES, strict=True)], schema=PLACES)

    found = docs.select(F.lit(0), "text").mapInArrow(places, from_arrow_schema(PLACES))
    return found.join(terms, "term", "left_semi").distinct()


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits in which the hash of each of ``terms`` (term) is set."""
    at = terms.select(F.xxhash64("term").bitwiseAND(FILTER_BITS - 1).alias("at"))
    parts = at.select(F.shiftright("at", 15).alias("part"), F.col("at").bitwiseAND((1 << 15) - 1).alias("bit"))
    parts = parts.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for part, held in parts.collect():
        bits[part] = np.frombuffer(held, np.uint8)
    return bits.ravel()


def _passes(bits: np.ndarray, word: str) -> bool:
    at = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"), 42) & (8 * len(bits) - 1)
    return bool(bits[at >> 3] >> (at & 7) & 1)


def _places(text: str, terms: set[str]) -> Iterator[tuple[str, int]]:
    """A term near or in an entity stands in the entity's surroundings, however often; else in its own."""
    near = []
    for start, _, end in personal_data(text):
        around, entity = _around(text, start, end), text[start:end].lower()
        place = _digest(f"{entity}\n{around}")
        yield from ((t, place) for t in terms.intersection(map(str.lower, TERM.findall(f"{around} {entity}"))))
        near.append((start - NEAR, end + NEAR))
    at = 0
    for m in TERM.finditer(text):
        while at < len(near) and near[at][1] < m.end():
            at += 1
        if m[0].lower() in terms and (at == len(near) or m.start() < near[at][0]):
            yield m[0].lower(), _digest(_around(text, m.start(), m.end()))


def _around(text: str, start: int, end: int) -> str:
    return text[max(0, start - NEAR) : start] + " " + text[end : end + NEAR]


def _with_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) joined with the list ``terms`` of those of ``terms`` (term) that each holds."""
    used = terms_of(docs, "doc_id").join(terms, "term").groupBy("doc_id").agg(F.collect_set("term").alias("terms"))
    used = stored(used, "documents-with-terms").withColumnRenamed("doc_id", "named")
    return docs.select("doc_id", "text").join(used, F.col("doc_id").eqNullSafe(F.col("named")), "left")


def terms_of(docs: DataFrame, *keep: str) -> DataFrame:
    """A row (term, and the columns ``keep``) for every different word of each of ``docs`` (text)."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    return docs.select(*keep, F.explode(words).alias("term"))


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def sanitise(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, sanitised) of all ``docs`` (doc_id, text).

    ``spans`` lists kind:start:end in code points, end exclusive, by start and then as in ``KINDS``.
    In ``sanitised`` each stretch that spans cover is replaced by the kind of its first span in
    brackets. A null text counts as empty; other columns are ignored.
    """
    revealing = stored(revealing_terms(docs).select("term"), "revealing-terms")
    marked = _with_terms(docs, revealing)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                names, texts, terms = (c.to_pylist() for c in batch.slice(lo, 500).columns)
                found = [_cleaned(t or "", set(w or ())) for t, w in zip(texts, terms, strict=True)]
                spans, clean = pa.array([f[0] for f in found], FOUND.field(1).type), pa.array([f[1] for f in found], pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), spans, clean], schema=FOUND)

    columns = marked.select(F.col("doc_id").cast("long"), "text", "terms")
    return columns.mapInArrow(clean, from_arrow_schema(FOUND))


def _cleaned(text: str, terms: set[str]) -> tuple[list[str], str]:
    found = personal_data(text)
    if terms:
        found += [(m.start(), 4, m.end()) for m in TERM.finditer(text) if m[0].lower() in terms]
        found.sort()
    parts, done = [], 0
    for start, kind, end in found:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return [f"{KINDS[k]}:{a}:{b}" for a, k, b in found], "".join([*parts, text[done:]])


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.startswith(f"{kind}:"))).cast("long")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts by form, and all spans."""
    found = sanitise(corpus_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: ~s.startswith("term:"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    digest = F.sha2(F.concat_ws(",", base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, F.concat_ws(",", "spans").alias("spans"))
