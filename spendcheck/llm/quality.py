"""Text quality from document statistics, learned from labelled documents.

The statistics describe form, not content: kinds of characters, lengths of words and lines, repetition.
They are computed once per document and stored; boosted trees are fitted to a bounded sample of the
labelled ones and then score all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendcheck.llm import boosting
from spendcheck.llm.encoding import text_batches
from spendcheck.llm.storage import corpus_table, stored

STATISTICS = pa.schema({"doc_id": pa.int64(), "stats": pa.list_(pa.float32())})
TRAINING_ROWS = 20_000  # labelled documents the trees are fitted to, at most

# Byte values by kind: letters of either case, digits, blanks, line feeds, bytes beyond ASCII, and marks.
KINDS = [range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n", range(128, 256), b".,;:'\"-?", b"!", b"|", b"()[]{}<>/\\=_~^`", b"#$%&*+@"]
_KIND = np.full(256, len(KINDS))
for _k, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _k


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's form; a null text counts as empty, whose statistics are 0."""
    data = (text or "").encode("utf-8", "replace")
    n = max(1, len(data))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.bincount(_KIND, counts, len(KINDS) + 1) / n
    words = data.split()
    lines = data.split(b"\n")
    distinct = set(words)
    pairs = len(set(zip(words, words[1:], strict=False)))
    w = max(1, len(words))
    spread = counts[counts > 0] / n
    return [
        *kinds.tolist(),
        float(np.log1p(len(words))),
        sum(map(len, words)) / w,
        len(max(words, key=len, default=b"")),
        len(distinct) / w,
        len(distinct) / w**0.7,
        pairs / w,
        1 - len(set(lines)) / len(lines),
        len(words) / len(lines),
        float(-(spread * np.log2(spread)).sum()),
        len(max(lines, key=len)) / n,
        counts.max() / n,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of all ``docs`` (doc_id, text), whole texts; other columns are ignored."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, texts in text_batches(batches):
            stats = pa.array([statistics(t) for t in texts], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), stats], schema=STATISTICS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, from_arrow_schema(STATISTICS))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id; a null id is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def train(stats: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> boosting.BoostedTrees:
    """Trees for the label ``quality`` (0 or 1) of ``labels`` (doc_id, quality).

    At most ``rows`` labelled documents, chosen by a hash of their id, reach the driver. Null and
    other labels are left out; without any label every document gets even odds.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("y"))
    known = stats.join(known.where(~held_out(F.col("doc_id"))), "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("stats", "y").toArrow()
    y = sample.column("y").to_numpy().astype(float)
    width = len(statistics(""))
    x = np.array(sample.column("stats").combine_chunks().flatten(), np.float32).reshape(-1, width)
    return boosting.fit(x, y)


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, held_out, score) of all ``docs``: how likely their quality is 1, from 0 to 1."""
    stats = stored(document_statistics(docs), "document-statistics")
    model = train(stats, labels, rows)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for stats in batches:
            yield pd.Series(model.probability(np.stack(stats.to_numpy())) if len(stats) else [], dtype="float64")

    return stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), probability("stats").alias("score"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction for every document."""
    docs, labels = corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels")
    scored = score_quality(docs, labels)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
