"""Prepares a corpus for training: good documents, each once, without benchmark passages, in sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step before it kept, as read from
their Parquet files, and all but the last return documents again, with all their columns. A step decides
about rows, not ids: it numbers them first, so rows that repeat an id or have none are judged like all
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcheck.llm import decontamination, packing, quality, recipes, simhash
from spendcheck.llm.encoding import tokenizer_path
from spendcheck.llm.storage import corpus_table, stored, with_row_numbers

ROW = "_row"


def _by_row(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, each under its row's number instead of its id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` but those whose number is a doc_id of ``dropped``."""
    numbers = stored(dropped.select(F.col("doc_id").alias(ROW)).distinct(), "dropped")
    return rows.join(numbers, ROW, "left_anti").select([c for c in rows.columns if c != ROW])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likelier of poor than of good quality, also those without an id.

    Labels teach about every row that carries their doc_id.
    """
    rows = with_row_numbers(docs, ROW)
    labels = corpus_table(spark, tables_dir, "labels").select("doc_id", "quality")
    labels = rows.select("doc_id", ROW).join(labels, "doc_id").select(F.col(ROW).alias("doc_id"), "quality")
    return _without(rows, quality.score_quality(_by_row(rows), labels).where("score < 0.5"))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of rows with equal text, whatever their ids, keep the first one stored."""
    rows = with_row_numbers(docs, ROW)
    return _without(rows, recipes.equal_text_groups(_by_row(rows)).where("doc_id <> keep_id"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of rows that near-duplicate links connect, whatever their ids, keep the first one stored."""
    rows = with_row_numbers(docs, ROW)
    return _without(rows, simhash.near_duplicate_groups(_by_row(rows)).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, also those without an id."""
    rows = with_row_numbers(docs, ROW)
    found = decontamination.contaminated_documents(_by_row(rows), corpus_table(spark, tables_dir, "benchmark"))
    return _without(rows, found.where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' ids into sequences of 1,024."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_of_equals),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, storing what each one keeps."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
