"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own characters say so, so equal stretches give equal chunks wherever they
stand. A document's recipe is the list of its chunks' hashes: documents with equal texts have equal
recipes, and most documents are told apart by a hash of the recipe alone. Only documents that share
that hash go on: the chunks behind each hash are compared as text, which gives every distinct chunk a
verified identifier, and documents are equal when their ordered lists of identifiers are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcheck.llm.storage import corpus_table, stored

# A chunk ends after the first blank behind one of these letters from 256 characters on, or at 4,096.
CHUNK = r"(?s).{255,4094}?[aeionrst] |.{1,4096}"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space turned into one space; null counts as empty."""
    # A single space needs no change, so only other runs are looked up.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def equal_text_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, text_sha256) of all ``docs`` (doc_id, text).

    Documents with the same normalised text form a group, which keeps its smallest doc_id. Null and
    empty texts are equal; a null doc_id is kept only by a group of such; rows that repeat an id
    each count. Other columns are ignored.
    """
    # Rows are numbered as they are read: behind a shuffle, a repeated task could number them differently.
    text = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text"))
    chunked = text.select(
        "row",
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("chunks"),
    ).withColumn("recipe", F.xxhash64(F.transform("chunks", lambda c: F.xxhash64(c))))
    recipes = stored(chunked.drop("row", "chunks"), "recipes")
    shared = stored(recipes.groupBy("recipe").count().where("count > 1").select("recipe"), "shared-recipes")
    alone = recipes.join(shared, "recipe", "left_anti")
    alone = alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")

    members = stored(_identifier_lists(chunked.join(shared, "recipe", "left_semi")), "identifier-lists")
    groups = members.groupBy("ids").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return alone.unionByName(members.join(groups, "ids").drop("ids"))


def _identifier_lists(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256, ids) of ``docs`` (row, doc_id, text_sha256, chunks).

    A chunk's identifier is its hash. Should two different chunks share a hash, their text belongs
    to the identifier, so equal identifiers always mean equal chunks.
    """
    distinct = docs.select(F.explode("chunks").alias("chunk")).distinct()
    clashes = distinct.groupBy(F.xxhash64("chunk").alias("hash")).count().where("count > 1")
    clashes = stored(clashes.select("hash", F.lit(True).alias("clash")), "clashing-hashes")
    rows = docs.select("row", "doc_id", "text_sha256", F.posexplode_outer("chunks").alias("at", "chunk"))
    rows = rows.withColumn("hash", F.xxhash64("chunk")).join(clashes, "hash", "left")
    chunk = F.struct("at", "hash", F.when(F.col("clash"), F.col("chunk")).otherwise("").alias("text"))
    ids = F.sort_array(F.collect_list(chunk)).alias("ids")
    return rows.groupBy("row", "doc_id", "text_sha256").agg(ids).drop("row")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of its equals, their number and whether it is the one."""
    groups = equal_text_groups(corpus_table(spark, tables_dir, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return groups.select("doc_id", "keep_id", "group_size", kept, "text_sha256")
