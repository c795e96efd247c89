"""Benchmark passages in a corpus, found with a positional inverted index.

The index lists, for every word of the benchmark, the documents and positions where it stands. A
passage is looked up from its rarest word: that word's list, shifted by its offset in the passage,
gives the places where the passage may begin, and the lists of the other words confirm them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcheck.llm.storage import corpus_table, stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII letters and digits, and all beyond ASCII
END = ""  # stands after a document's last word, so its position is the number of words


def words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; null has none."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate(F.coalesce(text, F.lit("")), capitals, capitals.lower())
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def passages(items: DataFrame) -> DataFrame:
    """(item, item_id, n, at, word) for every word of ``items`` (item_id, text)."""
    numbered = items.select(F.monotonically_increasing_id().alias("item"), "item_id", words(F.col("text")).alias("w"))
    return stored(numbered.select("item", "item_id", F.size("w").alias("n"), F.posexplode("w").alias("at", "word")), "passages")


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The stored index (word, doc, at, doc_id) of ``docs`` for the words of ``vocabulary`` (word).

    ``doc`` numbers the rows of ``docs``; only the closing entry of each document carries its
    doc_id. Each task writes a segment of its own documents, sorted by word and place, so that
    looking up a rare word skips most of the file.
    """
    listed = docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id", words(F.col("text")).alias("w"))
    listed = listed.select("doc", "doc_id", F.posexplode(F.concat("w", F.array(F.lit(END)))).alias("at", "word"))
    end = docs.sparkSession.createDataFrame([(END,)], "word string")
    known = stored(vocabulary.select("word").distinct().unionByName(end), "vocabulary")
    entries = listed.join(known, "word")
    entries = entries.select("word", "doc", "at", F.when(F.col("word") == END, F.col("doc_id")).alias("doc_id"))
    return stored(entries.sortWithinPartitions("word", "doc", "at"), "postings")


def rarest_words(passage: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """(item, at, word, n): the places whose words are the rarest of some window of the passages.

    Windows are ``window`` words in a row, or the whole of a shorter item. Those with a word that
    the corpus lacks are left out, as they cannot occur.
    """
    counts = index.groupBy("word").count()
    rated = passage.join(counts, "word", "left").fillna(0, ["count"])
    length = F.least(F.lit(window), F.col("n"))
    first, last = F.greatest(F.lit(0), F.col("at") - length + 1), F.least(F.col("at"), F.col("n") - length)
    spread = rated.withColumn("start", F.explode(F.sequence(first, last)))
    rarest = spread.groupBy("item", "start").agg(F.min(F.struct("count", "at", "word", "n")).alias("r"))
    return rarest.where("r.count > 0").select("item", "r.at", "r.word", "r.n").distinct()


def exact_matches(index: DataFrame, passage: DataFrame, window: int) -> DataFrame:
    """(doc, item, first, last): stretches of a document in which windows of an item occur."""
    anchors = stored(rarest_words(passage, index, window), "rarest-words")
    # The rarest words' lists, shifted to where the item would begin in the document.
    begins = index.join(anchors.withColumnRenamed("at", "anchor"), "word")
    begins = begins.select("doc", "item", "anchor", (F.col("at") - F.col("anchor")).alias("begin"))
    around = passage.select("item", "n", "word", F.col("at").alias("offset"))
    near = F.sequence(F.greatest(F.lit(0), F.col("anchor") - window + 1), F.col("anchor") + window - 1)
    expected = begins.withColumn("offset", F.explode(near)).join(around, ["item", "offset"])
    at = (F.col("begin") + F.col("offset")).alias("at")
    expected = stored(expected.where("begin + offset >= 0").select("doc", at, "word", "item", "n", "begin").distinct(), "expected")
    met = expected.join(index.select("doc", "at", "word"), ["doc", "at", "word"])
    # Words in a row share the difference of position and rank.
    line = Window.partitionBy("doc", "item", "begin").orderBy("at")
    runs = met.withColumn("run", F.col("at") - F.row_number().over(line))
    runs = runs.groupBy("doc", "item", "begin", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.first("n").alias("n")
    )
    return runs.where(F.col("last") - F.col("first") + 1 >= F.least(F.lit(window), F.col("n"))).select("doc", "item", "first", "last")


def proximity_matches(index: DataFrame, passage: DataFrame, span: int) -> DataFrame:
    """(doc, item, at): where all words of an item stand, in any order, within ``span`` words of its rarest.

    Meant for short items: it looks up every word of an item from its rarest one.
    """
    anchors = rarest_words(passage, index, 1 << 30).select("item", "word")
    places = index.join(anchors, "word").select("doc", "item", F.col("at").alias("anchor"))
    wanted = passage.select("item", "word").distinct()
    total = wanted.groupBy("item").agg(F.count("*").alias("total"))
    near = places.join(wanted, "item").join(index.select("doc", "at", "word"), ["doc", "word"])
    near = near.where(F.abs(F.col("at") - F.col("anchor")) <= span)
    found = near.groupBy("doc", "item", "anchor").agg(F.countDistinct("word").alias("found")).join(total, "item")
    return found.where("found = total").select("doc", "item", F.col("anchor").alias("at"))


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of all ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside any occurrence of a window of ``items`` (item_id, text), and
    ``items`` lists the item_ids they come from, ascending as strings. Null and empty texts have no
    words; items without words or id match nothing or go unlisted; other columns are ignored.
    """
    passage = passages(items)
    index = build_index(docs, passage)
    found = stored(exact_matches(index, passage, window), "matches")
    hits = found.select("doc", F.explode(F.sequence("first", "last")).alias("at")).distinct().groupBy("doc")
    names = passage.select("item", F.col("item_id").cast("string").alias("item_id")).distinct()
    listed = found.select("doc", "item").distinct().join(names, "item").groupBy("doc")
    listed = listed.agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    ends = index.where(F.col("word") == END).select("doc", "doc_id", F.col("at").cast("long").alias("n_words"))
    result = ends.join(hits.agg(F.count("*").alias("n_hit")).join(listed, "doc"), "doc", "left")
    nothing = F.array().cast("array<string>")
    return result.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", nothing).alias("items"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in ten-word passages of the benchmark, and of which items."""
    docs, items = corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark")
    found = contaminated_documents(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
