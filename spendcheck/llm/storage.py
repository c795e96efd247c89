"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcheck.sources.tables import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path no other run uses, below the session's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then start from stored rows: a lost executor costs a reread, not a recomputation,
    and the planner knows the table's real size when it chooses a join.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    schema = df.schema
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored, with its rows numbered from 0 without gaps in the new column ``name``.

    The places are stored with the rows, so a repeated task never numbers them differently. What the
    partitions before hold comes from a table with one row for each partition.
    """
    bits = 33  # of the row's place in its partition
    kept = stored(df.withColumns({"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}), name)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = kept.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_place").bitwiseAND((1 << bits) - 1) + F.col("_offset")
    return kept.join(F.broadcast(offsets), "_part").select(*df.columns, place.alias(name))


def with_row_numbers(table: DataFrame, name: str) -> DataFrame:
    """``table``, a Parquet table as it was read, with its rows numbered from 0 without gaps in the new column ``name``.

    A row's number comes from its file and its place there, so every reading gives the same one and
    nothing has to be stored. What the files before hold comes from a table with one row for each file.
    """
    source = table.metadataColumn("_metadata")
    placed = table.withColumns({"_file": source["file_path"], "_place": source["row_index"]})
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_file").agg(F.count("*").alias("_size"))
    offsets = sizes.select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    number = (F.col("_place") + F.col("_offset")).alias(name)
    return placed.join(F.broadcast(offsets), "_file").select(*table.columns, number)


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
