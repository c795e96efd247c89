"""Order-dependent operations without gathering a group into one task.

``row_number().over(Window.orderBy(...))`` moves every row into one task, and
``lag().over(Window.partitionBy(key)...)`` moves every row of a key into one task. Here the rows are
range-partitioned and sorted by Spark's distributed sort instead, on the full ordering, so a key
holding a third of all rows is split across partitions by its later sort columns. Each partition
then works on its own rows, and a small table with one row per partition (so its size is bounded
by the partition count, never by the data) supplies what crosses a partition boundary: the row
offset for numbering, or the last row for ``lag``. The sorted rows are checkpointed first: a
sampled range sort is not repeatable, and the boundary table must describe exactly the partitions
being processed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcheck.sources.tables import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sorted_and_pinned(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows range-sorted by ``order``, tagged with their partition (``_pid``) and position
    (``_mid``, increasing within the partition), and checkpointed."""
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    return materialize(tagged)


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` plus a 1-based position ``name`` in the given total order (ties must be broken by
    the caller's order columns, so the numbering is deterministic)."""
    pinned = _sorted_and_pinned(df, order)
    offsets = (
        pinned.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (
        pinned.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )


def lag_within_key(
    df: DataFrame,
    key: str,
    order: list[Column],
    values: list[str],
    prefix: str = "prev_",
    position: str | None = None,
) -> DataFrame:
    """``df`` plus ``<prefix><value>``: the value on the previous row of the same ``key`` in the
    given order (null on a key's first row), like ``lag().over(Window.partitionBy(key).orderBy(...))``.

    Rows are range-sorted: within a sorted partition the previous row is the previous position;
    the first row of a partition takes the last row of the nearest earlier non-empty partition. A
    previous row of another key gives nulls. With ``position``, a column of that name grows along the
    order within every key.
    """
    pinned = _sorted_and_pinned(df, [F.col(key).asc_nulls_first(), *order])
    carried = [key, *values]
    in_partition = Window.partitionBy("_pid").orderBy("_mid")
    local = pinned.withColumns(
        {"_first": F.row_number().over(in_partition) == 1}
        | {f"_lag_{c}": F.lag(c).over(in_partition) for c in carried}
    )
    tails = (
        pinned.groupBy("_pid")
        .agg(F.max_by(F.struct(*carried), "_mid").alias("_tail"))
        .select("_pid", F.lag("_tail").over(Window.orderBy("_pid")).alias("_before"))
    )
    joined = local.join(F.broadcast(tails), "_pid")

    def previous(c: str) -> Column:
        return F.when(F.col("_first"), F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}"))

    has_previous = F.when(F.col("_first"), F.col("_before").isNotNull()).otherwise(F.lit(True))
    same_key = has_previous & previous(key).eqNullSafe(F.col(key))
    out = joined.withColumns({f"{prefix}{c}": F.when(same_key, previous(c)) for c in values})
    if position:
        out = out.withColumn(position, F.col("_mid"))
    return out.drop("_pid", "_mid", "_first", "_before", *[f"_lag_{c}" for c in carried])


def cumulative_sum_within_key(
    df: DataFrame, key: str, order: list[Column], value: str, name: str
) -> DataFrame:
    """``df`` plus ``name``: the running sum of ``value`` over the rows of the same ``key`` up to and
    including this row in the given order, like ``sum().over(Window.partitionBy(key).orderBy(...))``.

    Each range-sorted partition sums its own rows per key; the totals of the same key in earlier
    partitions come from a table with one row per (partition, key), whose window per key is bounded
    by the partition count.
    """
    pinned = _sorted_and_pinned(df, [F.col(key).asc_nulls_first(), *order])
    running = Window.partitionBy("_pid", key).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    local = pinned.withColumn("_local", F.sum(value).over(running))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pinned.groupBy("_pid", key)
        .agg(F.sum(value).alias("_part"))
        .select(
            F.col("_pid").alias("_offset_pid"),
            F.col(key).alias("_offset_key"),
            F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_offset"),
        )
    )
    same = (F.col("_pid") == F.col("_offset_pid")) & F.col(key).eqNullSafe(F.col("_offset_key"))
    return (
        local.join(offsets, same, "left")
        .withColumn(name, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0)))
        .drop("_pid", "_mid", "_local", "_offset", "_offset_pid", "_offset_key")
    )


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over all rows up to and including this one in the given order."""
    pinned = _sorted_and_pinned(df, order)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pinned.groupBy("_pid").agg(F.sum(value).alias("_part"))
    offsets = offsets.select("_pid", F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_offset"))
    local = F.sum(value).over(Window.partitionBy("_pid").orderBy("_mid"))
    joined = pinned.withColumn("_local", local).join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, F.col("_local") + F.col("_offset")).drop("_pid", "_mid", "_local", "_offset")
