"""Shards of near equal size through a fixed number of virtual slots.

A document's slot is a hash of its id and never changes. Only the map from slots to shards does: it is
made from the bytes in each slot and edited when data or the number of shards has changed, moving as
few slots as it can. The map and the bytes per slot have one row per slot, whatever the corpus holds.
"""

from __future__ import annotations

import hashlib
import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcheck.llm.storage import corpus_table, stored
from spendcheck.sources.tables import current_table, output_root, write_table

SLOTS = 16384
MAP = "slot-map"
RECORD_BYTES = 8  # what a record takes besides its text


def virtual_slot(doc_id: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def plan_slots(
    slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None, slack: float = 0.01
) -> dict[int, int]:
    """A shard for each slot, so that the shards' bytes are near equal.

    Slots keep their shard in ``current`` while it is at most ``slack`` above the mean; of a fuller
    shard, and of one that no longer exists, the largest slots that must go do. Those and new slots
    go, largest first, to the emptiest shard. Where large slots keep even a new plan from being that
    even, its fullest shard is the limit, so that slots of unchanged size stay.
    """
    limit = sum(slot_bytes.values()) / shards * (1 + slack)
    if current:
        anew = [0] * shards
        for slot, shard in plan_slots(slot_bytes, shards).items():
            anew[shard] += slot_bytes[slot]
        limit = max(limit, *anew)
    full = [0] * shards
    chosen: dict[int, int] = {}
    largest_first = sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s))
    for slot in largest_first:
        shard = (current or {}).get(slot, shards)
        if shard < shards and full[shard] + slot_bytes[slot] <= limit:
            chosen[slot] = shard
            full[shard] += slot_bytes[slot]
    emptiest = [(size, shard) for shard, size in enumerate(full)]
    heapq.heapify(emptiest)
    for slot in largest_first:
        if slot not in chosen:
            size, shard = emptiest[0]
            chosen[slot] = shard
            heapq.heapreplace(emptiest, (size + slot_bytes[slot], shard))
    return chosen


def next_map(sized: DataFrame, shards: int, previous: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """The next version of the slot map (version, slot, shard) for ``sized`` (vslot, size).

    Without ``previous`` it is version 1. Every slot has a shard, those without records too.
    """
    found = {r[0]: int(r[1]) for r in sized.groupBy("vslot").agg(F.sum("size")).collect()}
    before = previous.collect() if previous else []
    version = max((r["version"] for r in before), default=0)
    current = {r["slot"]: r["shard"] for r in before if r["version"] == version}
    if current and len(current) != slots:
        raise ValueError(f"the map has {len(current)} slots, not {slots}")
    # An empty slot counts as a byte, else all of them, and what is added later, would go to one shard.
    chosen = plan_slots({s: found.get(s, 1) for s in range(slots)}, shards, current)
    rows = [(version + 1, slot, shard) for slot, shard in sorted(chosen.items())]
    return sized.sparkSession.createDataFrame(rows, "version int, slot int, shard int")


def assign_shards(docs: DataFrame, shards: int, slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of all ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus ``RECORD_BYTES``; a null text has none. ``slot`` is the
    record's place in its shard, from 0 without gaps, by virtual slot and then doc_id. Null ids
    share a virtual slot; equal rows get places next to each other; other columns are ignored.

    The folder ``maps`` keeps the versions of the slot map: the latest is edited and the new one
    written beside it, so that few documents change shard when others are added. Without it the
    map is made anew.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size")
    crc = F.crc32(text.cast("binary")).alias("text_crc32")
    sized = stored(docs.select("doc_id", size, crc, virtual_slot(F.col("doc_id"), slots).alias("vslot")), "sizes")
    placed = next_map(sized, shards, _latest_map(docs.sparkSession, maps) if maps else None, slots)
    if maps:
        placed = write_table(placed, MAP, maps)
    placed = placed.select(F.col("slot").alias("vslot"), "shard")
    # One row per virtual slot: how many records of its shard come before it.
    earlier = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.join(sized.groupBy("vslot").count(), "vslot")
    starts = starts.select("vslot", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("vslot").orderBy("doc_id", "text_crc32", "size")) - 1
    numbered = sized.withColumn("inside", inside).join(F.broadcast(starts), "vslot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside")).alias("slot"))


def _latest_map(spark: SparkSession, maps: str) -> DataFrame | None:
    try:
        return current_table(spark, MAP, maps)
    except FileNotFoundError:
        return None


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes; each ``tables_dir`` has its own slot maps."""
    corpus = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    maps = f"{output_root(spark)}/shards-{corpus}"
    placed = assign_shards(corpus_table(spark, tables_dir, "documents"), 24, maps=maps)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
