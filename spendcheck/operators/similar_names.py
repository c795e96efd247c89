"""Recipients whose names differ by a few characters, as misspellings do."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.money import MONEY, half_up_ratio
from spendcheck.sources.tables import materialize

PART = 3  # characters of a name part


def similar_recipients(concentration: DataFrame, max_share: float = 0.1) -> DataFrame:
    """Pairs of recipients whose names turn into each other by edits of at most ``max_share`` of the longer
    one's characters, with their spend and its share of all spend.

    An edit touches at most ``PART`` of a name's parts of ``PART`` characters. Two names within d edits thus
    share one of the ``PART`` * d + 1 parts of each that fewest names hold, and only names that share such a
    rare part are compared. No pair is missed as long as a name has more parts than its edits can touch;
    that holds for shares up to a fifth.
    """
    if not 0 <= max_share <= 0.2:
        raise ValueError("max_share must lie between 0 and 0.2")
    total = concentration.agg(F.sum("total_spend").cast(MONEY).alias("all_spend"))
    name = F.col("recipient_name_clean")
    # A partner can be longer, and then allows edits by its own length.
    edits = F.floor(F.length(name) * F.lit(max_share / (1 - max_share)) + F.lit(1e-9)).cast("int")
    named = concentration.select(name.alias("name"), "total_spend", edits.alias("edits")).where("edits > 0")
    places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("name") - (PART - 1)))
    parts = F.array_distinct(F.transform(places, lambda i: F.substring(F.col("name"), i, F.lit(PART))))
    split = materialize(named.select("name", "edits", F.explode(parts).alias("part")))
    holders = split.groupBy("part").agg(F.count("*").alias("holders"))
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("holders", "part"))), F.lit(1), F.first("edits") * PART + 1)
    keys = split.join(holders, "part").groupBy("name").agg(rarest.alias("rare"))
    keys = materialize(keys.select("name", F.explode("rare.part").alias("part")))
    a, b = (keys.select("part", F.col("name").alias(f"name_{x}")) for x in "ab")
    longer = F.greatest(F.length("name_a"), F.length("name_b"))
    allowed = F.floor(longer * F.lit(Decimal(str(max_share))))
    close = F.abs(F.length("name_a") - F.length("name_b")) <= allowed
    pairs = a.join(b, "part").where((F.col("name_a") < F.col("name_b")) & close)
    pairs = pairs.withColumn("distance", F.levenshtein("name_a", "name_b")).where(F.col("distance") <= allowed)
    pairs = pairs.select("name_a", "name_b", "distance").distinct()
    for x in "ab":
        pairs = pairs.join(named.select(F.col("name").alias(f"name_{x}"), F.col("total_spend").alias(f"spend_{x}")), f"name_{x}")
    together = half_up_ratio(F.col("spend_a") + F.col("spend_b"), F.col("all_spend")).alias("combined_pct")
    return pairs.join(F.broadcast(total)).select("name_a", "name_b", "distance", "spend_a", "spend_b", together)
