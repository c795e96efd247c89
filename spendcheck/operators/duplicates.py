"""Near-duplicate payments: neighbouring awards of one recipient close in time and amount.

Only neighbours are compared, the earlier amount being the base: 100, 500, 100 on consecutive days
flags nothing, and three equal awards flag the second and the third. Flags are candidates for
review (instalments and recurring payments look alike), not confirmed duplicates.
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.money import MONEY, half_up_ratio, sql_half_up_ratio
from spendcheck.operators.cleaning import AWARDS_CTES_SQL
from spendcheck.operators.ranking import lag_within_key, running_total
from spendcheck.sources.tables import materialize

# Workers need not have this package installed: the functions they run are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ordering of one recipient's awards: by start date (nulls first), then the columns that make the
# order total, so the neighbour of every row is fixed whatever the input order.
AWARD_ORDER = (
    "start_date_parsed",
    "award_id",
    "recipient_name",
    "award_amount",
    "end_date",
    "start_date",
    "awarding_agency",
    "awarding_sub_agency",
    "award_type",
    "funding_agency",
    "funding_sub_agency",
    "end_date_parsed",
)

PREVIOUS_AWARD_COLUMNS = [
    "award_id",
    "recipient_name",
    "recipient_name_clean",
    "start_date_parsed",
    "end_date_parsed",
    "award_amount",
    "awarding_sub_agency",
    "award_type",
    "prev_amount",
    "prev_date",
    "days_since_prev",
    "pct_amount_diff",
]

INSTALMENT_COLUMNS = [
    "award_id",
    "recipient_name_clean",
    "start_date_parsed",
    "award_amount",
    "prev_amount",
    "prev_date",
    "days_since_prev",
    "is_instalment",
    "review_rank",
]

HIDDEN_COLUMNS = [
    "award_id",
    "recipient_name",
    "recipient_name_clean",
    "start_date_parsed",
    "award_amount",
    "match_award_id",
    "match_amount",
    "match_date",
    "days_since_match",
]

PORTION = 200_000  # rows of grid cells that a task holds at a time


def previous_award(silver: DataFrame, name_col: str = "recipient_name_clean") -> DataFrame:
    """Each award with the same recipient's previous award amount and date, the day gap and the
    unrounded percent change.

    A plain per-recipient window would put a recipient holding a large share of all awards into
    one task. ``lag_within_key`` range-sorts the awards by recipient and the full award order, which
    splits such a recipient over many partitions, and each partition's first row takes its
    predecessor across the boundary.
    """
    order = [F.col(c).asc_nulls_first() for c in AWARD_ORDER]
    with_prev = lag_within_key(
        silver, name_col, order, ["award_amount", "start_date_parsed"], prefix="_prev_"
    )
    return with_prev.select(
        *PREVIOUS_AWARD_COLUMNS[:8],
        F.col("_prev_award_amount").alias("prev_amount"),
        F.col("_prev_start_date_parsed").alias("prev_date"),
        F.datediff("start_date_parsed", "_prev_start_date_parsed").alias("days_since_prev"),
        (
            F.abs(F.col("award_amount") - F.col("_prev_award_amount")).cast("double")
            / F.col("_prev_award_amount").cast("double")
            * 100
        ).alias("pct_amount_diff"),
    )


def duplicate_awards(previous: DataFrame, max_days: int = 30, max_pct: float = 2.0) -> DataFrame:
    """The later award of each neighbouring pair within ``max_days`` days and ``max_pct`` percent of
    the earlier amount, both inclusive and decided exactly in cents (100 then 98 is flagged; 98 then
    100, a 2.04% change, is not)."""
    near = within_pct(F.col("award_amount"), F.col("prev_amount"), max_pct)
    return previous.filter((F.col("days_since_prev") <= max_days) & near)


def within_pct(amount: Column, base: Column, max_pct: float) -> Column:
    """Whether ``amount`` differs from ``base`` by at most ``max_pct`` percent of ``base``, exact in cents."""
    return F.abs(amount - base) * F.lit(100) <= F.lit(Decimal(str(max_pct))) * base


def duplicate_instalments(flagged: DataFrame, silver: DataFrame, slack: int = 3, max_pct: float = 2.0) -> DataFrame:
    """``flagged`` near-duplicates with ``is_instalment`` and the order in which to review them.

    A payment is probably an instalment if it follows the previous one by more than ``slack`` days and a
    third payment of about its amount keeps the rhythm, one gap before the previous one or one gap after
    it, give or take ``slack`` days. Only the days on which such a payment could stand are looked up, and
    of equal payments on one day a single one, so other awards in between cost nothing.
    """
    rows = materialize(flagged.withColumn("_row", F.monotonically_increasing_id()))
    gap = F.col("days_since_prev")
    near = F.sequence(F.lit(-slack), F.lit(slack))
    days = [F.transform(near, lambda d: F.date_add(at, d)) for at in (F.date_sub("prev_date", gap), F.date_add("start_date_parsed", gap))]
    due = rows.where(gap > slack).select(
        "_row", "recipient_name_clean", F.col("award_amount").alias("_own"), F.explode(F.concat(*days)).alias("start_date_parsed")
    )
    paid = silver.select("recipient_name_clean", "start_date_parsed", "award_amount").distinct()
    kept = due.join(paid, ["recipient_name_clean", "start_date_parsed"]).where(within_pct(F.col("award_amount"), F.col("_own"), max_pct))
    rhythm = kept.select("_row").distinct().withColumn("is_instalment", F.lit(True))
    marked = rows.join(rhythm, "_row", "left").fillna(False, "is_instalment")
    # Rows that are equal for the review share a rank: one more than all rows of the groups before.
    groups = marked.groupBy("is_instalment", "award_amount").agg(F.count("*").alias("_rows"))
    order = [F.col("is_instalment").asc(), F.col("award_amount").desc()]
    ranked = running_total(groups, order, "_rows", "_until").select(
        "is_instalment", "award_amount", (F.col("_until") - F.col("_rows") + 1).alias("review_rank")
    )
    return marked.join(ranked, ["is_instalment", "award_amount"]).select(*INSTALMENT_COLUMNS)


def hidden_duplicates(silver: DataFrame, max_days: int = 30, max_pct: float = 2.0) -> DataFrame:
    """Awards with a near-duplicate before them that isn't their direct predecessor, with the last such one.

    Awards are dealt to cells of a grid over date and amount within each recipient. Matching awards lie in
    the same or in neighbouring cells, so a recipient with a large share of all awards is split over many
    tasks. Within a cell each award looks back, one place after the other, until it meets a match or leaves
    the period; awards that match each other thus never form all their pairs.
    """
    order = [F.col(c).asc_nulls_first() for c in AWARD_ORDER]
    values = ["award_amount", "start_date_parsed"]
    rows = materialize(lag_within_key(silver, "recipient_name_clean", order, values, "_prev_", position="_at"))
    gap = F.datediff("start_date_parsed", "_prev_start_date_parsed")
    listed = (gap <= max_days) & within_pct(F.col("award_amount"), F.col("_prev_award_amount"), max_pct)
    day = F.unix_date("start_date_parsed")
    # Amounts that match differ by less than one step of this scale.
    step = -math.log1p(-max_pct / 100) * (1 + 1e-9) + 1e-9 if max_pct < 100 else math.inf
    period, size = F.floor(day / (max_days + 1)), F.floor(F.log(F.col("award_amount").cast("double")) / F.lit(step))
    cells = F.array(*[F.struct((period + p).alias("p"), (size + s).alias("s"), F.lit(not p and not s).alias("own")) for p in (0, 1) for s in (-1, 0, 1)])
    dealt = rows.where(day.isNotNull()).select(
        "_at", day.alias("day"), (F.col("award_amount") * 100).cast("long").alias("cents"),
        F.coalesce(listed, F.lit(False)).alias("listed"), "recipient_name_clean", F.inline(cells),
    )
    dealt = dealt.select(F.xxhash64("recipient_name_clean", "p", "s").alias("cell"), "_at", "day", "cents", (F.col("own") & ~F.col("listed")).alias("asks"))
    portions = max(1, dealt.count() // PORTION)
    found = dealt.groupBy(F.pmod("cell", F.lit(portions))).applyInPandas(_last_matches(max_days, max_pct), "_at long, _match long")
    found = materialize(found)
    match = rows.select(
        F.col("_at").alias("_match"), F.col("recipient_name_clean").alias("_recipient"), F.col("award_id").alias("match_award_id"),
        F.col("award_amount").alias("match_amount"), F.col("start_date_parsed").alias("match_date"),
    )
    out = rows.join(found, "_at").join(match, "_match").where("recipient_name_clean = _recipient")
    return out.withColumn("days_since_match", F.datediff("start_date_parsed", "match_date")).select(*HIDDEN_COLUMNS)


def _last_matches(max_days: int, max_pct: float):
    share = int(Decimal(str(max_pct)) * 100)  # in hundredths of a percent

    def search(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["cell", "_at"])
        cell, day, cents = (cells[c].to_numpy() for c in ("cell", "day", "cents"))
        limit = cents // 10_000 * share + cents % 10_000 * share // 10_000
        open_rows, back = np.flatnonzero(cells["asks"].to_numpy()), 0
        rows, matches = [], []
        while len(open_rows):
            back += 1
            open_rows = open_rows[open_rows >= back]
            before = open_rows - back
            reached = (cell[before] == cell[open_rows]) & (day[open_rows] - day[before] <= max_days)
            open_rows, before = open_rows[reached], before[reached]
            hit = np.abs(cents[open_rows] - cents[before]) <= limit[before]
            rows.append(open_rows[hit])
            matches.append(before[hit])
            open_rows = open_rows[~hit]
        at = cells["_at"].to_numpy()
        none = np.empty(0, np.int64)
        return pd.DataFrame({"_at": at[np.concatenate([none, *rows])], "_match": at[np.concatenate([none, *matches])]})

    return search


def top_near_duplicates(flagged: DataFrame, k: int = 15) -> DataFrame:
    """The k largest flagged awards, percent change rounded half-up to 2 places (the review list)."""
    return (
        flagged.orderBy(
            F.col("award_amount").desc(), F.col("award_id").asc_nulls_first(),
            F.col("recipient_name").asc_nulls_first(),
        )
        .limit(k)
        .select(
            "recipient_name_clean",
            "award_id",
            "start_date_parsed",
            "award_amount",
            "prev_amount",
            "days_since_prev",
            half_up_ratio(
                F.abs(F.col("award_amount") - F.col("prev_amount")), F.col("prev_amount")
            ).alias("pct_amount_diff"),
        )
    )


def duplicate_exposure_by_vendor(flagged: DataFrame, concentration: DataFrame) -> DataFrame:
    """Per recipient with a flag: flagged awards, their amount, and that amount's share of the
    recipient's spend. Flags are aggregated before they meet the per-recipient table."""
    per_vendor = flagged.groupBy("recipient_name_clean").agg(
        F.count(F.lit(1)).alias("flagged_count"),
        F.sum("award_amount").cast(MONEY).alias("flagged_amount"),
    )
    return per_vendor.join(
        concentration.select("recipient_name_clean", "award_count", "total_spend"),
        "recipient_name_clean",
        "left",
    ).select(
        "recipient_name_clean",
        F.col("flagged_count").cast("long"),
        "flagged_amount",
        F.col("award_count").cast("long"),
        "total_spend",
        half_up_ratio("flagged_amount", "total_spend").alias("flagged_pct_of_spend"),
    )


# Reference SQL (DuckDB) over a view ``award_pages``; tests compare the operators with it.

_SQL_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in AWARD_ORDER)

PREVIOUS_AWARD_SQL = f"""
WITH {AWARDS_CTES_SQL},
w AS (
  SELECT *, lag(award_amount) OVER win AS prev_amount, lag(start_date_parsed) OVER win AS prev_date
  FROM silver WINDOW win AS (PARTITION BY recipient_name_clean ORDER BY {_SQL_ORDER})
)
SELECT award_id, recipient_name, recipient_name_clean, start_date_parsed, end_date_parsed,
       award_amount, awarding_sub_agency, award_type, prev_amount, prev_date,
       CAST(start_date_parsed - prev_date AS INTEGER) AS days_since_prev,
       CAST(abs(award_amount - prev_amount) AS DOUBLE) / CAST(prev_amount AS DOUBLE) * 100
         AS pct_amount_diff
FROM w
"""

DUPLICATE_AWARDS_SQL = f"""
SELECT * FROM ({PREVIOUS_AWARD_SQL}) AS p
WHERE days_since_prev <= 30 AND abs(award_amount - prev_amount) * 100 <= 2.0 * prev_amount
"""

TOP_NEAR_DUPLICATES_SQL = f"""
SELECT recipient_name_clean, award_id, start_date_parsed, award_amount, prev_amount,
       days_since_prev,
       {sql_half_up_ratio("abs(award_amount - prev_amount)", "prev_amount")} AS pct_amount_diff
FROM ({DUPLICATE_AWARDS_SQL}) AS d
ORDER BY award_amount DESC, award_id ASC NULLS FIRST, recipient_name ASC NULLS FIRST
LIMIT 15
"""

DUPLICATE_EXPOSURE_BY_VENDOR_SQL = f"""
WITH d AS ({DUPLICATE_AWARDS_SQL}),
f AS (SELECT recipient_name_clean, count(*) AS flagged_count,
             CAST(sum(award_amount) AS DECIMAL(18,2)) AS flagged_amount
      FROM d GROUP BY recipient_name_clean),
{AWARDS_CTES_SQL},
t AS (SELECT recipient_name_clean, count(*) AS award_count,
             CAST(sum(award_amount) AS DECIMAL(18,2)) AS total_spend
      FROM silver GROUP BY recipient_name_clean)
SELECT f.recipient_name_clean, flagged_count, flagged_amount, award_count, total_spend,
       {sql_half_up_ratio("flagged_amount", "total_spend")} AS flagged_pct_of_spend
FROM f LEFT JOIN t USING (recipient_name_clean)
"""

DUPLICATE_INSTALMENTS_SQL = f"""
WITH d AS ({DUPLICATE_AWARDS_SQL}), {AWARDS_CTES_SQL},
m AS (
  SELECT *, days_since_prev > 3 AND EXISTS (
    SELECT 1 FROM silver s
    WHERE s.recipient_name_clean = d.recipient_name_clean
      AND abs(s.award_amount - d.award_amount) * 100 <= 2.0 * d.award_amount
      AND (abs(s.start_date_parsed - (prev_date - days_since_prev)) <= 3
           OR abs(s.start_date_parsed - (d.start_date_parsed + days_since_prev)) <= 3)
  ) AS is_instalment
  FROM d
)
SELECT {", ".join(INSTALMENT_COLUMNS[:-1])}, rank() OVER (ORDER BY is_instalment, award_amount DESC) AS review_rank
FROM m
"""

HIDDEN_DUPLICATES_SQL = f"""
WITH {AWARDS_CTES_SQL},
o AS (SELECT *, row_number() OVER (PARTITION BY recipient_name_clean ORDER BY {_SQL_ORDER}) AS place FROM silver),
pairs AS (
  SELECT a.recipient_name_clean, a.place, max(b.place) AS last
  FROM o a JOIN o b ON a.recipient_name_clean = b.recipient_name_clean AND b.place < a.place
    AND a.start_date_parsed - b.start_date_parsed <= 30
    AND abs(a.award_amount - b.award_amount) * 100 <= 2.0 * b.award_amount
  GROUP BY ALL
)
SELECT a.award_id, a.recipient_name, a.recipient_name_clean, a.start_date_parsed, a.award_amount,
       b.award_id AS match_award_id, b.award_amount AS match_amount, b.start_date_parsed AS match_date,
       CAST(a.start_date_parsed - b.start_date_parsed AS INTEGER) AS days_since_match
FROM pairs p JOIN o a USING (recipient_name_clean, place)
JOIN o b ON b.recipient_name_clean = p.recipient_name_clean AND b.place = p.last
WHERE p.last < p.place - 1
"""
