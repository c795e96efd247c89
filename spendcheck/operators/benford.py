"""Benford's law on journal amounts.

In many naturally occurring amounts the leading digit d appears with probability log10(1 + 1/d).
Large deviations can point to invented or shaped figures; small populations or generated data can
deviate for innocent reasons, so flags are leads for review.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.money import half_up_ratio, sql_half_up_ratio

# Expected percentage of each leading digit 1 to 9 under Benford's law, to one decimal.
BENFORD_EXPECTED_PCT = (30.1, 17.6, 12.5, 9.7, 7.9, 6.7, 5.8, 5.1, 4.6)

DIGITS = range(1, 10)


def leading_digit(amount) -> Column:
    """First digit of the integer part of an amount >= 1 (``1.00`` gives 1, ``99,999,999.99`` gives 9),
    taken from its exact decimal form; null outside the population."""
    a = F.col(amount) if isinstance(amount, str) else amount
    whole = F.floor(a.try_cast("decimal(38,10)"))
    in_population = a.isNotNull() & ~F.isnan(a) & (a >= 1) & (a != F.lit(float("inf")))
    return F.when(in_population, F.substring(whole.cast("string"), 1, 1).cast("int"))


def leading_digits(journal: DataFrame, amount: str = "amount") -> DataFrame:
    """Every entry of the Benford population (amount >= 1, repeats kept) with its leading digit."""
    return (
        journal.withColumn("leading_digit", leading_digit(amount))
        .filter(F.col("leading_digit").isNotNull())
        .select("je_id", amount, "leading_digit")
    )


def _digit_rows(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Nine rows per group from the columns ``_c1`` .. ``_c9`` and ``_n`` of a one-pass count."""
    rows = F.array(
        *[
            F.struct(F.lit(d).alias("leading_digit"), F.col(f"_c{d}").cast("long").alias("count"))
            for d in DIGITS
        ]
    )
    return counts.select(*keys, "_n", F.inline(rows))


def _count_digits(df: DataFrame, keys: list[str], digit: Column) -> DataFrame:
    """Digit counts per group as nine conditional counts in a single aggregation, so every digit
    gets a row (zero-filled) without joining to a digit table."""
    with_digit = df.withColumn("_d", digit).filter(F.col("_d").isNotNull())
    aggs = [F.count_if(F.col("_d") == d).alias(f"_c{d}") for d in DIGITS]
    aggs.append(F.count(F.lit(1)).alias("_n"))
    grouped = with_digit.groupBy(*keys) if keys else with_digit
    return grouped.agg(*aggs)


def benford_analysis(journal: DataFrame, amount: str = "amount") -> DataFrame:
    """Count and percent (half-up, 2 places; 0 for an empty population) per leading digit 1 to 9.
    Always nine rows; counts sum to the population size."""
    counts = _count_digits(journal, [], leading_digit(amount))
    return _digit_rows(counts, []).select(
        "leading_digit",
        "count",
        F.coalesce(half_up_ratio("count", "_n"), F.lit(0.0)).alias("actual_pct"),
    )


def _expected_pct(digit: Column) -> Column:
    table = F.array(*[F.lit(Decimal(str(p))).cast("decimal(5,2)") for p in BENFORD_EXPECTED_PCT])
    return F.element_at(table, digit)


def benford_test(analysis: DataFrame, threshold_pp: float = 3.0, keys: tuple[str, ...] = ()) -> DataFrame:
    """Actual minus expected percent per digit, exact to 2 places; flagged when the absolute
    deviation exceeds ``threshold_pp`` (exactly 3.00 is not flagged). ``keys`` are carried along."""
    expected = _expected_pct(F.col("leading_digit"))
    deviation = F.col("actual_pct").cast("decimal(7,2)") - expected
    return analysis.select(
        *keys,
        "leading_digit",
        "count",
        "actual_pct",
        expected.cast("double").alias("expected_pct"),
        deviation.cast("double").alias("deviation"),
        (F.abs(deviation) > F.lit(Decimal(str(threshold_pp)))).alias("flagged"),
    )


def benford_by_segment(
    journal: DataFrame,
    by: str = "account",
    min_rows: int = 100,
    threshold_pp: float = 3.0,
    amount: str = "amount",
) -> DataFrame:
    """The Benford test within each value of ``by`` (exact text) that has at least ``min_rows``
    entries in the population; smaller and null segments give no rows.

    One aggregation counts all nine digits per segment, so a dominant segment is pre-aggregated on
    each map task and never gathered into one.
    """
    seg = journal.withColumn("segment", F.col(by).cast("string")).filter(F.col("segment").isNotNull())
    counts = _count_digits(seg, ["segment"], leading_digit(amount)).filter(F.col("_n") >= min_rows)
    rows = _digit_rows(counts, ["segment"]).withColumn(
        "actual_pct", F.coalesce(half_up_ratio("count", "_n"), F.lit(0.0))
    )
    return benford_test(rows, threshold_pp, keys=("segment",))


# Reference SQL (DuckDB) over a view ``journal_entries``; tests compare the operators with it.

_SQL_DIGIT = (
    "(CASE WHEN amount >= 1 AND isfinite(amount) THEN CAST(substr(CAST(floor(TRY_CAST(amount AS "
    "DECIMAL(38,2))) AS VARCHAR), 1, 1) AS INTEGER) END)"
)
_SQL_EXPECTED = "CAST([" + ", ".join(str(p) for p in BENFORD_EXPECTED_PCT) + "][leading_digit] AS DECIMAL(5,2))"

LEADING_DIGITS_SQL = f"""
SELECT je_id, amount, {_SQL_DIGIT} AS leading_digit FROM journal_entries
WHERE {_SQL_DIGIT} IS NOT NULL
"""

BENFORD_ANALYSIS_SQL = f"""
WITH d AS (SELECT {_SQL_DIGIT} AS leading_digit FROM journal_entries),
pop AS (SELECT count(*) AS n FROM d WHERE leading_digit IS NOT NULL),
c AS (SELECT g.leading_digit, count(d.leading_digit) AS count
      FROM range(1, 10) AS g(leading_digit) LEFT JOIN d ON d.leading_digit = g.leading_digit
      GROUP BY g.leading_digit)
SELECT CAST(c.leading_digit AS INTEGER) AS leading_digit, count,
       coalesce({sql_half_up_ratio("count", "pop.n")}, 0.0) AS actual_pct
FROM c, pop
"""

BENFORD_TEST_SQL = f"""
SELECT leading_digit, count, actual_pct, CAST({_SQL_EXPECTED} AS DOUBLE) AS expected_pct,
       CAST(CAST(actual_pct AS DECIMAL(7,2)) - {_SQL_EXPECTED} AS DOUBLE) AS deviation,
       abs(CAST(actual_pct AS DECIMAL(7,2)) - {_SQL_EXPECTED}) > 3.0 AS flagged
FROM ({BENFORD_ANALYSIS_SQL}) AS a
"""

def _segment_sql(column: str) -> str:
    return f"""
WITH d AS (SELECT CAST({column} AS VARCHAR) AS segment, {_SQL_DIGIT} AS leading_digit
           FROM journal_entries WHERE {column} IS NOT NULL),
seg AS (SELECT segment, count(*) AS n FROM d WHERE leading_digit IS NOT NULL
        GROUP BY segment HAVING count(*) >= 100),
c AS (SELECT seg.segment, g.leading_digit, seg.n,
             (SELECT count(*) FROM d WHERE d.segment = seg.segment
                AND d.leading_digit = g.leading_digit) AS count
      FROM seg, range(1, 10) AS g(leading_digit)),
p AS (SELECT segment, CAST(leading_digit AS INTEGER) AS leading_digit, count,
             coalesce({sql_half_up_ratio("count", "n")}, 0.0) AS actual_pct FROM c)
SELECT segment, leading_digit, count, actual_pct, CAST({_SQL_EXPECTED} AS DOUBLE) AS expected_pct,
       CAST(CAST(actual_pct AS DECIMAL(7,2)) - {_SQL_EXPECTED} AS DOUBLE) AS deviation,
       abs(CAST(actual_pct AS DECIMAL(7,2)) - {_SQL_EXPECTED}) > 3.0 AS flagged
FROM p
"""


BENFORD_BY_SEGMENT_SQL = _segment_sql("account")

BENFORD_BY_USER_SQL = _segment_sql("created_by")


def expected_second_digit_pct(digit: int) -> float:
    """Benford's expected percent for a second digit: the sum over first digits d of
    log10(1 + 1 / (10 d + digit)), in percent."""
    return 100 * sum(math.log10(1 + 1 / (10 * first + digit)) for first in DIGITS)


def second_digit(amount) -> Column:
    """Second digit of the integer part of an amount >= 10; null outside that population."""
    a = F.col(amount) if isinstance(amount, str) else amount
    whole = F.floor(a.try_cast("decimal(38,10)"))
    in_population = a.isNotNull() & ~F.isnan(a) & (a >= 10) & (a != F.lit(float("inf")))
    return F.when(in_population, F.substring(whole.cast("string"), 2, 1).cast("int"))


def benford_second_digit(journal: DataFrame, threshold_pp: float = 3.0, amount: str = "amount") -> DataFrame:
    """The Benford test on second digits 0 to 9 of amounts of at least 10: count, percent (half-up,
    2 places), expected percent (rounded to 2 places), deviation and flag. Rounding to whole
    thousands or shaping amounts under a limit shows here more than in the first digit."""
    d = second_digit(amount)
    counts = journal.withColumn("_d", d).filter(F.col("_d").isNotNull()).agg(
        *[F.count_if(F.col("_d") == k).alias(f"_c{k}") for k in range(10)], F.count(F.lit(1)).alias("_n")
    )
    expected = F.array(
        *[F.lit(Decimal(f"{expected_second_digit_pct(k):.2f}")).cast("decimal(5,2)") for k in range(10)]
    )
    rows = F.array(
        *[F.struct(F.lit(k).alias("second_digit"), F.col(f"_c{k}").cast("long").alias("count")) for k in range(10)]
    )
    out = counts.select("_n", F.inline(rows)).withColumn(
        "actual_pct", F.coalesce(half_up_ratio("count", "_n"), F.lit(0.0))
    )
    exp = F.element_at(expected, F.col("second_digit") + 1)
    deviation = F.col("actual_pct").cast("decimal(7,2)") - exp
    return out.select(
        "second_digit",
        "count",
        "actual_pct",
        exp.cast("double").alias("expected_pct"),
        deviation.cast("double").alias("deviation"),
        (F.abs(deviation) > F.lit(Decimal(str(threshold_pp)))).alias("flagged"),
    )
