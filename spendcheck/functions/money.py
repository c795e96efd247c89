"""Money and percentage expressions.

Amounts arrive as doubles. From the silver layer on they are held as DECIMAL(18,2), so thresholds
such as "more than one cent" or "within 2%" are decided exactly, and every rounding is half-up
(away from zero) on the exact value rather than on a binary approximation of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_EXACT = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c) -> Column:
    """A double amount as DECIMAL(18,2), half-up; null for null, NaN, infinite or out-of-range values."""
    c = _col(c)
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, c.try_cast(MONEY))


def _units(c) -> Column:
    """An amount with at most two decimals (or a count) as an exact integer number of hundredths."""
    return (_col(c).cast("decimal(38,2)") * F.lit(100)).cast(_EXACT)


def _half_up_quotient(a: Column, b: Column) -> Column:
    """round(a / b) half-up, for exact non-negative integers a and b > 0, computed without any
    intermediate rounding: the quotient of (2a + b) and 2b, taken as a floor."""
    top = a * F.lit(2) + b
    bottom = b * F.lit(2)
    return ((top - F.pmod(top, bottom)) / bottom).cast("long")


def half_up_ratio(num, den, scale: int = 100, places: int = 2) -> Column:
    """scale * num / den rounded half away from zero to `places` decimals, as a double.

    num and den are amounts with at most two decimals, or counts, in the same unit. The result is
    null when den is null or zero, so a percentage of an empty population is null, never an error.
    """
    num, den = _col(num), _col(den)
    n = F.abs(_units(num))
    d = F.abs(_units(den))
    q = _half_up_quotient(n * F.lit(scale * 10**places), d)
    signed = (F.signum(num) * F.signum(den) * q).cast("long")  # no negative zero
    return F.when(d != 0, signed / F.lit(10**places))


def half_up_mean(total, count) -> Column:
    """total / count rounded half-up to cents, as DECIMAL(18,2); null when count is 0."""
    total, count = _col(total), _col(count)
    t = _units(total)
    c = count.cast(_EXACT)
    q = _half_up_quotient(F.abs(t), c)
    cents = F.when(t < 0, -q).otherwise(q)
    return F.when(c > 0, (cents.cast(_EXACT) / F.lit(100)).cast(MONEY))


def cents_multiple_of(amount, unit: float) -> Column:
    """True when a money amount is an exact multiple of `unit` (compared in cents)."""
    unit_cents = int(round(unit * 100))
    return F.pmod(_units(amount), F.lit(unit_cents).cast(_EXACT)) == 0


# DuckDB counterparts of the helpers above, for the reference SQL that tests run the queries against.


def sql_units(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,2)) * 100 AS HUGEINT)"


def sql_half_up_ratio(num: str, den: str, scale: int = 100, places: int = 2) -> str:
    n, d = f"abs({sql_units(num)})", f"abs({sql_units(den)})"
    q = f"(({n} * {scale * 10**places} * 2 + {d}) // (2 * {d}))"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(sign({num}) * sign({den}) * {q} AS DOUBLE) "
        f"/ {10**places} END)"
    )


def sql_half_up_mean(total: str, count: str) -> str:
    t = sql_units(total)
    q = f"((abs({t}) * 2 + {count}) // (2 * {count}))"
    return (
        f"(CASE WHEN {count} > 0 THEN CAST(CAST(sign({t}) * {q} AS DECIMAL(38,0)) / 100 "
        f"AS DECIMAL(18,2)) END)"
    )


def sql_money(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN TRY_CAST({x} AS DECIMAL(18,2)) END)"
