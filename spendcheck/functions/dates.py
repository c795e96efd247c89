"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """A ``yyyy-MM-dd`` string as a date; null when the text has another shape or names no real day.

    Malformed dates never raise (ANSI mode would on ``to_date``); the row keeps a null date.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def sql_parse_iso_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


def is_weekend(ts) -> Column:
    """Saturday or Sunday, from the timestamp as written (no time-zone shift)."""
    return F.weekday(_col(ts)) >= 5


def is_night(ts, night_start: int = 22, night_end: int = 6) -> Column:
    """Hour at or after night_start, or before night_end; the window wraps past midnight."""
    h = F.hour(_col(ts))
    if night_start <= night_end:
        return (h >= night_start) & (h < night_end)
    return (h >= night_start) | (h < night_end)


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock_as_instant(ts) -> Column:
    """A wall-clock timestamp (no time zone) as the instant with the same reading in UTC, for APIs
    that need an instant, such as watermarks. Independent of the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(ts))
    return F.timestamp_micros(micros)


def instant_as_wall_clock(ts) -> Column:
    """The inverse of ``wall_clock_as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))
