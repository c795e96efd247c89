"""Column expressions shared by the audit operators: money, names, dates and repeatable draws."""

from spendcheck.functions.dates import is_night, is_weekend, parse_iso_date
from spendcheck.functions.draws import choice, uniform, uniform_int
from spendcheck.functions.money import (
    MONEY,
    cents_multiple_of,
    half_up_mean,
    half_up_ratio,
    to_money,
)
from spendcheck.functions.names import (
    LEGAL_SUFFIXES,
    normalize_entity_name,
    normalize_vendor_name,
)

__all__ = [
    "LEGAL_SUFFIXES",
    "MONEY",
    "cents_multiple_of",
    "choice",
    "half_up_mean",
    "half_up_ratio",
    "is_night",
    "is_weekend",
    "normalize_entity_name",
    "normalize_vendor_name",
    "parse_iso_date",
    "to_money",
    "uniform",
    "uniform_int",
]
