"""Entity-name normalisation.

Raw recipient and vendor names vary in case, punctuation, legal suffix and spacing. The canonical
name is what the audit tests group by, so the steps are fixed and run in this order:

1. uppercase with full Unicode case mapping (``ß`` becomes ``SS``), then strip leading and trailing
   spaces;
2. delete every period and comma, so ``L.L.C.`` becomes ``LLC``;
3. delete one trailing whole word that is a legal suffix, with any whitespace after it
   (``ACME CO LTD`` becomes ``ACME CO``; ``ACME-CO`` becomes ``ACME-``; ``INC ACME`` stays);
4. collapse each run of ASCII whitespace into one space and strip spaces. No-break spaces stay.

The steps are not idempotent: ``ACME CO LTD`` loses one suffix per pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal-form suffixes removed from the end of a recipient name (one per name).
LEGAL_SUFFIXES = ("INC", "LLC", "CORP", "CORPORATION", "CO", "LTD", "LP", "LLP", "PC", "PA")

# ASCII whitespace: space, tab, newline, carriage return, form feed, vertical tab.
_WS = r"[ \t\n\r\f\x0B]"
# A word starts after the beginning of the text or after a character that is not a letter, digit
# or underscore. Written out so that every engine running this pattern agrees on it.
def _suffix_pattern(suffixes: Iterable[str]) -> str:
    return r"(^|[^\p{L}\p{N}_])(?:" + "|".join(suffixes) + r")" + _WS + r"*\z"


_SUFFIX_PATTERN = _suffix_pattern(LEGAL_SUFFIXES)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_vendor_name(c) -> Column:
    """Steps 1 and 2 only: uppercase, strip spaces, delete periods and commas."""
    return F.translate(F.trim(F.upper(_col(c))), ".,", "")


def normalize_entity_name(c, suffixes: Iterable[str] = LEGAL_SUFFIXES) -> Column:
    """The canonical recipient name (all four steps). Null stays null; a bare suffix gives ''.

    ``suffixes`` are upper-case words without regular-expression signs.
    """
    no_suffix = F.regexp_replace(normalize_vendor_name(c), _suffix_pattern(suffixes), "$1")
    return F.trim(F.regexp_replace(no_suffix, _WS + "+", " "))


def sql_normalize_vendor_name(x: str) -> str:
    """DuckDB form of normalize_vendor_name. DuckDB's upper() maps single characters only, so the
    one full mapping that occurs in names, sharp s to SS, is spelled out."""
    return f"translate(trim(upper(replace({x}, 'ß', 'ss'))), '.,', '')"


def sql_normalize_entity_name(x: str) -> str:
    """DuckDB form of normalize_entity_name."""
    pattern = _SUFFIX_PATTERN
    return (
        f"trim(regexp_replace(regexp_replace({sql_normalize_vendor_name(x)}, '{pattern}', '\\1'), "
        f"'{_WS}+', ' ', 'g'))"
    )


# Legal-form words, of any jurisdiction, dropped from the end of a name for the company key.
COMPANY_FORMS = LEGAL_SUFFIXES + (
    "GMBH", "AG", "SA", "SARL", "SAS", "SRL", "SPA", "BV", "NV", "PLC", "PTY", "OY", "AB", "KK",
)
_FORMS = "(?:" + "|".join(COMPANY_FORMS) + ")"
_COMPANY_PATTERN = r"(^|[^\p{L}\p{N}_])" + _FORMS + "(?:" + _WS + "+" + _FORMS + ")*" + _WS + r"*\z"


def company_key(c) -> Column:
    """A coarser key than ``normalize_entity_name`` for finding one company under several names:
    every trailing legal-form word is dropped, of any jurisdiction (``KALELL CATERING GMBH`` and
    ``Kalell Catering Corp.`` share ``KALELL CATERING``; ``ACME CO LTD`` becomes ``ACME``)."""
    stripped = F.regexp_replace(normalize_vendor_name(c), _COMPANY_PATTERN, "$1")
    return F.trim(F.regexp_replace(stripped, _WS + "+", " "))


def sql_company_key(x: str) -> str:
    """DuckDB form of company_key."""
    return (
        f"trim(regexp_replace(regexp_replace({sql_normalize_vendor_name(x)}, '{_COMPANY_PATTERN}', '\\1'), "
        f"'{_WS}+', ' ', 'g'))"
    )
