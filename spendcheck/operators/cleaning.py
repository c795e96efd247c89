"""Bronze to silver: cleaning the awards and promoting the ledger tables.

Every step is a projection or filter except the final exact-duplicate removal, which Spark runs as
a partial (map-side) then final aggregation, so a group of identical copies is collapsed before it
is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.dates import parse_iso_date, sql_parse_iso_date
from spendcheck.functions.money import sql_money, to_money
from spendcheck.functions.names import (
    company_key,
    normalize_entity_name,
    normalize_vendor_name,
    sql_company_key,
    sql_normalize_entity_name,
    sql_normalize_vendor_name,
)
from spendcheck.sources.award_pages import BRONZE_AWARDS_SQL, BRONZE_COLUMNS

SILVER_COLUMNS = BRONZE_COLUMNS + ["recipient_name_clean", "start_date_parsed", "end_date_parsed"]
SILVER_SCHEMA = ", ".join(
    f"{c} {'decimal(18,2)' if c == 'award_amount' else 'date' if c.endswith('_parsed') else 'string'}"
    for c in SILVER_COLUMNS
)

# Award types and agency of the audited population, as the award search requested them.
DEFAULT_AWARD_TYPES = ("DEFINITIVE CONTRACT", "DELIVERY ORDER", "PURCHASE ORDER", "BPA CALL")
DEFAULT_AGENCY = "Office of Defense Acquisition"
DEFAULT_SCOPE_START = "2022-10-01"
DEFAULT_SCOPE_END = "2024-09-30"


def parse_dates(df: DataFrame, columns: Iterable[str] = ("start_date", "end_date"), fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Add ``<col>_parsed`` dates next to the strings; malformed or impossible dates give null.

    ``fmt`` is a Spark date pattern.
    """
    if fmt == "yyyy-MM-dd":
        return df.withColumns({f"{c}_parsed": parse_iso_date(c) for c in columns})
    return df.withColumns({f"{c}_parsed": F.try_to_timestamp(c, F.lit(fmt)).cast("date") for c in columns})


def _with_reason(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the cleaned name, the amount at cents and the reason a row is invalid.

    The derived values are produced by a one-row generator per input row. A filter on them cannot
    be pushed beneath a generator, so the regular expressions behind the clean name run once per
    row instead of once for every place the filter and the projection mention them.
    """
    derived = F.struct(
        to_money("award_amount").alias("_amount"),
        normalize_entity_name("recipient_name").alias("recipient_name_clean"),
    )
    amount, name = F.col("_amount"), F.col("recipient_name_clean")
    reason = (
        F.when(amount.isNull(), F.lit("amount_missing"))
        .when(amount <= 0, F.lit("amount_not_positive"))
        .when(F.coalesce(F.length(name), F.lit(0)) == 0, F.lit("name_empty"))
    )
    return bronze.select("*", F.inline(F.array(derived))).withColumn("_reason", reason)


def filter_valid_awards(bronze: DataFrame) -> DataFrame:
    """Rows with a positive finite amount and a non-empty clean name, the amount as DECIMAL(18,2)
    and the clean name added. Null names drop; null dates stay."""
    valid = _with_reason(bronze).filter(F.col("_reason").isNull())
    return valid.withColumn("award_amount", F.col("_amount")).drop("_amount", "_reason")


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column (a partial-then-final aggregation)."""
    return df.dropDuplicates()


def clean_awards(bronze: DataFrame) -> DataFrame:
    """Silver awards: canonical recipient name, parsed dates, amount as DECIMAL(18,2), only rows
    with a positive finite amount and a non-empty clean name, and one row per set of exact copies.

    Two spellings of one award differ in ``recipient_name``, so both stay.
    """
    return drop_exact_duplicates(parse_dates(filter_valid_awards(bronze)).select(*SILVER_COLUMNS))


def rejected_awards(bronze: DataFrame) -> DataFrame:
    """Bronze rows that fail the validity test, repeats kept, each with the first reason it fails:
    ``amount_missing``, ``amount_not_positive`` or ``name_empty``."""
    return (
        _with_reason(bronze)
        .filter(F.col("_reason").isNotNull())
        .select(*BRONZE_COLUMNS, F.col("_reason").alias("reason"))
    )


def recipient_name_map(bronze: DataFrame) -> DataFrame:
    """Each distinct raw recipient spelling with its clean name and how many bronze rows carry it."""
    return (
        bronze.filter(F.col("recipient_name").isNotNull())
        .groupBy("recipient_name")
        .agg(F.count(F.lit(1)).alias("award_rows"))
        .select(
            "recipient_name",
            normalize_entity_name("recipient_name").alias("recipient_name_clean"),
            "award_rows",
        )
    )


def distinct_raw_names(bronze: DataFrame, n: int = 20) -> DataFrame:
    """The first n distinct raw recipient names by code point, null first (a quick look before
    cleaning). Spark plans this as a distributed top-n over the distinct names."""
    return (
        bronze.select("recipient_name")
        .distinct()
        .orderBy(F.col("recipient_name").asc_nulls_first())
        .limit(n)
    )


def cleaning_report(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows and distinct names before and after cleaning, in one row.

    ``raw_names_kept`` counts raw spellings among surviving rows, so normalisation (raw_names_kept
    versus clean_names) is reported apart from row loss (raw_names versus raw_names_kept). Bronze
    and silver are each aggregated once; the figures are scalar subqueries, which Spark merges
    per table.
    """
    before = bronze.agg(
        F.count(F.lit(1)).cast("long").alias("raw_rows"),
        F.count_distinct("recipient_name").cast("long").alias("raw_names"),
    )
    after = silver.agg(
        F.count(F.lit(1)).cast("long").alias("clean_rows"),
        F.count_distinct("recipient_name").cast("long").alias("raw_names_kept"),
        F.count_distinct("recipient_name_clean").cast("long").alias("clean_names"),
    )
    raw_rows = before.select("raw_rows").scalar()
    clean_rows = after.select("clean_rows").scalar()
    return bronze.sparkSession.range(1).select(
        raw_rows.alias("raw_rows"),
        clean_rows.alias("clean_rows"),
        (raw_rows - clean_rows).alias("rows_dropped"),
        before.select("raw_names").scalar().alias("raw_names"),
        after.select("raw_names_kept").scalar().alias("raw_names_kept"),
        after.select("clean_names").scalar().alias("clean_names"),
    )


def scope_population(
    silver: DataFrame,
    types: Iterable[str] = DEFAULT_AWARD_TYPES,
    agency: str = DEFAULT_AGENCY,
    start: str = DEFAULT_SCOPE_START,
    end: str = DEFAULT_SCOPE_END,
    date_column: str = "start_date_parsed",
) -> DataFrame:
    """Awards of the given types from one awarding agency with a date in [start, end].

    Matching is exact, so an agency spelled with a trailing space is out; null values are out.
    """
    return silver.filter(
        F.col("award_type").isin(list(types))
        & (F.col("awarding_agency") == F.lit(agency))
        & F.col(date_column).between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )


def audit_population(
    silver: DataFrame,
    actions: DataFrame,
    types: Iterable[str] = DEFAULT_AWARD_TYPES,
    agency: str = DEFAULT_AGENCY,
    start: str = DEFAULT_SCOPE_START,
    end: str = DEFAULT_SCOPE_END,
) -> DataFrame:
    """Awards whose latest action, of any type, falls in [start, end], with that day and whether the
    award was made before the period.

    Actions are reduced to one row per award before they meet the awards, so several actions never
    repeat an award. Awards without an id or without a dated action are out.
    """
    latest = actions.groupBy("award_id").agg(F.to_date(F.max("action_date")).alias("latest_action_date"))
    acted = silver.join(latest.where("award_id is not null and latest_action_date is not null"), "award_id")
    scoped = scope_population(acted, types, agency, start, end, date_column="latest_action_date")
    before = F.col("start_date_parsed") < F.to_date(F.lit(start))
    return scoped.select(*silver.columns, "latest_action_date", before.alias("made_before_scope"))


def promote_ledger(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Silver ledger tables: vendors gain ``vendor_name_clean`` (uppercase, trimmed, no periods or
    commas); users, orders, receipts, invoices and journal pass through unchanged, except that an
    answer-key column ``_is_planted_mismatch`` is dropped from invoices."""
    out = {}
    for name, df in tables.items():
        if name == "vendor_master":
            df = df.withColumn("vendor_name_clean", normalize_vendor_name("vendor_name"))
        elif name == "vendor_invoices" and "_is_planted_mismatch" in df.columns:
            df = df.drop("_is_planted_mismatch")
        out[f"silver_{name}"] = df
    return out


# Reference SQL (DuckDB) over views named like the input tables; tests compare the operators with it.

_SQL_NAME = sql_normalize_entity_name("recipient_name")
_SQL_AMOUNT = sql_money("award_amount")

# The bronze and silver award tables as CTEs, for composing the award queries' reference SQL.
AWARDS_CTES_SQL = f"""bronze AS ({BRONZE_AWARDS_SQL}),
silver AS (
  SELECT DISTINCT award_id, recipient_name, start_date, end_date, _amt AS award_amount,
         awarding_agency, awarding_sub_agency, award_type, funding_agency, funding_sub_agency,
         _name AS recipient_name_clean, {sql_parse_iso_date("start_date")} AS start_date_parsed,
         {sql_parse_iso_date("end_date")} AS end_date_parsed
  FROM (SELECT *, {_SQL_AMOUNT} AS _amt, {_SQL_NAME} AS _name FROM bronze) AS b
  WHERE _amt IS NOT NULL AND _amt > 0 AND _name IS NOT NULL AND _name <> '')"""

CLEAN_AWARDS_SQL = f"WITH {AWARDS_CTES_SQL} SELECT * FROM silver"

REJECTED_AWARDS_SQL = f"""
WITH bronze AS ({BRONZE_AWARDS_SQL})
SELECT {", ".join(BRONZE_COLUMNS)},
       CASE WHEN {_SQL_AMOUNT} IS NULL THEN 'amount_missing'
            WHEN {_SQL_AMOUNT} <= 0 THEN 'amount_not_positive'
            ELSE 'name_empty' END AS reason
FROM (SELECT *, {_SQL_NAME} AS _name FROM bronze) AS b
WHERE {_SQL_AMOUNT} IS NULL OR {_SQL_AMOUNT} <= 0 OR _name IS NULL OR _name = ''
"""

RECIPIENT_NAME_MAP_SQL = f"""
WITH bronze AS ({BRONZE_AWARDS_SQL})
SELECT recipient_name, {_SQL_NAME} AS recipient_name_clean, count(*) AS award_rows
FROM bronze WHERE recipient_name IS NOT NULL GROUP BY recipient_name
"""

DISTINCT_RAW_NAMES_SQL = f"""
WITH bronze AS ({BRONZE_AWARDS_SQL})
SELECT DISTINCT recipient_name FROM bronze ORDER BY recipient_name ASC NULLS FIRST LIMIT 20
"""

CLEANING_REPORT_SQL = f"""
WITH {AWARDS_CTES_SQL},
b AS (SELECT count(*) AS raw_rows, count(DISTINCT recipient_name) AS raw_names FROM bronze),
s AS (SELECT count(*) AS clean_rows, count(DISTINCT recipient_name) AS raw_names_kept,
             count(DISTINCT recipient_name_clean) AS clean_names FROM silver)
SELECT raw_rows, clean_rows, raw_rows - clean_rows AS rows_dropped, raw_names, raw_names_kept,
       clean_names
FROM b, s
"""

SCOPE_POPULATION_SQL = f"""
WITH {AWARDS_CTES_SQL}
SELECT * FROM silver
WHERE award_type IN ('DEFINITIVE CONTRACT', 'DELIVERY ORDER', 'PURCHASE ORDER', 'BPA CALL')
  AND awarding_agency = 'Office of Defense Acquisition'
  AND start_date_parsed BETWEEN DATE '2022-10-01' AND DATE '2024-09-30'
"""

AUDIT_POPULATION_SQL = f"""
WITH {AWARDS_CTES_SQL},
latest AS (SELECT award_id, CAST(max(action_date) AS DATE) AS latest_action_date FROM award_actions GROUP BY award_id)
SELECT silver.*, latest_action_date, start_date_parsed < DATE '2022-10-01' AS made_before_scope
FROM silver JOIN latest USING (award_id)
WHERE award_type IN ('DEFINITIVE CONTRACT', 'DELIVERY ORDER', 'PURCHASE ORDER', 'BPA CALL')
  AND awarding_agency = 'Office of Defense Acquisition'
  AND latest_action_date BETWEEN DATE '2022-10-01' AND DATE '2024-09-30'
"""

PROMOTED_VENDORS_SQL = f"""
SELECT *, {sql_normalize_vendor_name("vendor_name")} AS vendor_name_clean FROM vendor_master
"""

LAND_AWARD_PAGES_SQL = BRONZE_AWARDS_SQL


def vendor_master_duplicates(vendors: DataFrame) -> DataFrame:
    """Vendors whose canonical name (as for recipients) is shared with another vendor id: one row
    per such vendor, with the canonical name and how many vendor ids share it.

    The ids per name are counted in a partial-then-final aggregation; only names held by more than
    one id are joined back, so a name shared by a huge number of vendors is never gathered.
    """
    named = vendors.withColumn("vendor_name_key", normalize_entity_name("vendor_name")).filter(
        F.length("vendor_name_key") > 0
    )
    shared = (
        named.groupBy("vendor_name_key")
        .agg(F.count_distinct("vendor_id").alias("ids_with_name"))
        .filter(F.col("ids_with_name") > 1)
    )
    return named.join(shared, "vendor_name_key", "inner").select(
        "vendor_id",
        "vendor_name",
        "vendor_name_key",
        F.col("ids_with_name").cast("long"),
        "is_high_risk_flag",
    )


VENDOR_MASTER_DUPLICATES_SQL = f"""
WITH v AS (SELECT *, {sql_normalize_entity_name("vendor_name")} AS vendor_name_key FROM vendor_master),
s AS (SELECT vendor_name_key, count(DISTINCT vendor_id) AS ids_with_name FROM v
      WHERE length(vendor_name_key) > 0 GROUP BY vendor_name_key HAVING count(DISTINCT vendor_id) > 1)
SELECT vendor_id, vendor_name, vendor_name_key, ids_with_name, is_high_risk_flag
FROM v JOIN s USING (vendor_name_key)
"""


def vendor_company_duplicates(vendors: DataFrame) -> DataFrame:
    """Vendors whose company key (the name without any trailing legal-form words, of any
    jurisdiction) is shared by more than one vendor id: one row per such vendor, with the key and
    the number of ids sharing it. Catches one company registered as ``GmbH`` and as ``Corp.``,
    which the recipient-name rule keeps apart. Counted per key, then joined back, so no pairs are
    formed and a very common key is never gathered into one task."""
    keyed = vendors.withColumn("company_key", company_key("vendor_name")).filter(F.length("company_key") > 0)
    shared = (
        keyed.groupBy("company_key")
        .agg(F.count_distinct("vendor_id").alias("ids_with_key"))
        .filter(F.col("ids_with_key") > 1)
    )
    return keyed.join(shared, "company_key", "inner").select(
        "vendor_id", "vendor_name", "company_key", F.col("ids_with_key").cast("long"), "is_high_risk_flag"
    )


VENDOR_COMPANY_DUPLICATES_SQL = f"""
WITH v AS (SELECT *, {sql_company_key("vendor_name")} AS company_key FROM vendor_master),
s AS (SELECT company_key, count(DISTINCT vendor_id) AS ids_with_key FROM v
      WHERE length(company_key) > 0 GROUP BY company_key HAVING count(DISTINCT vendor_id) > 1)
SELECT vendor_id, vendor_name, company_key, ids_with_key, is_high_risk_flag
FROM v JOIN s USING (company_key)
"""
