"""Raw API responses as received: which of them can be used, and the awards they hold.

A response is usable if its status is 200 and its body is one complete JSON object whose ``results``
is a list of objects, or missing or null. The others are kept with their text, so that no page of a
pull disappears unnoticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcheck.sources.award_pages import AWARD_FIELDS, BRONZE_COLUMNS

RESPONSE_SCHEMA = "file_name string, landed_at timestamp_ntz, status bigint, body string"


def parse_responses(responses: DataFrame) -> DataFrame:
    """``responses`` with ``usable`` and, where it is true, ``awards`` (a list of variants), ``page``
    and ``has_next``."""
    # The parser stops after one value; within an outer object, text behind the body is an error or adds a key.
    parsed = F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit(',"end":true}')))

    def part(path: str, kind: str):
        return F.try_variant_get("_parsed", path, kind)

    shape = F.schema_of_variant(part("$.body", "variant"))
    results = F.schema_of_variant(part("$.body.results", "variant"))
    objects = F.forall(part("$.body.results", "array<variant>"), lambda r: F.schema_of_variant(r).startswith("OBJECT"))
    listed = F.when(results.isNull() | (results == "VOID"), True).otherwise(objects)
    alone = F.size(part("$", "map<string,variant>")) == 2
    usable = (F.col("status") == 200) & alone & part("$.end", "boolean") & shape.startswith("OBJECT") & listed
    out = responses.withColumn("_parsed", parsed).withColumn("usable", F.coalesce(usable, F.lit(False)))
    found = {
        "awards": F.coalesce(part("$.body.results", "array<variant>"), F.array().cast("array<variant>")),
        "page": part("$.body.page_metadata.page", "bigint"),
        "has_next": F.coalesce(part("$.body.page_metadata.hasNext", "boolean"), F.lit(False)),
    }
    return out.withColumns({name: F.when(F.col("usable"), value) for name, value in found.items()}).drop("_parsed")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One row per award of every usable response, with the response's ``file_name``."""
    awards = parse_responses(responses).select("file_name", F.explode("awards").alias("award"))
    fields = [F.try_variant_get("award", f"$['{api}']", kind).alias(name) for api, name, kind in AWARD_FIELDS]
    return awards.select("file_name", *fields).select("file_name", *BRONZE_COLUMNS)


def unusable_responses(responses: DataFrame) -> DataFrame:
    """The responses that give no awards because they failed or are malformed, as received."""
    return parse_responses(responses).where(~F.col("usable")).select(responses.columns)


def response_outcomes(responses: DataFrame) -> DataFrame:
    """For every response whether it landed, failed or is malformed, and its number of awards."""
    outcome = F.when(F.col("usable"), "landed").when(F.col("status") == 200, "malformed").otherwise("http_error")
    records = F.coalesce(F.size("awards"), F.lit(0)).cast("long").alias("records")
    parsed = parse_responses(responses)
    return parsed.select("file_name", outcome.alias("outcome"), F.when(F.col("usable"), records).otherwise(0).alias("records"), "page", "has_next")
