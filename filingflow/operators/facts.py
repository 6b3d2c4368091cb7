"""Filter, cast and scale XBRL facts read from archives or element rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions.concepts import (
    HEADER_PATTERNS,
    STANDARD_TAXONOMY_MARKERS,
    is_custom,
)
from filingflow.functions.numbers import to_exact_decimal, is_number
from filingflow.functions.text import extract_full_match, trimmed
from filingflow.operators.contexts import with_period
from filingflow.operators.headers import with_headers
from filingflow.operators.index import ITEM
from filingflow.operators.keyed import attach
from filingflow.operators.rejects import filter_valid, get_rejects
from filingflow.sources.instances import shred_archives
from filingflow.sources.landed import with_payloads
from filingflow.sources.months import MONTH_COLUMNS
from filingflow.storage.scratch import materialize

VALUE_COLUMNS = ["value_kind", "value", "value_text", "value_exact"]

_LISTINGS_PER_SALT_BUCKET = 100


def is_custom_fact(exclude: Sequence[str] = STANDARD_TAXONOMY_MARKERS) -> Column:
    """Return whether an element is a fact with a company-specific name."""
    return F.col("context_ref").isNotNull() & is_custom("elem_name", exclude)


def custom_facts(
    elements: DataFrame, exclude: Sequence[str] = STANDARD_TAXONOMY_MARKERS
) -> DataFrame:
    """Filter to company-specific facts and add their lowercase name as ``xbrl``.

    With ``exclude=()``, every fact whose name has a prefix is kept.
    """
    return elements.filter(is_custom_fact(exclude)).withColumn(
        "xbrl", F.lower("elem_name")
    )


def classify_values(facts: DataFrame) -> DataFrame:
    """Trim ``elem_text`` and classify it as ``number``, ``text`` or ``empty`` (treated as zero).

    ``value_exact`` holds the number as reported; use it for calculations.
    """
    text = F.col("elem_text")
    number = F.col("_number")
    kind = F.when(text == "", "empty").when(number.isNull(), "text").otherwise("number")
    return (
        facts.withColumn("elem_text", F.coalesce(trimmed(text), F.lit("")))
        .withColumn("_number", F.when(is_number(text), text).cast("double"))
        .withColumns(
            {
                "value_kind": kind,
                "value": F.when(text == "", 0.0).otherwise(number),
                "value_text": F.when(number.isNull() & (text != ""), text),
                "value_exact": to_exact_decimal(text, number),
            }
        )
        .drop("_number")
    )


def scale_values(facts: DataFrame) -> DataFrame:
    """Divide ``value`` by ``10 ** abs(decimals)`` for classified facts that are integers.

    Values of at most ``abs(decimals)`` characters, including the sign, are unchanged: with
    ``decimals`` -3, 1234000 becomes 1234 and -500 becomes -0.5, but 500 remains 500. This follows
    the CSV export convention. In XBRL ``decimals`` is accuracy, not scale, so never sum the results.
    """
    text = F.col("elem_text")
    places = extract_full_match("decimals", r"[+-]?(\d+)").try_cast("int")
    should_scale = text.rlike(r"\A[+-]?\d+\z") & (F.length(text) > places)
    scaled = F.concat_ws("E-", text, places).cast("double")
    return facts.withColumn(
        "value", F.when(should_scale, scaled).otherwise(F.col("value"))
    )


def instance_elements(instances: DataFrame) -> DataFrame:
    """Explode parsed instances to one row per element; empty ones get null element fields."""
    return instances.select("*", F.inline_outer("elements")).drop(
        "elements", "contexts", "header"
    )


def validate_facts(
    instances: DataFrame, exclude: Sequence[str] = STANDARD_TAXONOMY_MARKERS
) -> DataFrame:
    """Return the custom facts of parsed instances, with a reject ``reason`` on invalid rows.

    A rejected row is a fact missing its context or end tag or, if ``fact_no`` is null, an entire
    archive. Returning one table lets a job write facts and rejects from a single parse.
    Facts extracted from a malformed instance are flagged as ``recovered``.
    """
    is_empty = F.col("pos").isNull()
    has_error = F.col("reason").isNotNull()
    reason = (
        F.when(is_empty, F.col("reason"))
        .when(~F.col("closed"), "unclosed")
        .when(~F.col("has_context"), "no_context")
    )
    return (
        instance_elements(instances)
        .filter((is_empty & has_error) | is_custom_fact(exclude))
        .withColumns({"reason": reason, "recovered": has_error})
        .drop("pos", "has_context", "closed", "is_nil", "context_ref")
    )


def typed_facts(validated: DataFrame) -> DataFrame:
    """Return the valid rows from ``validate_facts`` with ``xbrl``, period and value columns."""
    facts = with_period(filter_valid(validated)).withColumn(
        "xbrl", F.lower("elem_name")
    )
    return scale_values(classify_values(facts))


def fact_rejects(
    validated: DataFrame, archive_col: str = "url", keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``validate_facts`` rejects, keyed by ``<archive>`` or ``<archive>#<fact_no>``."""
    stage = F.when(F.col("fact_no").isNull(), "archive").otherwise("fact")
    return get_rejects(validated, stage, F.concat_ws("#", archive_col, "fact_no"), keep)


def validate_archive_facts(
    requested: DataFrame,
    archives: DataFrame,
    exclude: Sequence[str] = STANDARD_TAXONOMY_MARKERS,
    headers: bool = True,
    forgiving: bool = False,
) -> DataFrame:
    """Run ``validate_facts`` on the archive at each requested ``url``, optionally adding headers.

    ``requested`` should be materialized; its other columns are passed through. URLs that were
    never landed produce no rows here and are reported by ``find_missing_archives``.
    """
    instances = shred_archives(with_payloads(requested, archives), forgiving=forgiving)
    return validate_facts(with_headers(instances) if headers else instances, exclude)


def find_missing_archives(
    requested: DataFrame, archives: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return rejects for requested URLs that were never landed, without reading payloads."""
    missing = requested.join(archives.select("url"), "url", "left_anti")
    failed = missing.withColumn("reason", F.lit("fetch_failed"))
    return get_rejects(failed, "archive", F.col("url"), keep)


def get_indexed_urls(index: DataFrame) -> DataFrame:
    """Return the distinct archive URLs in an index."""
    return index.select(F.col("id").alias("url")).dropna().distinct()


def group_listings_by_archive(index: DataFrame) -> DataFrame:
    """Collect ``listings`` per archive ``url`` so that a filing listed twice is parsed once.

    Archives with many listings are salted across several rows; ``lane`` is the 0-based salt.
    """
    listing = F.struct("filing_id", "cik", *MONTH_COLUMNS).alias("listing")
    listings = index.dropna(subset=["id"]).select(
        F.col("id").alias("url"), *ITEM, listing
    )
    bucket_counts = listings.groupBy("url").agg(
        F.ceil(F.count("*") / _LISTINGS_PER_SALT_BUCKET).alias("lanes")
    )
    salt = F.pmod(F.xxhash64(*ITEM), F.coalesce("lanes", F.lit(1))).alias("lane")
    return (
        attach(listings, bucket_counts.filter(F.col("lanes") > 1), ["url"], "left")
        .groupBy("url", salt)
        .agg(F.collect_list("listing").alias("listings"))
    )


def explode_facts_by_listing(validated: DataFrame) -> DataFrame:
    """Explode valid facts to one row per listing collected by ``group_listings_by_archive``."""
    return typed_facts(validated).select(
        F.inline("listings"),
        *HEADER_PATTERNS,
        "fact_no",
        "xbrl",
        F.col("elem_name").alias("concept"),
        "period_date",
        "context_end",
        "unit_ref",
        "decimals",
        *VALUE_COLUMNS,
    )


def extract_facts(
    index: DataFrame,
    archives: DataFrame,
    exclude: Sequence[str] = STANDARD_TAXONOMY_MARKERS,
    forgiving: bool = False,
) -> DataFrame:
    """Extract company-specific facts, with header and period, from each index row's archive.

    Facts are never shuffled. With ``forgiving``, intact facts in malformed instances are included.
    """
    requested = materialize(group_listings_by_archive(index))
    return explode_facts_by_listing(
        validate_archive_facts(requested, archives, exclude, forgiving=forgiving)
    )


def recover_facts(archives: DataFrame) -> DataFrame:
    """Recover raw facts from instances with malformed XML.

    A fact that is not ``closed`` is missing its end tag, so its text may be truncated.
    """
    malformed = shred_archives(archives, forgiving=True).filter(
        F.col("reason") == "bad_xml"
    )
    return instance_elements(malformed).dropna(subset=["fact_no"]).drop("pos", "reason")
