"""Build the current filing index and derive company and filing history from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions.dates import parse_compact_date, parse_us_date
from filingflow.functions.forms import AMENDMENT_SUFFIX, ANNUAL_REPORT, is_amendment
from filingflow.functions.text import normalize_text
from filingflow.operators.keyed import attach, latest_per_key
from filingflow.operators.ordered import with_lag_and_lead, with_running_total
from filingflow.operators.rejects import filter_valid, get_rejects

# Sort keys: filings from oldest to newest, and listings in arrival order.
FILING_ORDER = ["filed", "filing_id"]
ARRIVAL_ORDER = ["received_at", "listing_id"]

CORRECTABLE_FIELDS = [
    "cik",
    "company_name",
    "form_type",
    "filing_date",
    "period_text",
    "sic",
]


def validate_listings(listings: DataFrame) -> DataFrame:
    """Parse the filing date into ``filed`` and add a reject ``reason`` to invalid listings."""
    is_incomplete = F.concat("cik", "company_name", "form_type", "filing_date").isNull()
    reason = F.when(is_incomplete, "missing_field").when(
        F.col("filed").isNull(), "bad_filing_date"
    )
    return listings.withColumn("filed", parse_us_date("filing_date")).withColumn(
        "reason", reason
    )


def get_listing_rejects(validated: DataFrame) -> DataFrame:
    """Return rejects for listings that failed validation."""
    return get_rejects(validated, "listing", F.col("listing_id"))


def get_current_filings(listings: DataFrame) -> DataFrame:
    """Deduplicate to one typed row per filing, keeping the latest valid listing received."""
    valid = filter_valid(validate_listings(listings)).select(
        "filing_id",
        "cik",
        "company_name",
        "form_type",
        "filed",
        parse_compact_date("period_text").alias("period"),
        "sic",
        *ARRIVAL_ORDER,
    )
    return latest_per_key(valid, ["filing_id"], ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)


def build_company_profiles(filings: DataFrame) -> DataFrame:
    """Return one row per company with its latest name and latest non-null SIC code."""
    sort_key = F.struct(*FILING_ORDER)
    return filings.groupBy("cik").agg(
        F.max_by("company_name", sort_key).alias("current_name"),
        F.max_by("sic", F.when(F.col("sic").isNotNull(), sort_key)).alias("sic"),
    )


def company_directory(filings: DataFrame) -> DataFrame:
    """List every name each company has filed under and flag the current one."""
    names = filings.groupBy("cik", "company_name").agg(*_filing_activity_aggs())
    is_current = F.col("company_name") == F.col("current_name")
    return attach(names, build_company_profiles(filings), ["cik"]).select(
        *names.columns, is_current.alias("is_current"), "sic"
    )


def build_name_history(filings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of company names with their validity dates.

    Case and padding changes are ignored. Reverting to an earlier name creates a new version.
    """
    names = filings.select("cik", *FILING_ORDER, "company_name")
    lagged = with_lag_and_lead(
        names, ["cik"], FILING_ORDER, ["company_name"], ["filed"]
    )
    name_changed = ~normalize_text("company_name").eqNullSafe(
        normalize_text("previous.company_name")
    )
    sort_key = F.struct(*FILING_ORDER)
    return (
        with_running_total(lagged, ["cik"], FILING_ORDER, name_changed.cast("int"))
        .groupBy("cik", F.col("running").cast("int").alias("version_no"))
        .agg(
            F.min_by("company_name", sort_key).alias("company_name"),
            F.min("filed").alias("valid_from"),
            F.max_by("following.filed", sort_key).alias("valid_to"),
            F.count("*").alias("filings"),
        )
    )


def build_ticker_history(filings: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each symbol-company pair's date range, flagging the latest per company and symbol."""
    symbols = headers.select("filing_id", F.upper("symbol").alias("symbol")).dropna()
    pairs = (
        filings.join(symbols, "filing_id")
        .groupBy("symbol", "cik")
        .agg(*_filing_activity_aggs(), F.max(F.struct(*FILING_ORDER)).alias("newest"))
    )
    flagged = pairs
    for key, flag in (("cik", "latest_for_company"), ("symbol", "latest_for_symbol")):
        latest = pairs.groupBy(key).agg(F.max("newest").alias(flag))
        flagged = attach(flagged, latest, [key]).withColumn(
            flag, F.col(flag) == F.col("newest")
        )
    return flagged.drop("newest")


def match_amendments_to_originals(filings: DataFrame) -> DataFrame:
    """Return amendments with ``original_id`` and ``original_filed``, which are null if unmatched.

    The original is the company's latest filing of that form and period as of the amendment date.
    Filings are pre-aggregated to one row per day, so the date range bounds the as-of window.
    """
    match_keys = ["cik", "period", "amended_form"]
    amended_form = F.left("form_type", F.length("form_type") - len(AMENDMENT_SUFFIX))
    amendments = filings.filter(is_amendment("form_type")).withColumn(
        "amended_form", amended_form
    )
    originals = filings.select(
        "cik",
        "period",
        F.col("form_type").alias("amended_form"),
        "filed",
        F.struct(*FILING_ORDER).alias("original"),
    )
    as_of_window = Window.partitionBy(*match_keys).orderBy("filed")
    latest = (
        originals.unionByName(
            amendments.select(*match_keys, "filed"), allowMissingColumns=True
        )
        .groupBy(*match_keys, "filed")
        .agg(
            F.max("original").alias("original"),
            F.bool_or(F.isnull("original")).alias("asked"),
        )
        .withColumn("original", F.max("original").over(as_of_window))
        .filter("asked")
        .select(
            *match_keys,
            "filed",
            F.col("original.filing_id").alias("original_id"),
            F.col("original.filed").alias("original_filed"),
        )
    )
    return attach(amendments, latest, [*match_keys, "filed"], "left").drop(
        "amended_form"
    )


def build_amendment_links(filings: DataFrame) -> DataFrame:
    """Link amendments to originals, with the days elapsed and a sequence number per original."""
    links = match_amendments_to_originals(filings).select(
        "filing_id",
        "cik",
        "form_type",
        "filed",
        "original_id",
        F.datediff("filed", "original_filed").alias("days_after"),
    )
    amendment_no = F.when(
        F.col("original_id").isNotNull(), F.col("running").cast("int")
    )
    numbered = with_running_total(links, ["original_id"], FILING_ORDER, F.lit(1))
    return numbered.select(*links.columns, amendment_no.alias("amendment_no"))


def find_listing_corrections(listings: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive listings of a filing."""
    changes = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"previous.{name}").alias("old_text"),
            F.col(name).alias("new_text"),
        )
        for name in CORRECTABLE_FIELDS
    ]
    versions = listings.select("filing_id", *ARRIVAL_ORDER, *CORRECTABLE_FIELDS)
    return (
        with_lag_and_lead(versions, ["filing_id"], ARRIVAL_ORDER, CORRECTABLE_FIELDS)
        .filter(F.col("previous").isNotNull())
        .select("*", F.inline(F.array(*changes)))
        .filter(~F.equal_null("old_text", "new_text"))
        .select(
            "listing_id",
            "field_name",
            "filing_id",
            "received_at",
            "old_text",
            "new_text",
        )
    )


def pair_consecutive_annual_reports(
    filings: DataFrame, available: DataFrame
) -> DataFrame:
    """Pair each annual report with the company's previous one, among the ``available`` filings."""
    reports = (
        filings.filter(F.col("form_type") == ANNUAL_REPORT)
        .join(available.select("filing_id").distinct(), "filing_id")
        .select("cik", *FILING_ORDER)
    )
    return (
        with_lag_and_lead(reports, ["cik"], FILING_ORDER, ["filing_id"])
        .select(
            "filing_id", "cik", F.col("previous.filing_id").alias("previous_filing_id")
        )
        .dropna()
    )


def unpivot_report_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot pairs to two rows per ``filing_id``, each with a ``report_id`` and ``is_new``."""
    report_ids = F.array("previous_filing_id", "filing_id")
    unpivoted = pairs.select(
        "filing_id", F.posexplode(report_ids).alias("is_new", "report_id")
    )
    return unpivoted.withColumn("is_new", F.col("is_new") == 1)


def _filing_activity_aggs() -> list[Column]:
    return [
        F.count("*").alias("filings"),
        F.min("filed").alias("first_filed"),
        F.max("filed").alias("last_filed"),
    ]
