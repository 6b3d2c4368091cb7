"""Batch lookups: search companies by name and retrieve their filings and documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions.forms import (
    OWNERSHIP_FORMS,
    form_prefixes,
    is_annual,
    requested_form,
)
from filingflow.functions.text import terms
from filingflow.operators.documents import html_documents
from filingflow.operators.filings import FILING_ORDER
from filingflow.operators.keyed import attach
from filingflow.operators.ordered import with_running_total
from filingflow.storage.scratch import materialize

DEFAULT_FILING_COUNT = 10
DEFAULT_DOCUMENT_COUNT = 100

_ANCHOR_LENGTH = 4
_PAGE_SIZE = 64


def search_companies(companies: DataFrame, searches: DataFrame) -> DataFrame:
    """Find each ``(cik, company_name)`` whose name contains all of a search's terms, ignoring case.

    To avoid a cross join, a prefix of the longest term is used as a blocking key (``anchor``) and
    joined to the character n-grams of the names. Only those candidates are checked for all terms.
    """
    name = F.lower("company_name")
    longest = F.array_max(
        F.transform("terms", lambda t: F.struct(F.length(t), t.alias("term")))
    )
    tokenized = searches.select(
        "search_id", terms(F.lower("search_text")).alias("terms")
    )
    keyed_searches = tokenized.withColumn(
        "anchor", F.left(longest["term"], F.lit(_ANCHOR_LENGTH))
    )
    ngrams = [
        F.regexp_extract_all(name, F.lit(rf"(?=([^ \t\r\n]{{{length}}}))"), 1)
        for length in range(1, _ANCHOR_LENGTH + 1)
    ]
    return (
        companies.select("cik", "company_name")
        .distinct()
        .withColumn("anchor", F.explode(F.array_distinct(F.concat(*ngrams))))
        .join(keyed_searches, "anchor")
        .filter(F.forall("terms", lambda term: name.contains(term)))
        .select("search_id", "cik", "company_name")
    )


def get_company_filings(filings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the distinct filings that match any lookup on ``cik`` and form prefix."""
    requests = lookups.select(
        "cik", requested_form("form_type").alias("form_prefix")
    ).distinct()
    return join_on_cik_and_form(filings, requests).drop("form_prefix").distinct()


def join_on_cik_and_form(
    filings: DataFrame, requests: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join filings to ``requests`` on ``cik``, ``form_prefix`` and any ``also_on`` columns."""
    prefixed = filings.withColumn("form_prefix", F.explode(form_prefixes("form_type")))
    return attach(prefixed, requests, ["cik", "form_prefix", *also_on])


def browse_filings(filings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the latest ``max_count`` filings up to ``date_to`` for each lookup's company and form.

    ``owner_mode`` controls whether to ``exclude`` (the default) or ``include`` ownership forms, or
    to return ``only`` those.

    The most active filer is also the most requested, so joining each lookup to its company's
    filings would be quadratic. Instead, filings are numbered once per distinct filter combination.
    Each lookup is sorted together with them to find the row number of its latest match, and is
    then joined only to the pages (row number buckets) that cover its result range.
    """
    filter_keys = ["cik", "form_prefix", "owner_mode"]
    mode = F.col("owner_mode")
    requests = lookups.select(
        "lookup_id",
        "cik",
        requested_form("form_type").alias("form_prefix"),
        F.when(mode.isin("include", "only"), mode)
        .otherwise("exclude")
        .alias("owner_mode"),
        F.coalesce("date_to", F.lit("9999-12-31").cast("date")).alias("filed"),
        F.coalesce("max_count", F.lit(DEFAULT_FILING_COUNT)).alias("max_count"),
    ).filter(F.col("cik").isNotNull() & (F.col("max_count") > 0))

    output_cols = ["filing_id", "cik", "company_name", "form_type", "filed"]
    matched = join_on_cik_and_form(
        filings.select(output_cols), requests.select(filter_keys).distinct()
    ).filter(
        (mode == "include")
        | (F.col("form_type").isin(*OWNERSHIP_FORMS) == (mode == "only"))
    )
    is_filing = F.col("lookup_id").isNull()
    # Filings have a null lookup_id and nulls sort first, so a lookup follows same-day filings.
    numbered = materialize(
        with_running_total(
            matched.unionByName(requests, allowMissingColumns=True),
            filter_keys,
            ["filed", "lookup_id", "filing_id"],
            is_filing.cast("int"),
        )
    )

    row_no = F.col("running")
    last_row_no = F.col("newest")
    first_row_no = F.greatest(row_no - F.col("max_count") + 1, F.lit(1))
    pages = F.sequence(F.floor(first_row_no / _PAGE_SIZE), F.floor(row_no / _PAGE_SIZE))
    requested_pages = numbered.filter(~is_filing & (row_no > 0)).select(
        "lookup_id",
        *filter_keys,
        "max_count",
        row_no.alias("newest"),
        F.explode(pages).alias("page"),
    )
    paged_filings = (
        numbered.filter(is_filing)
        .drop("lookup_id", "max_count")
        .withColumn("page", F.floor(row_no / _PAGE_SIZE))
    )
    return (
        requested_pages.join(paged_filings, [*filter_keys, "page"])
        .withColumn("place", last_row_no - row_no + 1)
        .filter(F.col("place").between(1, F.col("max_count")))
        .select("lookup_id", F.col("place").cast("int"), *output_cols)
    )


def get_latest_documents(
    filings: DataFrame, documents: DataFrame, limit: int = DEFAULT_DOCUMENT_COUNT
) -> DataFrame:
    """Return documents for each company's latest ``limit`` filings, ranked from 1 in ``place``.

    A filing without a document leaves a gap in the ranks. Spark applies the limit in each task
    before the shuffle, so a very active filer does not create a skewed partition.
    """
    recency_window = Window.partitionBy("cik").orderBy(*map(F.desc, FILING_ORDER))
    ranked = filings.withColumn("place", F.row_number().over(recency_window))
    # Materialize so Spark can broadcast this side when it is small and avoid shuffling documents.
    latest_filings = materialize(ranked.filter(F.col("place") <= limit))
    available_documents = documents.filter(F.isnotnull("html")).select(
        "filing_id", "url", "html"
    )
    return latest_filings.join(available_documents, "filing_id")


def get_annual_reports(
    filings: DataFrame, documents: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Parse and return the latest 100 annual reports for each requested company."""
    reports = filings.filter(is_annual("form_type"))
    requested_reports = attach(
        reports, lookups.select("cik").distinct(), ["cik"], "left_semi"
    )
    return html_documents(get_latest_documents(requested_reports, documents)).select(
        "cik",
        "place",
        "filing_id",
        "form_type",
        "filed",
        "url",
        "root_tag",
        "title",
        F.length("visible_text").alias("text_length"),
    )


def get_latest_reports_by_name(
    filings: DataFrame, documents: DataFrame, searches: DataFrame
) -> DataFrame:
    """Search companies by current or former name and return each with its latest annual report.

    Only documents of matched companies are parsed, once each even if several searches match.
    """
    matches = materialize(
        search_companies(filings, searches).select("search_id", "cik").distinct()
    )
    matched_filings = attach(
        filings, matches.select("cik").distinct(), ["cik"], "left_semi"
    )
    annual_sort_key = F.when(is_annual("form_type"), F.struct(*FILING_ORDER))
    companies = materialize(
        matched_filings.groupBy("cik").agg(
            F.max_by("company_name", F.struct(*FILING_ORDER)).alias("company_name"),
            *(
                F.max(annual_sort_key)[name].alias(name)
                for name in ("filing_id", "filed")
            ),
        )
    )
    parsed = html_documents(documents.join(companies, "filing_id")).select(
        "cik", "title", F.length("visible_text").alias("text_length")
    )
    return attach(matches, companies.join(parsed, "cik", "left"), ["cik"])
