"""Parse and validate monthly RSS feed documents, which list filings as items."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.functions.evaluation import evaluate_once
from filingflow.functions.text import WHITE_SPACE, trim_to_null, trimmed
from filingflow.session import configured
from filingflow.sources.months import MONTH_COLUMNS
from filingflow.sources.rowwise import expand_rows
from filingflow.sources.xml_trees import DECLARED_ENCODING, parse_strictly

# Output column name to XML tag, for the text fields of an item and its nested filing element.
ITEM_FIELDS = {
    "title": "title",
    "item_link": "link",
    "guid": "guid",
    "summary": "description",
    "pub_date": "pubDate",
}
FILING_FIELDS = {
    "company_name": "edgar:companyName",
    "form_type": "edgar:formType",
    "filing_date": "edgar:filingDate",
    "cik": "edgar:cikNumber",
    "accession_number": "edgar:accessionNumber",
    "period_text": "edgar:period",
    "sic": "edgar:assignedSic",
}

# Read every field as an array; otherwise Spark keeps only the last occurrence of a repeated tag.
_ITEM_SCHEMA = f"""
    {", ".join(f"`{tag}` array<string>" for tag in ITEM_FIELDS.values())},
    enclosure array<struct<_url: string>>,
    `edgar:xbrlFiling` array<struct<
        {", ".join(f"`{tag}`: array<string>" for tag in FILING_FIELDS.values())},
        `edgar:xbrlFiles`: array<struct<`edgar:xbrlFile`: array<struct<`_edgar:url`: string>>>>
    >>,
    _corrupt_record string
"""

_ITEM = "(?s)<item>.*?</item>"

# Spark matches XML names case-insensitively. Find case variants of the schema names outside CDATA.
_TAGS = "|".join(
    [
        *ITEM_FIELDS.values(),
        *FILING_FIELDS.values(),
        "enclosure",
        "edgar:xbrlFil(?:ing|es|e)",
    ]
)
_LOOKALIKE = (
    r"(?s)(<!\[CDATA\[.*?(?:]]>|\z))"
    rf"|(</?(?!(?:{_TAGS})[\s/>])(?=(?i:{_TAGS})[\s/>])"
    r"""|<(?:enclosure|edgar:xbrlFile)(?:\s++[^\s=<>]++\s*+=\s*+(?:"[^"<]*+"|'[^'<]*+'))*?\s++"""
    r"(?!(?:edgar:)?url)(?=(?i:(?:edgar:)?url)\s*=))(\w)"
)

# Allow ``decode`` to use any Java charset and replace invalid bytes with U+FFFD.
_LENIENT_ENCODING_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# Two-byte prefixes (a BOM or a leading "<") that identify a UTF-16 document.
_UTF16_PREFIXES = {
    "FEFF": "UTF-16",
    "FFFE": "UTF-16",
    "003C": "UTF-16BE",
    "3C00": "UTF-16LE",
}


def parse_feed_items(feeds: DataFrame) -> DataFrame:
    """Parse feed documents into one row per item, with its position, raw XML and text fields.

    Items are extracted by regex and parsed independently, so a truncated document still yields
    its complete items and a malformed item does not affect the others. Items that are malformed
    or contain bytes invalid in the document's encoding have ``well_formed`` false and null fields.
    XML names must match exactly. Text values are trimmed, and blank values become null.
    """
    feed_cols = ["feed_id", *MONTH_COLUMNS, "fetched_at"]
    raw_items = F.regexp_extract_all("text", F.lit(_ITEM), 0)
    # Double the first letter of incorrectly cased names so they no longer match the schema.
    sanitized_xml = F.regexp_replace("raw_xml", _LOOKALIKE, "$1$2$3$3")
    parsed = F.from_xml(
        sanitized_xml, _ITEM_SCHEMA, {"ignoreSurroundingSpaces": "false"}
    )
    has_decode_error = F.col("raw_xml").contains("\ufffd") & ~F.col("is_verbatim")
    well_formed = F.col("parsed._corrupt_record").isNull() & ~has_decode_error
    file_urls = F.get("filing.`edgar:xbrlFiles`", 0)["edgar:xbrlFile"]["_edgar:url"]
    return (
        _with_text(feeds)
        .withColumn("is_verbatim", F.col("text").cast("binary") == F.col("payload"))
        .select(
            *feed_cols,
            "is_verbatim",
            F.posexplode(raw_items).alias("item_pos", "raw_xml"),
        )
        .select("*", evaluate_once(parsed=parsed))
        .withColumns(
            {"well_formed": well_formed, "item": F.when(well_formed, F.col("parsed"))}
        )
        .withColumn("filing", F.get("item.`edgar:xbrlFiling`", 0))
        .select(
            *feed_cols,
            "item_pos",
            "raw_xml",
            "well_formed",
            *_extract_first_texts("item", ITEM_FIELDS),
            *_extract_first_texts("filing", FILING_FIELDS),
            _extract_urls(F.col("item.enclosure._url")).alias("enclosure_urls"),
            _extract_urls(file_urls).alias("file_urls"),
        )
        .withColumn("filing_id", F.coalesce("accession_number", "guid", "item_link"))
    )


def validate_feed_documents(feeds: DataFrame) -> DataFrame:
    """Validate each feed document, returning its ``channel_title`` or a rejection ``reason``.

    A valid document is well-formed and has a channel directly under its root. The second check
    catches error pages that happen to be well-formed.
    """
    feeds_with_counts = _with_text(feeds).withColumn("item_count", _item_count())
    return expand_rows(
        feeds_with_counts.select(
            "feed_id", *MONTH_COLUMNS, "fetched_at", "item_count", "payload"
        ),
        ["payload"],
        _validate_document,
        "channel_title string, reason string",
    )


def get_feed_status(months: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the status of each month's latest document: ``ok``, ``malformed`` or ``missing``."""
    is_valid = F.col("reason").isNull()
    fetch_order = F.struct("fetched_at", "feed_id")
    monthly_status = (
        validate_feed_documents(feeds.filter(F.col("payload").isNotNull()))
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.when(F.max_by(is_valid, fetch_order), "ok")
            .otherwise("malformed")
            .alias("status"),
            F.count("*").alias("documents"),
            F.count_if(is_valid).alias("good_documents"),
            F.max_by("channel_title", F.when(is_valid, fetch_order)).alias(
                "channel_title"
            ),
            F.sum("item_count").alias("item_count"),
        )
    )
    defaults = {
        "status": "missing",
        "documents": 0,
        "good_documents": 0,
        "item_count": 0,
    }
    return (
        months.select(*MONTH_COLUMNS, "file_name")
        .join(monthly_status, MONTH_COLUMNS, "left")
        .fillna(defaults)
    )


def count_feed_items(months: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count feed items per month without parsing the XML. Months with no items get zero."""
    counts = (
        _with_text(feeds)
        .groupBy(*MONTH_COLUMNS)
        .agg(F.sum(_item_count()).alias("item_count"))
    )
    return (
        months.select(*MONTH_COLUMNS, "file_name")
        .join(counts, MONTH_COLUMNS, "left")
        .fillna({"item_count": 0})
    )


def _with_text(feeds: DataFrame) -> DataFrame:
    """Decode the payload as ``text`` in its detected or declared encoding, or UTF-8 if unknown."""
    declared = F.regexp_extract(F.decode("payload", "ISO-8859-1"), DECLARED_ENCODING, 1)
    utf16_map = F.create_map(
        *(F.lit(part) for entry in _UTF16_PREFIXES.items() for part in entry)
    )
    encoding = F.coalesce(
        utf16_map[F.hex(F.substring("payload", 1, 2))],
        F.when(
            F.array_contains(_known_encodings(feeds.sparkSession), F.lower(declared)),
            declared,
        ),
        F.lit("UTF-8"),
    )
    with configured(feeds.sparkSession, _LENIENT_ENCODING_SETTINGS):
        return feeds.withColumn("text", F.call_function("decode", "payload", encoding))


def _known_encodings(spark: SparkSession) -> Column:
    """Return the lowercase names of the JVM's available charsets, plus common aliases."""
    java = spark._jvm.java
    charsets = java.lang.String.join(
        " ", java.nio.charset.Charset.availableCharsets().keySet()
    )
    return F.split(F.lit(f"{charsets.lower()} ascii cp1252 latin1 utf8"), " ")


def _item_count() -> Column:
    return F.regexp_count("text", F.lit(_ITEM))


def _extract_first_texts(parent: str, fields: dict[str, str]) -> list[Column]:
    return [
        trim_to_null(F.get(f"{parent}.`{tag}`", 0)).alias(name)
        for name, tag in fields.items()
    ]


def _extract_urls(attributes: Column) -> Column:
    non_empty_urls = F.filter(F.transform(attributes, trimmed), lambda url: url != "")
    return F.coalesce(non_empty_urls, F.array())


def _validate_document(
    payload: bytes | None,
) -> Iterator[tuple[str | None, str | None]]:
    root = None if payload is None else parse_strictly(payload, allow_entities=True)
    channel = None if root is None else root.find("channel")
    if channel is None:
        yield None, "fetch_failed" if payload is None else "bad_xml"
        return
    title = channel.find("title")
    text = "" if title is None else "".join(title.itertext())
    yield text.strip(WHITE_SPACE) or None, None
