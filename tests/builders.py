"""Builders for small test inputs. All companies, filings and URLs are synthetic."""

from __future__ import annotations

import io
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingflow.sources.tables import SCHEMAS, table_path

HOST = "http://filings.example"
START = datetime(2018, 1, 31, tzinfo=UTC)

YEAR_CONTEXT = (
    '<xbrli:context id="FY"><xbrli:period><xbrli:startDate>2017-01-01</xbrli:startDate>'
    "<xbrli:endDate>2017-12-31</xbrli:endDate></xbrli:period></xbrli:context>"
)
YEAR_END_CONTEXT = (
    '<context id="END"><period><instant>2017-12-31</instant></period></context>'
)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def archive_url(number: int) -> str:
    return f"{HOST}/{number}-xbrl.zip"


def item(
    number: int, files: Sequence[str] | None = None, extra: str = "", **fields
) -> str:
    """Build feed item XML, omitting ``None`` fields. Loose ``files`` replace the ZIP enclosure."""

    def render_tags(prefix: str, defaults: Mapping[str, str | None]) -> str:
        texts = {name: fields.get(name, default) for name, default in defaults.items()}
        return "".join(
            f"<{prefix}{n}>{t}</{prefix}{n}>" for n, t in texts.items() if t is not None
        )

    rss_defaults = {
        "title": f"Filing {number}",
        "link": f"{HOST}/{number}-index.htm",
        "guid": archive_url(number) if files is None else None,
        "description": "10-K",
        "pubDate": "Wed, 31 Jan 2018 21:30:00 EST",
    }
    filing_defaults = {
        "companyName": "ACME &amp; SONS",
        "formType": "10-K",
        "filingDate": "01/31/2018",
        "cikNumber": "0000000007",
        "accessionNumber": f"F{number}",
        "period": "20171231",
        "assignedSic": "3559",
    }
    enclosure = f'<enclosure url="{archive_url(number)}"/>' if files is None else ""
    file_tags = "".join(
        f'<edgar:xbrlFile edgar:url="{HOST}/{name}"/>' for name in files or ()
    )
    return (
        f"<item>{render_tags('', rss_defaults)}{enclosure}{extra}<edgar:xbrlFiling>{render_tags('edgar:', filing_defaults)}"
        f"<edgar:xbrlFiles>{file_tags}</edgar:xbrlFiles></edgar:xbrlFiling></item>"
    )


def build_feed(*items: str, encoding: str = "UTF-8", title: str = "Filings") -> bytes:
    channel = f"<channel><title>{title}</title>{''.join(items)}</channel>"
    return f'<?xml version="1.0" encoding="{encoding}"?><rss>{channel}</rss>'.encode(
        encoding
    )


def feed(
    feed_id: int, *items: str, year: int = 2018, month: int = 1, **overrides
) -> dict:
    """Build a row for the ``feeds`` table."""
    return {
        "feed_id": feed_id,
        "url": f"{HOST}/xbrlrss-{year}-{month:02d}.xml",
        "feed_year": year,
        "feed_month": month,
        "fetched_at": time_at(hours=feed_id),
        "payload": build_feed(*items),
    } | overrides


def fact(name: str, text: str = "1", context: str = "FY", **attributes: str) -> str:
    attributes_xml = "".join(f' {key}="{value}"' for key, value in attributes.items())
    return f'<{name} contextRef="{context}"{attributes_xml}>{text}</{name}>'


def instance(*fragments: str) -> bytes:
    """Build an XBRL instance from XML fragments, adding the ``FY`` and ``END`` contexts."""
    return f"<xbrli:xbrl>{YEAR_CONTEXT}{YEAR_END_CONTEXT}{''.join(fragments)}</xbrli:xbrl>".encode()


def linkbase(*arcs: tuple[str, str, str]) -> bytes:
    """Build a calculation linkbase of ``(total, summand, weight)`` arcs over ``acme:`` concepts."""
    names = sorted({name for arc in arcs for name in arc[:2]})
    parts = [
        f'<link:loc xlink:href="a.xsd#acme_{name}" xlink:label="{name}"/>'
        for name in names
    ]
    parts += [
        f'<link:calculationArc xlink:from="{total}" xlink:to="{summand}" weight="{weight}"/>'
        for total, summand, weight in arcs
    ]
    return f"<link:linkbase>{''.join(parts)}</link:linkbase>".encode()


def build_zip(*members: tuple[str, bytes]) -> bytes:
    """Build an uncompressed ZIP with members in the given order. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def make_download_row(url: str, payload: bytes, hours: int = 0) -> dict:
    """Build a row for the ``archives`` or ``single_files`` table."""
    return {"url": url, "fetched_at": time_at(hours=hours), "payload": payload}


def archive(number: int, *fragments: str) -> dict:
    """Build a feed item's ``archives`` row, with the XML fragments in its XBRL instance."""
    payload = build_zip(("a.xsd", b"<schema/>"), ("a.xml", instance(*fragments)))
    return make_download_row(archive_url(number), payload, hours=number)


def listing(listing_id: int, **overrides) -> dict:
    """Build a row for the ``listings`` table."""
    return {
        "listing_id": listing_id,
        "batch_seq": 1,
        "received_at": time_at(hours=listing_id),
        "filing_id": f"F{listing_id}",
        "cik": "0000000007",
        "company_name": "ACME",
        "form_type": "10-K",
        "filing_date": "01/31/2018",
        "period_text": "20171231",
        "pub_date": "Wed, 31 Jan 2018 21:30:00 EST",
        "raw_xml": f"<item>{listing_id}</item>",
    } | overrides


def make_document_row(filing_id: str, html: str | None, **overrides) -> dict:
    """Build a row for the ``filing_docs`` table."""
    url = f"{HOST}/{filing_id}.htm"
    return {
        "filing_id": filing_id,
        "url": url,
        "fetched_at": START,
        "html": html,
    } | overrides


def make_df(
    spark: SparkSession, schema: str, records: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, records))


def table(
    spark: SparkSession, name: str, records: Iterable[tuple | dict] = ()
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, SCHEMAS[name], records)


def write_table(data_dir: Path, name: str, records: Iterable[tuple | dict]) -> None:
    """Write an input table to ``data_dir`` as Parquet."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[name], records), table_path(str(data_dir), name)
    )


def _to_arrow_table(schema: str, records: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(rows, arrow_schema)
