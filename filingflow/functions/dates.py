"""Strict date parsers that return null unless the input is a valid date in the expected format.

Results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingflow.functions.text import SPACE, extract_full_match

# Time zones used in publication timestamps. Offsets are fixed: EST is UTC-5 even during DST.
ZONE_OFFSETS = {"EST": "-0500", "EDT": "-0400", "GMT": "+0000"}

_YEAR = r"(?!0000)\d{4}"
_WEEKDAY = "[A-Za-z]{3}"
_DAY = rf"\d\d [A-Z][a-z][a-z] {_YEAR}"
_TIME = rf"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d (?:{'|'.join(ZONE_OFFSETS)})"


def _extract_date_text(text: Column | str, pattern: str) -> Column:
    return extract_full_match(text, f"{SPACE}*{pattern}{SPACE}*")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return _extract_date_text(text, rf"({_YEAR}-\d\d-\d\d)").try_cast("date")


def parse_us_date(text: Column | str) -> Column:
    """Parse an ``MM/dd/yyyy`` date."""
    return F.try_to_date(
        _extract_date_text(text, rf"(\d\d/\d\d/{_YEAR})"), "MM/dd/yyyy"
    )


def parse_compact_date(text: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` date."""
    return F.try_to_date(_extract_date_text(text, rf"({_YEAR}\d{{4}})"), "yyyyMMdd")


def parse_publication_date(text: Column | str) -> Column:
    """Parse the local (not UTC) date from a timestamp like ``Tue, 06 Mar 2018 21:05:00 EST``."""
    return F.try_to_date(
        _extract_date_text(text, f"{_WEEKDAY}, ({_DAY}) {_TIME}"), "dd MMM yyyy"
    )


def parse_publication_timestamp(text: Column | str) -> Column:
    """Parse a timestamp like ``Tue, 06 Mar 2018 21:05:00 EST``."""
    timestamp_text = _extract_date_text(text, f"{_WEEKDAY}, ({_DAY} {_TIME})")
    for zone, offset in ZONE_OFFSETS.items():
        timestamp_text = F.replace(timestamp_text, F.lit(zone), F.lit(offset))
    return F.try_to_timestamp(timestamp_text, F.lit("dd MMM yyyy HH:mm:ss xx"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def to_year_month(date: Column | str) -> Column:
    """Convert a date to a ``yyyyMM`` integer."""
    return F.year(date) * 100 + F.month(date)
