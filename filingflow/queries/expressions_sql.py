"""Shared DuckDB SQL expression builders for parsing values."""

from __future__ import annotations

_PUBLICATION_TIME = r"[A-Za-z]{3}, \d\d [A-Z][a-z]{2} \d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d (EST|EDT|GMT)"
_DATE_PATTERNS = {
    "%Y-%m-%d": r"\d{4}-\d\d-\d\d",
    "%m/%d/%Y": r"\d\d/\d\d/\d{4}",
    "%Y%m%d": r"\d{8}",
}


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))"


def date(text: str, date_format: str = "%Y-%m-%d") -> str:
    """Return SQL that strictly parses a date in the given format (null if invalid)."""
    return (
        f"CASE WHEN regexp_full_match({trim_whitespace(text)}, '{_DATE_PATTERNS[date_format]}') "
        f"THEN try_strptime({trim_whitespace(text)}, '{date_format}')::DATE END"
    )


def local_publication_time(text: str) -> str:
    """Return SQL that parses a publication time, ignoring its time zone (null if invalid)."""
    return (
        f"CASE WHEN regexp_full_match({trim_whitespace(text)}, '{_PUBLICATION_TIME}') "
        f"THEN try_strptime({trim_whitespace(text)}[6:25], '%d %b %Y %H:%M:%S') END"
    )


def publication_epoch_seconds(text: str) -> str:
    """Return SQL that converts a publication time to Unix epoch seconds."""
    offset_hours = f"CASE right({trim_whitespace(text)}, 3) WHEN 'EST' THEN 5 WHEN 'EDT' THEN 4 ELSE 0 END"
    return f"(epoch({local_publication_time(text)}) + 3600 * {offset_hours})"


def is_number(text: str) -> str:
    """Return SQL that checks whether the text is numeric."""
    number_pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"regexp_full_match({trim_whitespace(text)}, '{number_pattern}')"


def amount(text: str) -> str:
    """Return SQL that parses a decimal amount (null if invalid or out of range)."""
    return (
        f"CASE WHEN {is_number(text)} AND try_cast({trim_whitespace(text)} AS DECIMAL(38,20)) IS NOT NULL "
        f"THEN try_cast({trim_whitespace(text)} AS DECIMAL(38,6)) END"
    )


def is_custom(name: str) -> str:
    """Return SQL that checks whether a concept name has a company-specific prefix."""
    return (
        f"(contains({name}, ':') AND NOT "
        f"regexp_matches(lower(split_part({name}, ':', 1)), 'us-gaap|dei|xbrll|xbrldi'))"
    )


def words(text: str) -> str:
    """Return SQL that splits the text into lowercase alphanumeric tokens."""
    return rf"list_transform(regexp_extract_all({text}, '[\pL\p{{Nd}}]+'), lambda w: lower(w))"
