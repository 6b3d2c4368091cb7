"""Trimming, case normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML whitespace characters. Spark's built-in ``trim`` removes only spaces.
WHITE_SPACE = " \t\r\n"
SPACE = r"[ \t\r\n]"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trimmed(text), F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text for comparisons that ignore case and padding."""
    return F.lower(trimmed(text))


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group if ``pattern`` matches the entire text, otherwise null.

    Returning an empty string would make a later ``try_cast`` throw and catch an exception per row.
    """
    return F.nullif(F.regexp_extract(text, rf"\A{pattern}\z", 1), F.lit(""))


def terms(text: Column | str) -> Column:
    """Split the text into whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t\r\n]+"), 0)


def words(text: Column | str) -> Column:
    """Extract maximal sequences of Unicode letters and digits, preserving case."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
