"""Extract URL components using string operations, so malformed URLs do not raise errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def basename(url: Column | str) -> Column:
    """Return the part of the URL after the last slash."""
    return F.substring_index(url, "/", -1)


def stem(url: Column | str) -> Column:
    """Return the basename without its last extension."""
    return F.regexp_replace(basename(url), r"\.[^.]*\z", "")


def host_name(url: Column | str) -> Column:
    """Return the lowercased host between ``://`` and the next slash; empty without a scheme."""
    return F.lower(F.regexp_extract(url, "://([^/]*)", 1))
