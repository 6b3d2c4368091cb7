"""Helpers for XBRL concept names of the form ``prefix:LocalName``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes containing any of these (case-insensitive) are not company-specific.
STANDARD_TAXONOMY_MARKERS = ("us-gaap", "dei", "xbrll", "xbrldi")

# Namespace prefixes of the public accounting taxonomies.
PUBLIC_TAXONOMIES = ("us-gaap", "ifrs-full", "srt")

# Each header field takes the first element whose name contains its pattern, ignoring case.
HEADER_PATTERNS = {
    "doc_type": "dei:DocumentType",
    "company_name": "dei:EntityRegistrantName",
    "symbol": "dei:TradingSymbol",
    "amendment_flag": "dei:AmendmentFlag",
    "fiscal_year": "dei:DocumentFiscalYearFocus",
    "period_end": "DocumentPeriodEndDat",
}

REVENUES = "us-gaap:Revenues"
OPERATING_INCOME = "us-gaap:OperatingIncomeLoss"
NET_INCOME = "us-gaap:NetIncomeLoss"
ASSETS = "us-gaap:Assets"
LIABILITIES = "us-gaap:Liabilities"
EQUITY = "us-gaap:StockholdersEquity"

INCOME_STATEMENT = {
    "revenues": REVENUES,
    "operating_income": OPERATING_INCOME,
    "net_income": NET_INCOME,
}
BALANCE_SHEET = {"assets": ASSETS, "liabilities": LIABILITIES, "equity": EQUITY}


def prefix(name: Column | str) -> Column:
    """Return the lowercased namespace prefix before the first colon."""
    return F.lower(F.substring_index(name, ":", 1))


def local_name(name: Column | str) -> Column:
    """Return the local name after the first colon, preserving case."""
    return F.substr(name, F.instr(name, ":") + 1)


def is_custom(
    name: Column | str, exclude: Sequence[str] = STANDARD_TAXONOMY_MARKERS
) -> Column:
    """Check whether the name has a prefix that contains none of ``exclude``.

    This uses substring matching, so ``madein:Sales`` is not custom while ``srt:Reserves`` is.
    """
    has_prefix = F.contains(name, F.lit(":"))
    if not exclude:
        return has_prefix
    return has_prefix & ~prefix(name).rlike(
        "|".join(re.escape(marker.lower()) for marker in exclude)
    )
