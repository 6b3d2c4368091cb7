"""Constants and column expressions for filing form types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANNUAL_REPORT = "10-K"
QUARTERLY_REPORT = "10-Q"
AMENDMENT_SUFFIX = "/A"

# Forms that insiders use to report their holdings.
OWNERSHIP_FORMS = ("3", "4", "5", "3/A", "4/A", "5/A")


def is_amendment(form_type: Column | str) -> Column:
    """Check whether the form amends an earlier filing."""
    return F.endswith(form_type, F.lit(AMENDMENT_SUFFIX))


def is_annual(form_type: Column | str) -> Column:
    """Check whether the form is an annual report or a variant, such as an amendment."""
    return F.startswith(form_type, F.lit(ANNUAL_REPORT))


def requested_form(form_type: Column | str) -> Column:
    """Return the requested form prefix, defaulting to annual reports when null."""
    return F.coalesce(form_type, F.lit(ANNUAL_REPORT))


def form_prefixes(form_type: Column | str) -> Column:
    """Return all prefixes of the form type, including the empty string.

    Exploding these lets Spark run a prefix match as an equi-join.
    """
    return F.transform(
        F.sequence(F.lit(0), F.length(form_type)), lambda n: F.left(form_type, n)
    )
