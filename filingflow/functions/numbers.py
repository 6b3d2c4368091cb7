"""Strict numeric parsing for facts. Spark casts alone also accept ``1f``, ``0x1p3`` and ``NaN``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"[+-]?(?:[0-9]++[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"

EXACT_TYPE = "decimal(38,10)"
AMOUNT_TYPE = "decimal(38,6)"

# Values this large are data entry errors and would overflow when summed.
AMOUNT_LIMIT = 1e18
_BOUNDED_AMOUNT_TYPE = "decimal(38,20)"

# Fast path: nearly all amounts match this, which proves they are below the limit without parsing.
_PLAIN_AMOUNT = r"\A[+-]?[0-9]{1,18}+(?:[.][0-9]*+)?\z"

# Beyond these magnitudes a decimal is zero or null. Casting an extreme exponent could take hours.
_UNDERFLOW_THRESHOLD = 1e-40
_OVERFLOW_THRESHOLD = 1e38


def is_number(text: Column) -> Column:
    """Check whether trimmed text is a number in decimal or scientific notation."""
    return text.rlike(rf"\A{NUMBER}\z")


def to_exact_decimal(text: Column, double_value: Column) -> Column:
    """Cast numeric text to a decimal with scale 10, returning null on overflow.

    ``double_value`` is the same number as a double and is used for the range checks.
    """
    magnitude = F.abs(double_value)
    return (
        F.when(magnitude < _UNDERFLOW_THRESHOLD, "0")
        .when(magnitude < _OVERFLOW_THRESHOLD, text)
        .try_cast(EXACT_TYPE)
    )


def amount(text: Column) -> Column:
    """Parse trimmed text as an amount; null unless it is a number below 10^18 in absolute value."""
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(text.rlike(_PLAIN_AMOUNT), text)
        .when(~is_number(text), None)
        .when(magnitude < _UNDERFLOW_THRESHOLD, "0")
        .when(
            (magnitude <= AMOUNT_LIMIT)
            & text.try_cast(_BOUNDED_AMOUNT_TYPE).isNotNull(),
            text,
        )
        .try_cast(AMOUNT_TYPE)
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if an operand is null or the denominator is zero."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def relative_change(new_col: str, old_col: str) -> Column:
    """Compute the relative change, ``(new_col - old_col) / abs(old_col)``."""
    return ratio(F.col(new_col) - F.col(old_col), F.abs(old_col))


def _as_double(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("double")
