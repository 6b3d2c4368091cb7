"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def has_words(text: Column | str) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return or_empty(text).rlike(WORD)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return F.regexp_count(or_empty(text), F.lit(WORD))


def hash128(*values: Column | str) -> Column:
    """Return a 128-bit hash, for cardinalities at which 64-bit hashes would collide."""
    return F.struct(
        F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low")
    )


def as_nullable(value: Column) -> Column:
    """Mark the value as nullable, matching columns read from storage.

    When struct join keys differ in field nullability, Spark adds a cast and then reshuffles rows
    that were already partitioned by that key.
    """
    return F.when(F.lit(False), None).otherwise(value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression referenced inside a lambda for every element, which would make
    the cost quadratic in the length of the text.
    """
    return F.transform(F.array(value), body)[0]
