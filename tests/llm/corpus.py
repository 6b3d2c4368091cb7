"""Helpers for small test corpora. All text here and in the tests that use them is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Names of the operators' temporary columns, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "key found _found Fields place position_ block size middle turn line lines end start seed "
    "tokens node component anchor content payload page digest count"
).split()


def words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def prose(rng: Random, count: int) -> str:
    """Generate one line of sentence-like text with approximately ``count`` words."""
    syllables = "an ber co dé en fi go hal in jo ka lum".split()

    def make_word() -> str:
        return "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))

    lengths = [8] * (count // 8) or [count]
    return " ".join(
        " ".join(make_word() for _ in range(n)).capitalize() + "." for n in lengths
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS``, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with conflicting columns from ``(doc_id, text, ...)``."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, records).repartition(3)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` as a multiset of tuples, asserting the conflicting columns are intact."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    collected = df.collect()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(row[name] == name for row in collected for name in CONFLICTING_COLUMNS)
    return Counter(
        tuple(to_hashable(row[name]) for name in columns) for row in collected
    )
