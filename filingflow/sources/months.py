"""Month ranges and filters for the data a job processes. The SEC publishes one feed per month."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Base URL and file name format of the SEC's monthly feeds.
FEED_BASE_URL = "https://www.sec.gov/Archives/edgar/monthly"
FEED_FILE_NAME = "xbrlrss-%04d-%02d.xml"

# The month a job processes when none is specified.
DEFAULT_YEAR = 2013
DEFAULT_MONTH = 1

MONTH_COLUMNS = ["feed_year", "feed_month"]

Month = tuple[int, int]


@dataclass(frozen=True)
class Months:
    """An inclusive range of ``(year, month)`` pairs. A reversed range is empty."""

    first: Month
    last: Month

    def __post_init__(self) -> None:
        for _, month in (self.first, self.last):
            if not 1 <= month <= 12:
                raise ValueError(f"a month runs from 1 to 12, not {month}")

    @classmethod
    def of_years(
        cls, from_year: int | None = None, to_year: int | None = None
    ) -> Months:
        """Return all months in a range of years. A single bound selects just that year."""
        bounds = [year for year in (from_year, to_year) if year is not None]
        if not bounds:
            raise ValueError("give from_year, to_year or both")
        return cls((bounds[0], 1), (bounds[-1], 12))

    @classmethod
    def single(cls, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> Months:
        """Return a range containing a single month."""
        return cls((year, month), (year, month))

    @property
    def numbers(self) -> range:
        """The months as zero-based offsets from January of year 0."""
        return range(
            self.first[0] * 12 + self.first[1] - 1, self.last[0] * 12 + self.last[1]
        )

    def __iter__(self) -> Iterator[Month]:
        return ((offset // 12, offset % 12 + 1) for offset in self.numbers)

    def covers(self) -> Column:
        """Return a range filter on ``feed_year`` and ``feed_month`` that Spark can push down."""
        year, month = map(F.col, MONTH_COLUMNS)
        return (
            year.between(self.first[0], self.last[0])
            & ((year > self.first[0]) | (month >= self.first[1]))
            & ((year < self.last[0]) | (month <= self.last[1]))
        )


def in_months(months: Iterable[Month]) -> Column:
    """Return a filter on ``feed_year`` and ``feed_month`` for possibly non-contiguous months."""
    month_keys = [year * 100 + month for year, month in months]
    return (F.col("feed_year") * 100 + F.col("feed_month")).isin(month_keys)


def month_range(
    spark: SparkSession, months: Months, base_url: str = FEED_BASE_URL
) -> DataFrame:
    """Return one row per month, with the file name and URL of its feed."""
    offsets = months.numbers
    file_name = F.format_string(FEED_FILE_NAME, *MONTH_COLUMNS)
    return (
        spark.range(offsets.start, offsets.start + len(offsets), numPartitions=1)
        .select(
            F.floor(F.col("id") / 12).cast("int").alias("feed_year"),
            (F.col("id") % 12 + 1).cast("int").alias("feed_month"),
        )
        .withColumn("file_name", file_name)
        .withColumn("url", F.concat(F.lit(f"{base_url.rstrip('/')}/"), "file_name"))
    )


def get_landed_months(feeds_df: DataFrame) -> Months:
    """Return the range from the earliest to the latest feed month, empty if there are no feeds."""
    month = F.struct(*MONTH_COLUMNS)
    first, last = feeds_df.agg(F.min(month), F.max(month)).first()
    return Months(tuple(first), tuple(last)) if first else Months.of_years(1, 0)
