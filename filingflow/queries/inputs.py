"""Input tables and derived DataFrames shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.operators.amounts import latest_amounts, reported_amounts
from filingflow.operators.contexts import filing_contexts
from filingflow.operators.filings import get_current_filings
from filingflow.operators.mirror import Downloads, build_archive_targets, route_items
from filingflow.operators.statements import (
    build_annual_statements,
    compute_quarterly_revenues,
)
from filingflow.sources.feeds import parse_feed_items
from filingflow.sources.months import Months
from filingflow.sources.tables import read_for_parsing, read_table

# Year range used by the built-in range queries. The underlying jobs accept any range.
REPORTING_YEARS = Months.of_years(2018, 2019)

# Number of incremental loads the built-in queries use to populate an upserted table.
NUM_LOADS = 3


class Inputs:
    """Reader for a folder of input tables and the DataFrames derived from them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        """Read an input table as stored."""
        return read_table(self._spark, self._folder, name)

    def to_parse(self, name: str) -> DataFrame:
        """Read a table of documents or archives, partitioned for parallel parsing."""
        return read_for_parsing(self._spark, self._folder, name)

    def items(self) -> DataFrame:
        """Parse the items of all feed documents."""
        return parse_feed_items(self.to_parse("feeds"))

    def targets(self) -> DataFrame:
        """Return the target path in the mirror for each item's archive."""
        return build_archive_targets(route_items(self.items()))

    def downloads(self) -> Downloads:
        """Return the downloaded archives and loose files."""
        return Downloads(self.table("archives"), self.table("single_files"))

    def searches(self, kind: str) -> DataFrame:
        """Return searches of the given kind: company ``name`` or document ``text``."""
        return self.table("searches").filter(F.col("search_kind") == kind)

    def filings(self) -> DataFrame:
        """Return the current version of each filing."""
        return get_current_filings(self.table("listings"))

    def elements(self) -> DataFrame:
        """Return the raw elements of all XBRL instances."""
        return self.table("xbrl_elements")

    def contexts(self) -> DataFrame:
        """Return the XBRL contexts with typed periods."""
        return filing_contexts(self.table("xbrl_contexts"))

    def reports(self) -> DataFrame:
        """Return the company-level amounts reported in each filing."""
        return reported_amounts(self.elements(), self.contexts(), self.filings())

    def statements(self) -> DataFrame:
        """Return key financial figures per company and fiscal year."""
        return build_annual_statements(latest_amounts(self.reports()))

    def quarters(self) -> DataFrame:
        """Return revenue per company and quarter."""
        return compute_quarterly_revenues(latest_amounts(self.reports()))

    def concept_evidence(self) -> tuple[DataFrame, ...]:
        """Return the concept mapping inputs: elements, labels, reviews and standard concepts."""
        table_names = (
            "xbrl_elements",
            "concept_labels",
            "concept_reviews",
            "standard_concepts",
        )
        return tuple(map(self.table, table_names))
