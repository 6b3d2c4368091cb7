"""Read and write the two headerless CSV exports: the filing index and company-specific facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.functions.numbers import is_number

INDEX_CSV_SCHEMA = {
    "companyname": "string",
    "formtype": "string",
    "filingdate": "date",
    "cik": "string",
    "period": "date",
    "id": "string",
}
FACT_CSV_SCHEMA = {
    "amendment_flag": "boolean",
    "company_name": "string",
    "doc_type": "string",
    "fiscal_year": "int",
    "period_date": "date",
    "period_end": "date",
    "symbol": "string",
    "value": "string",
    "xbrl": "string",
}

# Quotes are doubled as in RFC 4180; Spark's default backslash escaping corrupts backslashes.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fields may contain line breaks, so the files are not splittable. This limit keeps each one small.
_ROWS_PER_FILE = 1_000_000


def write_index(index_df: DataFrame, path: str) -> None:
    """Write the six index columns as CSV. Fails if ``path`` exists."""
    _write(index_df.select(*INDEX_CSV_SCHEMA), path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a filing index written by ``write_index``."""
    return _read(spark, path, INDEX_CSV_SCHEMA)


def write_facts(facts_df: DataFrame, path: str) -> None:
    """Write the nine fact columns, with numbers and text in ``value``. Fails if ``path`` exists.

    A number that overflows a double is written as ``1e999``, so that it reads back as a number.
    """
    numeric_text = F.replace(
        F.col("value").cast("string"), F.lit("Infinity"), F.lit("1e999")
    )
    _write(
        facts_df.withColumn("value", F.coalesce("value_text", numeric_text)).select(
            *FACT_CSV_SCHEMA
        ),
        path,
    )


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_facts``, with numbers in ``value`` and text in ``value_text``."""
    raw_value = F.col("value")
    return _read(spark, path, FACT_CSV_SCHEMA).select(
        "company_name",
        "doc_type",
        "fiscal_year",
        "period_date",
        "period_end",
        "symbol",
        "amendment_flag",
        "xbrl",
        F.when(is_number(raw_value), raw_value).cast("double").alias("value"),
        F.when(~is_number(raw_value), raw_value).alias("value_text"),
    )


def _write(df: DataFrame, path: str) -> None:
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.csv(path, **_CSV_OPTIONS)


def _read(spark: SparkSession, path: str, column_types: dict[str, str]) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return spark.read.csv(
        path, schema=schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
