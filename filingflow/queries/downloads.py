"""Queries on the request log from previous download runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.operators import downloads
from filingflow.queries.inputs import Inputs


def download_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each URL's outcome (max 3 attempts, 10s timeout) to identify URLs to refetch."""
    return downloads.download_outcomes(Inputs(spark, folder).table("request_log"))


def redirect_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each redirect chain to its final URL so later runs can fetch it directly."""
    return downloads.redirect_chains(Inputs(spark, folder).table("request_log"))
