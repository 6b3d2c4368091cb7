"""Derive per-URL outcomes and redirect chains from the request log of earlier download runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.operators.graphs import resolve_pointer_chains
from filingflow.operators.keyed import attach, latest_per_key
from filingflow.sources.fetch import FetchPolicy

REQUEST_ORDER = ["requested_at", "request_id"]


def classify_request(policy: FetchPolicy = FetchPolicy()) -> Column:
    """Classify a request as ``timeout``, ``url_error``, ``ok``, ``redirect`` or ``http_error``."""
    return (
        F.when(F.col("elapsed_ms") > policy.timeout * 1000, "timeout")
        .when(F.col("http_code").isNull(), "url_error")
        .when(_is_success(), "ok")
        .when(_is_redirect(), "redirect")
        .otherwise("http_error")
    )


def download_outcomes(
    requests: DataFrame, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Return each URL's outcome within the retry limit, and whether it ``recovered`` afterwards.

    Each task applies the per-URL attempt limit before the shuffle, which bounds skew.
    """
    succeeded = F.col("status").isin("ok", "redirect")
    classified = requests.select(
        "url", *REQUEST_ORDER, "http_code", classify_request(policy).alias("status")
    )
    attempt_no = F.row_number().over(Window.partitionBy("url").orderBy(*REQUEST_ORDER))
    outcome = F.struct("attempts", "status", "http_code")
    outcomes = (
        classified.distinct()
        .withColumn("attempts", attempt_no)
        .filter(F.col("attempts") <= policy.attempts)
        .groupBy("url")
        .agg(
            F.coalesce(F.min(F.when(succeeded, outcome)), F.max(outcome)).alias(
                "outcome"
            )
        )
        .select("url", "outcome.status", "outcome.attempts", "outcome.http_code")
    )
    success_by_url = classified.groupBy("url").agg(
        F.bool_or(succeeded).alias("recovered")
    )
    return outcomes.join(success_by_url, "url").withColumn(
        "recovered", F.col("recovered") & ~succeeded
    )


def redirect_chains(requests: DataFrame) -> DataFrame:
    """Resolve each redirecting URL to its final URL, using the latest request per URL.

    ``outcome`` is ``ok`` or ``failed`` depending on the final URL's request, ``unknown`` if that
    URL was never requested, and ``loop`` if the chain enters a cycle.
    """
    latest_requests = latest_per_key(
        requests.drop("elapsed_ms"), ["url"], REQUEST_ORDER
    )
    redirects = latest_requests.filter(_is_redirect()).select(
        F.col("url").alias("source"), F.col("redirect_url").alias("target")
    )
    target_outcomes = latest_requests.select(
        F.col("url").alias("target"),
        F.when(_is_success(), "ok").otherwise("failed").alias("outcome"),
    )
    fallback_outcome = F.when(F.col("target").isNull(), "loop").otherwise("unknown")
    return attach(
        resolve_pointer_chains(redirects), target_outcomes, ["target"], "left"
    ).select(
        F.col("source").alias("url"),
        F.col("target").alias("final_url"),
        F.col("hops").cast("int"),
        F.coalesce("outcome", fallback_outcome).alias("outcome"),
    )


def _is_success() -> Column:
    return F.col("http_code").between(200, 299)


def _is_redirect() -> Column:
    return F.col("http_code").between(300, 399) & F.col("redirect_url").isNotNull()
