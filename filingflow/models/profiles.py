"""Cluster companies into peer groups by size, asset turnover and debt ratio."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions.numbers import AMOUNT_TYPE, ratio
from filingflow.operators.keyed import attach, latest_per_key
from filingflow.operators.ordered import compute_value_ranks
from filingflow.storage.scratch import materialize

FEATURE_COLUMNS = ["size_rank", "turnover_rank", "debt_rank"]

# Maximum number of k-means attempts. A run occasionally leaves a cluster empty and is retried.
_KMEANS_RUNS = 5


def cluster_filers(
    statements: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster companies with k-means and compute each one's ``distance`` from its centroid.

    Features come from each company's latest complete annual statement. They are percentile ranks
    rather than amounts, so that a few outliers or data entry errors do not form their own clusters.
    """
    features = materialize(_compute_percentile_ranks(statements))
    if features.isEmpty():
        return features.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    vectors = features.withColumn(
        "features", array_to_vector(F.array(*FEATURE_COLUMNS))
    )
    kmeans = KMeans(k=num_clusters, maxIter=50, tol=2e-3, predictionCol="cluster_id")
    for attempt in range(_KMEANS_RUNS):
        model = kmeans.setSeed(seed + attempt).fit(vectors)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    assignments = model.transform(vectors)
    centroids = assignments.groupBy("cluster_id").agg(
        *(F.avg(c).alias(f"mean_{c}") for c in FEATURE_COLUMNS)
    )
    distance = F.sqrt(
        sum(F.pow(F.col(c) - F.col(f"mean_{c}"), 2) for c in FEATURE_COLUMNS)
    )
    return attach(assignments, centroids, ["cluster_id"]).select(
        "cik", *FEATURE_COLUMNS, "cluster_id", distance.alias("distance")
    )


def _compute_percentile_ranks(statements: DataFrame) -> DataFrame:
    """Return, per company and feature, the fraction of companies with a strictly smaller value."""

    def to_sort_key(quotient: Column, amount: Column) -> Column:
        """Use a common type so that all features are ranked at once and amounts stay exact."""
        return F.struct(
            quotient.alias("quotient"), amount.cast(AMOUNT_TYPE).alias("amount")
        )

    complete = statements.filter(F.col("assets") > 0).dropna(
        subset=["revenues", "liabilities"]
    )
    sort_keys = F.array(
        to_sort_key(F.lit(0.0), F.col("assets")),
        to_sort_key(ratio("revenues", "assets"), F.lit(0)),
        to_sort_key(ratio("liabilities", "assets"), F.lit(0)),
    )
    latest = latest_per_key(complete, ["cik"], ["period_end"])
    unpivoted = materialize(
        latest.select("cik", F.posexplode(sort_keys).alias("axis", "value"))
    )
    percentile_rank = F.col("below") / F.col("total")
    return (
        attach(
            unpivoted,
            compute_value_ranks(unpivoted, ["axis"], "value"),
            ["axis", "value"],
        )
        .groupBy("cik")
        .agg(
            *(
                F.max(F.when(F.col("axis") == i, percentile_rank)).alias(c)
                for i, c in enumerate(FEATURE_COLUMNS)
            )
        )
    )
