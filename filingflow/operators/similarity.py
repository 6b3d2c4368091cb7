"""An exact set similarity join to find companies that file from the same template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.operators.concepts import select_custom_names
from filingflow.operators.keyed import attach
from filingflow.operators.ordered import with_running_total
from filingflow.sources.rowwise import get_task_count
from filingflow.storage.scratch import materialize

# Minimum Jaccard index (in percent) and set size for two companies to count as similar.
MIN_PERCENT_SHARED = 60
MIN_NAMES = 5

# Minimum number of names per hash bucket, used to derive a set's bucket count.
_NAMES_PER_BUCKET = 8

# Approximate number of right-side rows per tile in a skewed many-to-many join.
_TILE_ROWS = 256


def find_similar_filers(elements: DataFrame) -> DataFrame:
    """Find all company pairs with similar sets of custom concept names, with their Jaccard index.

    Identical sets are deduplicated before the search. Two sets are compared only if they share
    three of their rarest names. Every similar pair does, so there are no false negatives.
    """
    names = materialize(select_custom_names(elements, "cik").distinct())
    companies = materialize(_group_equal_sets(names))
    distinct_sets = companies.filter(F.col("cik") == F.col("set_id"))
    members = attach(names, distinct_sets, ["cik"]).select(
        "set_id", "size", "local_name"
    )
    self_pairs = distinct_sets.filter(F.col("copies") > 1).select(
        "set_id", "set_id", "size", F.lit(1.0)
    )
    similar_pairs = _verify_candidate_pairs(
        _find_candidate_pairs(_build_signatures(members)), members
    ).union(self_pairs)

    companies_a = companies.select(
        F.col("set_id").alias("set_a"), F.col("cik").alias("other_cik")
    )
    expanded = similar_pairs.join(companies_a, "set_a").join(
        distinct_sets.select("set_id", "copies"), "set_id"
    )
    return (
        _tiled_join(expanded, companies, "set_id", "cik")
        .filter(
            (F.col("set_a") != F.col("set_id")) | (F.col("cik") < F.col("other_cik"))
        )
        .select(
            F.least("cik", "other_cik").alias("cik_a"),
            F.greatest("cik", "other_cik").alias("cik_b"),
            "shared_names",
            "jaccard",
        )
    )


def _group_equal_sets(names: DataFrame) -> DataFrame:
    """Return each company's set ``size``, and the count and smallest cik of companies with that set."""
    set_hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "local_name")) for seed in (1, 2))
    fingerprints = (
        names.groupBy("cik")
        .agg(F.count("*").alias("size"), F.array(*set_hashes).alias("fingerprint"))
        .filter(F.col("size") >= MIN_NAMES)
    )
    equal_sets = fingerprints.groupBy("size", "fingerprint").agg(
        F.min("cik").alias("set_id"), F.count("*").alias("copies")
    )
    return attach(fingerprints, equal_sets, ["size", "fingerprint"]).drop("fingerprint")


def _build_signatures(members: DataFrame) -> DataFrame:
    """Build signatures from triples of rare names, such that any two similar sets share one.

    This is prefix filtering: with names ordered rarest first, the first k that two similar sets
    share fall within each set's first ``size - min_overlap + k``. Names are hashed into m buckets,
    where m grows with the smaller set, and k is 2m + 1, so some bucket must get three of them.
    Triples are formed only within a bucket, which holds about a dozen names regardless of set size.

    ``most_shared`` is an upper bound on a set's overlap with another, given that this triple is
    among their first k shared names.
    """

    def get_bucket_count(size: Column) -> Column:
        exponent = F.length(F.bin(F.floor(size / _NAMES_PER_BUCKET))) - 1
        return F.pow(2, exponent).cast("long")

    def get_max_overlap(rank: Column) -> Column:
        return size - rank + 2 * num_buckets + 1

    size, num_buckets = F.col("size"), F.col("lanes")
    min_overlap = F.ceil(size * MIN_PERCENT_SHARED / 100)
    name_frequencies = members.groupBy("local_name").agg(F.count("*").alias("users"))
    ranked = with_running_total(
        attach(members, name_frequencies, ["local_name"]),
        ["set_id"],
        ["users", "local_name"],
        F.lit(1),
    )
    bucket_counts = F.array_distinct(
        F.array(get_bucket_count(min_overlap), get_bucket_count(size))
    )
    ranked_name = F.struct(
        F.col("running").alias("place"), F.xxhash64("local_name").alias("digest")
    )
    return (
        ranked.withColumn("lanes", F.explode(bucket_counts))
        .filter(
            (get_max_overlap(F.col("running")) >= min_overlap) & (F.col("users") > 1)
        )
        .groupBy("set_id", "size", "lanes", F.pmod(F.hash("local_name"), num_buckets))
        .agg(F.collect_list(ranked_name).alias("names"))
        .withColumn("first", F.explode("names"))
        .withColumn("second", F.explode("names"))
        .filter(F.col("first.place") < F.col("second.place"))
        .withColumn("third", F.explode("names"))
        .filter(F.col("second.place") < F.col("third.place"))
        .select(
            "set_id",
            "size",
            get_max_overlap(F.col("third.place")).alias("most_shared"),
            F.xxhash64("lanes", "first.digest", "second.digest", "third.digest").alias(
                "signature"
            ),
        )
    )


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Find the distinct set pairs that share a signature whose overlap bound meets the threshold.

    The smaller set of a pair must share a higher fraction of its names than the larger, so few of
    its signatures qualify. This prunes the many pairs that have only boilerplate in common.
    """
    size, size_a = F.col("size"), F.col("size_a")
    can_be_smaller = _is_similar(F.col("most_shared"), 2 * size)
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(F.count_if(can_be_smaller).alias("copies"), F.count("*").alias("holders"))
        .filter((F.col("copies") > 0) & (F.col("holders") > 1))
    )
    signature_index = materialize(
        attach(signatures, shared_signatures.drop("holders"), ["signature"])
    )
    larger_sets = signature_index.withColumnsRenamed(
        {"set_id": "set_a", "size": "size_a", "most_shared": "most_shared_a"}
    )
    return (
        _tiled_join(
            larger_sets, signature_index.filter(can_be_smaller), "signature", "set_id"
        )
        .filter(
            (size_a > size) | ((size_a == size) & (F.col("set_a") > F.col("set_id")))
        )
        .withColumn("both_sizes", size + size_a)
        .filter(
            _is_similar(
                F.least("most_shared", "most_shared_a", size), F.col("both_sizes")
            )
        )
        .select("set_a", "set_id", "both_sizes")
        .distinct()
    )


def _verify_candidate_pairs(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count the shared names of each candidate pair and keep the pairs that meet the threshold."""
    names = members.select("set_id", "local_name")
    overlap = F.col("shared_names")
    union_size = F.col("both_sizes") - overlap
    return (
        attach(candidates, names.withColumnRenamed("set_id", "set_a"), ["set_a"])
        .join(names, ["set_id", "local_name"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_names"))
        .filter(_is_similar(overlap, F.col("both_sizes")))
        .select("set_a", "set_id", overlap, (overlap / union_size).alias("jaccard"))
    )


def _is_similar(overlap: Column, size_sum: Column) -> Column:
    return overlap * 100 >= (size_sum - overlap) * MIN_PERCENT_SHARED


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, row_id_col: str
) -> DataFrame:
    """Join on ``key``, salting skewed keys. ``copies`` is the number of ``right`` rows per key."""
    num_tiles = F.ceil(F.col("copies") / _TILE_ROWS)
    replicated_left = left.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted_right = right.withColumn(
        "tile", F.pmod(F.xxhash64(row_id_col), num_tiles)
    ).drop("copies")
    join_keys = [key, "tile"]
    num_partitions = get_task_count(left.sparkSession)
    return replicated_left.repartition(num_partitions, *join_keys).join(
        salted_right.repartition(num_partitions, *join_keys), join_keys
    )
