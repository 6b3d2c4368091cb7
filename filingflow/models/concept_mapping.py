"""Map company-specific concepts to standard concepts so that custom facts can be compared.

Companies rarely use standard terminology, so the model learns from analyst-reviewed concepts which
features (unigrams and bigrams from a concept's name and labels, stored in ``cues``) are associated
with which standard label tokens, e.g. "owed for" with "obligation". Standard concept definitions
provide additional training examples. A match requires evidence for every token of its label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions.concepts import (
    PUBLIC_TAXONOMIES,
    is_custom,
    local_name,
    prefix,
)
from filingflow.operators.keyed import attach, latest_per_key
from filingflow.storage.scratch import materialize

# Minimum score that every token of a standard concept needs for a confident match or a guess.
CONFIDENT, GUESS = 0.6, 0.4

_COMPANY_CONCEPT_KEY = ["cik", "concept_key"]
_WORD = r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})|\p{Lo}+"


def map_concepts(
    elements: DataFrame, labels: DataFrame, reviews: DataFrame, standard: DataFrame
) -> DataFrame:
    """Return one row per company and reported ``custom_concept``, with a mapping ``status``:

    - ``reviewed``: the latest analyst review applies, even if it assigns no standard concept;
    - ``confident`` or ``guess``: the model matched a ``standard_concept`` with a ``confidence``;
    - ``no_match``: no standard concept matches.

    ``facts`` is the concept's fact count. Names are compared case-insensitively.
    """
    concepts = materialize(_build_concept_features(elements, labels))
    vocabulary = materialize(_build_vocabulary(standard))
    latest_reviews = get_latest_reviews(reviews)
    examples = concepts.join(latest_reviews, _COMPANY_CONCEPT_KEY).select(
        "cues", "standard_concept"
    )
    associations = materialize(_fit_associations(examples, vocabulary))
    matches = _find_best_matches(
        concepts.join(latest_reviews, _COMPANY_CONCEPT_KEY, "left_anti"),
        associations,
        vocabulary,
    )
    match_status = F.when(F.col("confidence") >= CONFIDENT, "confident").otherwise(
        "guess"
    )
    mappings = latest_reviews.withColumn("status", F.lit("reviewed")).unionByName(
        matches.withColumn("status", match_status), allowMissingColumns=True
    )
    return (
        concepts.join(mappings, _COMPANY_CONCEPT_KEY, "left")
        .fillna({"status": "no_match"})
        .select(
            "cik", "custom_concept", "standard_concept", "status", "confidence", "facts"
        )
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the ``standard_concept`` from each concept's latest review, or null if unmapped."""
    keyed = reviews.withColumn("concept_key", F.lower("concept"))
    latest = latest_per_key(keyed, _COMPANY_CONCEPT_KEY, ["reviewed_at", "review_id"])
    return latest.select(*_COMPANY_CONCEPT_KEY, "standard_concept")


def held_out_agreement(
    elements: DataFrame, labels: DataFrame, reviews: DataFrame, standard: DataFrame
) -> DataFrame:
    """Return the count of held-out ``concepts`` and their agreement rate (``agree``) by ``status``.

    Reviews for a fifth of the companies are held out from training and used as ground truth.
    """
    is_held_out = F.pmod(F.xxhash64("cik"), F.lit(5)) == 0
    mapped = map_concepts(elements, labels, reviews.filter(~is_held_out), standard)
    ground_truth = get_latest_reviews(reviews.filter(is_held_out)).toDF(
        *_COMPANY_CONCEPT_KEY, "judged"
    )
    agreement_rate = F.avg(F.equal_null("standard_concept", "judged").cast("double"))
    return (
        mapped.withColumn("concept_key", F.lower("custom_concept"))
        .join(ground_truth, _COMPANY_CONCEPT_KEY)
        .groupBy("status")
        .agg(F.count("*").alias("concepts"), agreement_rate.alias("agree"))
    )


def _tokenize(text: Column) -> Column:
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0)
    return F.transform(tokens, lambda token: F.lower(token))


def _extract_features(texts: Column, name_col: str) -> Column:
    """Return the distinct unigrams and bigrams of an array of texts, plus concept name tokens.

    Companies use the same name for different things, so name tokens are separate features.
    """

    def with_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda token, i: F.concat(token, F.lit(" "), F.get(tokens, i + 1))
        )
        return F.concat(tokens, F.array_compact(bigrams))

    name_features = F.transform(
        _tokenize(local_name(name_col)), lambda token: F.concat(F.lit("name:"), token)
    )
    return F.array_union(
        F.flatten(F.transform(F.transform(texts, _tokenize), with_bigrams)),
        name_features,
    )


def _build_concept_features(elements: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each company's custom concepts with their fact counts and features."""
    is_company_specific = is_custom("elem_name") & ~prefix("elem_name").isin(
        *PUBLIC_TAXONOMIES
    )
    fact_counts = (
        elements.filter(F.col("context_ref").isNotNull() & is_company_specific)
        .groupBy("cik", F.lower("elem_name").alias("concept_key"))
        .agg(
            F.max("elem_name").alias("custom_concept"),
            F.count_distinct("filing_id", "pos").alias("facts"),
        )
    )
    label_texts = labels.groupBy("cik", F.lower("concept").alias("concept_key")).agg(
        F.collect_set("label_text").alias("labels")
    )
    features = _extract_features(F.coalesce("labels", F.array()), "custom_concept")
    return (
        fact_counts.join(label_texts, _COMPANY_CONCEPT_KEY, "left")
        .withColumn("cues", features)
        .drop("labels")
    )


def _build_vocabulary(standard: DataFrame) -> DataFrame:
    label = F.coalesce("label_text", local_name("standard_concept"))
    return standard.select(
        "standard_concept",
        F.array_distinct(_tokenize(label)).alias("words"),
        _extract_features(
            F.array(label, F.col("definition")), "standard_concept"
        ).alias("cues"),
    )


def _fit_associations(examples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the standard tokens associated with each feature, scored by co-occurrence rate.

    Examples without a standard concept are negatives for every token. The denominator is smoothed
    by adding one, so a feature seen only once can never produce a confident match.
    """
    occurrences = (
        examples.unionByName(vocabulary.drop("words"))
        .transform(attach, vocabulary.drop("cues"), ["standard_concept"], "left")
        .select(F.explode("cues").alias("cue"), "words")
    )
    cooccurrences = (
        occurrences.select("cue", F.explode("words").alias("word"))
        .groupBy("cue", "word")
        .count()
    )
    feature_counts = occurrences.groupBy("cue").agg(F.count("*").alias("examples"))
    return (
        attach(cooccurrences, feature_counts, ["cue"])
        .withColumn("share", F.col("count") / (F.col("examples") + 1))
        .filter(F.col("share") >= GUESS)
        .groupBy("cue")
        .agg(F.collect_list(F.struct("word", "share")).alias("meanings"))
    )


def _find_best_matches(
    concepts: DataFrame, associations: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Select the highest-scoring standard concept among those with evidence for every token.

    Both joins look up one row per key, with a size bounded by the standard vocabulary, so a
    frequent feature or token is an ordinary skewed key that Spark can split.
    """
    token_scores = (
        attach(
            concepts.select(*_COMPANY_CONCEPT_KEY, F.explode("cues").alias("cue")),
            associations,
            ["cue"],
        )
        .select(*_COMPANY_CONCEPT_KEY, F.inline("meanings"))
        .groupBy(*_COMPANY_CONCEPT_KEY, "word")
        .agg(F.max("share").alias("share"))
        .groupBy(*_COMPANY_CONCEPT_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias(
                "evidence"
            )
        )
        .withColumn("word", F.explode(F.map_keys("evidence")))
    )
    by_first_token = vocabulary.groupBy(F.get("words", 0).alias("word")).agg(
        F.collect_list(F.struct("standard_concept", "words")).alias("candidates")
    )
    scores = F.col("shares")
    log_sum = F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + F.log(score))
    candidates = (
        attach(token_scores, by_first_token, ["word"])
        .select(*_COMPANY_CONCEPT_KEY, "evidence", F.inline("candidates"))
        .withColumn(
            "shares", F.transform("words", lambda token: F.col("evidence")[token])
        )
        .filter(F.forall(scores, lambda score: score.isNotNull()))
        .withColumns(
            {"fit": log_sum / F.size(scores), "confidence": F.array_min(scores)}
        )
        .select(*_COMPANY_CONCEPT_KEY, "standard_concept", "fit", "confidence")
    )
    return latest_per_key(
        candidates, _COMPANY_CONCEPT_KEY, ["fit", "standard_concept"]
    ).drop("fit")
