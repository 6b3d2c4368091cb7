"""Relationships between companies (by shared names) and between filings (by links)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.functions import markup
from filingflow.functions.text import terms
from filingflow.operators.graphs import connected_components
from filingflow.operators.keyed import attach
from filingflow.operators.reach import reach
from filingflow.storage.scratch import materialize


def find_company_families(names: DataFrame) -> DataFrame:
    """Group companies transitively connected by shared names, such as predecessors and successors.

    Name matching ignores case and spacing. A family is identified by its smallest ``cik``. Each
    company gets an edge to the smallest ``cik`` sharing its name, rather than to every such company.
    """
    normalized = names.select(
        "cik", F.array_join(terms(F.lower("company_name")), " ").alias("name")
    )
    shared_names = (
        normalized.filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.min("cik").alias("target"), F.max("cik").alias("largest"))
        .filter(F.col("target") != F.col("largest"))
    )
    edges = (
        attach(normalized, shared_names, ["name"])
        .select(F.col("cik").alias("source"), "target")
        .distinct()
    )
    components = connected_components(edges).toDF("cik", "family_cik")
    family_sizes = components.groupBy("family_cik").agg(
        (F.count("*") + 1).alias("family_size")
    )
    members = (
        names.select("cik")
        .distinct()
        .join(components, "cik", "left")
        .withColumn("family_cik", F.coalesce("family_cik", "cik"))
    )
    return attach(members, family_sizes, ["family_cik"], "left").fillna(
        {"family_size": 1}
    )


def compute_document_reach(documents: DataFrame) -> DataFrame:
    """Count the other documents that each document links to, directly and transitively.

    A link resolves to every document with its URL, and is dead if there is none.
    """
    extracted_links = markup.links(markup.strip_hidden_markup("html"))
    outgoing_links = documents.select(
        "filing_id", "url", F.explode_outer(extracted_links).alias("target")
    )
    doc_counts = documents.groupBy(F.col("url").alias("target")).agg(
        F.count("*").alias("copies")
    )
    target = F.col("target")
    is_live = F.isnotnull("copies")
    pages = materialize(
        attach(outgoing_links, doc_counts, ["target"], "left")
        .groupBy("filing_id", "url")
        .agg(
            F.collect_list(F.when(is_live, target)).alias("links"),
            F.sum(F.col("copies") - (target == F.col("url")).cast("int")).alias(
                "direct_refs"
            ),
            F.count(F.when(~is_live, target)).alias("dead_links"),
        )
    )
    reachability = reach(pages.select("filing_id", "url", "links"))
    return pages.drop("url", "links").join(reachability, "filing_id", "left").fillna(0)
