"""Run a corpus operator with default settings on the tables in a directory."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from filingflow.llm import queries
from filingflow.session import build_session, apply_default_settings

JOBS = {
    query.__name__: query
    for query in (
        queries.archived_pages,
        queries.page_texts,
        queries.quality_scores,
        queries.deduplicated_lines,
        queries.deduplicated_substrings,
        queries.jaccard_components,
        queries.contaminated_documents,
        queries.document_fingerprints,
        queries.formatted_chats,
        queries.mixed_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its output as Parquet."""
    parser = ArgumentParser(prog="filingflow.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    spark = apply_default_settings(SparkSession.getActiveSession() or build_session())
    JOBS[options.job](spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
