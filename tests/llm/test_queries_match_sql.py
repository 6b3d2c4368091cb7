"""Compare corpus queries with reference SQL on 1,000 documents with duplicates and quotations."""

from __future__ import annotations

import pytest

from filingflow.llm import queries, queries_sql
from tests.builders import make_df
from tests.comparing import assert_matches_sql
from tests.llm.corpus import PAGES_SCHEMA


@pytest.fixture
def corpus(data_root):
    return str(data_root / "sf0.01")


def test_deduplicated_lines(spark, corpus):
    result = queries.deduplicated_lines(spark, corpus).drop("repeated_runs").toArrow()
    assert any(result["n_lines_removed"].to_pylist())
    assert_matches_sql(result, queries_sql.DEDUPLICATED_LINES, corpus)


def test_contaminated_documents(spark, corpus):
    result = queries.contaminated_documents(spark, corpus).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_matches_sql(result, queries_sql.CONTAMINATED_DOCUMENTS, corpus)


def test_jaccard_components(spark, corpus):
    result = queries.jaccard_components(spark, corpus).toArrow()
    assert max(result["component_size"].to_pylist()) > 1
    assert_matches_sql(result, queries_sql.JACCARD_COMPONENTS, corpus)


def test_archived_pages(spark, corpus, tmp_path):
    records = [
        (n, None, html) for n, html in enumerate(["é", None, "", "é", "<p>", "é"])
    ]
    make_df(spark, PAGES_SCHEMA, records).write.parquet(str(tmp_path / "pages.parquet"))
    for input_dir in (corpus, str(tmp_path)):
        result = queries.archived_pages(spark, input_dir)
        assert_matches_sql(result, queries_sql.ARCHIVED_PAGES, input_dir)
