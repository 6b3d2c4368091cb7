"""Pipeline tests on a corpus with injected defects. The corrupted texts are synthetic."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from filingflow.llm import queries
from filingflow.llm.tables import DOCUMENT_COLUMNS, read_corpus
from filingflow.storage.scratch import materialize
from tests.builders import make_df
from tests.comparing import rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_chat import CONVERSATIONS_SCHEMA
from tests.llm.test_decontamination import BENCHMARK_SCHEMA
from tests.llm.test_quality import LABELS_SCHEMA, junk

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "pages": PAGES_SCHEMA,
    "conversations": CONVERSATIONS_SCHEMA,
}
CLEAN, JUNK = range(100), range(100, 130)
COPY, QUOTING, NEAR_COPY, LEAK, BLANK, NULL, VERY_LONG = range(200, 207)


def write_corpus(spark, data_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        make_df(spark, schema, tables.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and each stage's output, adding conflicting columns before every stage."""
    rng = Random(1)
    texts = {n: "\n".join(prose(rng, 120) for _ in range(1 + n % 3)) for n in CLEAN}
    texts |= {n: junk(rng, 100) for n in JUNK}
    benchmark_text = prose(rng, 24)
    texts |= {
        COPY: texts[1],
        QUOTING: f"{prose(rng, 80)}\n{texts[2]}",
        NEAR_COPY: f"{texts[3]} Kalum.",
        LEAK: f"{prose(rng, 80)} {benchmark_text}",
        BLANK: "",
        NULL: None,
        VERY_LONG: "\n".join(prose(rng, 120) for _ in range(1000)),
        None: prose(rng, 120),
    }
    sources = ["large"] * 8 + ["small", None]
    docs = [
        (n, t, None, sources[(n or 0) % 10], t and len(t) or 0)
        for n, t in texts.items()
    ]
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[*docs, docs[4]],
        labels=[(n, int(n in CLEAN)) for n in (*CLEAN, *JUNK)],
        benchmark=[(1, benchmark_text)],
    )
    results = {"input": read_corpus(spark, data_dir, "documents")}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage(spark, with_conflicting_columns([*results.values()][-1]), data_dir)
        )
    return results


def test_each_stage_drops_exactly_the_expected_documents(stages):
    ids = [{doc_id for (doc_id,) in rows(df, "doc_id")} for df in stages.values()]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:-1])]
    assert dropped_ids == [{*JUNK, BLANK, NULL}, {COPY}, {NEAR_COPY}, {LEAK}]
    assert all(df.dtypes == stages["input"].dtypes for df in [*stages.values()][:-1])


def test_line_dedup_removes_quoted_lines_and_updates_n_chars(stages):
    records = rows(stages["line_dedup"], "doc_id", "text", "n_chars")
    assert all(len(text) == n_chars for _, text, n_chars in records)
    assert [
        text.count("\n") for doc_id, text, _ in records if doc_id in (2, QUOTING)
    ] == [2, 0]


def test_near_duplicates_stage_deduplicates_identical_rows(stages):
    assert stages["line_dedup"].filter("doc_id = 4").count() == 2
    assert stages["near_duplicates"].filter("doc_id = 4").count() == 1


def test_mixing_upsamples_only_small_sources(stages):
    mixed_df = stages["mixing"]
    assert mixed_df.columns[:5] == list(DOCUMENT_COLUMNS)
    epochs = dict(rows(mixed_df.groupBy("source").max("epoch")))
    assert epochs["large"] == 0 < min(epochs["small"], epochs[None])


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.formatted_chats,
        queries.archived_pages,
        queries.page_texts,
        queries.deduplicated_substrings,
        queries.jaccard_components,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_preserve_null_and_blank_rows(
    spark, empty_folder, name, stage
):
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(None,), (1, None), (2, ""), (3, ""), (4, " \n")]
    )
    assert rows(stage(spark, docs_df, empty_folder), *DOCUMENT_COLUMNS) == rows(docs_df)


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    make_df(spark, DOCUMENTS_SCHEMA, [(1, "a"), (2, "b")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    input_counts = []

    def flaky_stage(spark, docs_df, data_dir):
        input_counts.append(docs_df.count())
        return docs_df.filter(
            "doc_id = 1" if len(input_counts) != 2 else "raise_error('stopped') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", flaky_stage), ("two", flaky_stage)]
    )
    args = spark, str(tmp_path), str(tmp_path / "output")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(*args)
    assert rows(corpus_pipeline.run_with_checkpoints(*args), "doc_id") == [(1,)]
    assert input_counts == [2, 1, 1]
    assert sorted(path.name for path in (tmp_path / "output").iterdir()) == [
        "one",
        "two",
    ]
