"""Tests for the scan and shuffle volume of the amount jobs, measured with Spark stage metrics."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from filingflow.operators.amounts import latest_amounts, reported_amounts
from filingflow.operators.tie_out import tie_out
from filingflow.plans.latest_amounts import LatestAmountsTable
from filingflow.session import configured
from filingflow.storage.scratch import materialize
from tests.comparing import rows
from tests.counters import count_scanned_rows, count_shuffled_rows

FILINGS, FACTS = 20, 4000


@pytest.fixture
def reports(spark):
    """Yield amounts for ten companies that report the same items in filings 0-9 and 10-19."""
    elements = spark.range(FACTS).selectExpr(
        f"string(id % {FILINGS}) AS filing_id",
        "int(id) AS pos",
        f"concat('acme:Item', id DIV {FILINGS}) AS elem_name",
        "'END' AS context_ref",
        "'usd' AS unit_ref",
        "string(id) AS elem_text",
    )
    contexts = spark.range(FILINGS).selectExpr(
        "string(id) AS filing_id",
        "'END' AS context_id",
        "'instant' AS period_kind",
        "make_date(2017, id % 10 + 1, 28) AS period_date",
        "period_date AS context_end",
        "0 AS dim_count",
    )
    filings = spark.range(FILINGS).selectExpr(
        "string(id) AS filing_id",
        "string(id % 10) AS cik",
        "'10-K' AS form_type",
        "make_date(2018, 1, id + 1) AS filed",
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield reported_amounts(*map(materialize, (elements, contexts, filings)))


def test_reported_amounts_shuffles_facts_once(spark, reports):
    assert FACTS <= count_shuffled_rows(spark, reports.collect) < 1.2 * FACTS


@pytest.mark.parametrize("documents", [FILINGS, FILINGS // 4])
def test_tie_out_shuffles_facts_once_for_matching_filings_only(
    spark, reports, documents
):
    cells = spark.range(documents).selectExpr(
        "string(id) AS filing_id", f"CAST(id + {FILINGS} AS decimal(38,6)) AS amount"
    )
    actual = []
    shuffled = count_shuffled_rows(
        spark, lambda: actual.extend(tie_out(cells, reports).collect())
    )
    assert [row.status for row in actual] == ["tied"] * documents
    assert shuffled < 1.3 * FACTS * documents / FILINGS


def test_tie_out_sorts_reports_and_cells_by_magnitude_once_each(
    spark, reports, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(
        "filingflow.operators.tie_out.materialize", explain_and_materialize
    )
    tie_out(
        spark.sql("SELECT '1' AS filing_id, CAST(1 AS decimal(38,6)) AS amount"),
        reports,
    )
    assert len(re.findall(r"Sort \[filing_id[^,\]]*,", capsys.readouterr().out)) == 2


def test_amounts_merge_shuffles_existing_and_new_rows_once(spark, reports, tmp_path):
    reports, latest = materialize(reports), LatestAmountsTable(spark, str(tmp_path))
    latest.merge(reports.filter("int(filing_id) < 10"))
    shuffled = count_shuffled_rows(
        spark, lambda: latest.merge(reports.filter("int(filing_id) >= 10"))
    )
    assert FACTS <= shuffled < 1.2 * FACTS
    assert rows(latest.read()) == rows(latest_amounts(reports))


def test_amounts_merge_scans_rows_only_to_count_and_merge(spark, reports, tmp_path):
    reports = materialize(reports)
    latest = LatestAmountsTable(spark, str(tmp_path))
    latest.merge(reports.filter("int(filing_id) < 10"))
    batch = materialize(reports.filter("int(filing_id) >= 10"))
    assert count_scanned_rows(spark, lambda: latest.merge(batch)) < 2.2 * FACTS
    assert rows(latest.read()) == rows(latest_amounts(reports))


def test_amounts_merge_distributes_skewed_month_across_cores(spark, reports, tmp_path):
    latest = LatestAmountsTable(spark, str(tmp_path))
    latest.merge(reports.withColumn("period_end", F.lit(date(2017, 12, 31))))
    files = latest.read().groupBy(F.input_file_name()).count().collect()
    assert (
        max(file["count"] for file in files)
        < 2 * FACTS / spark.sparkContext.defaultParallelism
    )
