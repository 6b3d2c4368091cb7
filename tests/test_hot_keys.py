"""Data skew tests: a hot key with a third of all rows is split across tasks with exact results."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from filingflow.operators.keyed import attach, prefilter_groups
from filingflow.operators.ordered import (
    compute_value_ranks,
    with_lag_and_lead,
    with_running_total,
)
from filingflow.operators.slices import split_into_slices
from filingflow.queries import filings, financials, lookups, lookups_sql
from filingflow.session import configured
from tests.builders import listing, write_table
from tests.comparing import assert_matches_sql, rows
from tests.test_queries_match_sql import REFERENCE_SQL

NUM_ROWS = 6000

# Make Spark shuffle and split small tables as it would large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    with configured(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 100).when(row_id % 50 != 1, row_id % 401)
    value = F.when(row_id % 7 != 0, row_id % 13)
    return spark.range(NUM_ROWS, numPartitions=8).withColumns(
        {"key": key, "value": value, "order": F.md5(row_id.cast("string"))}
    )


def get_max_rows_per_task(df):
    tagged_rows = df.withColumn("task", F.spark_partition_id()).collect()
    return max(Counter(row.task for row in tagged_rows).values())


def test_lag_and_lead_match_native_window(skewed):
    window = Window.partitionBy("key").orderBy("order")
    expected = skewed.withColumns(
        {
            "previous": F.lag(F.struct("value")).over(window),
            "following": F.lead(F.struct("id")).over(window),
        }
    )
    result = with_lag_and_lead(skewed, ["key"], ["order"], ["value"], ["id"])
    assert sorted(result.collect()) == sorted(expected.collect())
    assert get_max_rows_per_task(result) < NUM_ROWS / 4


@pytest.mark.parametrize("key", [["key"], []])
def test_running_totals_match_native_window(skewed, key):
    window = Window.partitionBy(*key)
    weight = F.col("id") % 3
    expected = skewed.withColumns(
        {
            "running": F.sum(weight).over(window.orderBy("order")),
            "total": F.sum(weight).over(window),
        }
    )
    result = with_running_total(skewed, key, ["order"], weight)
    assert rows(result) == rows(expected)
    assert get_max_rows_per_task(result) < NUM_ROWS / 4


def test_running_totals_shuffle_materialized_blocks_once(skewed, capsys):
    with_running_total(skewed, ["key"], ["order"], F.lit(1)).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("value#" in columns for columns in exchange_inputs) == 1


def test_value_ranks_match_native_window(skewed):
    num_below = F.rank().over(Window.partitionBy("key").orderBy("value")) - 1
    expected = (
        skewed.dropna(subset=["value"]).select("key", "value", num_below).distinct()
    )
    assert rows(
        compute_value_ranks(skewed, ["key"], "value"), "key", "value", "below"
    ) == rows(expected)


def test_join_to_group_totals_splits_hot_key(skewed):
    totals = skewed.groupBy("key").count()
    baseline = skewed.join(totals, "key", "left")
    result = attach(skewed, totals, ["key"], "left")
    assert rows(result) == rows(baseline, *result.columns)
    assert get_max_rows_per_task(baseline) >= NUM_ROWS / 3
    assert get_max_rows_per_task(result) < NUM_ROWS / 8


def test_skewed_positions_produce_no_empty_slices(skewed):
    position = F.least(F.col("id"), F.lit(5))
    assert [part.count() for part in split_into_slices(skewed, position, 3)] == [
        2,
        2,
        NUM_ROWS - 4,
    ]


def test_prefilter_keeps_complete_groups(skewed):
    large_groups_df = prefilter_groups(skewed, ["key"], F.count("*") > 50)
    assert rows(large_groups_df) == rows(skewed.filter("key IS NULL OR key = 100"))


@pytest.mark.parametrize(
    "query",
    [
        filings.company_name_history,
        filings.amendment_links,
        financials.industry_peer_ranks,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_match_sql_when_groups_span_tasks(spark, awkward_folder, query):
    assert_matches_sql(
        query(spark, awkward_folder), REFERENCE_SQL[query], awkward_folder
    )


def test_browse_matches_sql_for_high_volume_filer(spark, tmp_path):
    days = [f"01/{day:02d}/2018" for day in range(1, 29)]
    write_table(
        tmp_path, "listings", [listing(n, filing_date=days[n % 28]) for n in range(400)]
    )
    lookup_requests = [
        {
            "lookup_id": n,
            "cik": "0000000007",
            "date_to": date(2018, 1, 1 + n % 30),
            "max_count": n,
        }
        for n in range(200)
    ]
    write_table(tmp_path, "lookups", lookup_requests)
    result = lookups.browse_company_filings(spark, str(tmp_path))
    assert_matches_sql(result, lookups_sql.BROWSE_COMPANY_FILINGS, str(tmp_path))
