"""Test streaming recovery from failures after a batch write but before its checkpoint commit."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from filingflow.cli import main
from filingflow.operators.catalog import PER_FILING_KEY
from filingflow.operators.mirror import Downloads
from filingflow.plans.catalog import Catalog
from filingflow.plans.mirror import Mirror
from filingflow.session import configured
from filingflow.streaming import alerts, arrivals, counters, ingest
from filingflow.streaming.running import read_landed, read_stream
from tests.builders import (
    HOST,
    archive,
    archive_url,
    time_at,
    make_document_row,
    fact,
    feed,
    item,
    listing,
    make_download_row,
    table,
    write_table,
)
from tests.comparing import rows


class StreamHarness:
    """Write input rows and run a streaming job, reusing one checkpoint across runs."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._folder = base_dir
        self._numbers = count()
        self.output = str(base_dir / "output")

    def stream(self, table_name):
        (self._folder / table_name).mkdir()
        return read_stream(self._spark, str(self._folder / table_name), table_name)

    def land(self, table_name, *records):
        write_table(
            self._folder / table_name / str(next(self._numbers)), table_name, records
        )

    def run(self, job):
        job(checkpoint=str(self._folder / "checkpoint")).awaitTermination()

    def run_and_kill(self, job):
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, write_batch):
            def write_then_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise RuntimeError("killed by the test")

            return original_foreach_batch(writer, write_then_fail)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="killed by the test"):
                self.run(job)

    def kill_then_resume(self, job, table_name, first_batch, second_batch):
        self.land(table_name, *first_batch)
        self.run_and_kill(job)
        self.land(table_name, *second_batch)
        self.run(job)


@pytest.fixture
def rehearsal(spark, tmp_path):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


def test_mirror_writes_exactly_once_and_retries_failed_downloads(spark, rehearsal):
    mirror = Mirror(spark, rehearsal.output)
    available_archives = [archive(1)]

    def get_downloads(items_df):
        return Downloads(
            table(spark, "archives", available_archives), table(spark, "single_files")
        )

    job = partial(
        ingest.stream_new_filings, rehearsal.stream("feeds"), get_downloads, mirror
    )
    rehearsal.kill_then_resume(job, "feeds", [feed(1, item(1), item(2))], [])
    available_archives.append(archive(2))
    rehearsal.land("feeds", feed(2, item(1), item(2)), feed(3, item(1), year=2009))
    rehearsal.run(job)

    assert rows(mirror.manifest.read(), "target_path", "feed_id") == [
        ("2009/01/0000000007-1-xbrl.zip", 3),
        ("2018/01/0000000007-1-xbrl.zip", 1),
        ("2018/01/0000000007-2-xbrl.zip", 2),
    ]
    expected_reject = "mirror", "2018/01/0000000007-2-xbrl.zip", "fetch_failed"
    assert rows(mirror.rejects.read()) == [expected_reject]


def test_catalog_keeps_latest_record_regardless_of_arrival_order(spark, rehearsal):
    catalog = Catalog(spark, rehearsal.output, PER_FILING_KEY)
    job = partial(ingest.stream_catalog, rehearsal.stream("listings"), catalog)
    first_batch = [
        listing(1, batch_seq=2, form_type="10-K/A"),
        listing(2, company_name=None),
    ]
    rehearsal.kill_then_resume(
        job, "listings", first_batch, [listing(3, filing_id="F1"), listing(4)]
    )
    assert rows(catalog.read(), "filing_id", "form_type") == [
        ("F1", "10-K/A"),
        ("F4", "10-K"),
    ]
    assert rows(catalog.rejects.read()) == [("listing", "2", "no_company")]


def test_facts_and_rejects_are_appended_once(spark, rehearsal):
    fact_table = ingest.CustomFactTable(spark, rehearsal.output)
    job = partial(ingest.stream_facts, rehearsal.stream("archives"), fact_table)
    first_batch = [archive(1, fact("acme:A")), make_download_row("damaged", b"")]
    rehearsal.kill_then_resume(
        job, "archives", first_batch, [archive(2, fact("acme:A"))]
    )
    assert rows(fact_table.facts.read(), "url") == [
        (archive_url(1),),
        (archive_url(2),),
    ]
    assert rows(fact_table.rejects.read()) == [("archive", "damaged", "bad_zip")]


def test_filing_relisted_years_later_is_counted_once(spark, rehearsal):
    count_table = counters.filing_count_table(spark, rehearsal.output)
    job = partial(
        counters.stream_filing_counts, rehearsal.stream("listings"), count_table
    )
    late_duplicate = listing(3, filing_id="F1", received_at=time_at(days=900))
    rehearsal.kill_then_resume(
        job, "listings", [listing(1), listing(2)], [late_duplicate]
    )
    assert rows(count_table.read().drop("year")) == [
        (date(2018, 1, 31), "10-K", 3, 2, 1)
    ]


def test_duplicate_request_is_counted_once(spark, rehearsal):
    health_table = counters.download_health_table(spark, rehearsal.output)
    job = partial(
        counters.stream_download_health, rehearsal.stream("request_log"), health_table
    )
    failed = (1, HOST, time_at(hours=23), 404, None, 7)
    succeeded = (2, HOST, time_at(), 200, None, None)
    rehearsal.kill_then_resume(job, "request_log", [failed], [failed, succeeded])
    expected = date(2018, 1, 31), "filings.example", 2, 0, 0, 1, 0.5, 7
    assert rows(health_table.read().drop("year")) == [expected]


@pytest.mark.parametrize("entries", [1, 0], ids=["broadcast", "salted"])
def test_alert_is_raised_once_for_first_matching_listing(
    spark, rehearsal, monkeypatch, entries
):
    monkeypatch.setattr(alerts, "BROADCAST_ENTRIES", entries)
    alert_table = alerts.get_alert_table(spark, rehearsal.output)
    lookups_df = table(spark, "lookups", [(1, "0000000007"), (2, "0000000007")])
    job = partial(
        alerts.stream_alerts, rehearsal.stream("listings"), lookups_df, alert_table
    )
    first_batch = [listing(2, filing_id="F1"), listing(1), listing(3, form_type="8-K")]
    second_batch = [
        listing(4, filing_id="F1"),
        listing(5, filing_id="F3", form_type="10-K/A"),
    ]
    rehearsal.kill_then_resume(job, "listings", first_batch, second_batch)
    assert rows(alert_table.read(), "filing_id", "listing_id") == [("F1", 1), ("F3", 5)]


def test_pending_listings_survive_restart_and_each_gets_one_outcome(spark, rehearsal):
    arrival_table = arrivals.get_arrival_table(spark, rehearsal.output)
    streams = rehearsal.stream("listings"), rehearsal.stream("filing_docs")
    job = partial(arrivals.stream_arrivals, *streams, arrival_table)
    listings = [listing(1), listing(2), listing(100)]
    documents = [
        make_document_row("F1", "on the dot", fetched_at=time_at(hours=25)),
        make_document_row("F2", "too late", fetched_at=time_at(hours=26, seconds=1)),
        make_document_row("F9", "never listed", fetched_at=time_at(hours=100)),
    ]
    rehearsal.land("listings", *listings[:2])
    rehearsal.run_and_kill(job)
    rehearsal.land("listings", *listings[2:])
    rehearsal.land("filing_docs", *documents)
    rehearsal.run(job)

    expected_streamed = [(1, True, 86400), (2, False, None)]
    assert (
        rows(arrival_table.read(), "listing_id", "arrived", "wait_seconds")
        == expected_streamed
    )
    landed_dfs = table(spark, "listings", listings), table(
        spark, "filing_docs", documents
    )
    for _ in range(2):
        arrivals.reconcile_arrivals(*landed_dfs, arrival_table)
    expected_reconciled = [*expected_streamed, (100, False, None)]
    assert (
        rows(arrival_table.read(), "listing_id", "arrived", "wait_seconds")
        == expected_reconciled
    )


def test_running_stream_reconciles_late_rows(spark, tmp_path):
    table_names = "listings", "filing_docs"
    arrival_table = arrivals.get_arrival_table(spark, str(tmp_path / "outcomes"))

    def write_input_batch(batch_number, table_name, *records):
        write_table(tmp_path / "draft", table_name, records)
        (tmp_path / table_name).mkdir(exist_ok=True)
        (tmp_path / "draft").rename(tmp_path / table_name / str(batch_number))

    def read_inputs(reader):
        return [reader(spark, str(tmp_path / name), name) for name in table_names]

    write_input_batch(0, "listings", listing(1), listing(30))
    write_input_batch(
        0,
        "filing_docs",
        make_document_row("F9", "moves the watermark", fetched_at=time_at(hours=30)),
    )
    query = arrivals.stream_arrivals(
        *read_inputs(read_stream),
        arrival_table,
        str(tmp_path / "checkpoint"),
        every="100 milliseconds",
        landed=partial(read_inputs, read_landed),
        reconcile_seconds=0,
    )
    try:
        query.processAllAvailable()
        assert rows(arrival_table.read(), "listing_id", "arrived") == [(1, False)]
        write_input_batch(
            1,
            "filing_docs",
            make_document_row("F1", "a day out of order", fetched_at=time_at(hours=6)),
        )
        query.processAllAvailable()
        assert rows(arrival_table.read(), "listing_id", "arrived") == [(1, True)]
    finally:
        query.stop()


def test_out_of_order_rows_produce_correct_outcomes(spark, rehearsal, tmp_path):
    def write_inputs_and_run(batch_number, listings, documents, *extra_args):
        for table_name, records in (("listings", listings), ("filing_docs", documents)):
            write_table(
                tmp_path / f"{table_name}.parquet/{batch_number}", table_name, records
            )
        path_args = "--tables", str(tmp_path), "--output", rehearsal.output
        main(["stream", "arrivals", *path_args, *extra_args])
        return rows(
            arrivals.get_arrival_table(spark, rehearsal.output).read(),
            "listing_id",
            "arrived",
        )

    watermark_doc = make_document_row(
        "F9", "moves the watermark", fetched_at=time_at(hours=30)
    )
    assert write_inputs_and_run(0, [listing(1), listing(30)], [watermark_doc]) == [
        (1, False)
    ]
    late_docs = [
        make_document_row(f"F{n}", "late", fetched_at=time_at(hours=7))
        for n in (1, 2, 27)
    ]
    assert write_inputs_and_run(1, [listing(2), listing(27)], late_docs)[:2] == [
        (1, True),
        (2, True),
    ]
    reconciled_rows = write_inputs_and_run(2, [], [], "--settle")
    assert reconciled_rows == [(1, True), (2, True), (27, True), (30, False)]
