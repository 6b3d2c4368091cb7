"""Index, extract, mirror and analyse company filings with Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filingflow import commands
from filingflow.functions.forms import ANNUAL_REPORT
from filingflow.operators.lookups import DEFAULT_DOCUMENT_COUNT, DEFAULT_FILING_COUNT
from filingflow.plans.download import HOST_POLICY
from filingflow.queries import named_queries
from filingflow.session import build_session, apply_default_settings
from filingflow.sources.months import DEFAULT_MONTH, DEFAULT_YEAR, FEED_BASE_URL, Months
from filingflow.streaming.arrivals import DEFAULT_WATERMARK_DELAY

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Rows that it answers with are written as Parquet or printed."""
    options = parse_arguments(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("filingflow").setLevel(logging.INFO)
    answer = options.command(
        apply_default_settings(SparkSession.getActiveSession() or build_session()),
        options,
    )
    if answer is None:
        return
    if options.output:
        answer.write.parquet(options.output)
    else:
        answer.show(options.show, truncate=False)


def parse_arguments(arguments: Sequence[str] | None) -> Namespace:
    """The options, with the chosen ``command`` and, if it takes any, its ``months``."""
    options = _build_parser().parse_args(arguments)
    if "year" in options:
        is_range = options.from_year is not None or options.to_year is not None
        options.months = (
            Months.of_years(options.from_year, options.to_year)
            if is_range
            else Months.single(options.year, options.month)
        )
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="filingflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add(commands.index, _months, _raw_input, _job_output)
    add(commands.facts, _months, _raw_input, _job_output, _forgiving)
    add(commands.rows, _months, _raw_input, _job_output)

    mirror = add(commands.mirror, _months, _raw_input, _job_output)
    mirror.add_argument(
        "--adopt", action="store_true", help="also skip files not in the manifest"
    )

    store = add(commands.store, _months, _tables, _job_output, _forgiving)
    store.add_argument(
        "--reload", action="store_true", help="load finished months again"
    )
    store.add_argument("--months-per-step", type=int, help="save progress this often")

    add(commands.shelve, _tables, _job_output)

    catalog = add(commands.catalog, _tables, _job_output)
    catalog.add_argument(
        "--rebuild", action="store_true", help="start anew from the raw feeds"
    )
    catalog.add_argument(
        "--from-batch", type=int, help="merge only this batch and later ones"
    )

    add(commands.search, _tables, _answer).add_argument("name")

    browse = add(commands.browse, _company, _tables, _answer)
    browse.add_argument(
        "--up-to", type=date.fromisoformat, help="the last filing date to include"
    )
    browse.add_argument(
        "--owner", choices=["exclude", "include", "only"], default="exclude"
    )
    browse.add_argument("--count", type=int, default=DEFAULT_FILING_COUNT)

    documents = add(commands.documents, _company, _tables, _answer)
    documents.add_argument("--count", type=int, default=DEFAULT_DOCUMENT_COUNT)

    query = add(commands.query, _tables, _answer)
    query.add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME", help="%(choices)s"
    )

    stream = add(commands.stream, _tables, _job_output)
    stream.add_argument("job", choices=commands.STREAMING_JOBS)
    stream.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    stream.add_argument(
        "--batch-bytes", type=int, default=16 << 30, help="input per micro-batch"
    )
    stream.add_argument(
        "--disorder", default=DEFAULT_WATERMARK_DELAY, help="arrivals: expected delay"
    )
    stream.add_argument(
        "--settle", action="store_true", help="arrivals: no more rows will come"
    )
    return parser


def _months(parser: ArgumentParser) -> None:
    parser.add_argument("-f", "--from-year", type=int, help="first year of a range")
    parser.add_argument(
        "-t", "--to-year", type=int, help="last year; one bound alone is one year"
    )
    parser.add_argument(
        "-y", "--year", type=int, default=DEFAULT_YEAR, help="used without a range"
    )
    parser.add_argument(
        "-m", "--month", type=int, default=DEFAULT_MONTH, choices=range(1, 13)
    )


def _tables(parser: ArgumentParser) -> None:
    parser.add_argument("--tables", required=True, help="folder of input tables")


def _raw_input(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of input tables")
    source.add_argument(
        "--download-to", help="ask the live host, and land its replies here"
    )
    parser.add_argument(
        "--base-url", default=FEED_BASE_URL, help="where the monthly feeds are"
    )
    parser.add_argument(
        "--feed-files", help="take the feeds from this folder of XML files instead"
    )
    parser.add_argument(
        "--timeout", type=float, default=HOST_POLICY.timeout, help="seconds a try"
    )
    parser.add_argument(
        "--user-agent", default=HOST_POLICY.user_agent, help="name and contact"
    )
    parser.add_argument(
        "--requests-per-second", type=float, default=HOST_POLICY.requests_per_second
    )


def _forgiving(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--forgiving", action="store_true", help="salvage malformed instances"
    )


def _company(parser: ArgumentParser) -> None:
    parser.add_argument("cik", type=lambda cik: cik.zfill(10))
    parser.add_argument(
        "--form", default=ANNUAL_REPORT, help="the start of the form type"
    )


def _job_output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder that the job writes to")


def _answer(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="write all rows here instead of printing some")
    parser.add_argument("--show", type=int, default=100, help="how many rows to print")
