"""Test the tie-out of printed figures to tagged amounts with null, duplicate and missing rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from filingflow.operators.tie_out import tie_out
from tests.builders import make_df
from tests.comparing import rows

CELLS_SCHEMA = "filing_id string, cell_no int, amount decimal(38,6)"
REPORTS_SCHEMA = (
    "filing_id string, concept string, period_end date, amount decimal(38,6)"
)

EARLIER = date(2017, 12, 31)
LATER = date(2018, 12, 31)
UNMATCHED = ("unmatched", None, 0, None, None)
NO_FACTS = ("no_facts", None, 0, None, None)


def tied(spark, cells, reports):
    result_df = tie_out(
        make_df(spark, CELLS_SCHEMA, cells), make_df(spark, REPORTS_SCHEMA, reports)
    )
    return rows(
        result_df,
        "cell_no",
        "status",
        "scale_factor",
        "matches",
        "concept",
        "period_end",
    )


def test_null_join_keys_never_match_and_duplicate_reports_are_counted(spark):
    cells = [
        ("A", 1, Decimal(-5)),
        ("A", 1, Decimal(-5)),
        ("A", 2, Decimal(5)),
        ("A", 3, Decimal(7)),
        ("A", 4, Decimal(0)),
        ("A", 5, None),
        ("B", 6, Decimal(5)),
        ("C", 7, Decimal(5)),
        ("D", 8, Decimal(5)),
        (None, 9, Decimal(5)),
    ]
    reports = [
        ("A", "acme:Cash", EARLIER, Decimal(5000)),
        ("A", "acme:Debt", LATER, Decimal(-5000)),
        ("A", "acme:Debt", LATER, Decimal(-5000)),
        ("A", "acme:Sales", LATER, Decimal(5000)),
        ("A", "acme:Assets", LATER, Decimal(5_000_000)),
        ("A", "acme:Nothing", LATER, Decimal(0)),
        ("B", "acme:Cash", LATER, Decimal(7)),
        ("C", "acme:Cash", LATER, None),
        ("E", "acme:Cash", LATER, Decimal(5)),
        (None, "acme:Cash", LATER, Decimal(5)),
    ]
    assert tied(spark, cells, reports) == [
        (1, "tied", 1000, 4, "acme:Debt", LATER),
        (2, "tied", 1000, 4, "acme:Debt", LATER),
        (3, *UNMATCHED),
        (6, *UNMATCHED),
        (7, *UNMATCHED),
        (8, *NO_FACTS),
        (9, *NO_FACTS),
    ]


def test_handles_empty_cells_or_reports(spark):
    assert tied(spark, [("A", 1, Decimal(5))], []) == [(1, *NO_FACTS)]
    assert tied(spark, [], [("A", "acme:Cash", LATER, Decimal(5))]) == []
