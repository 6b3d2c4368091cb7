"""Expand and validate the summation relationships declared in calculation linkbases."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from decimal import MAX_EMAX, MIN_EMIN, ROUND_HALF_UP, Context, Decimal
from functools import reduce

from pyspark.sql import DataFrame

from filingflow.functions.numbers import AMOUNT_LIMIT, AMOUNT_TYPE, NUMBER
from filingflow.sources.instances import shred_archive
from filingflow.sources.linkbases import read_calculation_arcs
from filingflow.sources.rowwise import expand_rows

_NUMBER = re.compile(NUMBER)

# Weights have arbitrary magnitude and scale, so products can exceed Spark's 38-digit precision.
_HIGH_PRECISION_CONTEXT = Context(prec=10_000, Emin=MIN_EMIN, Emax=MAX_EMAX, traps=[])
_STORAGE_CONTEXT = Context(prec=38, rounding=ROUND_HALF_UP, traps=[])
_SIX_PLACES = Decimal("1e-6")


def calculation_closure(archives: DataFrame) -> DataFrame:
    """Compute each archive's transitive closure: all concepts that roll up into each total.

    ``depth`` is the shortest path length, and ``weight`` is the summand's net weight over all
    shortest paths. Arcs never cross archives and each archive is a single row, so each graph is
    traversed in the task that unpacks it, without a shuffle.
    """
    return expand_rows(
        archives,
        ["payload"],
        _compute_closure,
        "total_concept string, summand_concept string, depth int, weight double, is_leaf boolean",
    )


def check_totals(archives: DataFrame) -> DataFrame:
    """Compare each total that an archive reports with the weighted sum of its direct summands.

    A total is checked in every context and unit where it and all its summands are reported, using
    the first of any duplicate facts. Only the final sum is rounded, and ``computed`` is null on
    overflow. The linkbase and instance are read in one pass, without a shuffle.
    """
    return expand_rows(
        archives,
        ["payload"],
        _check_archive_totals,
        f"total_concept string, context_ref string, unit_ref string, reported {AMOUNT_TYPE}, "
        f"computed {AMOUNT_TYPE}, summands int, consistent boolean",
    )


def _check_archive_totals(payload: bytes) -> Iterator[tuple]:
    arcs = read_calculation_arcs(payload)
    concepts = {*arcs, *(summand for terms in arcs.values() for summand, _ in terms)}
    amounts = _parse_first_amounts(payload, concepts) if arcs else {}
    for (total, *context_unit), total_amount in amounts.items():
        terms = [
            (weight, amounts.get((name, *context_unit)))
            for name, weight in arcs.get(total, ())
        ]
        if terms and all(amount is not None for _, amount in terms):
            products = (
                _HIGH_PRECISION_CONTEXT.multiply(
                    _HIGH_PRECISION_CONTEXT.create_decimal(w), amount
                )
                for w, amount in terms
            )
            # Sum by descending magnitude so large terms cancel before small ones are rounded away.
            exact_sum = reduce(
                _HIGH_PRECISION_CONTEXT.add,
                sorted(products, key=Decimal.adjusted, reverse=True),
            )
            reported = _round_amount(total_amount)
            computed = _round_amount(exact_sum)
            yield total, *context_unit, reported, computed, len(
                terms
            ), reported == computed


def _parse_first_amounts(
    payload: bytes, concepts: set[str]
) -> dict[tuple[str, str, str], Decimal]:
    amounts = {}
    for chunk in shred_archive(payload):
        for _, _, name, context, unit, _, _, text, *_ in chunk.elements:
            if (
                name in concepts
                and None not in (context, unit)
                and _NUMBER.fullmatch(text)
            ):
                amount = _HIGH_PRECISION_CONTEXT.create_decimal(text)
                if amount.copy_abs() < int(AMOUNT_LIMIT):
                    amounts.setdefault((name, context, unit), amount)
    return amounts


def _round_amount(amount: Decimal) -> Decimal | None:
    rounded = _STORAGE_CONTEXT.quantize(amount, _SIX_PLACES)
    return rounded if rounded.is_finite() else None


def _compute_closure(payload: bytes) -> Iterator[tuple]:
    arcs = read_calculation_arcs(payload)
    for total in arcs:
        visited = {total}
        frontier = {total: 1.0}
        depth = 0
        while frontier:
            next_frontier = defaultdict(float)
            for concept, path_weight in frontier.items():
                for summand, weight in arcs.get(concept, ()):
                    if summand not in visited:
                        next_frontier[summand] += path_weight * float(weight)
            visited.update(next_frontier)
            frontier, depth = next_frontier, depth + 1
            for summand, weight in frontier.items():
                yield total, summand, depth, weight, summand not in arcs
