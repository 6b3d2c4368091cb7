"""Parse calculation linkbases, in which a filing declares which concepts sum to which totals."""

from __future__ import annotations

import re

from filingflow.functions.numbers import NUMBER
from filingflow.functions.text import WHITE_SPACE
from filingflow.sources.archives import read_member
from filingflow.sources.xml_trees import parse_strictly

_NUMBER = re.compile(NUMBER)


def read_calculation_arcs(payload: bytes) -> dict[str, list[tuple[str, str]]]:
    """Return each total's ``(summand, weight)`` arcs from an archive's first calculation linkbase.

    Arcs with an unknown label or a non-numeric weight are skipped. For duplicate labels and arcs,
    the first occurrence is kept. Returns an empty dict if the linkbase is missing or unreadable.
    """
    root = parse_strictly(read_member(payload, "_cal.xml") or b"")
    if root is None:
        return {}
    concepts = {}
    for locator in root.iter("link:loc"):
        _, separator, fragment = locator.get("xlink:href", "").partition("#")
        concept = fragment.replace("_", ":", 1) if separator else None
        concepts.setdefault(locator.get("xlink:label"), concept)
    concepts.pop(None, None)
    weights = {}
    for arc in root.iter("link:calculationArc"):
        endpoints = concepts.get(arc.get("xlink:from")), concepts.get(
            arc.get("xlink:to")
        )
        weight = arc.get("weight", "").strip(WHITE_SPACE)
        if None not in endpoints and _NUMBER.fullmatch(weight):
            weights.setdefault(endpoints, weight)
    arcs_by_total = {}
    for (total, summand), weight in weights.items():
        arcs_by_total.setdefault(total, []).append((summand, weight))
    return arcs_by_total
