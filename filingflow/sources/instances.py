"""Parse XBRL instances into arrays of raw elements and contexts.

Companies define their own element names, so no fixed ``from_xml`` schema fits and the XML is parsed
in Python. Python only flattens the XML: filtering, casting and scaling facts is done in Spark.
"""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Callable, Container, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple
from xml.etree.ElementTree import Element
from zipfile import ZipFile

from pyspark.sql import DataFrame

from filingflow.functions.concepts import HEADER_PATTERNS
from filingflow.functions.text import WHITE_SPACE
from filingflow.sources.archives import (
    SIDE_FILE_SUFFIXES,
    ZIP_ERRORS,
    inflate,
    find_instance_candidates,
)
from filingflow.sources.rowwise import expand_rows
from filingflow.sources.xml_trees import (
    MalformedXmlError,
    parse_leniently,
    parse_incrementally,
)

SHREDDED_SCHEMA = f"""
    elements array<struct<
        pos: int, fact_no: int, elem_name: string, context_ref: string, unit_ref: string,
        decimals: string, is_nil: boolean, elem_text: string,
        has_context: boolean, instant_text: string, start_text: string, end_text: string,
        closed: boolean
    >>,
    contexts array<struct<
        pos: int, context_id: string, instant_text: string, start_text: string, end_text: string,
        dims: array<struct<axis: string, axis_member: string>>
    >>,
    reason string,
    header struct<{", ".join(f"{field}: string" for field in HEADER_PATTERNS)}>
"""


class ShreddedRecord(NamedTuple):
    """A ``SHREDDED_SCHEMA`` record for a whole instance, or for about 1 MB of a large one."""

    elements: list[tuple]
    contexts: list[tuple]
    reason: str | None = None
    header: dict[str, str] | None = None


_CONTEXT = ("context", "xbrli:context")
_CONTEXT_OR_UNIT = frozenset({*_CONTEXT, "unit", "xbrli:unit"})
_PERIOD = ("period", "xbrli:period")
_DATES = ("instant", "startDate", "endDate")
_DIMENSIONS = ("xbrldi:explicitMember", "xbrldi:typedMember")
_NO_CONTEXT = (False, None, None, None)


def shred_instances(instances_df: DataFrame, forgiving: bool = False) -> DataFrame:
    """Replace the XML bytes in ``content`` with ``elements``, ``contexts`` and a ``reason``.

    A large instance is split into several rows, each with the raw ``header`` values of the whole
    instance. Facts (elements with a ``contextRef``) are numbered by ``fact_no``. Each fact includes
    the period of the first context with a matching ID, which avoids joining the two largest tables.
    A malformed instance gets the reason ``bad_xml`` and has no elements unless ``forgiving`` is
    set, in which case elements without an end tag have ``closed`` set to false.
    """
    return expand_rows(
        instances_df,
        ["content"],
        lambda content: _shred(lambda: iter([content or b""]), forgiving),
        SHREDDED_SCHEMA,
    )


def shred_archives(
    archives_df: DataFrame,
    side_files: Sequence[str] = SIDE_FILE_SUFFIXES,
    forgiving: bool = False,
) -> DataFrame:
    """Combine ``select_instance`` and ``shred_instances`` so unzipped bytes stay in the task."""
    shred_fn = partial(shred_archive, side_files=side_files, forgiving=forgiving)
    return expand_rows(archives_df, ["payload"], shred_fn, SHREDDED_SCHEMA)


def shred_archive(
    payload: bytes,
    side_files: Sequence[str] = SIDE_FILE_SUFFIXES,
    forgiving: bool = False,
) -> Iterator[ShreddedRecord]:
    """Yield the shredded records of one archive. Always yields at least one record."""
    try:
        with ZipFile(io.BytesIO(payload)) as archive:
            if candidates := find_instance_candidates(archive, side_files):
                yield from _shred(
                    partial(inflate, archive, candidates[0][1]), forgiving
                )
            else:
                yield ShreddedRecord([], [], "no_instance")
    except ZIP_ERRORS:
        yield ShreddedRecord([], [], "bad_zip")


def _shred(
    read_chunks: Callable[[], Iterator[bytes]], forgiving: bool
) -> Iterator[ShreddedRecord]:
    """Shred an instance. Large ones take two passes, as a context or parse error may come last."""
    flattener = _InstanceFlattener()
    chunks = read_chunks()
    fragment_count = 0
    try:
        for fragment in parse_incrementally(chunks, _is_divisible):
            flattener.look_ahead(fragment)
            fragment_count += 1
    except MalformedXmlError:
        # Drain the remaining chunks to check whether the real cause is a corrupt archive.
        deque(chunks, maxlen=0)
        yield (
            _recover_malformed_instance(b"".join(read_chunks()))
            if forgiving
            else ShreddedRecord([], [], "bad_xml")
        )
        return
    fragments = (
        [fragment]
        if fragment_count == 1
        else parse_incrementally(read_chunks(), _is_divisible)
    )
    yield from map(flattener.flatten, fragments)


def _recover_malformed_instance(content: bytes) -> ShreddedRecord:
    root, unclosed = parse_leniently(content)
    flattener = _InstanceFlattener()
    flattener.look_ahead(root)
    has_facts = any(element.get("contextRef") is not None for element in root.iter())
    recovered_record = (
        flattener.flatten(root, unclosed) if has_facts else ShreddedRecord([], [])
    )
    return recovered_record._replace(reason="bad_xml")


def _is_divisible(root: Element) -> bool:
    return root.tag not in _CONTEXT_OR_UNIT and root.get("contextRef") is None


class _InstanceFlattener:
    """Flattens one instance, numbering its elements and contexts sequentially across fragments."""

    def __init__(self) -> None:
        self._periods: dict[str, tuple] = {}
        self._header: dict[str, str] = {}
        self._positions = count()
        self._fact_numbers = count()
        self._context_positions = count()

    def look_ahead(self, fragment: Element) -> None:
        """Collect a fragment's periods and header fields, which facts in any fragment may need."""
        first_by_tag: dict[str, Element] = {}
        for element in fragment.iter():
            first_by_tag.setdefault(element.tag, element)
            if element.tag in _CONTEXT and element.get("id") is not None:
                self._periods.setdefault(
                    element.get("id"), (True, *_extract_period_dates(element))
                )
        candidates = [(name.lower(), element) for name, element in first_by_tag.items()]
        for field in HEADER_PATTERNS.keys() - self._header.keys():
            pattern = HEADER_PATTERNS[field].lower()
            if matches := [element for name, element in candidates if pattern in name]:
                self._header[field] = _extract_text(matches[0])

    def flatten(
        self, fragment: Element, unclosed: Container[Element] = ()
    ) -> ShreddedRecord:
        """Flatten the next fragment into a record."""
        all_elements = list(fragment.iter())
        contexts, structural_elements = [], {fragment}
        for element in [
            element for element in all_elements if element.tag in _CONTEXT_OR_UNIT
        ]:
            structural_elements.update(element.iter())
            if element.tag in _CONTEXT:
                contexts.append(self._context_record(element))
        elements = [
            self._element_record(element, element not in unclosed)
            for element in all_elements
            if element not in structural_elements
            or element.get("contextRef") is not None
        ]
        return ShreddedRecord(elements, contexts, None, self._header)

    def _context_record(self, context: Element) -> tuple:
        dims = [
            (d.get("dimension"), _extract_text(d))
            for name in _DIMENSIONS
            for d in context.iter(name)
        ]
        return (
            next(self._context_positions),
            context.get("id"),
            *_extract_period_dates(context),
            dims,
        )

    def _element_record(self, element: Element, is_closed: bool) -> tuple:
        context_ref = element.get("contextRef")
        return (
            next(self._positions),
            None if context_ref is None else next(self._fact_numbers),
            element.tag,
            context_ref,
            element.get("unitRef"),
            element.get("decimals"),
            element.get("xsi:nil") in ("true", "1"),
            _extract_text(element),
            *self._periods.get(context_ref, _NO_CONTEXT),
            is_closed,
        )


def _extract_period_dates(context: Element) -> list[str | None]:
    dates: dict[str, str] = {}
    for name in _PERIOD:
        for period in context.iter(name):
            for date in period:
                dates.setdefault(date.tag.removeprefix("xbrli:"), _extract_text(date))
    return [dates.get(name) for name in _DATES]


def _extract_text(element: Element) -> str:
    text = "".join(element.itertext()) if len(element) else element.text or ""
    return text.strip(WHITE_SPACE)
