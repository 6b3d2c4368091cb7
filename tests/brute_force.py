"""Row-by-row, pure-Python reference implementations of the queries on raw feeds and archives."""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from collections import Counter
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext
from functools import cache, cached_property
from math import prod
from types import SimpleNamespace as Record
from xml.dom import expatbuilder
from xml.dom.minidom import Document, Element
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from filingflow.sources.tables import table_path

WHITESPACE = " \t\r\n"
YEARS = (2018, 2019)
HIGH_PRECISION_CONTEXT = Context(prec=2000, rounding=ROUND_HALF_UP)


def parse(content: bytes | str) -> Document | None:
    try:
        return expatbuilder.parseString(content, namespaces=False)
    except ExpatError:
        return None


def text_of(node: Element) -> str:
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(text_of, node.childNodes))


def find_children(node: Element, name: str) -> list[Element]:
    return [child for child in node.childNodes if child.nodeName == name]


def get_attribute(node: Element, name: str) -> str | None:
    return node.getAttribute(name) if node.hasAttribute(name) else None


def find_first_text(node: Element | None, *tags: str) -> str | None:
    matches = (
        [e for e in node.getElementsByTagName("*") if e.tagName in tags] if node else []
    )
    return text_of(matches[0]).strip(WHITESPACE) if matches else None


def read_date(text: str | None, form: str = "%Y-%m-%d") -> date | None:
    try:
        parsed = datetime.strptime(text or "", form).date()
    except ValueError:
        return None
    return parsed if parsed.strftime(form) == text else None


def parse_timestamp(text: str | None) -> tuple[date | None, datetime | None]:
    """Return the local date and UTC timestamp of an RSS date, or ``(None, None)`` if invalid."""
    try:
        parsed = datetime.strptime(text[5:-4], "%d %b %Y %H:%M:%S").replace(tzinfo=UTC)
        return parsed.date(), parsed + timedelta(
            hours={"EST": 5, "EDT": 4, "GMT": 0}[text[-3:]]
        )
    except (TypeError, ValueError, KeyError):
        return None, None


def number(text: str) -> Decimal | None:
    matches = re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text)
    return Decimal(text) if matches else None


def round_decimal(value: Decimal, scale: int) -> Decimal:
    return value.quantize(Decimal(10) ** -scale, context=HIGH_PRECISION_CONTEXT)


def is_custom(name: str) -> bool:
    return ":" in name and not re.search(
        "us-gaap|dei|xbrll|xbrldi", name.split(":")[0].lower()
    )


def values(text: str, decimals: str | None) -> tuple:
    """Return a fact's value kind, scaled value, text value and exact value."""
    exact = number(text)
    if exact is None:
        return ("text", None, text, None) if text else ("empty", 0.0, None, None)
    scaled = exact
    if re.fullmatch(r"[+-]?\d+ [+-]?\d+", f"{text} {decimals}") and len(text) > abs(
        int(decimals)
    ):
        scaled = exact.scaleb(-abs(int(decimals)), HIGH_PRECISION_CONTEXT)
    return (
        "number",
        float(scaled),
        None,
        round_decimal(exact, 10) if abs(exact) < 10**28 else None,
    )


def get_size_and_hash(content: bytes) -> tuple[int, str]:
    return len(content), hashlib.sha256(content).hexdigest()


@cache
def unzip(payload: bytes) -> tuple[tuple[str, bytes | None], ...] | None:
    """Return ``(name, content)`` pairs (content ``None`` if corrupt), or ``None`` if not a ZIP."""

    def read_member(member: zipfile.ZipInfo) -> bytes | None:
        try:
            return archive.read(member)
        except zipfile.BadZipFile:
            return None

    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
    except zipfile.BadZipFile:
        return None
    return tuple(
        (member.filename, read_member(member)) for member in archive.infolist()
    )


def select_instance(members: tuple | None) -> tuple:
    """Return the XBRL instance's status, name, position and size, and the candidate count."""
    candidates = [
        (name, position, content)
        for position, (name, content) in enumerate(members or ())
        if not re.search(r"(xsd|_(cal|def|lab|pre)\.xml)$", name)
    ]
    if members is None or (candidates and candidates[0][2] is None):
        return "bad_zip", None, None, None, None
    if not candidates:
        return "no_instance", None, None, None, 0
    return "ok", *candidates[0][:2], len(candidates[0][2]), len(candidates)


@cache
def read_instance(members: tuple | None) -> Record:
    status, _, position, *_ = select_instance(members)
    tree = parse(members[position][1]) if status == "ok" else None
    if tree is None or (tree.doctype and tree.doctype.entities.length):
        return Record(
            problem="bad_xml" if status == "ok" else status, facts=[], custom=[]
        )
    elements = tree.getElementsByTagName("*")
    contexts = {
        get_attribute(e, "id"): e
        for e in elements[::-1]
        if e.tagName in ("context", "xbrli:context")
    }
    facts = []
    for element in (e for e in elements if e.hasAttribute("contextRef")):
        context = contexts.get(element.getAttribute("contextRef"))
        dates = [
            find_first_text(context, n, f"xbrli:{n}")
            for n in ("instant", "startDate", "endDate")
        ]
        text = text_of(element).strip(WHITESPACE)
        decimals = get_attribute(element, "decimals")
        facts.append(
            Record(
                no=len(facts),
                name=element.tagName,
                context=element.getAttribute("contextRef"),
                unit=get_attribute(element, "unitRef"),
                decimals=decimals,
                is_nil=element.getAttribute("xsi:nil") in ("true", "1"),
                text=text,
                has_context=context is not None,
                dates=dates,
                period_date=read_date(dates[0]) or read_date(dates[1]),
                values=values(text, decimals),
            )
        )

    def find_header(pattern: str) -> str | None:
        texts = [
            text_of(e).strip(WHITESPACE)
            for e in elements
            if pattern.lower() in e.tagName.lower()
        ]
        return texts[0] or None if texts else None

    flags = {"true": True, "1": True, "false": False, "0": False}
    year = find_header("dei:DocumentFiscalYearFocus") or ""
    return Record(
        problem=None,
        facts=facts,
        custom=[fact for fact in facts if is_custom(fact.name) and fact.has_context],
        about=(
            find_header("dei:EntityRegistrantName"),
            find_header("dei:DocumentType"),
            int(year) if re.fullmatch("[0-9]{4}", year) else None,
        ),
        more=(
            read_date(find_header("DocumentPeriodEndDat")),
            find_header("dei:TradingSymbol"),
            flags.get((find_header("dei:AmendmentFlag") or "").lower()),
        ),
    )


def parse_arcs(members: tuple | None) -> dict[str, dict[str, Decimal]]:
    linkbases = [
        content for name, content in members or () if name.endswith("_cal.xml")
    ]
    tree = parse(linkbases[0] or b"") if linkbases else None
    if tree is None:
        return {}
    concepts = {
        loc.getAttribute("xlink:label"): loc.getAttribute("xlink:href").split("#")[1]
        for loc in tree.getElementsByTagName("link:loc")[::-1]
    }
    arcs = {}
    for arc in tree.getElementsByTagName("link:calculationArc")[::-1]:
        endpoints = [
            concepts.get(arc.getAttribute(f"xlink:{attr}")) for attr in ("from", "to")
        ]
        weight = number(arc.getAttribute("weight").strip())
        if all(endpoints) and weight is not None:
            total, summand = (endpoint.replace("_", ":", 1) for endpoint in endpoints)
            arcs.setdefault(total, {})[summand] = weight
    return arcs


def parse_feed_item(feed: Record, position: int, raw_xml: str) -> Record:
    tree = parse(raw_xml)
    item = Record(
        feed=feed, place=(feed.feed_id, position), raw_xml=raw_xml, tree=tree, path=None
    )
    for name in ("title", "link", "guid", "description", "pubDate"):
        setattr(item, name, find_first_text(tree, name) or None)
    for name in (
        "companyName",
        "formType",
        "filingDate",
        "cikNumber",
        "accessionNumber",
        "period",
    ):
        setattr(item, name, find_first_text(tree, f"edgar:{name}") or None)

    def extract_urls(tag: str, attr: str) -> list[str]:
        elements = tree.getElementsByTagName(tag) if tree else []
        return [
            element.getAttribute(attr)
            for element in elements
            if element.getAttribute(attr)
        ]

    item.filing_id = item.accessionNumber or item.guid or item.link
    item.indexed = all(
        (item.companyName, item.formType, item.filingDate, item.cikNumber)
    )
    item.enclosures = extract_urls("enclosure", "url")
    item.source = next(iter(item.enclosures), None)
    item.route = "enclosure" if item.source else "loose"
    file_urls = extract_urls("edgar:xbrlFile", "edgar:url")
    item.files = [url for url in file_urls if url[-4:] in (".xml", ".xsd")]
    if item.cikNumber and (item.source or item.link):
        name = (item.source or item.link).split("/")[-1]
        name = name if item.source else name.rsplit(".", 1)[0] + "-xbrl.zip"
        item.path = f"{feed.feed_year}/{feed.feed_month:02d}/{item.cikNumber}-{name}"
    return item


class BruteForce:
    """Compute expected rows from a directory of input tables, with one method per query."""

    def __init__(self, data_dir: str) -> None:
        def read_rows(name: str) -> list[dict]:
            return pq.read_table(table_path(data_dir, name)).to_pylist()

        self.feeds = sorted(
            (Record(**row) for row in read_rows("feeds")), key=lambda f: f.feed_id
        )
        self.archives = {row["url"]: row["payload"] for row in read_rows("archives")}
        self.landed_at = {
            row["url"]: row["fetched_at"] for row in read_rows("archives")
        }
        self.single_files = {
            row["url"]: row["payload"] for row in read_rows("single_files")
        }
        self.held = {
            row["target_path"]: row["size_bytes"] for row in read_rows("mirror_files")
        }
        for feed in self.feeds:
            payload = feed.payload or b""
            encoding = "cp1252" if b"windows-1252" in payload[:60] else "utf-8"
            text = payload.decode(encoding, "replace")
            raw_items = re.findall("<item>.*?</item>", text, re.DOTALL)
            tree = parse(payload)
            feed.month = feed.feed_year, feed.feed_month
            feed.items = [
                parse_feed_item(feed, *entry) for entry in enumerate(raw_items)
            ]
            feed.channels = (
                find_children(tree.documentElement, "channel") if tree else []
            )
        self.items = [item for feed in self.feeds for item in feed.items]
        self.indexed = [item for item in self.items if item.indexed]
        self.targets = [item for item in self.items if item.path]
        self.first_targets = {item.path: item for item in self.targets[::-1]}

    @cached_property
    def obtainable(self) -> dict[str, Record]:
        def is_available(item: Record) -> bool:
            if item.source:
                return item.source in self.archives
            return all(url in self.single_files for url in item.files)

        return {item.path: item for item in self.targets[::-1] if is_available(item)}

    def members(self, item: Record) -> tuple | None:
        if item.source:
            return unzip(self.archives[item.source])
        return tuple((url.split("/")[-1], self.single_files[url]) for url in item.files)

    def instance(self, url: str | None) -> Record:
        if url not in self.archives:
            return Record(problem="fetch_failed", facts=[], custom=[])
        return read_instance(unzip(self.archives[url]))

    def index_row(self, item: Record) -> tuple:
        filing_date = read_date(item.filingDate, "%m/%d/%Y")
        period = read_date(item.period, "%Y%m%d")
        return (
            item.companyName,
            item.formType,
            filing_date,
            item.cikNumber,
            period,
            item.guid,
        )

    def feed_month_status(self) -> Iterator[tuple]:
        for month in ((year, month) for year in YEARS for month in range(1, 13)):
            fetched = [
                f for f in self.feeds if f.month == month and f.payload is not None
            ]
            fetched.sort(key=lambda feed: feed.fetched_at)
            valid = [feed for feed in fetched if feed.channels]
            status = (
                "missing"
                if not fetched
                else "ok" if fetched[-1].channels else "malformed"
            )
            titles = find_children(valid[-1].channels[0], "title") if valid else []
            title = text_of(titles[0]).strip(WHITESPACE) or None if titles else None
            name = "xbrlrss-{}-{:02d}.xml".format(*month)
            count = sum(len(f.items) for f in fetched)
            yield *month, name, status, len(fetched), len(valid), title, count

    def feed_counts(self) -> Iterator[tuple]:
        feed_months = [feed.month for feed in self.feeds]
        counts = Counter(item.feed.month for item in self.items)
        for month in (
            (year, month) for year in range(2000, 2030) for month in range(1, 13)
        ):
            if min(feed_months) <= month <= max(feed_months):
                yield *month, "xbrlrss-{}-{:02d}.xml".format(*month), counts[month]

    def feed_item_listing(self) -> Iterator[tuple]:
        for item in self.items:
            fields = (
                item.title,
                item.description,
                item.filing_id,
                parse_timestamp(item.pubDate)[1],
            )
            yield *item.place, item.raw_xml, item.tree is not None, *fields

    def filing_index(self) -> Iterator[tuple]:
        for item in self.indexed:
            yield *self.index_row(item), item.filing_id, *item.feed.month, *item.place

    def filing_index_export(self) -> Iterator[tuple]:
        return (
            self.index_row(item)
            for item in self.indexed
            if item.feed.feed_year in YEARS
        )

    def custom_facts_export(self) -> Iterator[tuple]:
        for *_, url in self.filing_index_export():
            filing = self.instance(url)
            for f in filing.custom:
                yield *filing.about, f.period_date, *filing.more, f.name.lower(), *f.values[
                    1:3
                ]

    def extract_facts(self) -> Iterator[tuple]:
        for item in self.indexed:
            filing = self.instance(item.guid)
            for f in filing.custom:
                (name, form, year), (period_end, symbol, is_amendment) = (
                    filing.about,
                    filing.more,
                )
                end = read_date(f.dates[0]) or read_date(f.dates[2])
                yield (
                    *(item.filing_id, item.cikNumber, *item.feed.month),
                    *(form, name, symbol, is_amendment, year, period_end),
                    *(
                        f.no,
                        f.name.lower(),
                        f.name,
                        f.period_date,
                        end,
                        f.unit,
                        f.decimals,
                    ),
                    *f.values,
                )

    def fact_store_load(self) -> Iterator[tuple]:
        latest_first = sorted(
            self.indexed, key=lambda i: (i.feed.month, i.place), reverse=True
        )
        for url, item in {item.guid: item for item in latest_first}.items():
            for f in self.instance(url).facts:
                instant, start, end = map(read_date, f.dates)
                if ":" in f.name and f.has_context:
                    yield (
                        *(url, f.no, item.cikNumber, *item.feed.month),
                        *(f.name, start, instant or end),
                        *(f.unit, f.decimals, f.values[3], f.values[2]),
                    )

    def archives_by_month(self) -> Iterator[tuple]:
        for url, payload in self.archives.items():
            months = {
                i.feed.month for i in self.items if url == i.guid or url in i.enclosures
            }
            for month in months or [(None, None)]:
                yield url, *month, self.landed_at[url].replace(
                    tzinfo=UTC
                ), *get_size_and_hash(payload)

    def archive_member_inventory(self) -> Iterator[tuple]:
        members = [
            (url, position, name, *get_size_and_hash(content))
            for url, payload in self.archives.items()
            if all(content is not None for _, content in unzip(payload) or ())
            for position, (name, content) in enumerate(unzip(payload) or ())
        ]
        hash_counts = Counter(member[-1] for member in members)
        return ((*member, hash_counts[member[-1]]) for member in members)

    def archive_instance_choice(self) -> Iterator[tuple]:
        return (
            (url, *select_instance(unzip(payload)))
            for url, payload in self.archives.items()
        )

    def instance_shredding(self) -> Iterator[tuple]:
        for url in self.archives:
            for f in self.instance(url).facts:
                attributes = f.context, f.unit, f.decimals, f.is_nil
                yield url, f.no, f.name, *attributes, f.text, f.has_context, *f.dates

    def stream_fact_extraction(self) -> Iterator[tuple]:
        for url in self.archives:
            filing = self.instance(url)
            for f in filing.custom:
                yield url, f.no, *filing.about, f.name.lower(), f.period_date, *f.values[
                    1:
                ]

    def run_rejects(self) -> Iterator[tuple]:
        for feed in self.feeds:
            if not feed.channels:
                reason = "fetch_failed" if feed.payload is None else "bad_xml"
                yield "feed", str(feed.feed_id), reason
        for item in self.items:
            if not (item.indexed and item.guid):
                reason = "no_archive_url" if item.indexed else "missing_field"
                yield "item", "{}:{}".format(*item.place), (
                    reason if item.tree else "bad_xml"
                )
        for url in {item.guid for item in self.indexed if item.guid}:
            filing = self.instance(url)
            if filing.problem:
                yield "archive", url, filing.problem
            for fact in filing.facts:
                if is_custom(fact.name) and not fact.has_context:
                    yield "fact", f"{url}#{fact.no}", "no_context"
        for path in {item.path for item in self.targets if not item.source} - set(
            self.obtainable
        ):
            yield "mirror", path, "incomplete_archive"

    def calculation_tree_closure(self) -> Iterator[tuple]:
        for url, payload in self.archives.items():
            arcs = parse_arcs(unzip(payload))
            paths = [[total] for total in arcs]
            for path in paths:
                paths.extend(
                    [*path, child]
                    for child in arcs.get(path[-1], ())
                    if child not in path
                )
            for endpoints in {(path[0], path[-1]) for path in paths if len(path) > 1}:
                candidates = [
                    path for path in paths if (path[0], path[-1]) == endpoints
                ]
                shortest = [
                    path for path in candidates if len(path) == len(candidates[0])
                ]
                weight = sum(
                    prod(arcs[a][b] for a, b in zip(p, p[1:])) for p in shortest
                )
                yield url, *endpoints, len(candidates[0]) - 1, float(weight), endpoints[
                    1
                ] not in arcs

    def calculation_check(self) -> Iterator[tuple]:
        for url, payload in self.archives.items():
            arcs = parse_arcs(unzip(payload))
            amounts = {
                (f.name, f.context, f.unit): number(f.text)
                for f in self.instance(url).facts[::-1]
                if f.unit is not None
                and f.values[0] == "number"
                and abs(number(f.text)) < 10**18
            }
            for (total, *context_and_unit), total_amount in amounts.items():
                summands = arcs.get(total, {}).items()
                terms = [
                    (weight, amounts.get((name, *context_and_unit)))
                    for name, weight in summands
                ]
                if terms and all(amount is not None for _, amount in terms):
                    with localcontext(HIGH_PRECISION_CONTEXT):
                        weighted_sum = sum(map(prod, terms))
                    reported = round_decimal(total_amount, 6)
                    computed = (
                        round_decimal(weighted_sum, 6)
                        if abs(weighted_sum) < 10**32
                        else None
                    )
                    yield url, total, *context_and_unit, reported, computed, len(
                        terms
                    ), reported == computed

    def mirror_targets(self) -> Iterator[tuple]:
        for item in self.targets:
            is_pending = (
                item.path not in self.held and self.first_targets[item.path] is item
            )
            yield *item.place, item.route, item.source, item.path, is_pending

    def loose_files(self) -> Iterator[tuple]:
        for item in self.targets:
            for position, url in enumerate([] if item.source else item.files):
                yield *item.place, item.path, position, url.split("/")[-1], url

    def mirror_year_range(self) -> Iterator[tuple]:
        for path in {
            item.path for item in self.targets if item.feed.feed_year in YEARS
        }:
            item = self.obtainable.get(path)
            if path in self.held:
                yield path, "present", None, None
            elif item and item.source:
                yield path, "downloaded", *get_size_and_hash(self.archives[item.source])
            else:
                yield path, "packed" if item else "failed", None, None

    def mirror_single_month(self) -> Iterator[tuple]:
        for path, item in self.obtainable.items():
            if path.startswith("2013/01/"):
                members = self.members(item)
                if members and all(content is not None for _, content in members):
                    yield from (
                        (path, n, m[0], *get_size_and_hash(m[1]))
                        for n, m in enumerate(members)
                    )
                else:
                    yield path, -1, None, None, None

    def stream_mirror(self) -> Iterator[tuple]:
        for path, item in self.obtainable.items():
            checksum = (
                get_size_and_hash(self.archives[item.source])[1]
                if item.source
                else None
            )
            yield path, item.feed.feed_id, item.route, checksum

    def mirror_audit(self) -> Iterator[tuple]:
        for path in {*self.first_targets, *self.held}:
            item = self.first_targets.get(path)
            stored_size = self.held.get(path)
            payload = self.archives.get(item.source) if item else None
            expected_size = None if payload is None else len(payload)
            size_status = "ok" if expected_size == stored_size else "wrong_size"
            check_status = "unchecked" if expected_size is None else size_status
            status = (
                "orphan"
                if not item
                else "missing" if stored_size is None else check_status
            )
            yield path, status, stored_size, expected_size

    def loose_file_packing(self) -> Iterator[tuple]:
        for path, item in self.obtainable.items():
            for position, (name, content) in enumerate(
                () if item.source else self.members(item)
            ):
                yield path, position, name, *get_size_and_hash(content)

    def loose_filing_facts(self) -> Iterator[tuple]:
        for path, item in self.obtainable.items():
            for fact in [] if item.source else read_instance(self.members(item)).custom:
                yield path, fact.no, fact.name.lower(), fact.period_date, *fact.values

    def catalog_rebuild(self) -> Iterator[tuple]:
        def write_order_key(item: Record) -> tuple:
            published_at = parse_timestamp(item.pubDate)[1]
            return item.feed.fetched_at, published_at, item.filing_id or "", item.place

        valid_items = [
            item
            for item in self.items
            if item.companyName and parse_timestamp(item.pubDate)[0]
        ]
        valid_items.sort(key=write_order_key)
        catalog = {
            (item.companyName, parse_timestamp(item.pubDate)[0]): item
            for item in valid_items
        }
        for key, item in catalog.items():
            period = read_date(item.period, "%Y%m%d")
            yield *key, item.link, item.source or item.guid, item.formType, period, item.raw_xml
