"""Small versions of all input tables in which nearly every row is an edge case.

All data is synthetic, including the corrupt bytes and malformed text. Values are drawn from
short lists, so ties, duplicates and hot keys are common.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime
from pathlib import Path
from random import Random

from filingflow.sources.tables import SCHEMAS
from tests import builders
from tests.builders import HOST, time_at

CIKS = ["0000000001"] * 4 + [f"{number:010d}" for number in range(2, 8)]
NAMES = [
    "Acme",
    "ACME",
    " acme\t",
    "Café & Söhne",
    "ÉCLAIR 100%",
    "a_b (x)",
    "Ωmega 😀",
    "",
    None,
]
FORMS = (
    ["10-K"] * 5
    + ["10-K/A"] * 3
    + ["10-Q", "10-Q/A", "10-k", "4", "4/A", "424B2", "10-K/A/A"]
)
DAYS = [
    date(2016, 3, 31),
    date(2017, 2, 1),
    date(2017, 2, 2),
    date(2018, 1, 1),
    date(2019, 12, 31),
]
NUMBERS = [
    *["5", " 5.0\n", "0", "-500", "500", "1234000"],
    *["+7", ".5", "12.", "1e3", "2500000", "0.01"],
]
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "1,000",
    "NaN",
    "½",
    "1f",
    "9" * 31,
    "1e18",
    "0.0000005",
    "-1.5E-11",
]
EDGE_CASE_WEIGHTS = ["-1.0", " .5 ", "heavy", "1e9", "0.333333333333", "1e40"]
CONCEPTS = [
    *["us-gaap:Revenues"] * 6,
    *["us-gaap:Assets", "us-gaap:Liabilities", "us-gaap:StockholdersEquity"] * 2,
    *["us-gaap:NetIncomeLoss"] * 2,
    *[
        "us-gaap:OperatingIncomeLoss",
        "US-GAAP:Assets",
        "Assets",
        "madein:Sales",
        "srt:Reserves",
    ],
    *["acme:Backlog", "ACME:backlog", "bolt:Backlog", "acme:TradeIn"],
    *["acme:A:B", ":Bare", "acme:É"],
]
HEADERS = {
    "dei:DocumentType": ["10-K", " 10-k ", "", None],
    "DEI:DocumentTypeNote": ["note"],
    "dei:EntityRegistrantName": NAMES,
    "dei:TradingSymbol": ["acm", "ACM", "bolt", " "],
    "dei:AmendmentFlag": ["TRUE", "0", "no"],
    "dei:DocumentFiscalYearFocus": ["2017", " 2018\n", "17", "FY17"],
    "acme:DocumentPeriodEndDate": ["2017-12-31", "2017-02-30", "2017-12-31T00:00:00"],
}
PERIODS = [
    *[(f"{year}-12-31", None, None) for year in (2016, 2017)] * 2,
    *[
        (None, f"{year}-01-01", f"{year}-12-31")
        for year in (2013, 2015, 2016, 2017, 2017)
    ],
    (None, "2016-12-25", "2017-12-31"),
    (None, "2017-01-01", "2017-03-31"),
    (None, "2017-04-01", " 2017-06-30\n"),
    (None, "2017-07-01", "2017-09-30"),
    (None, "2017-01-01", "2017-09-30"),
    (None, "2016-12-25", "2017-09-30"),
    (None, "2017-01-01", "2017-09-24"),
    (None, "2017-12-31", "2017-12-31"),
    (None, "2017-12-31", "2017-01-01"),
    ("2017-02-30", "2017-01-01", "2017-02-07"),
    ("2017-1-5", "", None),
    (None, None, None),
]
DIMS = [
    *[[]] * 7,
    *[
        None,
        [("geo", "EU")],
        [("geo", "US")],
        [("geo", None)],
        [("a", "x"), ("b", "y")],
    ],
]
MARKUP = [
    *[
        "<p>",
        "</P>",
        "<br/>",
        "<HTML lang=en>",
        "<!DOCTYPE html>",
        "<title>",
        "</TITLE >",
        " < ",
    ],
    *["<table>", "</table>", "<TR>", "</tr>", "<td>", "<td a='1'>", "<th>", "</td>"],
    *["<thead>", "<>"],
    *[
        "<!-- <td>hidden -->",
        "<script>x='</p><td>'</script>",
        "<STYLE>b{}</STYLE>",
        "<track>",
    ],
    *[" Item 1. ", " ITEM 1a.", " item 7.", "Item 123. ", "xItem 2. "],
    *["\n\t", "&nbsp;", "&amp;lt;"],
    *[
        "&#233;",
        "&#x1F600;",
        "&nosuch;",
        " AT&T ",
        "$ 1,200.50",
        "(3)",
        "-4",
        "12%",
        "½",
    ],
    *[" risk ", " Risk", " café ", " CAFÉ", " going concern ", " the "] * 2,
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Generate every input table and write it to ``data_dir``."""
    generator = _TableGenerator(seed)
    for name in SCHEMAS:
        builders.write_table(data_dir, name, getattr(generator, name)())


class _TableGenerator(Random):
    """Random test data generator with one row-yielding method per input table."""

    def rarely(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def moment(self, start: int, stop: int) -> datetime:
        """Return a random timestamp on, or a few microseconds after, a 12-hour boundary."""
        return time_at(
            hours=12 * self.randrange(start, stop), microseconds=self.choice([0, 9])
        )

    def publication_time(self) -> str | None:
        time = self.choice(["02:00:00", "23:30:00"])
        zone = self.choice(["EST", "EDT", "GMT"])
        valid = f"Mon, {self.choice(DAYS):%d %b %Y} {time} {zone}"
        invalid = [
            "Mon, 30 Feb 2018 10:00:00 EST",
            "Mon, 01 Jan 2018 24:00:00 EST",
            valid[:-3] + "PST",
        ]
        return self.rarely(valid, f" {valid}\n", None, *invalid)

    def value(self) -> str | None:
        return self.rarely(self.choice(NUMBERS), *EDGE_CASE_VALUES)

    def decimals(self) -> str | None:
        return self.choice([None, "-3", "+2", "0", "INF", "2.0", "12"])

    def listings(self) -> Iterator[dict]:
        for listing_id in range(300):
            yield builders.listing(
                listing_id,
                batch_seq=self.randrange(4),
                received_at=self.moment(-70, -50),
                filing_id=f"F{self.rarely(self.randrange(150), 0)}",
                cik=self.rarely(self.choice(CIKS), None, "0000000001"),
                company_name=self.choice(NAMES),
                form_type=self.rarely(self.choice(FORMS), None, "", "/A"),
                filing_date=self.rarely(
                    f"{self.choice(DAYS):%m/%d/%Y}", None, "02/30/2018", "1/2/2018"
                ),
                period_text=self.choice(
                    ["20171231", " 20171231", "20160630", "20171340", None]
                ),
                pub_date=self.publication_time(),
                sic=self.choice(["3559", "3559", "6726", None]),
                item_link=self.choice([None, f"{HOST}/{listing_id}"]),
                guid=self.choice([None, "guid"]),
                enclosure_urls=self.choice([None, [], ["first", "second"]]),
            )

    def xbrl_elements(self) -> Iterator[tuple]:
        for filing_no in range(10, 160):
            cik = self.choice(CIKS)
            num_copies = self.rarely(1, 2)
            for pos in range(self.choice([1, 12, 40])):
                name = self.rarely(self.choice(CONCEPTS), *HEADERS)
                text = self.choice(HEADERS[name]) if name in HEADERS else self.value()
                context = self.rarely(f"c{self.randrange(4)}", None, "C0")
                unit = self.rarely("usd", "USD", "eur", None)
                row = (
                    f"F{filing_no}",
                    pos,
                    cik,
                    name,
                    context,
                    unit,
                    self.decimals(),
                    None,
                    text,
                )
                yield from [row] * num_copies

    def xbrl_contexts(self) -> Iterator[tuple]:
        for filing_no in range(5, 155):
            for pos in range(6):
                context_id = self.rarely(f"c{pos % 5}", None, "c1")
                row = (
                    f"F{filing_no}",
                    pos,
                    context_id,
                    *self.choice(PERIODS),
                    self.choice(DIMS),
                )
                yield from [row] * self.rarely(1, 2)

    def filing_docs(self) -> Iterator[dict]:
        for filing_no in range(130):
            target = f"{HOST}/F{self.choice([filing_no + 1, filing_no + 1, self.randrange(140)])}.htm"
            links = [f'<a href="{target}#top">', f"<A class=x HREF = '{target}'>"]
            links += ['<a href="#top">']
            links += [f'<a data-href="{HOST}/F1.htm">', f'<area href="{HOST}/F2.htm">']
            parts = self.choices(MARKUP, k=self.choice([0, 8, 40])) + self.sample(
                links, 2
            )
            suffix = self.rarely("", "<!-- open", "<script>open", "<b open")
            yield builders.make_document_row(
                f"F{filing_no}",
                self.rarely("".join(parts) + suffix, None, "", "plain risk"),
                url=f"{HOST}/F{self.rarely(filing_no, 3, filing_no + 1)}.htm",
                fetched_at=self.moment(-66, -54),
            )

    def company_names(self) -> Iterator[tuple]:
        for _ in range(120):
            shared_name = self.choice(["Firm {}", " FIRM\t {}"]).format(
                self.randrange(70)
            )
            yield f"{self.randrange(80):010d}", self.rarely(shared_name, *NAMES)

    def lookups(self) -> Iterator[tuple]:
        for lookup_id in range(80):
            yield (
                lookup_id,
                self.rarely(self.choice(CIKS[:-1]), None, "unknown"),
                self.choice(NAMES),
                self.choice([None, "", "", "10-", "10-K/A", "4", "10-k"]),
                self.choice([None, *DAYS]),
                self.choice([None, *DAYS]),
                self.choice([None, "exclude", "include", "only", "ONLY"]),
                self.choice([None, -1, 0, 1, 3, 2**31 - 1]),
            )

    def searches(self) -> Iterator[tuple]:
        queries = [
            None,
            "",
            " \t",
            "acme",
            "ACME acme",
            "é",
            "e",
            "%",
            "_",
            "(",
            "söhne  CAFÉ",
            "😀",
        ]
        queries += [
            "ωMEGA",
            "firm 1",
            "risk",
            "going, concern risk",
            "café",
            "the nothing",
        ]
        for search_id, query in enumerate(queries * 2):
            yield search_id, "name" if search_id < len(queries) else "text", query

    def request_log(self) -> Iterator[tuple]:
        urls = [
            f"{self.choice([HOST, 'HTTP://Edge.example', 'bare'])}/{n}"
            for n in range(60)
        ]
        for request_id in range(200):
            row = (
                request_id,
                self.rarely(self.choice(urls[:55]), urls[0]),
                time_at(hours=self.randrange(-3, 3) * 8),
                self.choice([None, 200, 299, 301, 302, 302, 307, 399, 404]),
                self.rarely(self.choice(urls), None),
                self.rarely(50, None, 10000, 10001),
            )
            yield from [row] * self.rarely(1, 3)

    def feeds(self) -> Iterator[dict]:
        for feed_id in range(30):
            encoding = self.choice(["UTF-8", "windows-1252"])
            items = [self.item() for _ in range(self.choice([0, 3, 12]))]
            feed_xml = builders.build_feed(
                *items, encoding=encoding, title=self.choice([" €", ""])
            )
            payload = self.rarely(
                feed_xml, None, b"", feed_xml[:-200], b"<html><p>Busy</p></html>"
            )
            year, month = self.choice(
                [(2013, 1), (2013, 2), (2018, 1), (2018, 2), (2019, 12)]
            )
            fetched_at = time_at(hours=self.randrange(3))
            yield builders.feed(
                feed_id, year=year, month=month, payload=payload, fetched_at=fetched_at
            )

    def item(self) -> str:
        filenames = [
            f"{self.randrange(9)}.xml",
            "a.xsd",
            "a.htm",
            "A.XML",
            "absent.xsd",
            "a_cal.xml",
        ]
        return builders.item(
            self.randrange(45),
            files=self.choice(
                [None, None, self.choices(filenames, k=self.randrange(4))]
            ),
            extra=self.rarely(
                "", '<enclosure url="second.zip"/>', "<title>2</title>", "<enclosure/>"
            ),
            title=self.rarely("Filing", None, " ", "R & D", "<![CDATA[<a> & b]]> c"),
            companyName=self.rarely(
                "Acme", None, "", ' “Café”, "€" \\ &amp;\r\nCo ', "#1", "ACME"
            ),
            filingDate=self.rarely("01/31/2018", None, "02/30/2018", "\n12/31/2019 "),
            cikNumber=self.rarely("0000000007", None, " 0000000008 "),
            accessionNumber=self.rarely(f"F{self.randrange(9)}", None),
            period=self.rarely("20171231", None, "2017123"),
            pubDate=self.publication_time(),
            **self.rarely(
                {}, {"link": None}, {"guid": None}, {"link": f"{HOST}/a.b/no-extension"}
            ),
        )

    def archives(self) -> Iterator[dict]:
        for filing_no in range(42):
            arcs = [
                (
                    *self.choices("ABCDE", k=2),
                    self.choice(["1", "1", "1", *EDGE_CASE_WEIGHTS]),
                )
                for _ in range(self.randrange(9))
            ]
            members = [("a.xsd", b"<schema/>"), ("a.xml", self.instance())]
            members += [("a_cal.xml", self.rarely(builders.linkbase(*arcs), b"<open>"))]
            members += self.rarely(
                [], [("A.XSD", b"<schema/>")], [("a.xml", self.instance())]
            )
            valid_zip = builders.build_zip(*self.sample(members, len(members)))
            corrupt_zips = [
                valid_zip.replace(b"<schema/>", b"<broken/>"),
                valid_zip.replace(b"FY", b"YF"),
            ]
            edge_cases = [
                b"",
                valid_zip[:-30],
                builders.build_zip(),
                builders.build_zip(members[0]),
                *corrupt_zips,
            ]
            payload = (
                edge_cases[filing_no] if filing_no < len(edge_cases) else valid_zip
            )
            yield builders.make_download_row(
                builders.archive_url(filing_no), payload, hours=filing_no
            )

    def damaged_archives(self) -> Iterator[dict]:
        for filing_no in range(12):
            instance_xml = self.instance()
            payload = builders.build_zip(
                ("a.xml", instance_xml[: self.randrange(len(instance_xml))])
            )
            yield builders.make_download_row(builders.archive_url(filing_no), payload)

    def standard_concepts(self) -> Iterator[tuple]:
        yield "us-gaap:Backlog", "Backlog", "Orders that are not yet filled."
        yield "us-gaap:TradeIns", None, None
        yield "us-gaap:", " ", ""

    def concept_labels(self) -> Iterator[tuple]:
        for label_id in range(60):
            label = self.choice(
                [None, " ", "Open orders", "BACKLOG (note 3)", "Trade-ins"]
            )
            yield label_id, self.choice(CIKS), self.choice(CONCEPTS), label

    def concept_reviews(self) -> Iterator[tuple]:
        for review_id in range(30):
            standard_concept = self.choice([None, "us-gaap:Backlog", "us-gaap:Unknown"])
            yield review_id, self.choice(CIKS), self.choice(
                CONCEPTS
            ), time_at(), standard_concept

    def single_files(self) -> Iterator[dict]:
        for file_no in range(8):
            yield builders.make_download_row(f"{HOST}/{file_no}.xml", self.instance())
        for name in ("a.xsd", "a.htm", "a_cal.xml"):
            yield builders.make_download_row(f"{HOST}/{name}", b"")

    def mirror_files(self) -> Iterator[tuple]:
        yield "2018/01/temp/leftover.xml", 5, time_at()
        for filing_no in range(0, 50, 2):
            yield f"2018/01/0000000007-{filing_no}-xbrl.zip", self.choice(
                [0, 22]
            ), time_at()
            yield f"2018/02/0000000007-{filing_no}-index-xbrl.zip", 22, time_at()

    def instance(self) -> bytes:
        parts = []
        for _ in range(self.choice([0, 25, 25])):
            name = self.choice(
                [*(f"acme:{letter}" for letter in "ABCDE" * 8), *CONCEPTS, *HEADERS]
            )
            text = self.choice(HEADERS[name]) if name in HEADERS else self.value()
            escaped = (text or "").replace("&", "&amp;")
            text = self.rarely(escaped, 'a "b",\\\n&#13;c\\', "\\N", "1e999")
            attributes = {
                "unitRef": self.rarely("usd", None),
                "decimals": self.decimals(),
            }
            non_null_attributes = {
                key: value for key, value in attributes.items() if value
            }
            context = self.rarely("FY", "END", "fy", "LATE")
            parts.append(builders.fact(name, text, context, **non_null_attributes))
        parts += [
            f"<!-- {builders.fact('acme:Hidden')} -->",
            builders.fact(
                "acme:Outer", f"<![CDATA[<b>]]> {builders.fact('acme:Inner')} "
            ),
            builders.fact(
                "acme:Nil", "", **{"xsi:nil": self.choice(["1", "true", "false"])}
            ),
            '<context id="FY"><period><instant>1999-01-01</instant></period></context>',
            '<context id="LATE"><period><forever/></period></context>',
        ]
        instance_xml = builders.instance(*parts)
        return self.rarely(
            instance_xml,
            instance_xml[:-5],
            b"\xef\xbb\xbf" + instance_xml,
            b'<!DOCTYPE x [<!ENTITY a "b">]>' + instance_xml,
            instance_xml.decode().encode("utf-16"),
        )
