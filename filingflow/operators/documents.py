"""Extract text, sections and tables from the main HTML documents of filings, without shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions import markup
from filingflow.functions.evaluation import evaluate_once
from filingflow.functions.numbers import AMOUNT_TYPE

# A heading such as "Item 1A." at the start of the text or after a space.
_ITEM_HEADING_PATTERN = r"(?<![^ ])(?i:item) ([0-9]{1,2}[A-Za-z]?)\."

_AMOUNT_PATTERN = r"[0-9]{1,18}(?:\.[0-9]{1,6})?"


def html_documents(documents: DataFrame) -> DataFrame:
    """Replace ``html`` with ``root_tag``, ``title`` and ``visible_text`` (null for null HTML)."""
    return (
        documents.withColumn("html", markup.strip_hidden_markup("html"))
        .withColumns(
            {
                "root_tag": markup.root_tag("html"),
                "title": markup.title("html"),
                "visible_text": markup.visible_text("html"),
            }
        )
        .drop("html")
    )


def document_sections(documents: DataFrame) -> DataFrame:
    """Split each document on its item headings and keep the longest section per item code.

    A code usually also appears in the table of contents; ``markers`` counts its headings.
    """

    def parse_section(chunk: Column, position: Column) -> Column:
        text = F.trim(F.substr(chunk, F.instr(chunk, ".") + 1))
        return F.struct(
            F.upper(F.regexp_extract(chunk, rf"\A{_ITEM_HEADING_PATTERN}", 1)).alias(
                "item_code"
            ),
            (-F.length(text)).alias("shortness"),
            position.alias("position"),
            text.alias("section_text"),
        )

    def get_longest_section(code: Column) -> Column:
        first_index = F.array_position("codes", code).cast("int")
        return F.struct(
            code.alias("item_code"),
            F.element_at("sections", first_index)["section_text"].alias("section_text"),
            (F.size("codes") - F.size(F.array_remove("codes", code))).alias("markers"),
        )

    chunks = F.split("visible_text", f"(?={_ITEM_HEADING_PATTERN})")
    codes = F.array_remove(F.array_distinct("codes"), "")
    return (
        html_documents(documents)
        .select(
            "filing_id",
            evaluate_once(sections=F.sort_array(F.transform(chunks, parse_section))),
        )
        .select("*", evaluate_once(codes=F.col("sections.item_code")))
        .select("filing_id", F.inline(F.transform(codes, get_longest_section)))
        .withColumn("word_count", F.regexp_count("section_text", F.lit("[^ ]+")))
        .select("filing_id", "item_code", "section_text", "word_count", "markers")
    )


def table_cells(documents: DataFrame) -> DataFrame:
    """Return the position, text and parsed amount of each table cell, including unclosed cells.

    Positions are 1-based. A cell before the first table or row gets 0 for that position.
    """
    marked_html = markup.mark_tags(
        markup.strip_hidden_markup("html"), ["table", "tr", "td", "th"]
    )
    cell_pattern = r"(?is)<!t[dh]>(.*?)(?=<!/?t[a-z]+>|\z)"
    cells = F.regexp_extract_all("row", F.lit(cell_pattern), 1)
    return (
        documents.select(
            "filing_id", _split_at_tag(marked_html, "table").alias("table_no", "table")
        )
        .select(
            "filing_id",
            "table_no",
            _split_at_tag(F.col("table"), "tr").alias("row_no", "row"),
        )
        .select(
            "filing_id",
            "table_no",
            "row_no",
            F.posexplode(cells).alias("cell_no", "cell"),
        )
        .withColumn("cell_no", F.col("cell_no") + 1)
        .select("*", evaluate_once(cell_text=markup.visible_text("cell")))
        .withColumn("amount", _parse_formatted_amount("cell_text"))
        .drop("cell")
    )


def _split_at_tag(marked_html: Column, tag: str) -> Column:
    return F.posexplode(F.split(marked_html, f"(?i)<!{tag}>"))


def _parse_formatted_amount(column: str) -> Column:
    """Parse amounts in accounting format: ``$ 1,200.50``, ``-3``, or ``(3)`` for a negative."""
    stripped = F.translate(column, "$, ", "")
    signed = F.regexp_replace(stripped, rf"\A\(({_AMOUNT_PATTERN})\)\z", "-$1")
    return F.regexp_substr(signed, F.lit(rf"\A-?{_AMOUNT_PATTERN}\z")).cast(AMOUNT_TYPE)
