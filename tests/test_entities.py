"""Test HTML entity decoding against ``html.unescape``, with synthetic valid and malformed text."""

from __future__ import annotations

import html
import html.entities

import pytest

from filingflow.functions.markup import decode_entities
from filingflow.operators.documents import html_documents, table_cells
from tests.builders import make_document_row, make_df, table
from tests.comparing import rows


def decoded(spark, texts):
    input_df = make_df(spark, "text string", [(text,) for text in texts]).repartition(2)
    return dict(rows(input_df.withColumn("decoded", decode_entities("text"))))


def test_decodes_named_and_numeric_entities(spark):
    edge_cases = [
        0xD7FF,
        0xD800,
        0xDFFF,
        0xE000,
        0xFEFF,
        0x1F600,
        10**7,
        2**32 + 65,
        10**31,
    ]
    plane_boundaries = [
        (plane << 16) + offset for plane in range(1, 18) for offset in range(-3, 1)
    ]
    code_points = [*range(300), *range(0xFDCF, 0xFDF1), *edge_cases, *plane_boundaries]
    templates = "&#{};", "&#{:032};", "&#x{:x};", "&#X{:032X};"
    texts = [f"a&{name}b" for name in html.entities.html5 if name.endswith(";")]
    texts += [
        template.format(code_point)
        for code_point in code_points
        for template in templates
    ]
    assert decoded(spark, texts) == {text: html.unescape(text) for text in texts}


def test_preserves_non_entities_and_does_not_double_decode(spark):
    unchanged = [
        None,
        "",
        "&",
        "a&&b;\n",
        "&;",
        "&#;",
        "&#x;",
        "&#1f;",
        "&amp",
        f"&#{'1' * 33};",
    ]
    expected = {"&amp;lt;&#38;#65;": "&lt;&#65;", "😀&&gt;&Amp;": "😀&>&Amp;"}
    assert (
        decoded(spark, [*unchanged, *expected])
        == dict(zip(unchanged, unchanged)) | expected
    )


@pytest.mark.parametrize("parse", [html_documents, table_cells])
def test_document_parsing_uses_no_python_udfs(spark, parse, capsys):
    parse(
        table(spark, "filing_docs", [make_document_row("F1", "<td>&amp;")]).repartition(
            2
        )
    ).explain()
    assert "Python" not in capsys.readouterr().out
