"""Extract text, tags and links from possibly malformed HTML.

A tag runs from ``<`` followed by a letter, ``/``, ``!`` or ``?`` to the next ``>``. Preprocess
markup with ``strip_hidden_markup`` before passing it to any other function in this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingflow.functions.entities import decode_entities

_TAG_BODY = "[A-Za-z/!?][^>]*+"
# Consume the remaining input in one match when no ``>`` follows, to avoid a quadratic scan.
_UNCLOSED_TAG = f"(<{_TAG_BODY})"
_NAME_END = r"(?=[ \t\r\n/>])"
_HIDDEN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    rf"|(script|style){_NAME_END}.*?(?:</\1{_NAME_END}[^>]*+>|\z))"
)
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_ATTRIBUTE = rf"(?i)href\s*=\s*({_QUOTED})|[^\s=/]++(?:\s*=\s*(?:{_QUOTED}|\S*+))?"


def _before_tag_pattern(tag_start: str) -> str:
    """Build a regex for all text and complete tags before the first tag matching ``tag_start``."""
    return f"(?:[^<]++|<(?![A-Za-z/!?])|<(?!{tag_start})[^>]*+>)*+"


def strip_hidden_markup(document: Column | str) -> Column:
    """Replace comments, scripts and styles with a space. Unclosed ones extend to end of input."""
    return F.regexp_replace(document, _HIDDEN, " ")


def visible_text(markup: Column | str) -> Column:
    """Extract visible text by stripping tags, decoding entities and collapsing whitespace."""
    decoded = decode_entities(
        F.regexp_replace(markup, f"<{_TAG_BODY}>|{_UNCLOSED_TAG}", "$1 ")
    )
    return F.trim(F.regexp_replace(decoded, r"[ \t\r\n\xA0]{2,}|[\t\r\n\xA0]", " "))


def root_tag(markup: Column | str) -> Column:
    """Return the lowercased name of the first start tag, or null if there is none."""
    pattern = rf"\A{_before_tag_pattern('[A-Za-z]')}<([A-Za-z][^ \t\r\n/>]*+)[^>]*+>"
    return F.lower(_first_capture(markup, pattern))


def title(markup: Column | str) -> Column:
    """Return the visible text of the first title element, or null if it is missing or unclosed."""
    pattern = (
        rf"(?i)\A{_before_tag_pattern('title' + _NAME_END)}<title[^>]*+>"
        rf"({_before_tag_pattern('/title' + _NAME_END)})</title[^>]*+>"
    )
    return visible_text(_first_capture(markup, pattern))


def mark_tags(markup: Column | str, tag_names: Sequence[str]) -> Column:
    """Replace the given tags with ``<!name>`` or ``<!/name>``, and all other tags with ``<!>``.

    The result can be split on a tag without false matches inside other tags.
    """
    pattern = f"(?i)<(?:(/?(?:{'|'.join(tag_names)})){_NAME_END}[^>]*+|{_TAG_BODY})>|{_UNCLOSED_TAG}"
    return F.regexp_replace(F.regexp_replace(markup, pattern, "$2<!$1>"), r"<!>\z", "")


def links(markup: Column | str) -> Column:
    """Extract distinct, non-empty quoted ``href`` values from ``a`` tags, stripping fragments."""
    anchors = _all_captures(
        markup, f"(?i)<(?:a{_NAME_END}([^>]*+)|{_TAG_BODY})>|{_UNCLOSED_TAG}"
    )
    quoted_hrefs = F.flatten(
        F.transform(anchors, lambda anchor: _all_captures(anchor, _ATTRIBUTE))
    )
    urls = F.transform(
        quoted_hrefs, lambda href: F.regexp_extract(href, r"(?s)\A.([^#]*).", 1)
    )
    return F.array_distinct(F.array_remove(urls, ""))


def _first_capture(text: Column | str, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def _all_captures(text: Column | str, pattern: str) -> Column:
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")
