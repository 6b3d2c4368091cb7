"""Tokenize HTML into a flat sequence of tags and text in one pass, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

TEXT, LINK_TEXT, FURNITURE, INSET = "#text", "#link", "#furniture", "#inset"

# Block elements that contain prose.
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())

# Inline elements continue the current text block. All other elements end it.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Tags, ARIA roles and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)
_NON_BOILERPLATE_TAGS = frozenset(("html", "body", "main"))

# An article nested in one of these elements is a teaser for another page.
_TEASER_CONTAINER_TAGS = ("aside", "dialog", "footer", "nav", "template")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|iframe|noscript)(?![\w-]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_IGNORED_NAME_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[a-z]+")
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

Token = tuple[int, str, str | None]
"""A token's start offset in the page, kind and text. The text is None at a block boundary."""


def tokenize(page: str) -> Iterator[Token]:
    """Yield the tokens of an HTML page.

    A token's kind is a tag name, ``TEXT``, ``LINK_TEXT``, ``FURNITURE`` or ``INSET``. Comments,
    scripts and styles are skipped. A boilerplate element (menu, advert, form, etc.) and its content
    collapse to a single ``FURNITURE`` token, or ``INSET`` if it directly follows prose. If it wraps
    the page's ``main`` element or the headline of the first article, normal tokenization resumes
    from that point.
    """
    elements = _OpenElements()
    position = 0
    follows_prose = False
    for markup in _MARKUP.finditer(page):
        begin = markup.start()
        if begin > position and elements.furniture_depth is None:
            yield position, elements.text_kind(), _decode_entities(page[position:begin])
        position = markup.end()
        _, closing, name, attributes = markup.groups()
        if name:
            name = name.lower()
            kind = elements.close(name) if closing else elements.open(name, attributes)
            if kind == FURNITURE and follows_prose:
                kind = INSET
            if kind and name in INLINE:
                yield begin, kind, " " if name == "br" else ""
            elif kind:
                follows_prose = kind in PROSE or kind == INSET
                yield begin, kind, None
    if position < len(page) and elements.furniture_depth is None:
        yield position, elements.text_kind(), _decode_entities(page[position:])


class _OpenElements:
    """The stack of open elements at the current position.

    ``open`` and ``close`` return the tag's token kind, or None inside boilerplate.
    """

    def __init__(self) -> None:
        self.furniture_depth: int | None = None
        self._stack: list[str] = []
        self._counts: Counter[str] = Counter()
        self._article_seen = False

    def text_kind(self) -> str:
        return LINK_TEXT if self._counts["a"] else TEXT

    def open(self, name: str, attributes: str) -> str | None:
        if self._counts["p"] and name not in INLINE:
            self.close("p")
        if name in _CLOSED_BY_SIBLING and self._stack[-1:] == [name]:
            self.close(name)
        if name == "main":
            self.furniture_depth = None
        kind = name if self.furniture_depth is None else None
        if name == "h1" and self._is_in_wrapped_article():
            kind, self.furniture_depth = "article", None
        if (
            name in _VOID
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return kind
        if kind and self._is_furniture(name, attributes):
            kind, self.furniture_depth = FURNITURE, len(self._stack)
        self._article_seen |= kind in ("article", "h1")
        self._stack.append(name)
        self._counts[name] += 1
        return kind

    def close(self, name: str) -> str | None:
        if self._counts[name]:
            while (closed_tag := self._stack.pop()) != name:
                self._counts[closed_tag] -= 1
            self._counts[name] -= 1
        depth = self.furniture_depth
        if depth is not None and len(self._stack) <= depth:
            self.furniture_depth = None
        return name if depth is None or len(self._stack) < depth else None

    def _is_in_wrapped_article(self) -> bool:
        if self._article_seen or not self._counts["article"]:
            return False
        return not any(self._counts[tag] for tag in _TEASER_CONTAINER_TAGS)

    def _is_furniture(self, name: str, attributes: str) -> bool:
        if name in _BOILERPLATE_TAGS and not (
            name == "header" and self._counts["article"]
        ):
            return True
        return (
            bool(attributes)
            and name not in _NON_BOILERPLATE_TAGS
            and _has_boilerplate_attributes(attributes)
        )


def _has_boilerplate_attributes(attributes: str) -> bool:
    values = dict(_ATTRIBUTE.findall(attributes.lower()))
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return True
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    return not _BOILERPLATE_WORDS.isdisjoint(
        _NAME_WORD.findall(_IGNORED_NAME_PATTERN.sub("", names))
    )


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Numeric references too long for Python to parse are truncated and remain invalid.
    """
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
