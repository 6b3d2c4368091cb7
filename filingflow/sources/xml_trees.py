"""XML parsers that preserve names as written, including declared and undeclared prefixes."""

from __future__ import annotations

import codecs
import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from xml.etree.ElementTree import Element, SubElement, TreeBuilder
from xml.parsers import expat

DECLARED_ENCODING = r"""\A<\?xml[^>]*?\sencoding\s*=\s*["']([\w.-]+)["']"""

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<!\[CDATA\[(?P<cdata>.*?)(?:]]>|\Z)"
    r"|<[?!][^<>]*>?"
    r"|<(?P<closing>/?)(?P<name>[^\W\d][^\s/<>]*+)(?P<attributes>[^<>]*+)>"
    r"|</?(?:[^\W\d][^<>]*+)?\Z"
    r"|(?P<text><|[^<]+)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s/]+))""")
_REFERENCE = re.compile(r"&#?\w{1,32};")

_EXPAT_ENCODINGS = ("utf-8", "utf-8-sig", "utf-16")


class MalformedXmlError(Exception):
    """Raised when a document is not well-formed in its declared encoding."""


def parse_strictly(content: bytes, allow_entities: bool = False) -> Element | None:
    """Parse a document in its declared encoding and return the root, or ``None`` if malformed."""
    try:
        return next(
            parse_incrementally(iter([content]), lambda root: False, allow_entities)
        )
    except MalformedXmlError:
        return None


def parse_incrementally(
    chunks: Iterator[bytes],
    is_splittable: Callable[[Element], bool],
    allow_entities: bool = False,
) -> Iterator[Element]:
    """Yield the root's children in tree fragments, so a large document is never fully in memory.

    If ``is_splittable(root)`` is true, completed children are yielded before each subsequent chunk.
    Raises ``MalformedXmlError`` on a parse error. Declared entities can expand far beyond the
    downloaded size, so they are treated as errors by default. External entities are never read.
    """
    first_chunk = next(chunks, b"")
    parser = _StrictParser(_detect_encoding(first_chunk), allow_entities)
    parser.feed(first_chunk)
    for chunk in chunks:
        root = parser.root
        if root is not None and len(root) > 1 and is_splittable(root):
            fragment = Element(root.tag)
            fragment.extend(root[:-1])
            del root[:-1]
            yield fragment
        parser.feed(chunk)
    parser.feed(b"", final=True)
    yield parser.root


def parse_leniently(content: bytes) -> tuple[Element, set[Element]]:
    """Parse malformed XML, returning a best-effort tree (unnamed root) and its unclosed elements.

    An end tag closes the nearest open element with the same name (case-insensitive), and is ignored
    if there is none. An unclosed element keeps only the text before its first child, and its
    children become its siblings. Duplicate attributes keep their first value, declared entities are
    not expanded, and a truncated tag at the end of the document is dropped.
    """
    builder = _LenientTreeBuilder()
    for token in _TOKEN.finditer(_decode_leniently(content)):
        if token["text"] or token["cdata"]:
            builder.add_text(token["cdata"] or _unescape(token["text"]))
        elif token["closing"]:
            builder.close(token["name"])
        elif token["name"]:
            raw_attributes = reversed(_ATTRIBUTE.findall(token["attributes"]))
            builder.open(
                token["name"],
                {name: _unescape("".join(value)) for name, *value in raw_attributes},
            )
            if token["attributes"].endswith("/"):
                builder.close(token["name"])
    return builder.finish(), builder.unclosed


class _StrictParser:
    def __init__(self, encoding: str, allow_entities: bool) -> None:
        self.root: Element | None = None
        self._builder = TreeBuilder()
        self._expat = expat.ParserCreate()
        self._expat.buffer_text = True
        self._expat.StartElementHandler = self._start_root
        self._expat.EndElementHandler = self._builder.end
        self._expat.CharacterDataHandler = self._builder.data
        if not allow_entities:
            self._expat.EntityDeclHandler = _reject_entity_declaration
        self._decoder = None
        if encoding.lower() not in _EXPAT_ENCODINGS:
            try:
                b" ".decode(encoding, "ignore")
            except (LookupError, ValueError) as error:
                raise MalformedXmlError(f"{encoding} is no encoding of text") from error
            self._decoder = codecs.getincrementaldecoder(encoding)()

    def feed(self, chunk: bytes, final: bool = False) -> None:
        try:
            self._expat.Parse(
                self._decoder.decode(chunk, final) if self._decoder else chunk, final
            )
        except (expat.ExpatError, LookupError, ValueError) as error:
            raise MalformedXmlError(str(error)) from error

    def _start_root(self, name: str, attributes: dict[str, str]) -> None:
        self.root = self._builder.start(name, attributes)
        self._expat.StartElementHandler = self._builder.start


class _LenientTreeBuilder:
    def __init__(self) -> None:
        self.unclosed: set[Element] = set()
        self._path = [Element("")]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        parent = self._path[-1]
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + text
        else:
            parent.text = (parent.text or "") + text

    def open(self, name: str, attributes: dict[str, str]) -> None:
        self._depths[name.lower()].append(len(self._path))
        self._path.append(SubElement(self._path[-1], name, attributes))

    def close(self, name: str) -> None:
        if depths := self._depths[name.lower()]:
            self._abandon_below(depths.pop())
            self._path.pop()

    def finish(self) -> Element:
        self._abandon_below(0)
        return self._path[0]

    def _abandon_below(self, depth: int) -> None:
        """Mark open elements below ``depth`` as unclosed and promote their children to siblings."""
        for element in self._path[depth + 1 :]:
            self.unclosed.add(element)
            self._depths[element.tag.lower()].pop()
            self._path[depth].extend(list(element))
            del element[:]
        del self._path[depth + 1 :]


def _unescape(text: str) -> str:
    return _REFERENCE.sub(lambda match: html.unescape(match[0]), text)


def _reject_entity_declaration(name: str, *args: object) -> None:
    raise expat.ExpatError(f"the document declares the entity {name}")


def _detect_encoding(content: bytes) -> str:
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    match = re.match(DECLARED_ENCODING.encode(), content)
    return match[1].decode() if match else "utf-8-sig"


def _decode_leniently(content: bytes) -> str:
    try:
        return content.decode(_detect_encoding(content), "replace")
    except (LookupError, ValueError):
        return content.decode("utf-8", "replace")
