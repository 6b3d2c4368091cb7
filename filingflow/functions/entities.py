"""HTML entity decoding with built-in Spark functions, to avoid sending text to Python workers."""

from __future__ import annotations

import html
import html.entities
import json
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches plain text, an entity, or a bare ampersand.
_TOKEN_PATTERN = (
    "[^&]++|&(?:#[0-9]{1,32}|#[xX][0-9A-Fa-f]{1,32}|[A-Za-z][A-Za-z0-9]*+);|&"
)

# Control codes and noncharacters, most of which HTML drops or interprets as Windows-1252.
_SPECIAL_CODES = (
    *range(0x20),
    *range(0x7F, 0xA0),
    *range(0xFDD0, 0xFDF0),
    *(plane << 16 | low_bits for plane in range(17) for low_bits in (0xFFFE, 0xFFFF)),
)


def decode_entities(text: Column | str) -> Column:
    """Decode named, decimal and hex entities in one pass, leaving unknown names unchanged."""

    def decode_token(token: Column) -> Column:
        return (
            F.when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(F.coalesce(_decode_named_entity(token), token))
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), decode_token),
        "",
    )


def _decode_named_entity(entity: Column) -> Column:
    """Look up a named entity. Spark map lookups are linear, so keys are grouped by first letter."""
    entities_by_letter = defaultdict(dict)
    for name, characters in html.entities.html5.items():
        if name.endswith(";"):
            entities_by_letter[name[0]][f"&{name}"] = characters
    entity_map = F.from_json(
        F.lit(json.dumps(entities_by_letter)), "map<string, map<string, string>>"
    )
    return F.try_element_at(
        F.try_element_at(entity_map, F.substring(entity, 2, 1)), entity
    )


def _decode_numeric_entity(entity: Column) -> Column:
    # Eight digits, decimal or hex, are enough to detect a value outside the Unicode range.
    digits = F.regexp_extract(entity, r"&#[xX]?+0*(\w{1,8})", 1)
    is_hex = F.substring(entity, 3, 1).isin("x", "X")
    code = F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).cast("long")
    # Bind the code point to a lambda argument so it is evaluated once rather than per reference.
    return F.transform(F.array(code), _decode_code_point)[0]


def _decode_code_point(code: Column) -> Column:
    entries = json.dumps(
        [{"code": n, "text": html.unescape(f"&#{n};")} for n in _SPECIAL_CODES]
    )
    overrides = F.from_json(F.lit(entries), "array<struct<code: bigint, text: string>>")
    # Prepend a byte order mark (BOM) so that U+FEFF is not itself treated as one and dropped.
    encoded = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    return F.when(code.between(0xD800, 0xDFFF) | (code > 0x10FFFF), "\ufffd").otherwise(
        F.coalesce(
            F.try_element_at(F.map_from_entries(overrides), code),
            F.decode(encoded, "UTF-32"),
        )
    )
