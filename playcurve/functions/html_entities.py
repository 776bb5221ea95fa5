"""Browser-compatible decoding of HTML entities such as ``&amp;``, ``&#43;`` and ``&#x2B;``."""

from __future__ import annotations

import html
from html.entities import html5, name2codepoint

from playcurve.functions.text import let_sql, sql_literal

# HTML5 named entities, with the common ones first because lookups are linear scans.
_NAMED_ENTITIES = {
    name: html5[name]
    for name in sorted(
        html5, key=lambda name: (name.rstrip(";") not in name2codepoint, len(name))
    )
}

# Legacy entities such as &nbsp may omit the semicolon; the longest match takes precedence.
_LEGACY_ENTITY_PATTERN = "|".join(
    sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)
)

# HTML maps code 0 to the replacement character and decodes codes 128 to 159 as Windows-1252.
_REMAPPED_CODES = {
    str(code): html.unescape(f"&#{code};") for code in (0, *range(128, 160))
}


def _lookup_sql(entries: dict[str, str], key: str) -> str:
    """Build SQL that looks up ``key`` in ``entries``, yielding null if it is missing.

    Entries are encoded as one string literal, which keeps the query plan much smaller than a map.
    Values must be at most two characters long and contain no spaces.
    """
    table = sql_literal("".join(f" {name}={value}" for name, value in entries.items()))
    position = f"nullif(instr(entries, concat(' ', {key}, '=')), 0)"
    value = f"substring_index(substr(entries, at + length({key}) + 2, 2), ' ', 1)"
    return let_sql("entries", table, let_sql("at", position, value))


def _decode_numeric_entity_sql(part: str) -> str:
    code = rf"""coalesce(
        try_cast(regexp_extract({part}, r'\A&#([0-9]+)') AS int),
        try_cast(conv(regexp_extract({part}, r'\A&#[xX]0*(\p{{XDigit}}{{1,7}})'), 16, 10) AS int)
    )"""
    character = f"""coalesce(
        {_lookup_sql(_REMAPPED_CODES, "string(code)")},
        CASE WHEN code <= {0x10FFFF} AND code NOT BETWEEN {0xD800} AND {0xDFFF}
            THEN decode(unhex(lpad(hex(code), 8, '0')), 'UTF-32') END,
        '\N{REPLACEMENT CHARACTER}')"""
    suffix = rf"regexp_replace({part}, r'\A&#([0-9]+|[xX]\p{{XDigit}}+);?', '')"
    return f"concat({let_sql('code', code, character)}, {suffix})"


def _decode_named_entity_sql(part: str) -> str:
    candidates = rf"""array(
        regexp_extract({part}, r'\A&([A-Za-z0-9]++;)'),
        regexp_extract({part}, r'\A&({_LEGACY_ENTITY_PATTERN})'))"""
    decoded = f"concat({_lookup_sql(_NAMED_ENTITIES, 'entity')}, substr({part}, length(entity) + 2))"
    return f"get(array_compact(transform({candidates}, entity -> {decoded})), 0)"


def decode_entities_sql(text: str) -> str:
    """Build SQL that decodes entities in one pass, preserving unknown ones and bare ampersands."""
    return rf"""array_join(transform(split({text}, '(?=&)'), part -> CASE
        WHEN NOT startswith(part, '&') THEN part
        WHEN part RLIKE r'\A&#([0-9]|[xX]\p{{XDigit}})' THEN {_decode_numeric_entity_sql("part")}
        ELSE coalesce({_decode_named_entity_sql("part")}, part)
    END), '')"""
