"""Extract a table from an HTML page using Spark regular expressions.

Every pattern scans token by token from a known position, so tags inside comments, scripts or
quoted attributes are never mistaken for real tags. Possessive quantifiers prevent backtracking
and recursion regardless of page size. The functions return SQL strings so that they can be
nested in array lambdas.
"""

from __future__ import annotations

import re

from playcurve.functions.html_entities import decode_entities_sql
from playcurve.functions.text import OUTER_WHITE_SPACE, let_sql, sql_literal

_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_END = rf"[^>=]*+(?:=\s*+{_ATTRIBUTE_VALUE}[^>=]*+)*+>?+"
_MARKUP = "|".join(
    [
        *(
            rf"<{tag}{_NAME_END}{_TAG_END}.*?(?:</{tag}\s*+>|\z)"
            for tag in ("script", "style")
        ),
        rf"</?+[a-z]{_TAG_END}",
        r"<!--.*?(?:-->|\z)",
        r"<[!?][^>]*+>?+",
    ]
)
_PLAIN_TEXT = r"\A(?! )[ -%'-;=-~]*+(?<! )\z"


def _regex_literal(regex: str) -> str:
    return sql_literal(f"(?is){regex}")


def _until_tag_pattern(stop: str) -> str:
    """Build a regex matching whole tokens up to the first ``stop`` tag or the end of input."""
    return rf"[^<]*+(?:(?!{stop})(?:{_MARKUP}|<)[^<]*+)*+"


def _through_next_tag_pattern(tag: str, unless: str) -> str:
    """Build a regex matching through the next opening ``tag``; fails if ``unless`` comes first."""
    return rf"{_until_tag_pattern(rf'<(?:{tag}|{unless}){_NAME_END}')}<{tag}{_NAME_END}{_TAG_END}"


def _content_pattern(stop_tags: str) -> str:
    """Build a regex capturing everything up to the next opening or closing tag in ``stop_tags``."""
    return f"({_until_tag_pattern(rf'</?+(?:{stop_tags}){_NAME_END}')})"


def _table_class_pattern(css_class: str) -> str:
    """Build a regex for the start of a table tag with the exact, case-sensitive ``css_class``."""
    name = f"(?-i:{re.escape(css_class)})"
    class_prefix = r"[\s/]*+class\s*+=\s*+"
    other_attribute = (
        rf"(?!{class_prefix})[\s/]*+[^\s/>=]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
    )
    class_value = rf""""(?:[^"]*\s)?{name}[\s"]|'(?:[^']*\s)?{name}[\s']|{name}[\s>]"""
    return rf"<table{_NAME_END}(?:{other_attribute})*+{class_prefix}(?:{class_value})"


def table_rows_sql(page: str, css_class: str) -> str:
    """Build SQL that extracts each row's inner HTML from the first table with ``css_class``.

    Only the first ``tbody`` is read; the result is null if the table or its ``tbody`` is missing.
    The page is scanned once: the first match advances to the start of the body, and each
    subsequent match captures a row.
    """
    prefix = rf"{_until_tag_pattern(_table_class_pattern(css_class))}{_through_next_tag_pattern('tbody', unless='/table')}"
    row = _through_next_tag_pattern(
        "tr", unless="/?+(?:tbody|tfoot|table)"
    ) + _content_pattern("t(?:r|body|foot|able)")
    matches = f"regexp_extract_all({page}, {_regex_literal(rf'\G(?:\A{prefix}|(?!\A){row})')})"
    return let_sql(
        "found", matches, "if(size(found) > 0, slice(found, 2, size(found)), NULL)"
    )


def row_cells_sql(row: str) -> str:
    """Build SQL that extracts the inner HTML of each ``td`` in a row, skipping ``th`` cells."""
    cell = _through_next_tag_pattern("td", unless="/tr") + _content_pattern("t[dh]")
    return f"regexp_extract_all({row}, {_regex_literal(rf'\G{cell}')})"


def cell_text_sql(cell: str) -> str:
    """Build SQL that decodes, strips and concatenates the text nodes of a cell."""
    cleaned = f"regexp_replace({decode_entities_sql('piece')}, {sql_literal(OUTER_WHITE_SPACE)}, '')"
    joined = f"array_join(transform(split({cell}, {_regex_literal(_MARKUP)}), piece -> {cleaned}), '')"
    return f"if({cell} RLIKE {sql_literal(_PLAIN_TEXT)}, {cell}, {joined})"
