"""Test the table parser on synthetic pages against hand-written results and Python's HTMLParser."""

import html
from html.entities import html5
from html.parser import HTMLParser

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playcurve.functions.html_entities import decode_entities_sql
from playcurve.functions.html_table import cell_text_sql, row_cells_sql, table_rows_sql
from tests.samples import page
from tests.support import evaluate_column

ONE_ROW = "<tbody><tr><td>x</td></tr></tbody></table>"
DECOY_TABLE = (
    '<table class="common-table"><tbody><tr><td>decoy</td></tr></tbody></table>'
)


def parse_html_tables(spark, pages, css_class="common-table"):
    cells_sql = f"transform({row_cells_sql('tr')}, td -> {cell_text_sql('td')})"
    table_sql = f"transform({table_rows_sql('x', css_class)}, tr -> {cells_sql})"
    return evaluate_column(spark, F.expr(table_sql), pages)


class ReferenceTableParser(HTMLParser):
    """Reference implementation of the table parsing rules as a state machine."""

    def __init__(self, text):
        super().__init__()
        self.rows = None
        self.state = "page"
        self.in_script = False
        self.feed(text)

    def handle_starttag(self, tag, attributes):
        self.in_script = tag == "script"
        if (self.state, tag) == ("page", "table"):
            classes = (dict(attributes).get("class") or "").split()
            self.state = "table" if "common-table" in classes else "page"
        elif (self.state, tag) == ("table", "tbody"):
            self.rows, self.state = [], "body"
        elif (self.state, tag) == ("body", "tr"):
            self.rows.append([])
        elif (self.state, tag) == ("body", "td"):
            self.rows[-1].append("")
            self.state = "cell"

    def handle_endtag(self, tag):
        self.in_script = False
        transitions = {
            ("cell", "td"): "body",
            ("body", "tbody"): "done",
            ("table", "table"): "done",
        }
        self.state = transitions.get((self.state, tag), self.state)

    def handle_data(self, data):
        if self.state == "cell" and not self.in_script:
            self.rows[-1][-1] += data.strip()


def random_page(rng):
    ignored_markup = [
        "",
        "\n",
        f"<!-- {DECOY_TABLE} -->",
        f"<SCRIPT a='>'>x = '{DECOY_TABLE}<!--'</script>",
        "<track>",
    ]
    fragments = [
        *ignored_markup,
        " 1,2 ",
        "&nbsp;",
        "&amp;lt;",
        "&#43",
        "&#x2b;",
        "&lt;td&gt;",
        "　é",
        "&c",
    ]
    fragments += ["<b> 3 </b>", "<br/>", '<i title="</td>">', "a > b", "&notit;"]

    def make_element(tag, content, class_attrs=("",)):
        decoy_attrs = [
            "",
            " id=a",
            ' title="> class=common-table "',
            " data-class='common-table'",
        ]
        leading_attr = rng.choice(decoy_attrs)
        tag = rng.choice([tag, tag.upper()])
        return f"{rng.choice(ignored_markup)}<{tag}{leading_attr}{rng.choice(class_attrs)}>{content}</{tag} >"

    def repeat_up_to(factory, max_count):
        return "".join(factory() for _ in range(rng.randint(0, max_count)))

    def make_cell():
        return make_element(
            rng.choice(["td", "td", "th"]),
            repeat_up_to(lambda: rng.choice(fragments), 4),
        )

    def make_section():
        rows = repeat_up_to(lambda: make_element("tr", repeat_up_to(make_cell, 3)), 3)
        return make_element(rng.choice(["tbody", "tbody", "thead", "tfoot"]), rows)

    class_attrs = [
        "",
        " CLASS = common-table",
        " class='a\ncommon-table b'",
        ' class="common-table"',
    ]
    class_attrs += [' class="common-table-x"', ' class="Common-Table"']
    return repeat_up_to(
        lambda: make_element("table", repeat_up_to(make_section, 3), class_attrs), 4
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(pick=st.randoms(use_true_random=True))
def test_matches_reference_parser_on_random_pages(spark, pick):
    pages = [random_page(pick) for _ in range(300)]
    for text, rows in parse_html_tables(spark, pages).items():
        assert rows == ReferenceTableParser(text).rows, text


def test_parses_only_first_tbody_of_first_matching_table(spark):
    expected = {
        f'<table class="wide common-table">{ONE_ROW}{DECOY_TABLE}': [["x"]],
        f'<table class="common-table"><tbody></tbody>{ONE_ROW}': [],
        f'<table class="common-table"><tr><td>no body</td></tr></table>{DECOY_TABLE}': None,
        f'<table class="uncommon-table">{ONE_ROW}': None,
        f"<!-- never closed {DECOY_TABLE}": None,
        page((), ("1 < 2", " <b> a </b> b ")): [[], ["1 < 2", "ab"]],
        "<tr><td>x</td></tr>": None,
        "": None,
        None: None,
    }
    assert parse_html_tables(spark, expected) == expected


def test_custom_css_class_is_matched_literally(spark):
    expected = {
        f'{DECOY_TABLE}<table class="a.b\'s">{ONE_ROW}': [["x"]],
        f'<table class="axb\'s">{ONE_ROW}': None,
    }
    assert parse_html_tables(spark, expected, "a.b's") == expected


def test_entity_decoding_matches_html_unescape(spark):
    texts = [f"a&{name}b" for name in html5]
    texts += [
        f"&#{code};"
        for code in (0, 9, 65, 128, 129, 159, 0xD800, 0x1F3B2, 0x110000, 10**30)
    ]
    texts += ["&#x0000000041", "&#X0;", f"&#x{'f' * 40};", "&#;", "&#xg"]
    texts += ["&", "&&amp;&", "&amp;amp;"]
    texts += ["&notin", "&notin;", "&unknown;", "", "plain"]
    decoded = evaluate_column(spark, F.expr(decode_entities_sql("x")), texts)
    assert decoded == {text: html.unescape(text) for text in texts}


def test_parses_large_page_without_truncation(spark):
    rows = [(str(n), " " * 20) for n in range(30_000)]
    text = "<p a=b>filler</p>" * 100_000 + page(*rows, ("<b>1</b>" * 50_000,))
    assert parse_html_tables(spark, [text])[text] == [
        *([n, ""] for n, _ in rows),
        ["1" * 50_000],
    ]
