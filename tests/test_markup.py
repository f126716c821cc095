"""Tests for parsing HTML and JSON with column expressions. Malformed markup is synthetic."""

from __future__ import annotations

import json
import time
from html import unescape
from html.entities import html5
from random import Random

import pytest

from rooftree.functions import markup
from tests.support.builders import evaluate
from tests.support.by_hand import ElementParser

pytestmark = pytest.mark.usefixtures("spark")

TARGET_TAG = '<div class="a b">'


def first_text(html):
    return markup.text_content(markup.first_element(html, "div", "a b"))


def first_links(html):
    return markup.attribute_per_element(html, ("div", "a b"), ("a", "c d"), "href")


def test_element_ends_at_matching_closing_tag():
    cases = {
        f"{TARGET_TAG}one<div>two</div>three</div>out</div>": "onetwothree",
        f"{TARGET_TAG}a{'<div>' * 300}b{'</div>' * 300}c</div>out": "abc",
        f"{TARGET_TAG}a<div/>b</div>out": "ab",
        f"{TARGET_TAG}a<!-- </div> --><script>'</div>'</script>b</DIV >out": "ab",
        f"{TARGET_TAG}<p title='</div>'>a</p><divider>b</divider></div>out": "ab",
        f"{TARGET_TAG}never <b>closed": "never closed",
        f"{TARGET_TAG}</div>{TARGET_TAG}second</div>": "",
        f"{TARGET_TAG}1 < 2 > 0 <3</div>": "1 < 2 > 0 <3",
    }
    assert evaluate(first_text, cases) == cases


def test_matches_exact_tag_and_class_outside_comments_and_scripts():
    cases = {
        "<DIV\nid=x CLASS = 'a b' hidden>yes</div>": "yes",
        '<div class="a b c">no</div>': None,
        '<div class="A B">no</div>': None,
        '<div data-class="a b">no</div>': None,
        "<div title='class=\"a b\"'>no</div>": None,
        '<span class="a b">no</span>': None,
        f"<!-- {TARGET_TAG}no</div> -->": None,
        f"<script>'{TARGET_TAG}no</div>'</script>": None,
        "": None,
        None: None,
    }
    assert evaluate(first_text, cases) == cases


def test_large_page_is_not_truncated():
    page = f"{'<p>filler</p>' * 100_000}{TARGET_TAG}{'<i>x</i>&amp;' * 50_000}</div>"
    assert evaluate(first_text, [page])[page] == "x&" * 50_000


def test_matches_reference_parser_on_random_pages():
    tokens = [TARGET_TAG, "<div>", "<div>", "</div>", "</div>", "<b>", "</b>", "<br/>"]
    tokens += [
        "<!-- <div> -->",
        *(f'<a class="c d" href="/{n}"></a>' for n in range(2)),
    ]
    tokens += [
        "x",
        " ",
        "é",
        "\n",
        "&amp;",
        "&lt;",
        "&#65;",
        "< ",
        ">",
        '<p title="a>b">',
    ]
    rng = Random(0)
    pages = ["".join(rng.choices(tokens, k=rng.randrange(120))) for _ in range(400)]
    matches = {page: ElementParser(page).root.find("div", "a b") for page in pages}
    expected_texts = {
        page: divs[0].text if divs else None for page, divs in matches.items()
    }
    assert evaluate(first_text, pages) == expected_texts

    def get_first_href(div):
        return next((link.attributes["href"] for link in div.find("a", "c d")), None)

    assert evaluate(first_links, pages) == {
        page: [*map(get_first_href, matches[page])] for page in pages
    }


@pytest.mark.parametrize("n_links", [1, 20_000])
def test_parses_many_unclosed_elements_within_time_limit(n_links):
    page = (
        TARGET_TAG * (20_000 // n_links) + '<a class="c d" href="/x">x</a>'
    ) * n_links
    start_time = time.monotonic()
    assert evaluate(first_links, [page])[page] == ["/x"] * 20_000
    assert time.monotonic() - start_time < 60


def test_entities_are_decoded_once_and_match_html_unescape():
    texts = [f"a&{name} z" for name in html5]
    texts += [
        "&amp;lt;",
        "&#38;amp;",
        "&",
        "&;",
        "&#",
        "&#;",
        "&#x;",
        "&&amp;",
        "R&D",
        "&bogus;",
    ]
    texts += [
        "&notit;",
        "&copy=1",
        "&#65abc",
        "&#x41g",
        "&#X000000041;",
        "&#128;",
        "&#x1F600;",
    ]
    texts += [
        "&#0;",
        "&#xD800;",
        "&#x110000;",
        "&#xFEFF;",
        "&#99999999999;",
        "&#xFFFFFFFFFF;",
    ]
    assert evaluate(markup.text_content, texts) == {
        text: unescape(text) for text in texts
    }


def test_entity_split_by_tag_is_not_decoded():
    cases = {"&am<b></b>p;": "&amp;"}
    assert evaluate(markup.text_content, cases) == cases


def test_first_attribute_supports_all_quoting_styles():
    cases = {
        '<a class="a b" href="/x?a=1&amp;b=2&copy=3">': "/x?a=1&b=2&copy=3",
        "<a HREF='/it\"s' class='a b'>": '/it"s',
        '<a href=/bare/1 class="a b">': "/bare/1",
        '<a data-href="/no" class="a b" href="">': "",
        '<a href="/other"></a><a class="a b" href="/1"></a><a class="a b" href="/2">': "/1",
        '<a class="a b"></a><a href="/other">': None,
    }
    assert (
        evaluate(lambda html: markup.first_attribute(html, "a", "a b", "href"), cases)
        == cases
    )


def test_marker_matches_only_inside_script_body():
    cases = {
        "<p>M = 1</p><script>a</script><SCRIPT defer>b M = 2 M = 3</script>": " 2 M = 3",
        "<script>M =</script><script>M = 2</script>": "",
        "<script>M = '</div>' < 2": " '</div>' < 2",
        "<script>M = 1" + "</script " * 20_000: " 1",
        "<script data-x='M = 1'></script>M = 2": None,
        "<!-- <script>M = 1</script> -->": None,
        "<script>m = 1</script>": None,
    }
    assert evaluate(lambda html: markup.script_after(html, "M ="), cases) == cases
