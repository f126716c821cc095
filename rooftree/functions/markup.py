"""Extract elements, attributes and text from HTML pages.

Every pattern consumes the page token by token from the start instead of searching it, so tag-like
text inside a comment, a script or an attribute value is never matched as a real tag.
The quantifiers are possessive: they neither backtrack nor recurse, regardless of page length.
"""

from __future__ import annotations

import re
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.arrays import prefix_scan
from rooftree.functions.binding import bind
from rooftree.functions.entities import ENTITY, join_decoded

# Maximum nesting depth handled by regex alone. Deeper elements fall back to counting tags.
_MAX_NESTING_DEPTH = 12

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_TAG_BODY = rf"(?:[^>=]++|=\s*+(?:{_QUOTED})?+)*+"
_ATTRIBUTE = rf"[\s/]*+[^\s/>=]++(?:\s*+=\s*+(?>{_QUOTED}|[^\s>]*+))?+"
_ATTRIBUTE_VALUE = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""


def _start_tag(tag: str, condition: str = "") -> str:
    return rf"<(?i:{tag})(?=[\s/>]){condition}{_TAG_BODY}>"


def _end_tag(tag: str) -> str:
    return rf"</(?i:{tag})(?=[\s/>])[^>]*+(?:>|\z)"


def _raw_text(tag: str) -> str:
    """Match the content of a raw text element such as `script`, where `<` does not open a tag."""
    return rf"(?:[^<]++|(?!{_end_tag(tag)})<)*+"


_NOT_TEXT = "|".join(
    [
        _start_tag("script") + _raw_text("script"),
        _start_tag("style") + _raw_text("style"),
        rf"</?[A-Za-z]{_TAG_BODY}(?:>|\z)",
        r"<!--(?s:.*?)(?:-->|\z)",
        r"<[!?][^>]*+(?:>|\z)",
    ]
)


def _tokens_until(stop: str) -> str:
    """Match whole tokens up to the first one that matches `stop`, or to the end of the input."""
    return rf"(?:[^<]++|(?!{stop})(?>{_NOT_TEXT}|<))*+"


def _attribute_value_prefix(attribute: str) -> str:
    """Match from the end of a tag name to the start of the value of `attribute`."""
    name = rf"[\s/]*+(?i:{attribute})(?![^\s/>=])"
    return rf"(?:(?!{name}){_ATTRIBUTE})*+{name}\s*+=\s*+"


def _start_tag_of_class(tag: str, css_class: str) -> str:
    """Match a start tag that has one given class, or whose attribute equals a given class list."""
    name = re.escape(css_class)
    if " " in css_class:
        values = [f"{quote}{name}{quote}" for quote in "\"'"]
    else:
        values = [rf"{quote}(?:[^{quote}]*\s)?{name}[\s{quote}]" for quote in "\"'"]
        values.append(rf"{name}[\s>]")
    return _start_tag(
        tag, rf"(?={_attribute_value_prefix('class')}(?:{'|'.join(values)}))"
    )


def _non_self_closing_tag(tag: str) -> str:
    """Match a start tag that is not self-closing."""
    return rf"{_start_tag(tag)}(?<!/>)"


def _element_content(tag: str, depth: int = _MAX_NESTING_DEPTH) -> str:
    """Match up to an element's end tag, or to the end of the page if nesting exceeds `depth`."""
    if depth == 0:
        return "(?s:.*+)"
    nested = rf"{_non_self_closing_tag(tag)}{_element_content(tag, depth - 1)}(?:{_end_tag(tag)})?+"
    return rf"(?:[^<]++|{nested}|(?!{_end_tag(tag)})(?>{_NOT_TEXT}|<))*+"


def _all_matches(html: Column, pattern: str) -> Column:
    """Return group 1 of each match, where every match must start where the previous one ended."""
    return F.regexp_extract_all(html, F.lit(rf"\G{pattern}"), 1)


def _first_match(html: Column, pattern: str) -> Column:
    """Return group 1 of the match anchored at the start of the input; null if there is none."""
    return F.get(F.regexp_extract_all(html, F.lit(rf"\A{pattern}"), 1), 0)


def script_after(html: Column, marker: str, delimiter: str | None = None) -> Column:
    """Extract the code after `marker` in the first `script` element containing it, or null.

    If `delimiter` is given, extract the code after its first occurrence in that element instead,
    or an empty string if it does not occur.
    """

    def skip_past(text: str) -> str:
        return rf"(?:(?!{re.escape(text)}|{_end_tag('script')})(?s:.))*+(?:{re.escape(text)})"

    script_start = rf"{_start_tag('script')}(?={skip_past(marker)})"
    code = rf"{skip_past(delimiter or marker)}?+({_raw_text('script')})"
    return _first_match(html, rf"{_tokens_until(script_start)}{script_start}{code}")


def first_attribute(html: Column, tag: str, css_class: str, name: str) -> Column:
    """Extract and decode an attribute of the first `tag` element with the given class, or null."""
    prefix = _tokens_until(_start_tag_of_class(tag, css_class))
    value = _first_match(
        html, rf"{prefix}<[^\s/>]++{_attribute_value_prefix(name)}{_ATTRIBUTE_VALUE}"
    )
    return join_decoded(_all_matches(value, f"([^&]++|{ENTITY})"), in_attribute=True)


def attribute_per_element(
    html: Column, outer: tuple[str, str], inner: tuple[str, str], name: str
) -> Column:
    """Extract an attribute of the first `inner` element in each `outer` element, in page order.

    Both are (tag, class) pairs, and their tags must differ. An outer element with no inner match
    yields null. The page is scanned once and split after each inner tag, whose value applies to all
    outer elements still open in that segment, so unclosed elements add no extra cost.
    """
    tag = outer[0]
    outer_start = _start_tag_of_class(*outer)
    inner_start = _start_tag_of_class(*inner)
    boundary = rf"{outer_start}|{_non_self_closing_tag(tag)}|{_end_tag(tag)}"

    def depth_delta(token: Column) -> Column:
        return F.when(token.startswith("</"), -1).otherwise(1)

    def flag_open(tokens: Column) -> Column:
        def to_flags(depths: Column) -> Column:
            suffix_min = F.reverse(prefix_scan(F.reverse(depths), F.least))
            is_open = F.zip_with(
                depths, suffix_min, lambda depth, min_depth: min_depth >= depth
            )
            return F.zip_with(
                tokens, is_open, lambda token, flag: F.when(is_outer(token), flag)
            )

        return F.array_compact(
            bind(prefix_scan(F.transform(tokens, depth_delta), add), to_flags)
        )

    def is_outer(token: Column) -> Column:
        return token.rlike(rf"\A{outer_start}")

    def extract_values(segment: Column) -> Column:
        flags = bind(
            _all_matches(segment, rf"{_tokens_until(boundary)}({boundary})"), flag_open
        )
        return bind(
            first_attribute(segment, *inner, name),
            lambda value: F.transform(flags, lambda is_open: F.when(is_open, value)),
        )

    segments = _all_matches(
        html, rf"(?!\z)({_tokens_until(inner_start)}(?:{inner_start})?+)"
    )
    return F.flatten(F.transform(segments, extract_values))


def first_element(html: Column, tag: str, css_class: str) -> Column:
    """Extract the markup of the first `tag` element with the given class; null if there is none.

    The element extends to its matching end tag, regardless of how deeply the same tag is nested
    inside it, or to the end of the page if it is never closed.
    """
    start = _start_tag_of_class(tag, css_class)
    element = _first_match(
        html, rf"{_tokens_until(start)}({start}{_element_content(tag)})"
    )
    return bind(element, lambda markup: _trim_to_end_tag(markup, html, tag))


def _trim_to_end_tag(markup: Column, html: Column, tag: str) -> Column:
    """If the regex matched to the end of the page, count tags to find the element's actual end."""
    boundary = rf"{_non_self_closing_tag(tag)}|{_end_tag(tag)}"
    segments = _all_matches(markup, rf"(<{_TAG_BODY}>{_tokens_until(boundary)})")

    def state(depth: Column, count: Column) -> Column:
        return F.struct(depth.alias("depth"), count.alias("taken"))

    def merge(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + F.when(segment.startswith("</"), -1).otherwise(1)
        count = acc["taken"] + (depth > 0).cast("int")
        return F.when(acc["depth"] > 0, state(depth, count)).otherwise(acc)

    def truncate(parts: Column) -> Column:
        final = F.aggregate(
            F.slice(parts, 2, F.size(parts)), state(F.lit(1), F.lit(1)), merge
        )
        return F.array_join(F.slice(parts, 1, final["taken"]), "")

    return F.when(html.endswith(markup), bind(segments, truncate)).otherwise(markup)


def text_content(markup: Column) -> Column:
    """Extract visible text: strip tags, comments, scripts and styles, and decode entities once."""
    return join_decoded(
        _all_matches(markup, f"(?:(?=<)(?:{_NOT_TEXT}))*+([^<&]++|{ENTITY}|<)")
    )
