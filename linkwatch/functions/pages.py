"""Page HTML -> plain text for the model, as column expressions.

Removed first, in one left-to-right pass: comments and script, style and
noscript elements (a script may hold "</p>", so these go before any tag split).
Removed nodes become an empty tag so neighbouring text stays apart.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkwatch.functions.links import ATTRS, REMOVED, attr_pattern, text_pieces
from linkwatch.functions.entities import decode_entities
from linkwatch.functions.text import collapse_ws, let, nonempty, strip_ws

# Characters of page text given to the model.
MAX_TEXT_CHARS = 8000

_HIDDEN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<script\b[^>]*>.*?(?:</script\s*>|\z)"
    r"|<style\b[^>]*>.*?(?:</style\s*>|\z)"
    r"|<noscript\b[^>]*>.*?(?:</noscript\s*>|\z)"
)
_TITLE = r"(?is)<title\b[^>]*>(.*?)(?:</title\s*>|\z)"
_META = rf"(?is)<meta\b{ATTRS}>"


def visible_html(html: Column) -> Column:
    return F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, REMOVED)


def page_title(vis: Column) -> Column:
    inner = F.when(vis.rlike(_TITLE), F.regexp_extract(vis, _TITLE, 1))
    return text_pieces(inner, "")


def _value_of(m: Column, pattern: str) -> Column:
    return F.concat(F.regexp_extract(m, pattern, 1), F.regexp_extract(m, pattern, 2), F.regexp_extract(m, pattern, 3))


def _first_meta_content(metas: Column, attr: str, value: str) -> Column:
    """struct(found, content) of the first <meta> whose ``attr`` equals ``value``."""
    p_attr, p_content = attr_pattern(attr), attr_pattern("content")
    hit = F.get(F.filter(metas, lambda m: m.rlike(p_attr) & (decode_entities(_value_of(m, p_attr)) == F.lit(value))), 0)
    return let(hit, lambda h: F.struct(
        h.isNotNull().alias("found"),
        F.when(h.rlike(p_content), decode_entities(_value_of(h, p_content))).alias("content"),
    ))


def page_description(vis: Column) -> Column:
    """Content of the first meta name=description, else of the first meta
    property=og:description; stripped. The fallback applies only when no
    description meta exists at all."""
    metas = F.regexp_extract_all(vis, F.lit(_META), 0)

    def pick(ms: Column) -> Column:
        d = _first_meta_content(ms, "name", "description")
        return let(d, lambda dd: F.when(dd["found"], dd["content"]).otherwise(
            _first_meta_content(ms, "property", "og:description")["content"]))

    return strip_ws(F.coalesce(let(metas, pick), F.lit("")))


def page_body_text(vis: Column) -> Column:
    """Text of the whole document: pieces stripped, joined by a space, every
    white-space run made one space."""
    return collapse_ws(text_pieces(vis, " "))


def page_text(html: Column, max_chars: int = MAX_TEXT_CHARS) -> Column:
    """Title, description and body text joined by newlines, cut to ``max_chars``."""

    def parts(vis: Column) -> Column:
        joined = F.concat_ws(
            "\n", nonempty(page_title(vis)), nonempty(page_description(vis)), nonempty(page_body_text(vis))
        )
        return F.substring(joined, 1, max_chars)

    return let(visible_html(html), parts)


@functools.lru_cache(maxsize=None)
def page_text_of(column: str) -> Column:
    """``page_text`` of the named column, built once per process (see
    ``linkwatch.functions.links.message_link_of``)."""
    return page_text(F.col(column))
