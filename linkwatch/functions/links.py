"""Link finding in message HTML, plain text and watch cells, as column expressions."""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkwatch.functions.entities import decode_entities
from linkwatch.functions.text import WS_CLASS, let, strip_ws

# Prefixes of links that point inside the chat service itself. The second has no
# trailing slash, so any host starting "matrix.to" counts as internal.
INTERNAL_PREFIXES = ("https://tchap.gouv.fr/", "https://matrix.to")
# Prefix of a message permalink: prefix + room id + "/" + event id.
PERMALINK_PREFIX = "https://tchap.gouv.fr/#/room/"

# First url written as plain text: http(s) at a word boundary, or "www.", then
# the longest run of non-white-space characters.
RAW_URL = rf"(?U)\bhttps?://[^{WS_CLASS}]+|www\.[^{WS_CLASS}]+"
# Every http(s) link of a cell: stops at white space, ')', ']', '<', '>' and quotes.
CELL_URL = rf"(?U)https?://[^{WS_CLASS})\]<>\"']+"
TRAILING_PUNCT = ".,;"

# HTML pieces.
_COMMENT = r"(?s)<!--.*?(-->|\z)"
_MX_REPLY = r"(?is)<mx-reply\b[^>]*>(.*?</mx-reply\s*>|.*)"
# The rest of a tag up to its end; a '>' inside quotes does not end it.
ATTRS = r"""[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+"""
# An anchor without closing tag ends where the next one begins, or with the text.
_ANCHOR = rf"(?is)<a(\s{ATTRS})?>(.*?)(?:</a\s*>|(?=<a[\s>])|\z)"
# The second form is for tags with a single quote mark too many.
TAG = rf"<[a-zA-Z/!?]{ATTRS}>|<[a-zA-Z/!?][^>]*>"
# What a removed node becomes: a tag of its own, so neighbouring text stays apart.
REMOVED = "<!>"
# Joins text pieces for one decoding pass; it cannot occur in HTML text.
_PIECE_SEP = "\u0000"


def is_internal(link: Column) -> Column:
    return link.startswith(INTERNAL_PREFIXES[0]) | link.startswith(INTERNAL_PREFIXES[1])


def permalink(room_id: Column, event_id: Column) -> Column:
    """Message permalink; null when the room or the event id is null."""
    return F.concat(F.lit(PERMALINK_PREFIX), room_id, F.lit("/"), event_id)


def may_hold_raw_url(text: Column) -> Column:
    """False only when ``text`` cannot match RAW_URL: it has neither 'http' nor 'www.'."""
    return text.contains("http") | text.contains("www.")


def may_hold_href(html: Column) -> Column:
    """False only when no href of ``html`` can start with 'http': the letters are
    not there, and no numeric character reference could spell them either
    (named references decode only to punctuation and spaces)."""
    return html.contains("http") | html.contains("&#")


def raw_link(text: Column) -> Column:
    """Leftmost plain-text url of ``text``; null if none or if that one is internal.

    The cheap substring test skips the regex for texts that cannot hold a url.
    """
    t = F.coalesce(text, F.lit(""))
    m = F.regexp_extract(t, RAW_URL, 0)
    found = let(m, lambda u: F.when((u == F.lit("")) | is_internal(u), F.lit(None).cast("string")).otherwise(u))
    return F.when(may_hold_raw_url(t), found)


def text_pieces(html: Column, sep: str) -> Column:
    """Text nodes of an HTML fragment: entities decoded, each stripped, empty
    ones dropped, joined by ``sep``.

    The fragment is split on tags first (so ``&lt;b&gt;`` stays text), the
    pieces are decoded in one pass over their NUL-joined text, then split again.
    """
    joined = F.array_join(F.split(html, TAG), _PIECE_SEP)
    pieces = F.transform(F.split(decode_entities(joined), _PIECE_SEP), strip_ws)
    return F.array_join(F.filter(pieces, lambda p: p != F.lit("")), sep)


def _attr_value(attrs: Column, pattern: str) -> Column:
    """Value of one attribute in an attribute string, any quoting, entities decoded."""
    def value(a: Column) -> Column:
        v = F.concat(F.regexp_extract(a, pattern, 1), F.regexp_extract(a, pattern, 2), F.regexp_extract(a, pattern, 3))
        return F.when(a.rlike(pattern), decode_entities(v))

    return let(F.coalesce(attrs, F.lit("")), value)


def attr_pattern(name: str) -> str:
    """The first attribute ``name`` of a tag, whose value is one of three groups; values of others are passed over whole."""
    other = rf"""(?!{name}\s*=)[^\s=>/"']++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]*+))?+"""
    return rf"""(?is)\A(?:<\w++)?+(?:[\s/]*+{other})*+[\s/]*+{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*))"""


def html_link(formatted_body: Column) -> Column:
    """First external anchor of a message's HTML, quoted replies left out.

    Returns ``struct(link, title)``, both null when no anchor qualifies. An
    anchor qualifies when its href starts with http:// or https:// and is not
    internal; the title is the anchor's text pieces joined with no separator.
    HTML that cannot hold such an href (see ``may_hold_href``) skips the regex
    work, which is most of the cost of reading chat lines.
    """
    raw = F.coalesce(formatted_body, F.lit(""))
    fb = F.regexp_replace(F.regexp_replace(raw, _COMMENT, REMOVED), _MX_REPLY, REMOVED)
    anchors = let(fb, lambda b: F.arrays_zip(
        F.regexp_extract_all(b, F.lit(_ANCHOR), 1).alias("attrs"),
        F.regexp_extract_all(b, F.lit(_ANCHOR), 2).alias("inner"),
    ))
    cands = F.transform(
        anchors, lambda a: F.struct(_attr_value(a["attrs"], attr_pattern("href")).alias("href"), a["inner"].alias("inner"))
    )
    good = F.filter(
        cands,
        lambda a: (a["href"].startswith("http://") | a["href"].startswith("https://")) & ~is_internal(a["href"]),
    )
    found = let(F.get(good, 0), lambda first: F.struct(
        first["href"].alias("link"),
        F.when(first.isNotNull(), text_pieces(first["inner"], "")).alias("title"),
    ))
    none = F.struct(F.lit(None).cast("string").alias("link"), F.lit(None).cast("string").alias("title"))
    return F.when(may_hold_href(raw), found).otherwise(none)


def message_link(formatted_body: Column) -> Column:
    """Link and title of a message: the HTML anchor, else the first raw url with
    title ''. Only the formatted body is searched."""
    def choose(h: Column) -> Column:
        use_raw = h["link"].isNull() | (h["link"] == F.lit("")) | (h["link"] == F.lit("None"))
        return F.when(use_raw, F.struct(raw_link(formatted_body).alias("link"), F.lit("").alias("title"))).otherwise(h)

    return let(html_link(formatted_body), choose)


def cell_links(text: Column) -> Column:
    """All external links of a text cell, in order, without repeats.

    Trailing '.', ',' and ';' are trimmed; links of the chat service's own host are
    dropped (the matrix.to host is kept, as in stored cells it is a real link).
    """
    t = F.coalesce(text, F.lit(""))
    found = F.regexp_extract_all(t, F.lit(CELL_URL), 0)
    trimmed = F.transform(found, lambda u: F.rtrim(u, F.lit(TRAILING_PUNCT)))
    links = F.array_distinct(F.filter(trimmed, lambda u: ~u.startswith(INTERNAL_PREFIXES[0])))
    return F.when(t.contains("http"), links).otherwise(F.array().cast("array<string>"))


def host(link: Column) -> Column:
    """Lower-cased host of a link: after the first '://' (or from the start for
    'www.'), up to the first '/', '?', '#', ':' or the end."""
    after_scheme = F.regexp_extract(link, r"^.*?://([^/?#:]*)", 1)
    from_start = F.regexp_extract(link, r"^([^/?#:]*)", 1)
    h = F.when(link.startswith("www."), from_start).when(link.contains("://"), after_scheme)
    return F.lower(h)


@functools.lru_cache(maxsize=None)
def message_link_of(column: str) -> Column:
    """``message_link`` of the named column, built once per process.

    The expression has a few hundred nodes and each one is a call into the JVM;
    a Column is an unresolved expression that any number of DataFrames can
    share, so jobs reuse one instead of building it again.
    """
    return message_link(F.col(column))
