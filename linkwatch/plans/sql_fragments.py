"""DuckDB SQL text of the column rules, for the SQL that states report results.

Each report that plain SQL can state carries that SQL as a constant beside its
code; the tests run it in DuckDB over the same tables and compare rows. The
pieces here spell the shared rules (white space, entities, HTML text, links,
Paris time, the message link and the category decoding) in DuckDB's dialect:
RE2 regexes with the 'g' option, 1-based lists and ``lambda`` syntax.
"""

from __future__ import annotations

from linkwatch.functions.links import INTERNAL_PREFIXES, PERMALINK_PREFIX
from linkwatch.functions.text import RE2_WS_CLASS as WS
from linkwatch.functions.text import clean_text_sql

#: Stated here anew, so that the SQL does not repeat a fault of the column expressions.
NAMED_ENTITIES = [("lt", "<"), ("gt", ">"), ("quot", '"'), ("apos", "'"), ("nbsp", "\u00a0"), ("copy", "©"), ("middot", "·")]
TAG = r"<[a-zA-Z/!?][^>]*>"

INTERNAL_A, INTERNAL_B = INTERNAL_PREFIXES


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip_sql(e: str) -> str:
    return f"regexp_replace({e}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def decode_sql(e: str) -> str:
    """Character references: named ones, then decimal and hex, then &amp; last."""
    out = e
    for name, ch in NAMED_ENTITIES:
        out = f"replace({out}, '&{name};', {q(ch)})"
    out = (f"list_reduce(regexp_extract_all({out}, '&#([0-9]{{1,7}});', 1), "
           f"lambda acc, n: replace(acc, '&#' || n || ';', chr(n::INTEGER)), {out})")
    out = (f"list_reduce(regexp_extract_all({out}, '&#[xX][0-9a-fA-F]{{1,6}};', 0), "
           f"lambda acc, r: replace(acc, r, chr(('0x' || regexp_extract(r, '([0-9a-fA-F]+);', 1))::INTEGER)), {out})")
    return f"replace({out}, '&amp;', '&')"


def pieces_sql(e: str, sep: str) -> str:
    """Text pieces between tags: decoded, stripped, empty ones dropped, joined."""
    return (f"array_to_string(list_filter(list_transform(string_split_regex({e}, {q(TAG)}), "
            f"lambda p: {strip_sql(decode_sql('p'))}), lambda p: p <> ''), {q(sep)})")


def not_internal(e: str) -> str:
    return f"NOT starts_with({e}, {q(INTERNAL_A)}) AND NOT starts_with({e}, {q(INTERNAL_B)})"


def ordered_distinct(e: str) -> str:
    return f"list_filter({e}, lambda u, i: list_position({e}, u) = i)"


def cell_links_sql(e: str) -> str:
    """All http(s) links of a text, trailing '.,;' trimmed, chat host dropped, first kept."""
    found = f"regexp_extract_all(coalesce({e}, ''), 'https?://[^{WS})\\]<>\"'']+', 0)"
    kept = (f"list_filter(list_transform({found}, lambda u: rtrim(u, '.,;')), "
            f"lambda u: NOT starts_with(u, {q(INTERNAL_A)}))")
    return ordered_distinct(kept)


def paris_minute_sql(t: str) -> str:
    instant = f"CASE WHEN {t} >= 1000000000000 THEN epoch_ms({t})::TIMESTAMPTZ ELSE to_timestamp({t}) END"
    return f"strftime(timezone('Europe/Paris', {instant}), '%Y-%m-%d %H:%M')"


def permalink_sql(room: str = "room_id", event: str = "event_id") -> str:
    return f"{q(PERMALINK_PREFIX)} || {room} || '/' || {event}"


def host_sql(link: str) -> str:
    return (f"lower(CASE WHEN starts_with({link}, 'www.') THEN regexp_extract({link}, '^([^/?#:]*)', 1) "
            f"WHEN contains({link}, '://') THEN regexp_extract({link}, '^.*?://([^/?#:]*)', 1) END)")


RAW_LINK_MATCH = f"regexp_extract(coalesce(content.formatted_body, ''), '\\bhttps?://[^{WS}]+|www\\.[^{WS}]+', 0)"


def raw_link_sql(m: str) -> str:
    return f"CASE WHEN {m} = '' OR NOT ({not_internal(m)}) THEN NULL ELSE {m} END"


_ANCHOR = q(r"(?is)<a(\s[^>]*)?>(.*?)</a\s*>")
_HREF = q(r"""(?is)(?:^|\s)href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*))""")

# Every chat line numbered (rid), with the first external anchor of its HTML
# (quoted replies removed) as hl(rid, link, title).
HTML_LINK_CTES = f"""
c AS (SELECT row_number() OVER () AS rid, * FROM chat_messages),
b AS (
  SELECT rid, regexp_replace(regexp_replace(coalesce(content.formatted_body, ''), '(?s)<!--.*?(-->|\\z)', '<!>', 'g'),
                             '(?is)<mx-reply\\b[^>]*>(.*?</mx-reply\\s*>|.*)', '<!>', 'g') AS h
  FROM c
),
a AS (
  SELECT rid, unnest(regexp_extract_all(h, {_ANCHOR}, 1)) AS attrs, unnest(regexp_extract_all(h, {_ANCHOR}, 2)) AS inner_html,
         unnest(range(len(regexp_extract_all(h, {_ANCHOR}, 0)))) AS k
  FROM b
),
v AS (
  SELECT rid, k, inner_html,
         {decode_sql(f"(regexp_extract(attrs, {_HREF}, 1) || regexp_extract(attrs, {_HREF}, 2) || regexp_extract(attrs, {_HREF}, 3))")} AS href
  FROM a WHERE regexp_matches(attrs, {_HREF})
),
f AS (
  SELECT rid, arg_min(href, k) AS link, arg_min(inner_html, k) AS inner_html FROM v
  WHERE (starts_with(href, 'http://') OR starts_with(href, 'https://')) AND {not_internal('href')}
  GROUP BY rid
),
hl AS (
  SELECT b.rid, f.link, CASE WHEN f.link IS NOT NULL THEN {pieces_sql('f.inner_html', '')} END AS title
  FROM b LEFT JOIN f USING (rid)
)"""

# ml: every chat line with the link and title of its message (HTML anchor, else
# the first raw url with title '').
MESSAGE_LINK_CTES = f"""{HTML_LINK_CTES},
r AS (SELECT rid, {RAW_LINK_MATCH} AS u FROM c),
ml AS (
  SELECT c.*,
         CASE WHEN hl.link IS NULL OR hl.link IN ('', 'None') THEN {raw_link_sql('r.u')} ELSE hl.link END AS link,
         CASE WHEN hl.link IS NULL OR hl.link IN ('', 'None') THEN '' ELSE hl.title END AS title
  FROM c JOIN hl USING (rid) JOIN r USING (rid)
)"""

# fm: the first message of each link in file order, with its body rules applied.
FIRST_MESSAGE_CTES = f"""{MESSAGE_LINK_CTES},
m1 AS (
  SELECT *, CASE WHEN coalesce(content.body, '') = link THEN NULL ELSE coalesce(content.body, '') END AS b0,
         row_number() OVER (PARTITION BY link ORDER BY export_file, pos) AS rn
  FROM ml WHERE content IS NOT NULL AND room_id IS NOT NULL AND link IS NOT NULL
),
fm AS (
  SELECT title, link, {permalink_sql()} AS msg_link,
         CASE WHEN b0 = '[' || title || '](' || link || ')' THEN '' ELSE b0 END AS body,
         origin_server_ts, export_file, pos
  FROM m1 WHERE rn = 1
)"""

# dm: usable messages, one per event id (the first copy in file order), with link.
DISTINCT_MESSAGE_CTES = f"""{MESSAGE_LINK_CTES},
dm AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY export_file, pos) AS en
    FROM ml WHERE content IS NOT NULL AND room_id IS NOT NULL AND event_id IS NOT NULL)
  WHERE en = 1
)"""

# nl: extract's new watch rows: first messages whose link is not stored yet.
NEW_LINK_CTES = f"""{FIRST_MESSAGE_CTES},
nl AS (
  SELECT title AS Titre_article, link AS Lien_article, msg_link AS Quel_chanel, body AS Message,
         {paris_minute_sql('origin_server_ts')} AS Date, export_file, pos
  FROM fm WHERE link NOT IN (SELECT Lien_article FROM watch_rows WHERE Lien_article IS NOT NULL)
)"""

_DUP_CELL = strip_sql("Doublon_lien")
DUPLICATE_SQL = (
    f"coalesce((regexp_matches({_DUP_CELL}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    f" AND TRY_CAST({_DUP_CELL} AS DOUBLE) > 1) OR regexp_matches({_DUP_CELL}, '(?i)^\\+?(inf|infinity)$'), false)"
)
TODO_SQL = f"{clean_text_sql('Traitement')} = ''"
FALLBACK_SQL = (f"concat_ws(chr(10), nullif({clean_text_sql('Titre_article')}, ''), "
                f"nullif({clean_text_sql('Resume')}, ''))")

# cand: candidate links per watch row; res: the first one with a working page.
RESOLVED_CTES = f"""
cand AS (
  SELECT id, {ordered_distinct(f"({cell_links_sql(clean_text_sql('Lien_article'))} || {cell_links_sql(clean_text_sql('Resume'))})")} AS candidates
  FROM watch_rows
),
wp AS (SELECT url FROM page_snapshots WHERE status BETWEEN 1 AND 399 AND html IS NOT NULL AND html <> ''),
ce AS (SELECT id, unnest(candidates) AS url, unnest(range(len(candidates))) AS k FROM cand),
hit AS (SELECT ce.id, arg_min(ce.url, ce.k) AS url FROM ce JOIN wp USING (url) GROUP BY ce.id),
res AS (SELECT cand.id, hit.url FROM cand LEFT JOIN hit USING (id))"""

_ITEM = strip_sql("item")
# tm: the taxonomy maps; it: category items per watch row after a first 'L';
# cn: category names per watch row.
CATEGORY_NAME_CTES = f"""
tm AS (
  SELECT id, name, id = min(id) OVER (PARTITION BY name) AS is_primary
  FROM (SELECT id, {clean_text_sql('Categories')} AS name FROM taxonomy WHERE id IS NOT NULL) WHERE name <> ''
),
it0 AS (SELECT id, CASE WHEN Categorie[1] = 'L' THEN Categorie[2:] ELSE coalesce(Categorie, []) END AS items FROM watch_rows),
it AS (
  SELECT id, item, k, CASE WHEN regexp_matches({_ITEM}, '^[+-]?[0-9]+$') THEN TRY_CAST({_ITEM} AS BIGINT) END AS ref
  FROM (SELECT id, unnest(items) AS item, unnest(range(len(items))) AS k FROM it0)
),
named AS (SELECT it.id, list(tm.name ORDER BY it.k) AS names FROM it JOIN tm ON tm.id = it.ref GROUP BY it.id),
cn AS (SELECT w.id, coalesce(named.names, []) AS names FROM watch_rows w LEFT JOIN named USING (id))"""

# kept rows, their display labels (cl), section ranks (so) and first section (sa).
SECTION_CTES = f"""
kept AS (SELECT * FROM watch_rows WHERE A_garder AND Lien_veille = ''),
li AS (SELECT id, unnest(coalesce(Categorie, [])) AS item FROM kept),
lv AS (
  SELECT li.id, coalesce(t.Categories, li.item) AS v
  FROM li LEFT JOIN taxonomy t ON li.item = CAST(t.id AS VARCHAR)
  WHERE li.item IS NOT NULL AND li.item <> 'L'
),
lab AS (SELECT id, list(v ORDER BY lower(v), v) AS labels FROM lv GROUP BY id),
cl AS (SELECT kept.id, coalesce(lab.labels, []) AS labels FROM kept LEFT JOIN lab USING (id)),
so AS (
  SELECT Rubrique, Ordre, CAST(row_number() OVER (ORDER BY Ordre ASC NULLS LAST, Rubrique) AS INTEGER) AS rank
  FROM (SELECT Rubrique, min(Ordre) AS Ordre FROM taxonomy WHERE Rubrique IS NOT NULL GROUP BY Rubrique)
),
sl AS (SELECT DISTINCT Rubrique, Categories FROM taxonomy WHERE Rubrique IS NOT NULL AND Categories IS NOT NULL),
sa AS (
  SELECT cl.id, arg_min(so.Rubrique, so.rank) AS Rubrique
  FROM cl, unnest(cl.labels) AS u(label) JOIN sl ON sl.Categories = u.label JOIN so ON so.Rubrique = sl.Rubrique
  GROUP BY cl.id
)"""
