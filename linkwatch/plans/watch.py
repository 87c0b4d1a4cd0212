"""Reports over the watch table and the page snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.operators import complete as C
from linkwatch.operators import pages as P
from linkwatch.operators import watch as W
from linkwatch.operators.taxonomy import category_names
from linkwatch.operators.watch import month_of_date
from linkwatch.functions.text import clean_text_sql
from linkwatch.sources.tables import read_table
from linkwatch.plans import sql_fragments as Q

_CLEAN_LINK = clean_text_sql("Lien_article")
_CLEAN_TRAITEMENT = clean_text_sql("Traitement")

# DuckDB SQL stating the result of some reports, over the same tables.
CLEAN_TEXT_SQL = f"""
SELECT id, {clean_text_sql("Titre_article")} AS Titre_article, {_CLEAN_LINK} AS Lien_article,
       {clean_text_sql("Resume")} AS Resume, {_CLEAN_TRAITEMENT} AS Traitement
FROM watch_rows
"""

TODO_ROWS_SQL = f"SELECT id FROM watch_rows WHERE {_CLEAN_TRAITEMENT} = ''"

KEPT_ROWS_SQL = "SELECT id FROM watch_rows WHERE A_garder AND Lien_veille = ''"

FALLBACK_TEXT_SQL = f"""
SELECT id, concat_ws(chr(10), nullif({clean_text_sql("Titre_article")}, ''), nullif({clean_text_sql("Resume")}, '')) AS text
FROM watch_rows
"""

STORED_LINK_REPEATS_SQL = f"""
SELECT link, count(*) AS rows, list(id ORDER BY id) AS ids
FROM (SELECT id, {_CLEAN_LINK} AS link FROM watch_rows)
WHERE link <> ''
GROUP BY link
HAVING count(*) >= 2
"""

WORKING_PAGES_SQL = """
SELECT url, html FROM page_snapshots WHERE status BETWEEN 1 AND 399 AND html IS NOT NULL AND html <> ''
"""

DOMAIN_REACHABILITY_SQL = """
SELECT host, count(*) AS pages,
       count(*) FILTER (WHERE w) AS working,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status = 0) AS no_answer,
       CAST(count(*) FILTER (WHERE w) AS DOUBLE) / count(*) AS share
FROM (
  SELECT lower(CASE WHEN starts_with(url, 'www.') THEN regexp_extract(url, '^([^/?#:]*)', 1)
                    WHEN contains(url, '://') THEN regexp_extract(url, '^.*?://([^/?#:]*)', 1) END) AS host,
         coalesce(status BETWEEN 1 AND 399 AND html IS NOT NULL AND html <> '', false) AS w,
         status
  FROM page_snapshots
)
GROUP BY host
"""

DUPLICATE_FLAGS_SQL = f"SELECT id, {Q.DUPLICATE_SQL} AS is_duplicate FROM watch_rows"

ALL_LINKS_SQL = f"""
SELECT id, {Q.cell_links_sql(clean_text_sql("Lien_article"))} AS link_links,
       {Q.cell_links_sql(clean_text_sql("Resume"))} AS summary_links
FROM watch_rows
"""

CANDIDATE_LINKS_SQL = f"WITH {Q.RESOLVED_CTES} SELECT id, candidates FROM cand"

RESOLVED_LINKS_SQL = f"WITH {Q.RESOLVED_CTES} SELECT id, url FROM res"

DEAD_LINK_ROWS_SQL = f"""
WITH {Q.RESOLVED_CTES}
SELECT w.id, cand.candidates[1] AS first_link, CAST(len(cand.candidates) AS INTEGER) AS tried,
       {Q.FALLBACK_SQL} <> '' AS has_text
FROM watch_rows w JOIN cand USING (id) JOIN res USING (id)
WHERE len(cand.candidates) > 0 AND res.url IS NULL
"""

ROW_STATUS_SQL = f"""
WITH {Q.RESOLVED_CTES}
SELECT w.id, CASE WHEN {Q.DUPLICATE_SQL} THEN 'duplicate' WHEN res.url IS NOT NULL THEN 'page'
                  WHEN {Q.FALLBACK_SQL} <> '' THEN 'existing_text' ELSE 'no_link' END AS status
FROM watch_rows w JOIN res USING (id)
WHERE {Q.TODO_SQL}
"""

BACKLOG_AGE_SQL = f"""
SELECT CASE WHEN Date IS NULL OR length(Date) < 7 THEN 'unknown' ELSE left(Date, 7) END AS month,
       count(*) AS total, count(*) FILTER (WHERE {Q.TODO_SQL}) AS todo,
       count(*) FILTER (WHERE {Q.TODO_SQL} AND {Q.DUPLICATE_SQL}) AS duplicates
FROM watch_rows GROUP BY 1
"""

CATEGORY_MONTHLY_COUNTS_SQL = f"""
WITH {Q.CATEGORY_NAME_CTES}
SELECT name, left(w.Date, 7) AS month, count(*) AS rows
FROM watch_rows w JOIN cn USING (id), unnest(list_distinct(cn.names)) AS t(name)
WHERE w.Date IS NOT NULL AND length(w.Date) >= 7
GROUP BY ALL
"""

_HIDDEN = (r"(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)"
           r"|<noscript\b[^>]*>.*?(?:</noscript\s*>|\z)")
_TITLE = r"(?is)<title\b[^>]*>(.*?)(?:</title\s*>|\z)"


def _attr_sql(e: str, name: str) -> str:
    p = Q.q(rf"""(?is)(?:^|\s){name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*))""")
    value = f"(regexp_extract({e}, {p}, 1) || regexp_extract({e}, {p}, 2) || regexp_extract({e}, {p}, 3))"
    return f"CASE WHEN regexp_matches({e}, {p}) THEN {Q.decode_sql(value)} END"


def _first_meta_sql(attr: str, value: str) -> str:
    return f"list_filter(metas, lambda m: {_attr_sql('m', attr)} = {Q.q(value)})[1]"


_DESCRIPTION = (
    f"CASE WHEN {_first_meta_sql('name', 'description')} IS NOT NULL"
    f" THEN {_attr_sql(_first_meta_sql('name', 'description'), 'content')}"
    f" ELSE {_attr_sql(_first_meta_sql('property', 'og:description'), 'content')} END"
)

PAGE_TEXT_SQL = f"""
WITH p AS (
  SELECT url, regexp_replace(html, {Q.q(_HIDDEN)}, '<!>', 'g') AS vis
  FROM page_snapshots WHERE status BETWEEN 1 AND 399 AND html IS NOT NULL AND html <> ''
), pm AS (
  SELECT url, vis, regexp_extract_all(vis, '(?is)<meta\\b[^>]*>', 0) AS metas FROM p
), parts AS (
  SELECT url,
         CASE WHEN regexp_matches(vis, {Q.q(_TITLE)}) THEN {Q.pieces_sql(f"regexp_extract(vis, {Q.q(_TITLE)}, 1)", "")} ELSE '' END AS t,
         {Q.strip_sql(f"coalesce({_DESCRIPTION}, '')")} AS d,
         regexp_replace({Q.pieces_sql("vis", " ")}, '[{Q.WS}]+', ' ', 'g') AS b
  FROM pm
)
SELECT url, left(concat_ws(chr(10), nullif(t, ''), nullif(d, ''), nullif(b, '')), 8000) AS text FROM parts
"""


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Watch text cells with null, blank and the literal None read as ''."""
    return W.clean_cells(_t(spark, base, "watch_rows"))


def todo_rows(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """Ids of the rows still to process; with ``limit`` only the smallest ids."""
    return W.todo_rows(_t(spark, base, "watch_rows"), limit).select("id")


def duplicate_flags(spark: SparkSession, base: str) -> DataFrame:
    """Whether each row's share count marks it as a duplicate to skip."""
    return W.duplicate_flags(_t(spark, base, "watch_rows"))


def all_links(spark: SparkSession, base: str) -> DataFrame:
    """External links of the link cell and of the summary cell of each row."""
    return W.link_cells(_t(spark, base, "watch_rows"))


def candidate_links(spark: SparkSession, base: str) -> DataFrame:
    """Per row, the links to try in order: the link cell's, then the summary's."""
    return W.candidate_links(_t(spark, base, "watch_rows"))


def fallback_text(spark: SparkSession, base: str) -> DataFrame:
    """The text used when no link works: the row's title and summary."""
    return W.fallback_texts(_t(spark, base, "watch_rows"))


def kept_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows kept for the newsletter and not yet published."""
    return W.kept_rows(_t(spark, base, "watch_rows")).select("id")


def stored_link_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Links stored on more than one row, with the row ids."""
    return W.stored_link_repeats(_t(spark, base, "watch_rows"))


def backlog_age(spark: SparkSession, base: str) -> DataFrame:
    """Per month of Date: rows, rows still to process, duplicates among them."""
    return W.backlog_age(_t(spark, base, "watch_rows"))


def category_monthly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per category name and month of Date."""
    watch = _t(spark, base, "watch_rows")
    names = category_names(watch, _t(spark, base, "taxonomy"))
    months = watch.select("id", month_of_date().alias("month")).where(F.col("month").isNotNull())
    per_row = months.join(names, "id").select("month", F.explode(F.array_distinct("names")).alias("name"))
    return per_row.groupBy("name", "month").agg(F.count(F.lit(1)).alias("rows"))


def working_pages(spark: SparkSession, base: str) -> DataFrame:
    """Page snapshots whose fetch answered with a usable page."""
    return P.working_pages(_t(spark, base, "page_snapshots"))


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Plain text of each working page as given to the model: title, description, body text."""
    return P.page_texts(read_table(spark, base, "page_snapshots"))


def domain_reachability(spark: SparkSession, base: str) -> DataFrame:
    """Per site: pages fetched, working, not found, no answer, and the working share."""
    return P.domain_reachability(_t(spark, base, "page_snapshots"))


def resolved_links(spark: SparkSession, base: str) -> DataFrame:
    """Each row's first candidate link with a working page; null when none has one."""
    return P.resolved_links(_t(spark, base, "watch_rows"), _t(spark, base, "page_snapshots"))


def dead_link_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows with links of which none has a working page, for manual repair."""
    return P.dead_link_rows(_t(spark, base, "watch_rows"), _t(spark, base, "page_snapshots"))


def row_status(spark: SparkSession, base: str) -> DataFrame:
    """How the complete job treats each row to process: duplicate, page, existing text or no link."""
    return C.row_status(_t(spark, base, "watch_rows"), _t(spark, base, "page_snapshots"), _t(spark, base, "taxonomy"))
