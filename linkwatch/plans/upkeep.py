"""Jobs that keep the watch table and the page snapshots in order.

Each job writes only what it changes to a versioned table at ``root`` (a new folder
under the checkpoint root by default), started from ``base``'s table, and returns
the changed rows. Running it again on the same ``root`` changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkwatch import schemas
from linkwatch.functions.text import clean_text_sql
from linkwatch.operators import complete as C
from linkwatch.operators import pages as P
from linkwatch.operators.repeats import merged_repeats, repeat_changes
from linkwatch.operators.taxonomy import repaired_refs
from linkwatch.operators.updates import changed_rows
from linkwatch.operators.watch import is_duplicate, todo_rows
from linkwatch.plans import sql_fragments as Q
from linkwatch.session import work_path
from linkwatch.sinks.store import TableStore, seeded_store, write_once
from linkwatch.sources.records import read_whole_table
from linkwatch.sources.tables import read_table

# DuckDB SQL stating the result of each job on its first run.
REPAIR_CATEGORY_REFS_SQL = f"""
WITH {Q.CATEGORY_NAME_CTES},
main AS (SELECT tm.id, p.id AS main FROM tm JOIN tm p ON p.name = tm.name AND p.is_primary),
firsts AS (SELECT it.id, CAST(main.main AS VARCHAR) AS ref, min(it.k) AS k FROM it JOIN main ON main.id = it.ref GROUP BY ALL),
fixed AS (SELECT id, list(ref ORDER BY k) AS refs FROM firsts GROUP BY id)
SELECT w.id, ['L'] || coalesce(fixed.refs, []) AS Categorie
FROM watch_rows w LEFT JOIN fixed USING (id)
WHERE len(w.Categorie) > 0 AND w.Categorie IS DISTINCT FROM ['L'] || coalesce(fixed.refs, [])
"""

REQUEUE_ROWS_SQL = f"""
WITH {Q.CATEGORY_NAME_CTES}, {Q.RESOLVED_CTES},
done AS (SELECT *, starts_with({clean_text_sql("Traitement")}, 'ERREUR') AS failed FROM watch_rows
         WHERE {clean_text_sql("Traitement")} <> '' AND NOT {Q.DUPLICATE_SQL})
SELECT id, CASE WHEN failed THEN 'error' ELSE 'unfinished' END AS reason, Traitement AS note
FROM done JOIN cn USING (id) JOIN res USING (id)
WHERE failed OR ({clean_text_sql("Resume")} = '' AND len(names) = 0 AND res.url IS NOT NULL)
"""

_WORKS = "coalesce(status BETWEEN 1 AND 399 AND html IS NOT NULL AND html <> '', false)"
RECHECK_LINKS_SQL = f"""
WITH {Q.RESOLVED_CTES},
every AS (SELECT *, 0 AS late FROM page_snapshots UNION ALL SELECT *, 1 FROM page_fetches),
newest AS (SELECT url, arg_max({_WORKS}, (fetched_at, late)) AS works FROM every GROUP BY url),
nw AS (SELECT ce.id, arg_min(ce.url, ce.k) AS url FROM ce JOIN newest USING (url) WHERE newest.works GROUP BY ce.id)
SELECT res.id, res.url AS old_url, nw.url AS new_url,
       CASE WHEN nw.url IS NULL THEN 'lost' WHEN res.url IS NULL THEN 'found' ELSE 'replaced' END AS change
FROM res LEFT JOIN nw USING (id) WHERE res.url IS DISTINCT FROM nw.url
"""

PAGES_TO_FETCH_SQL = f"""
WITH {Q.RESOLVED_CTES},
reached AS (SELECT ce.id, min(ce.k) AS k FROM ce JOIN wp USING (url) GROUP BY ce.id),
todo AS (SELECT id FROM watch_rows WHERE {Q.TODO_SQL} AND NOT {Q.DUPLICATE_SQL}),
missing AS (
  SELECT ce.id, ce.url, row_number() OVER (PARTITION BY ce.id ORDER BY ce.k) AS turn
  FROM ce JOIN todo USING (id) LEFT JOIN reached USING (id)
  WHERE ce.url NOT IN (SELECT url FROM page_snapshots) AND (reached.k IS NULL OR ce.k < reached.k)
)
SELECT url, count(*) AS rows, CAST(min(turn) AS INTEGER) AS turn FROM missing GROUP BY url
"""

_FILLED = {c: f"arg_min({c}, id) FILTER ({clean_text_sql(c)} <> '')" for c in ("Titre_article", "Resume", "Lien_veille")}
MERGE_REPEAT_ROWS_SQL = f"""
WITH {Q.CATEGORY_NAME_CTES},
linked AS (SELECT w.*, len(names) > 0 AS named, ({Q.cell_links_sql(clean_text_sql("Lien_article"))})[1] AS link FROM watch_rows w JOIN cn USING (id)),
sets AS (
  SELECT min(id) AS id, list(id ORDER BY id)[2:] AS repeats, {_FILLED["Titre_article"]} AS title, {_FILLED["Resume"]} AS summary,
         {_FILLED["Lien_veille"]} AS issue, arg_min(Categorie, id) FILTER (named) AS refs, bool_or(A_garder) AS keep, bool_or(Lien_veille = '') AS open
  FROM linked WHERE link IS NOT NULL GROUP BY link HAVING count(*) > 1
)
SELECT id, repeats, coalesce(title, Titre_article) AS Titre_article, coalesce(summary, Resume) AS Resume, coalesce(refs, Categorie) AS Categorie,
       CASE WHEN keep THEN true ELSE A_garder END AS A_garder, coalesce(issue, CASE WHEN open THEN '' END, Lien_veille) AS Lien_veille
FROM sets JOIN watch_rows USING (id)
"""


def _watch_store(spark: SparkSession, base: str, root: str) -> TableStore:
    return seeded_store(spark, f"{root}/watch", schemas.WATCH_ROWS, read_table(spark, base, "watch_rows"))


def _kept(changes: DataFrame, store: TableStore, name: str) -> DataFrame:
    """``changes`` written once, so that what is stored and what is returned are the same rows."""
    return write_once(changes, f"{store.root}-{name}-after-v{store.latest()}", changes.schema)


def repair_category_refs(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Give each category reference of the watch table its label's one id; drop unknown and repeated ones."""
    store = _watch_store(spark, base, root or work_path(spark, "repair"))
    repaired = _kept(repaired_refs(store.read(), read_table(spark, base, "taxonomy")), store, "repaired")
    store.update(repaired)
    return repaired


def requeue_rows(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Put rows that were processed without result back in the queue; why, and the note they had."""
    store = _watch_store(spark, base, root or work_path(spark, "requeue"))
    rows = C.rows_to_requeue(store.read(), read_table(spark, base, "page_snapshots"), read_table(spark, base, "taxonomy"))
    rows = _kept(rows, store, "requeued")
    store.update(rows.select("id", F.lit("").alias("Traitement")))
    return rows


def merge_repeat_rows(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Gather what was entered on several rows of one link on the first of them; the first rows as they are afterwards."""
    store = _watch_store(spark, base, root or work_path(spark, "merge"))
    merged = _kept(merged_repeats(store.read(), read_table(spark, base, "taxonomy")), store, "merged")
    store.update(repeat_changes(store.read(), merged))
    return merged


def sync_watch_copy(spark: SparkSession, download: str, root: str) -> DataFrame:
    """Replace the stored watch table at ``root`` by a fresh ``download`` of the table service; the rows that differ.

    The download becomes a version of its own, which counts only once it was read to
    its end: one that was cut off stops the job and leaves the copy as it was.
    """
    store = TableStore(spark, f"{root}/watch", schemas.WATCH_ROWS)
    before = store.read()
    fields = StructType([f for f in schemas.WATCH_ROWS.fields if f.name != "id"])
    return changed_rows(before, store.read(store.write(read_whole_table(spark, download, fields))))


def store_pages(store: TableStore, fetches: DataFrame) -> DataFrame:
    """Take newer fetch results into the snapshot table, one row per url; returns them.

    A result older than its url's snapshot changes nothing, nor does one that comes again.
    """
    stored = store.read()
    newest = _kept(P.newest_fetches(fetches, stored), store, "fetched")
    known = stored.select("url")
    store.update(newest.join(known, "url", "left_semi"), nulls=True)
    store.append(newest.join(known, "url", "left_anti"))
    return newest


def recheck_links(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Take in new fetch results; the watch rows whose working link was lost, found or replaced."""
    root = root or work_path(spark, "recheck")
    store = seeded_store(spark, f"{root}/pages", schemas.PAGE_SNAPSHOTS, read_table(spark, base, "page_snapshots"), key="url")
    before = store.read()
    return P.changed_links(read_table(spark, base, "watch_rows"), before, store_pages(store, read_table(spark, base, "page_fetches")))


def pages_to_fetch(spark: SparkSession, base: str) -> DataFrame:
    """Urls without any stored fetch that unprocessed rows would try, with the number of those rows."""
    todo = todo_rows(read_table(spark, base, "watch_rows")).where(~is_duplicate())
    return P.missing_pages(todo, read_table(spark, base, "page_snapshots"))
