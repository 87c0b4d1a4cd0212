"""The extract job and its reports.

Extract turns chat export lines into new watch rows: one per external link not
yet stored, from the link's first message. Lines without content or room go to
a quarantine table; the new rows are appended to the watch table with fresh
consecutive ids, and the job reports how many rows it added.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch import schemas
from linkwatch.operators import extract as E
from linkwatch.operators import messages as M
from linkwatch.operators.newsletter import section_assignment
from linkwatch.operators.sequence import with_sequence
from linkwatch.operators.watch import row_step_counts
from linkwatch.session import work_path
from linkwatch.sinks.quarantine import quarantine_new_lines
from linkwatch.sinks.store import TableStore, seeded_store, write_once
from linkwatch.sources.chat_export import read_export_files
from linkwatch.sources.tables import read_table
from linkwatch.plans import sql_fragments as Q

LOG = logging.getLogger("linkwatch")

# Target table name reported by default.
DEFAULT_TABLE = "Test"


# DuckDB SQL stating the result of the extract reports, over the same tables.
EXTRACT_NEW_LINKS_SQL = f"""
WITH {Q.NEW_LINK_CTES}
SELECT Titre_article, Lien_article, Quel_chanel, Message, Date FROM nl
"""

MONTHLY_NEW_LINKS_SQL = f"""
WITH {Q.NEW_LINK_CTES}
SELECT left(Date, 7) AS month, count(*) AS new_links FROM nl GROUP BY 1
"""

APPEND_REPORT_SQL = f"""
WITH {Q.NEW_LINK_CTES},
s AS (SELECT count(*) AS added, (SELECT coalesce(max(id), 0) FROM watch_rows) AS m FROM nl)
SELECT added, CASE WHEN added > 0 THEN m + 1 END AS first_id, CASE WHEN added > 0 THEN m + added END AS last_id,
       CASE WHEN added = 0 THEN 'No record has been added to the {DEFAULT_TABLE} table'
            ELSE added || ' records have been added to the {DEFAULT_TABLE} table, from id ' || (m + 1) || ' to ' || (m + added) END AS message
FROM s
"""

RUN_COUNTS_SQL = f"""
WITH {Q.NEW_LINK_CTES}, {Q.SECTION_CTES}
SELECT 'messages' AS step, (SELECT count(*) FROM chat_messages) AS rows
UNION ALL SELECT 'quarantined', count(*) FROM chat_messages WHERE content IS NULL OR room_id IS NULL OR event_id IS NULL
UNION ALL SELECT 'distinct_links', count(*) FROM fm
UNION ALL SELECT 'stored_links', count(DISTINCT Lien_article) FROM watch_rows
UNION ALL SELECT 'new_links', count(*) FROM nl
UNION ALL SELECT 'todo_rows', count(*) FROM watch_rows WHERE {Q.TODO_SQL}
UNION ALL SELECT 'duplicates', count(*) FROM watch_rows WHERE {Q.TODO_SQL} AND {Q.DUPLICATE_SQL}
UNION ALL SELECT 'kept_rows', count(*) FROM kept
UNION ALL SELECT 'placed_rows', count(*) FROM sa
"""


def extract_new_links(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Run extract and return the watch rows it added: one per external link not stored yet.

    Unusable lines go to the quarantine table, the new rows to the watch table at
    ``root``, and the log tells how many there were.
    """
    root = root or work_path(spark, "extract")
    store = seeded_store(spark, f"{root}/watch", schemas.WATCH_ROWS, read_table(spark, base, "watch_rows"))
    before = store.latest()
    report = append_new_links(read_table(spark, base, "chat_messages"), store, quarantine_root=f"{root}/quarantine")
    LOG.info(report.first()["message"])
    return store.added_since(before).select(*E.NEW_ROW_COLUMNS)


def monthly_new_links(spark: SparkSession, base: str) -> DataFrame:
    """New links per month of their Date."""
    return E.monthly_new_links(read_table(spark, base, "chat_messages"), read_table(spark, base, "watch_rows"))


def report_message(added: F.Column, first: F.Column, last: F.Column, table: str) -> F.Column:
    """The append report's text: how many rows were added and their id range."""
    return F.when(added == 0, F.lit(f"No record has been added to the {table} table")).otherwise(
        F.concat(
            added.cast("string"), F.lit(f" records have been added to the {table} table, from id "),
            first.cast("string"), F.lit(" to "), last.cast("string"),
        )
    )


def watch_rows_of(fresh: DataFrame, start: int) -> DataFrame:
    """New links as unprocessed watch rows, with ids from ``start`` on in order of Date then file order of the message."""
    numbered = with_sequence(fresh, ["Date", "export_file", "pos"], "id", start=start)
    given = {"Traitement": F.lit("")} | {c: F.col(c) for c in ("id", *E.NEW_ROW_COLUMNS)}
    return numbered.select(*(given.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.WATCH_ROWS.fields))


def append_new_links(chat: DataFrame, store: TableStore, table: str = DEFAULT_TABLE,
                     quarantine_root: str | None = None) -> DataFrame:
    """Append the new links of ``chat`` to the watch table in ``store``; report.

    Ids continue from the table's largest id without gaps. Existing rows are never
    rewritten: the new ones become visible all at once, as one write of their own.
    """
    if quarantine_root is not None:
        quarantine_new_lines(chat, quarantine_root)
    watch = store.read()
    start = watch.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    store.append(watch_rows_of(E.new_links(chat, watch), start + 1))
    written = store.read().where(F.col("id") > F.lit(start))
    return written.agg(
        F.count(F.lit(1)).alias("added"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
    ).select("added", "first_id", "last_id",
             report_message(F.col("added"), F.col("first_id"), F.col("last_id"), table).alias("message"))


def append_report(spark: SparkSession, base: str, table: str = DEFAULT_TABLE, root: str | None = None) -> DataFrame:
    """The extract job over the tables in ``base``.

    The watch table is kept in a versioned store at ``root`` (a new folder under
    the checkpoint root by default), started from ``base``'s watch table.
    """
    root = root or work_path(spark, "extract")
    store = seeded_store(spark, f"{root}/watch", schemas.WATCH_ROWS, read_table(spark, base, "watch_rows"))
    return append_new_links(read_table(spark, base, "chat_messages"), store, table, f"{root}/quarantine")


def load_export_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the chat export files below ``folder`` into the message table at ``root``; report per file.

    A file is loaded whole or, when it is damaged, not at all, and does not keep
    the others from loading. Messages that the table already holds (same file and
    position) are not added again. The report tells for each file its status, its
    messages, those with HTML, and the first and last send time.
    """
    root = root or work_path(spark, "exports")
    files = read_export_files(spark, folder)
    files = write_once(files, f"{root}/read-{uuid.uuid4().hex}", files.schema)
    store = TableStore(spark, f"{root}/chat_messages", schemas.CHAT_MESSAGES)
    store.append(files.where("pos is not null").join(store.read().select("export_file", "pos"), ["export_file", "pos"], "left_anti"))
    loaded = F.col("pos").isNotNull()
    return files.groupBy("export_file").agg(
        F.when(F.bool_and("readable"), F.lit("loaded")).otherwise(F.lit("unreadable")).alias("status"),
        F.count_if(loaded).alias("messages"),
        F.count_if(loaded & (F.col("content.formatted_body") != "")).alias("with_html"),
        F.min("origin_server_ts").alias("first_ts"),
        F.max("origin_server_ts").alias("last_ts"),
    )


def run_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts at each step of the three jobs, as one small table."""
    watch, tax = read_table(spark, base, "watch_rows"), read_table(spark, base, "taxonomy")
    counts = [
        M.link_step_counts(read_table(spark, base, "chat_messages"), watch),
        row_step_counts(watch),
        section_assignment(watch, tax).agg(F.count("*").alias("placed_rows")),
    ]
    parts = [c.select(F.explode(F.create_map(*(x for n in c.columns for x in (F.lit(n), F.col(n))))).alias("step", "rows")) for c in counts]
    return parts[0].unionAll(parts[1]).unionAll(parts[2])
