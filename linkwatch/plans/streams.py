"""Streaming jobs run to completion over a folder of tables.

Each run starts the query with an ``availableNow`` trigger (every file present
is read, one file per micro-batch), waits for it, then reads the table it wrote:
a keyed change log, or the watch or snapshot table. The same functions with a
processing-time trigger run continuously; restarting with the same ``root``
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch import schemas
from linkwatch.session import work_path
from linkwatch.sinks.keyed_log import read_current
from linkwatch.sinks.store import TableStore, seeded_store
from linkwatch.sources.tables import read_table
from linkwatch.streaming import jobs as J
from linkwatch.plans.chat import LINK_SHARE_COUNTS_SQL, ROOM_DAILY_LINKS_SQL
from linkwatch.plans.extract import EXTRACT_NEW_LINKS_SQL, watch_rows_of
from linkwatch.plans.upkeep import store_pages

# DuckDB SQL stating the final result of each stream once every line has
# arrived: the batch report over the whole table.
STREAM_LINK_SHARE_COUNTS_SQL = LINK_SHARE_COUNTS_SQL
STREAM_ROOM_DAILY_LINKS_SQL = ROOM_DAILY_LINKS_SQL
STREAM_NEW_LINKS_SQL = EXTRACT_NEW_LINKS_SQL
STREAM_PAGE_SNAPSHOTS_SQL = """
SELECT url, arg_max(status, fetched_at) AS status, arg_max(html, fetched_at) AS html, max(fetched_at) AS fetched_at
FROM page_snapshots GROUP BY url
"""

LINK_COUNTS = ["link", "messages", "rooms", "first_ts", "last_ts"]
ROOM_DAILY = ["room_id", "day", "messages", "with_link", "links"]
NEW_LINKS = ["Titre_article", "Lien_article", "Quel_chanel", "Message", "Date"]


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _source(spark: SparkSession, base: str, table: str, files_per_batch: int | None) -> DataFrame:
    # The pattern reads a single file as well as a folder of part files.
    return J.read_stream(spark, f"{base}/{table}.parquet*", table, files_per_batch)


def stream_link_share_counts(spark: SparkSession, base: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per-link share counts kept up to date as export lines stream in."""
    root = root or work_path(spark, "stream-link-counts")
    _run(J.link_share_counts_stream(_source(spark, base, "chat_messages", files_per_batch), f"{root}/out", f"{root}/checkpoint"))
    return read_current(spark, f"{root}/out", ["link"], LINK_COUNTS)


def stream_room_daily_links(spark: SparkSession, base: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per-room daily counts kept up to date as export lines stream in, late lines included."""
    root = root or work_path(spark, "stream-room-daily")
    _run(J.room_daily_links_stream(_source(spark, base, "chat_messages", files_per_batch), f"{root}/out", f"{root}/checkpoint"))
    return read_current(spark, f"{root}/out", ["room_id", "day"], ROOM_DAILY)


def store_new_links(store: TableStore, first_id: int):
    """A batch function that puts new links into the watch table in ``store``, each once.

    A link seen before gets the cells of its now first message. Nothing is added or
    changed when a batch comes again: its links are in the table by then.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table = store.read()
        added = table.where(F.col("id") >= first_id).select("id", "Lien_article")
        known = batch.join(added, "Lien_article").select("id", "Titre_article", "Quel_chanel", "Message", "Date")
        fresh = batch.join(added, "Lien_article", "left_anti")
        last = table.agg(F.max("id")).first()[0] or 0
        store.update(known, nulls=True)
        store.append(watch_rows_of(fresh, last + 1))

    return write


def stream_new_links(spark: SparkSession, base: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """New links appended to the watch table once each as export lines stream in;
    lines without content or room go to the quarantine table by a second query on
    the same source. Returns the rows that the stream added."""
    root = root or work_path(spark, "stream-new-links")
    store = seeded_store(spark, f"{root}/watch", schemas.WATCH_ROWS, read_table(spark, base, "watch_rows"))
    before = store.read(store.versions()[0])
    first_id = (before.agg(F.max("id")).first()[0] or 0) + 1
    lines = _source(spark, base, "chat_messages", files_per_batch)
    quarantine = J.quarantine_stream(lines, f"{root}/quarantine", f"{root}/checkpoint-quarantine")
    q = J.new_links_stream(lines, before, store_new_links(store, first_id), f"{root}/checkpoint")
    _run(q)
    _run(quarantine)
    return store.read().where(F.col("id") >= first_id).select(*NEW_LINKS)


def stream_page_snapshots(spark: SparkSession, base: str, root: str | None = None, files_per_batch: int | None = None,
                          table: str = "page_snapshots") -> DataFrame:
    """The latest snapshot per url as the fetch results of ``table`` stream in."""
    root = root or work_path(spark, "stream-pages")
    store = TableStore(spark, f"{root}/pages", schemas.PAGE_SNAPSHOTS, key="url")
    _run(J.page_snapshots_stream(_source(spark, base, table, files_per_batch), lambda batch, _: store_pages(store, batch), f"{root}/checkpoint"))
    return store.read()
