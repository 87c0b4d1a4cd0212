"""Streaming jobs over chat export lines and page fetch results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkwatch import schemas
from linkwatch.functions import links as LK
from linkwatch.functions.times import epoch_instant, epoch_seconds, paris_minute
from linkwatch.operators.messages import FILE_ORDER, body_col, rejection_reason, with_message_link
from linkwatch.sinks.keyed_log import batch_writer

# How late a chat line may arrive after it was sent.
LATENESS = "30 days"


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` at ``folder`` (a pattern may name files and folders).

    ``files_per_batch`` limits the files of one batch; without it a batch takes all that have arrived.
    """
    r = spark.readStream.schema(schemas.TABLES[table])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def _start(df: DataFrame, sink: str | Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update",
           available_now: bool = True) -> StreamingQuery:
    """Start ``df``; ``sink`` is the folder of a keyed log, or a function that takes each batch and may get one twice."""
    write = sink if callable(sink) else batch_writer(sink)
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _valid(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("content").isNotNull() & F.col("room_id").isNotNull() & F.col("event_id").isNotNull())


def link_share_counts_stream(lines: DataFrame, sink_root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Per-link share counts; each event id counts once however often it arrives.

    The de-duplication state holds every event id seen (no lateness bound is
    known for re-exports); the per-link state holds counts, the room set and
    first / last times.
    """
    msgs = with_message_link(_valid(lines)).select("event_id", "room_id", "origin_server_ts", "link")
    once = msgs.dropDuplicates(["event_id"]).where(F.col("link").isNotNull())
    agg = once.groupBy("link").agg(
        F.count(F.lit(1)).alias("messages"),
        F.collect_set("room_id").alias("room_set"),
        F.min("origin_server_ts").alias("first_ts"),
        F.max("origin_server_ts").alias("last_ts"),
    ).select("link", "messages", F.size("room_set").cast("bigint").alias("rooms"), "first_ts", "last_ts")
    return _start(agg, sink_root, checkpoint, **kw)


def room_daily_links_stream(lines: DataFrame, sink_root: str, checkpoint: str, lateness: str | None = None,
                            **kw) -> StreamingQuery:
    """Per-room Paris-day counts; late lines still count in their own day.

    By default every event id seen stays in the de-duplication state, so the
    result is exact whatever order batches come in. With ``lateness`` (for
    example ``LATENESS``) the state is kept per (event id, send time) only until
    the watermark passes the send time: bounded state, but a line arriving more
    than ``lateness`` after a later-sent line is dropped.
    """
    msgs = with_message_link(_valid(lines)).select(
        "event_id", "room_id", "link", epoch_instant(F.col("origin_server_ts")).alias("sent"),
        F.substring(paris_minute(F.col("origin_server_ts")), 1, 10).alias("day"),
    )
    if lateness is None:
        once = msgs.dropDuplicates(["event_id"])
    else:
        once = msgs.withWatermark("sent", lateness).dropDuplicates(["event_id", "sent"])
    agg = once.groupBy("room_id", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("link").alias("with_link"),
        F.collect_set("link").alias("link_set"),
    ).select("room_id", "day", "messages", "with_link", F.size("link_set").cast("bigint").alias("links"))
    return _start(agg, sink_root, checkpoint, **kw)


def quarantine_stream(lines: DataFrame, quarantine_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Lines that fail the message checks, appended to the quarantine table."""
    bad = lines.select("export_file", "pos", "event_id", "room_id", rejection_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )
    w = bad.writeStream.option("checkpointLocation", checkpoint).format("parquet").option("path", quarantine_root)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def new_links_stream(lines: DataFrame, stored: DataFrame, sink: str | Callable[[DataFrame, int], None], checkpoint: str,
                     **kw) -> StreamingQuery:
    """New external links; the first message by file order decides each row.

    Links already in ``stored`` (the watch table before the stream starts) are
    dropped by a stream-static anti-join. Per link the state keeps the earliest
    message seen, so a line that arrives after a later one still wins.
    """
    usable = lines.where(F.col("content").isNotNull() & F.col("room_id").isNotNull())
    msgs = with_message_link(usable).where(F.col("link").isNotNull())
    known = stored.select(F.col("Lien_article").alias("link")).where(F.col("link").isNotNull()).distinct()
    fresh = msgs.join(known, "link", "left_anti")
    body = body_col()
    payload = F.struct(
        *[F.col(c) for c in FILE_ORDER],
        F.col("title").alias("Titre_article"),
        LK.permalink(F.col("room_id"), F.col("event_id")).alias("Quel_chanel"),
        F.when(body == F.col("link"), F.lit(None).cast("string")).otherwise(body).alias("body"),
        paris_minute(F.col("origin_server_ts")).alias("Date"),
        epoch_seconds(F.col("origin_server_ts")).alias("ts"),
    )
    agg = fresh.groupBy("link").agg(F.min(payload).alias("m"))
    md = F.concat(F.lit("["), F.col("m.Titre_article"), F.lit("]("), F.col("link"), F.lit(")"))
    rows = agg.select(
        F.col("m.Titre_article").alias("Titre_article"),
        F.col("link").alias("Lien_article"),
        F.col("m.Quel_chanel").alias("Quel_chanel"),
        F.when(F.col("m.body") == md, F.lit("")).otherwise(F.col("m.body")).alias("Message"),
        F.col("m.Date").alias("Date"),
        *(F.col(f"m.{c}").alias(c) for c in FILE_ORDER),
    )
    return _start(rows, sink, checkpoint, **kw)


def page_snapshots_stream(fetches: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, **kw) -> StreamingQuery:
    """Fetch results handed to ``sink`` batch by batch.

    The stream itself keeps no state: the snapshot table that the sink writes to
    knows the time of each url's latest fetch, whatever the size of its page.
    """
    return _start(fetches, sink, checkpoint, mode="append", **kw)
