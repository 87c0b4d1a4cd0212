"""Chat export lines: checks, links per message, keep-first per link, activity.

Links are found map-side with column expressions; the only shuffles are the
ones the semantics need (one per event id for de-duplication, one per link or
room for counting), and each carries narrow rows (ids, times, the link) rather
than message bodies. Aggregates combine map-side, so a link shared in a third
of all messages still sends one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.functions import links as LK
from linkwatch.functions.times import epoch_seconds, paris_minute

FILE_ORDER = ("export_file", "pos")


def body_col() -> F.Column:
    return F.coalesce(F.col("content.body"), F.lit(""))


def formatted_col() -> F.Column:
    return F.coalesce(F.col("content.formatted_body"), F.lit(""))


def chat_scan(chat: DataFrame) -> DataFrame:
    """One flat row per export line; missing body / formatted body read as ''."""
    return chat.select(
        "export_file", "pos", "event_id", "room_id", "origin_server_ts",
        body_col().alias("body"), formatted_col().alias("formatted_body"),
    )


def rejection_reason() -> F.Column:
    return (
        F.when(F.col("content").isNull(), F.lit("no content"))
        .when(F.col("room_id").isNull(), F.lit("no room"))
        .when(F.col("event_id").isNull(), F.lit("no event"))
    )


def validate_chat_export(chat: DataFrame) -> DataFrame:
    """Lines that fail the message checks, with the first failing reason."""
    return chat.select("export_file", "pos", "event_id", "room_id", rejection_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def usable_for_extract(chat: DataFrame) -> DataFrame:
    """Lines the extract job can use: content and room present."""
    return chat.where(F.col("content").isNotNull() & F.col("room_id").isNotNull())


def message_permalinks(chat: DataFrame) -> DataFrame:
    return chat.select("export_file", "pos", LK.permalink(F.col("room_id"), F.col("event_id")).alias("msg_link"))


def html_links(chat: DataFrame) -> DataFrame:
    h = LK.html_link(F.col("content.formatted_body"))
    return chat.select("export_file", "pos", h["link"].alias("link"), h["title"].alias("title"))


def raw_links(chat: DataFrame) -> DataFrame:
    return chat.select("export_file", "pos", LK.raw_link(F.col("content.formatted_body")).alias("link"))


def paris_times(chat: DataFrame) -> DataFrame:
    return chat.select("export_file", "pos", paris_minute(F.col("origin_server_ts")).alias("date"))


def message_all_links(chat: DataFrame) -> DataFrame:
    return chat.select("export_file", "pos", LK.cell_links(F.col("content.body")).alias("links"))


def with_message_link(chat: DataFrame) -> DataFrame:
    """Adds ``link`` and ``title`` of each message (formatted body only).

    The pair comes out of a one-element ``inline`` so that it is computed once:
    a later filter on ``link`` stays above the generator instead of being pushed
    below it with the whole expression copied into the filter.
    """
    return chat.select("*", F.inline(F.array(LK.message_link_of("content.formatted_body"))))


LINK_COLUMNS = ("link_text", "hyperlink", "msg_link", "body", "origin_server_ts", "origin_ms", "export_file", "pos", "room_id")


def message_links(chat: DataFrame, columns: tuple[str, ...] = LINK_COLUMNS) -> DataFrame:
    """One row per distinct link, from its first message in file order.

    The first message is picked with ``min_by`` over ``(export_file, pos)``, an
    aggregate with map-side partial results: a very hot link costs one partial
    row per map task, not a hot task. Only what ``columns`` need is carried, so
    message bodies move only for results that hold them.
    """
    per_msg = with_message_link(usable_for_extract(chat)).where(F.col("link").isNotNull())
    body = body_col()
    made = {
        "link_text": F.col("title"),
        "msg_link": LK.permalink(F.col("room_id"), F.col("event_id")),
        "body": F.when(body == F.col("link"), F.lit(None).cast("string")).otherwise(body),
        "origin_server_ts": epoch_seconds(F.col("origin_server_ts")),
        "origin_ms": F.col("origin_server_ts"),
    }
    carried = {c for c in columns if c != "hyperlink"} | ({"link_text"} if "body" in columns else set())
    payload = F.struct(*(made.get(c, F.col(c)).alias(c) for c in LINK_COLUMNS if c in carried), F.lit(True).alias("found"))
    first = per_msg.groupBy(F.col("link").alias("hyperlink")).agg(F.min_by(payload, F.struct(*FILE_ORDER)).alias("m"))
    md = F.concat(F.lit("["), F.col("m.link_text"), F.lit("]("), F.col("hyperlink"), F.lit(")"))
    out = {"hyperlink": F.col("hyperlink")}
    if "body" in columns:
        out["body"] = F.when(F.col("m.body") == md, F.lit("")).otherwise(F.col("m.body"))
    return first.select(*((out[c] if c in out else F.col(f"m.{c}")).alias(c) for c in columns))


def link_step_counts(chat: DataFrame, stored: DataFrame) -> DataFrame:
    """One row with the lines, faulty lines, distinct links and new links of ``chat``, read once.

    ``stored`` holds the links of the watch table in ``Lien_article``.
    """
    usable = F.col("content").isNotNull() & F.col("room_id").isNotNull()
    lines = with_message_link(chat).groupBy(F.when(usable, F.col("link")).alias("link")).agg(
        F.count("*").alias("lines"), F.count(rejection_reason()).alias("faulty")
    )
    known = stored.select(F.col("Lien_article").alias("link"), F.lit(True).alias("known")).where("link is not null").distinct()
    return lines.join(known, "link", "left").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("messages"), F.coalesce(F.sum("faulty"), F.lit(0)).alias("quarantined"),
        F.count("link").alias("distinct_links"), F.count_if(F.col("link").isNotNull() & F.col("known").isNull()).alias("new_links"),
    )


def distinct_messages(chat: DataFrame) -> DataFrame:
    """Messages with content, room and event id, one per event id, with their link.

    The link is computed before the de-duplication shuffle so that only
    ``(event_id, room_id, sender, ts, file, pos, link)`` crosses the network.
    Among copies of one event the earliest line in file order stands.
    """
    valid = chat.where(F.col("content").isNotNull() & F.col("room_id").isNotNull() & F.col("event_id").isNotNull())
    narrow = with_message_link(valid).select(
        "event_id",
        F.struct("export_file", "pos", "room_id", "sender", "origin_server_ts", "link").alias("r"),
    )
    one = narrow.groupBy("event_id").agg(F.min("r").alias("r"))
    return one.select("event_id", "r.*")


def link_share_counts(chat: DataFrame) -> DataFrame:
    msgs = distinct_messages(chat).where(F.col("link").isNotNull())
    return msgs.groupBy("link").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("room_id").alias("rooms"),
        F.min("origin_server_ts").alias("first_ts"),
        F.max("origin_server_ts").alias("last_ts"),
    )


def room_daily_links(chat: DataFrame) -> DataFrame:
    msgs = distinct_messages(chat).withColumn("day", F.substring(paris_minute(F.col("origin_server_ts")), 1, 10))
    return msgs.groupBy("room_id", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("link").alias("with_link"),
        F.countDistinct("link").alias("links"),
    )


def host_messages(chat: DataFrame) -> DataFrame:
    """Distinct messages with a link, with the link's host."""
    return distinct_messages(chat).where(F.col("link").isNotNull()).withColumn("host", LK.host(F.col("link")))


def top_domains(chat: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most messages (ties by host), ranked from 1.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each
    task keeps k rows, no global sort.
    """
    counts = host_messages(chat).groupBy("host").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("link").alias("links")
    )
    top = counts.orderBy(F.col("messages").desc(), F.col("host").asc()).limit(k)
    return _rank_small(top, [F.col("messages").desc(), F.col("host").asc()]).select(
        "rank", "host", "messages", "links"
    )


def _rank_small(df: DataFrame, order) -> DataFrame:
    """Rank rows of a result already cut to a handful of rows (a top-k)."""
    from pyspark.sql import Window

    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def sender_link_counts(chat: DataFrame) -> DataFrame:
    """Per sender: messages with a link, distinct links, and links whose first
    message in file order (among messages with a known sender) is theirs."""
    msgs = distinct_messages(chat).where(F.col("link").isNotNull() & F.col("sender").isNotNull())
    first_sender = msgs.groupBy("link").agg(F.min_by("sender", F.struct(*FILE_ORDER)).alias("sender"))
    firsts = first_sender.groupBy("sender").agg(F.count(F.lit(1)).alias("first_shares"))
    per_sender = msgs.groupBy("sender").agg(
        F.count(F.lit(1)).alias("shared"), F.countDistinct("link").alias("links")
    )
    return per_sender.join(firsts, "sender", "left").select(
        "sender", "shared", "links", F.coalesce(F.col("first_shares"), F.lit(0)).cast("bigint").alias("first_shares")
    )


def cross_export_repeats(chat: DataFrame) -> DataFrame:
    return (
        chat.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.countDistinct("export_file").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.min("export_file").alias("first_file"),
        )
        .where(F.col("rows") > 1)
    )


# Lines per block in the two-level running maximum of late_messages.
LATE_BLOCK = 4096


def late_messages(chat: DataFrame, block: int = LATE_BLOCK) -> DataFrame:
    """Lines sent before a line that precedes them in their export file.

    lag_ms = (largest ts among lines with smaller pos) - own ts, when positive.
    The running maximum is computed in two levels so that no task holds a whole
    file: per block of ``block`` positions the block maximum, then a running
    maximum over the blocks of a file, then a running maximum inside each block.
    """
    from pyspark.sql import Window

    lines = chat.groupBy("export_file", "pos").agg(F.max("origin_server_ts").alias("ts"))
    lines = lines.withColumn("blk", F.floor(F.col("pos") / F.lit(block)))
    blocks = lines.groupBy("export_file", "blk").agg(F.max("ts").alias("blk_max"))
    before = Window.partitionBy("export_file").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("export_file", "blk", F.max("blk_max").over(before).alias("carry"))
    inside = Window.partitionBy("export_file", "blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    local = lines.withColumn("prev_max", F.max("ts").over(inside))
    joined = local.join(carry, ["export_file", "blk"], "left")
    prev = F.greatest(F.col("prev_max"), F.col("carry"))
    return joined.where(prev > F.col("ts")).select("export_file", "pos", (prev - F.col("ts")).alias("lag_ms"))
