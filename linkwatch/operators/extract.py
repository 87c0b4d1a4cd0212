"""Extract: chat export lines -> new watch rows, one per external link not yet stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.functions.times import paris_minute
from linkwatch.operators.messages import message_links

NEW_ROW_COLUMNS = ["Titre_article", "Lien_article", "Quel_chanel", "Message", "Date"]


def new_links(chat: DataFrame, watch: DataFrame) -> DataFrame:
    """New watch rows, with the file position of their message for ordering.

    The anti-join on the link follows the keep-first aggregation on the same
    key, so its exchange reuses that partitioning and only the stored links
    shuffle (or are broadcast when AQE sees they are small).
    """
    links = message_links(chat)
    stored = watch.select(F.col("Lien_article").alias("hyperlink")).where(F.col("hyperlink").isNotNull())
    fresh = links.join(stored, "hyperlink", "left_anti")
    return fresh.select(
        F.col("link_text").alias("Titre_article"),
        F.col("hyperlink").alias("Lien_article"),
        F.col("msg_link").alias("Quel_chanel"),
        F.col("body").alias("Message"),
        paris_minute(F.col("origin_ms")).alias("Date"),
        "export_file",
        "pos",
    )


def extract_new_links(chat: DataFrame, watch: DataFrame) -> DataFrame:
    return new_links(chat, watch).select(*NEW_ROW_COLUMNS)


def monthly_new_links(chat: DataFrame, watch: DataFrame) -> DataFrame:
    links = message_links(chat, ("hyperlink", "origin_ms"))
    fresh = links.join(watch.select(F.col("Lien_article").alias("hyperlink")), "hyperlink", "left_anti")
    return fresh.groupBy(F.substring(paris_minute(F.col("origin_ms")), 1, 7).alias("month")).agg(F.count(F.lit(1)).alias("new_links"))
