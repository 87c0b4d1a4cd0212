"""Which chat rooms feed which categories of the watch table.

A link belongs to the room of its first message in file order (the same
keep-first rule extract uses); a watch row belongs to the room of its stored
link. Each row then counts once for each distinct category name it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.functions.text import clean_text
from linkwatch.operators.messages import message_links
from linkwatch.operators.taxonomy import category_names


def room_category_mix(chat: DataFrame, watch: DataFrame, tax: DataFrame) -> DataFrame:
    """Rows per (room of first share, category name).

    The first message per link is a ``min_by`` aggregate with map-side partial
    results, so a link shared in a third of all messages is one partial row per
    map task. The join to the watch table is on the link text; the final count
    is a partial aggregation by (room, name), so a room holding a large share of
    all links does not become one hot task either.
    """
    first_room = message_links(chat, ("hyperlink", "room_id")).select(F.col("hyperlink").alias("link"), "room_id")
    stored = watch.select("id", clean_text(F.col("Lien_article")).alias("link")).where(F.col("link") != F.lit(""))
    names = category_names(watch, tax).where(F.size("names") > 0)
    rows = stored.join(first_room, "link").join(names, "id")
    per_name = rows.select("room_id", F.explode(F.array_distinct("names")).alias("name"))
    return per_name.groupBy("room_id", "name").agg(F.count(F.lit(1)).alias("rows"))
