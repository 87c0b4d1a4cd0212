"""Exact duplicates by progressive refinement: text length, then hash of the first characters, then hash of all.

Each round keeps only rows whose key another row may share, judged by a bitmap
of fixed size, so texts are never shuffled. Only rows left after both cheap keys
have their whole content hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwatch.llm.tables import key_filter, maybe_in, numbered, stored, without

PREFIX = 200


def normalised(text: str = "text") -> Column:
    """The text with each run of white space as one space; null reads as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Filter of the key combinations that several rows have."""
    counted = rows.groupBy(*keys).count().where("count > 1")
    return key_filter(counted, F.struct(*keys))


def copy_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: its ``key``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Texts are equal when identical after white space is normalised; null equals
    empty. ``keep_id`` is the smallest key of the equal texts. Rows without key
    count in their group but only name it when no row of it has a key. ``carry``
    columns are computed from the input row, under names of the caller's choice.
    """
    more = carry or {}
    read = docs.select(F.col(key).alias("own_id"), normalised(text).alias("content"), *(c.alias(f"carry_{n}") for n, c in more.items()))
    read = read.withColumns({"size": F.length("content"), "prefix": F.xxhash64(F.substring("content", 1, PREFIX))})
    cheap = stored(read.select("size", "prefix"), "lengths")
    by_size = maybe_in(cheap, F.struct("size"), shared(cheap, "size")).where("maybe_in").drop("maybe_in")
    again = maybe_in(read, F.struct("size", "prefix"), shared(by_size, "size", "prefix"))
    hashed = stored(again.withColumn("hash", F.when(F.col("maybe_in"), F.sha2("content", 256))).drop("content", "maybe_in"), "hashes")

    group = ["size", "prefix", "hash"]
    # Written first: a join of two fresh shuffles can be split where one group is large.
    copies = hashed.where("hash is not null").groupBy(*group).agg(F.min("own_id").alias("keep_id"), F.count("*").alias("group_size"))
    copies = stored(copies, "copies")
    alone = hashed.where("hash is null").withColumns({"keep_id": F.col("own_id"), "group_size": F.lit(1).cast("long")})
    rows = hashed.where("hash is not null").join(copies, group).unionByName(alone)
    return rows.select(
        F.col("own_id").alias(key),
        "keep_id",
        "group_size",
        F.col("own_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *(F.col(f"carry_{n}").alias(n) for n in more),
    )


def drop_copies(docs: DataFrame, place: Column | None = None) -> DataFrame:
    """One row of ``docs`` for each text: the one with the smallest ``doc_id``, or the first of those without any.

    Columns stay as they are. Each row is judged by its own text, also where ids are missing or repeated.
    With ``place``, which tells rows apart whenever ``docs`` is read, no copy of ``docs`` is written.
    """
    rows = numbered(docs, "doc_id", place)
    return without(rows, "own_row", copy_groups(rows, key="own_row").where(~F.col("kept")).select("own_row")).drop("own_row")
