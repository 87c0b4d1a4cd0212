"""Positions of regex matches, with column expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, end: int, text: string>"


def matches(text: str, pattern: str) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` in column ``text``: start, end (exclusive) and text.

    Positions count code points from 0. They follow from the lengths of the
    matches and of the pieces that splitting at the same pattern leaves.
    """
    regex = F.lit(pattern)
    found = F.regexp_extract_all(F.col(text), regex, F.lit(0))
    pieces = F.arrays_zip(F.split(F.col(text), pattern, -1).alias("gap"), found.alias("hit"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("text")))
        return F.struct(end.alias("at"), F.when(piece["hit"].isNull(), state["out"]).otherwise(F.concat(state["out"], one)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
    placed = F.aggregate(pieces, start, step, lambda state: state["out"])
    return F.when(F.regexp_like(F.col(text), regex), placed).otherwise(F.array().cast(f"array<{SPAN}>"))


def listed(spans: str, only: str = "true") -> Column:
    """The spans ``s`` for which the SQL condition ``only`` holds, as ``kind:start:end`` joined by commas."""
    return F.expr(f"array_join(transform(filter({spans}, s -> {only}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def count_of(spans: str, kind: str) -> Column:
    """How many of the spans have this kind."""
    return F.expr(f"cast(size(filter({spans}, s -> s.kind = '{kind}')) as long)")
