"""Ordered lines as one UTF-8 text file."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, order: str = "ord", line: str = "line") -> None:
    """Write ``line`` values in ``order`` as a single text file under ``path``.

    One file is the point of this writer (a newsletter issue), so all lines go
    through one task; an issue holds a few hundred lines.
    """
    lines.coalesce(1).sortWithinPartitions(order).select(line).write.mode("errorifexists").text(path)
