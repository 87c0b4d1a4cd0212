"""Parquet tables with declared schemas.

A table named ``name`` lives at ``{base}/{name}.parquet`` (a file or a folder of
part files). Reading with the declared schema keeps column pruning and filter
pushdown: only the columns a plan uses reach ``ReadSchema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkwatch import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def try_read_table(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """Read a table, or return None when it cannot be read (absent or unreadable)."""
    try:
        df = read_table(spark, base, name)
        df.head(1)  # reads now, so that a missing or damaged table fails here
        return df
    except Exception:
        return None


def table_or_empty(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table, or an empty one of its declared schema when it cannot be read.

    The complete job goes on with an empty taxonomy (no category is then
    known) rather than stopping, and logs the fact.
    """
    df = try_read_table(spark, base, name)
    if df is None:
        import logging

        logging.getLogger("linkwatch").warning("table %s unreadable under %s; using an empty one", name, base)
        return spark.createDataFrame([], schemas.TABLES[name])
    return df
