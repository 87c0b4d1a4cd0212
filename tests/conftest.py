"""Shared fixtures: one local Spark session, the test table folders, comparers."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from linkwatch.session import apply_job_conf


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("linkwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    apply_job_conf(s)
    yield s


@pytest.fixture(scope="session")
def small():
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return table_dir("odd")


def load(base: str, table: str) -> list[dict]:
    """All rows of a table as dictionaries."""
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def as_counter(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(actual: Counter, expected: Counter, limit: int = 5):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:limit]}; extra {sum(extra.values())} e.g. {list(extra)[:limit]}"
    )


TABLES = ("chat_messages", "watch_rows", "taxonomy", "page_snapshots", "page_fetches", "watch_added", "model_answers", "column_meta")


def duck_tables(base: str):
    """A DuckDB connection with the tables under ``base`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def duck(base: str, sql: str):
    return duck_tables(base).execute(sql).fetchall()
