"""Keyed change log: the sink of the streaming jobs.

Each micro-batch writes its changed rows to ``{root}/batch=N/attempt=<id>``.
A batch that Spark runs again after a failure (its commit was not recorded in
the query checkpoint) writes a second attempt of the same rows; nothing is
deleted or written into twice. The current table is, per key, the row of the
highest batch (any attempt of it: a batch is recomputed from the same input).
Together with the query checkpoint this gives exactly-once results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(root: str):
    """A ``foreachBatch`` function writing each batch under its own id."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/batch={batch_id}/attempt=t{uuid.uuid4().hex}")

    return write


def read_current(spark: SparkSession, root: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Latest row per key across all batches."""
    log = spark.read.parquet(root)
    payload = [c for c in columns if c not in keys]
    order = F.struct(F.col("batch"), F.col("attempt"))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload]).select(*columns)
