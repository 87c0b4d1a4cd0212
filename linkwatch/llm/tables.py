"""Intermediate tables in the shared folder, and fixed-size filters of keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.session import work_path

#: Words of 64 bits in a key filter: the broadcast filter has at most so many rows, whatever the input.
FILTER_WORDS = 1 << 18


#: Whether Spark removes the shuffle files of a job when the job ends, not some time after.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """At most ``rows`` rows travel between Spark and Python at a time in what is computed inside the block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's checkpoint folder and return the written table.

    Later steps read the table instead of computing ``df`` again, and a lost
    executor takes nothing with it. What was shuffled for it is removed at once.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def file_place(df: DataFrame) -> Column | None:
    """The file and the row in it that each row of ``df``, a table as read from Parquet, comes from; None for other tables."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        df.select(place)
    except AnalysisException:
        return None
    return place


def numbered(df: DataFrame, key: str, place: Column | None = None) -> DataFrame:
    """Add ``own_row``, a name of each row that is never null nor repeated.

    Names sort by ``key``, rows without it last, and then by the place of the row.
    Without a ``place`` that stays the same whenever ``df`` is read, ``df`` is written once.
    """
    number = F.monotonically_increasing_id() if place is None else place
    own = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), number.alias("number"))
    rows = df.withColumn("own_row", own)
    return stored(rows, "rows") if place is None else rows


def _filter_place(key: Column) -> tuple[Column, Column]:
    """The word of a key filter that ``key`` belongs to, and its two bits there."""
    hashed = F.xxhash64(key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(hashed, n), F.lit(64)).cast("int")) for n in (20, 30)]
    return F.pmod(hashed, F.lit(FILTER_WORDS)), bits[0].bitwiseOR(bits[1])


def key_filter(keys: DataFrame, key: Column) -> DataFrame:
    """Bloom filter of the ``key`` values of ``keys``: at most FILTER_WORDS rows of 64 bits."""
    word, bits = _filter_place(key)
    return keys.select(word.alias("filter_word"), bits.alias("bits")).groupBy("filter_word").agg(F.bit_or("bits").alias("filter_bits"))


def maybe_in(df: DataFrame, key: Column, bloom: DataFrame) -> DataFrame:
    """Add boolean ``maybe_in``: false only where ``key`` is surely not among the filter's keys.

    The filter has a fixed size, so it is broadcast and the rows of ``df`` stay
    where they are. Keys whose bits others have set may be true wrongly.
    """
    word, bits = _filter_place(key)
    hit = F.coalesce(F.col("filter_bits").bitwiseAND(F.col("own_bits")) == F.col("own_bits"), F.lit(False))
    return (
        df.withColumns({"filter_word": word, "own_bits": bits})
        .join(F.broadcast(bloom), "filter_word", "left")
        .withColumn("maybe_in", hit)
        .drop("filter_word", "own_bits", "filter_bits")
    )


def without(df: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in the only column of ``gone``; a null key matches a null.

    Rows that the key filter clears stay where they are; only the others are shuffled for the exact test.
    """
    gone = gone.toDF("gone_key").distinct()
    rows = maybe_in(df.select(F.struct("*").alias("row"), F.col(key).alias("own_key")), F.col("own_key"), key_filter(gone, F.col("gone_key")))
    tested = rows.where("maybe_in").join(gone, rows["own_key"].eqNullSafe(gone["gone_key"]), "left_anti")
    return rows.where("not maybe_in").select("row.*").unionAll(tested.select("row.*"))
