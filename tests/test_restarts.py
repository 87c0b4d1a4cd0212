"""Restarts after a job died half-way: nothing is deleted, nothing is written twice."""

import os

from pyspark.sql.types import StructType

from linkwatch import schemas
from linkwatch.sinks.keyed_log import batch_writer, read_current
from linkwatch.sinks.quarantine import quarantine_new_lines
from linkwatch.sinks.store import TableStore, committed_attempt, write_once


def _half_written(folder: str) -> None:
    """What a write job that died before its commit leaves: a folder with only
    Spark's temporary output in it and no _SUCCESS marker."""
    os.makedirs(os.path.join(folder, "_temporary", "0"), exist_ok=True)


def test_store_skips_a_half_written_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"), schemas.TAXONOMY)
    first = spark.createDataFrame([(1, "A", "S", 1)], schemas.TAXONOMY)
    assert store.write(first) == 1
    _half_written(store.path(2))
    assert store.versions() == [1]
    second = spark.createDataFrame([(2, "B", "S", 1)], schemas.TAXONOMY)
    assert store.write(second) == 3
    assert store.versions() == [1, 3]
    assert [tuple(r) for r in store.read().collect()] == [(2, "B", "S", 1)]
    assert os.path.isdir(store.path(2))


def test_answers_are_written_once_and_reused(spark, tmp_path):
    root = str(tmp_path / "answers")
    _half_written(os.path.join(root, "attempt=tdead"))
    assert committed_attempt(spark, root) is None
    # Answer texts made up for the test.
    first = spark.sql("SELECT 1L AS id, '{\"titre\": \"a\"}' AS raw, TIMESTAMP'2026-01-01 00:00:00' AS answered_at")
    got = write_once(first, root, schemas.MODEL_ANSWERS)
    assert [r["raw"] for r in got.collect()] == ['{"titre": "a"}']
    again = spark.sql("SELECT 1L AS id, 'other' AS raw, TIMESTAMP'2026-01-02 00:00:00' AS answered_at")
    assert [r["raw"] for r in write_once(again, root, schemas.MODEL_ANSWERS).collect()] == ['{"titre": "a"}']
    assert os.path.isdir(os.path.join(root, "attempt=tdead"))


def test_a_batch_run_twice_counts_once(spark, tmp_path):
    root = str(tmp_path / "log")
    write = batch_writer(root)
    write(spark.createDataFrame([("x", 1), ("y", 1)], "k string, n bigint"), 0)
    write(spark.createDataFrame([("x", 2)], "k string, n bigint"), 1)
    write(spark.createDataFrame([("x", 2)], "k string, n bigint"), 1)
    _half_written(os.path.join(root, "batch=2", "attempt=tdead"))
    got = sorted(tuple(r) for r in read_current(spark, root, ["k"], ["k", "n"]).collect())
    assert got == [("x", 2), ("y", 1)]


def test_rejected_lines_are_kept_once_over_two_runs(spark, tmp_path):
    # Chat lines made up for the test: two without a room, one of them without a file name.
    chat = spark.createDataFrame(
        [("a", 1, "e1", None, None), (None, 2, "e2", None, None)],
        StructType([schemas.CHAT_MESSAGES[n] for n in ("export_file", "pos", "event_id", "room_id", "content")]),
    )
    root = str(tmp_path / "quarantine")
    quarantine_new_lines(chat, root)
    quarantine_new_lines(chat, root)
    kept = spark.read.parquet(root).select("export_file", "pos").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [("a", 1), (None, 2)]
