"""Streaming jobs: several batches in shuffled order, repeats, and a restart."""

import random

import pytest

from linkwatch.plans import chat, extract, streams
from linkwatch.sources.tables import read_table
from tests.conftest import assert_same, rows_of


def split_lines(spark, base, folder, parts=5, seed=7):
    """Write chat lines as several files in random order, some lines in two files."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{base}/chat_messages.parquet")
    n = table.num_rows
    idx = list(range(n))
    random.Random(seed).shuffle(idx)
    chunks = [sorted(idx[i::parts]) for i in range(parts)]
    chunks[-1] = sorted(chunks[-1] + chunks[0][:: 10])
    folder.mkdir(parents=True, exist_ok=True)
    for i, c in enumerate(chunks):
        pq.write_table(table.take(c), str(folder / f"part-{i}.parquet"))
    return folder


@pytest.fixture(scope="module")
def batches(spark, tmp_path_factory, medium):
    return split_lines(spark, medium, tmp_path_factory.mktemp("stream") / "lines")


def _run(spark, job, folder, root, table="chat_messages", stored=None):
    from linkwatch.sinks.keyed_log import read_current
    from linkwatch.streaming import jobs as J

    lines = J.read_stream(spark, str(folder), table, files_per_batch=1)
    if job == "counts":
        q = J.link_share_counts_stream(lines, f"{root}/out", f"{root}/cp")
        keys, cols = ["link"], streams.LINK_COUNTS
    elif job == "daily":
        q = J.room_daily_links_stream(lines, f"{root}/out", f"{root}/cp")
        keys, cols = ["room_id", "day"], streams.ROOM_DAILY
    else:
        q = J.new_links_stream(lines, stored, f"{root}/out", f"{root}/cp")
        keys, cols = ["Lien_article"], streams.NEW_LINKS
    q.awaitTermination()
    assert q.exception() is None
    return read_current(spark, f"{root}/out", keys, cols)


def test_stream_counts_match_batch(spark, medium, batches, tmp_path):
    got = _run(spark, "counts", batches, str(tmp_path / "c"))
    assert_same(rows_of(got), rows_of(chat.link_share_counts(spark, medium)))


def test_stream_room_days_match_batch(spark, medium, batches, tmp_path):
    got = _run(spark, "daily", batches, str(tmp_path / "d"))
    assert_same(rows_of(got), rows_of(chat.room_daily_links(spark, medium)))


def test_stream_room_days_with_lateness_bound(spark, medium, tmp_path):
    """Batches in file order (lines at most a few weeks late): the bounded-state
    form with a 30-day watermark gives the same result."""
    import pyarrow.parquet as pq

    from linkwatch.sinks.keyed_log import read_current
    from linkwatch.streaming import jobs as J

    table = pq.read_table(f"{medium}/chat_messages.parquet").sort_by([("export_file", "ascending"), ("pos", "ascending")])
    folder = tmp_path / "ordered"
    folder.mkdir()
    step = table.num_rows // 4 + 1
    for i in range(4):
        pq.write_table(table.slice(i * step, step), str(folder / f"part-{i}.parquet"))
    lines = J.read_stream(spark, str(folder), "chat_messages", files_per_batch=1)
    root = str(tmp_path / "w")
    q = J.room_daily_links_stream(lines, f"{root}/out", f"{root}/cp", lateness=J.LATENESS)
    q.awaitTermination()
    got = read_current(spark, f"{root}/out", ["room_id", "day"], streams.ROOM_DAILY)
    assert_same(rows_of(got), rows_of(chat.room_daily_links(spark, medium)))


def test_stream_new_links_match_batch(spark, medium, batches, tmp_path):
    got = _run(spark, "new", batches, str(tmp_path / "n"), stored=read_table(spark, medium, "watch_rows"))
    assert_same(rows_of(got), rows_of(extract.extract_new_links(spark, medium)))


def test_stream_restart_neither_loses_nor_repeats(spark, medium, tmp_path):
    import shutil

    src = split_lines(spark, medium, tmp_path / "all", parts=4, seed=3)
    live = tmp_path / "live"
    live.mkdir()
    files = sorted(src.iterdir())
    for f in files[:2]:
        shutil.copy(f, live / f.name)
    root = str(tmp_path / "restart")
    _run(spark, "counts", live, root)
    for f in files[2:]:
        shutil.copy(f, live / f.name)
    got = _run(spark, "counts", live, root)
    assert_same(rows_of(got), rows_of(chat.link_share_counts(spark, medium)))


def test_stream_page_snapshots(spark, medium):
    got = streams.stream_page_snapshots(spark, medium)
    assert_same(rows_of(got), rows_of(read_table(spark, medium, "page_snapshots")))


def test_stream_quarantine_holds_the_rejected_lines(spark, medium, tmp_path):
    root = str(tmp_path / "run")
    streams.stream_new_links(spark, medium, root=root)
    held = spark.read.parquet(f"{root}/quarantine")
    assert_same(rows_of(held.select("export_file", "pos", "event_id", "room_id", "reason")),
                rows_of(chat.validate_chat_export(spark, medium)))
