"""Pre-flight check of computed columns, and the error bounds of the sketches."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkwatch.plans import chat
from linkwatch.plans.sql_fragments import DISTINCT_MESSAGE_CTES
from tests.conftest import duck, table_dir

TABLES = ["chat_messages", "watch_rows", "taxonomy", "page_snapshots", "model_answers"]


def copy_base(src, dst, meta_rows):
    dst.mkdir(parents=True, exist_ok=True)
    for t in TABLES:
        shutil.copy(f"{src}/{t}.parquet", dst / f"{t}.parquet")
    if meta_rows is not None:
        pq.write_table(pa.Table.from_pylist(meta_rows, schema=pa.schema(
            [("id", pa.string()), ("type", pa.string()), ("isFormula", pa.bool_())])), str(dst / "column_meta.parquet"))
    return str(dst)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_room_link_reach_within_bound(spark, folder):
    base = table_dir(folder)
    exact = dict(duck(base, f"WITH {DISTINCT_MESSAGE_CTES} SELECT room_id, count(DISTINCT link) FROM dm WHERE link IS NOT NULL GROUP BY 1"))
    got = dict(chat.approx_room_link_reach(spark, base).collect())
    assert set(got) == set(exact)
    for room, n in exact.items():
        if n <= 100:
            assert got[room] == n
        else:
            assert abs(got[room] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_share_quantiles_rank_error(spark, folder):
    base = table_dir(folder)
    values = sorted(r["messages"] for r in chat.link_share_counts(spark, base).collect())
    n = len(values)
    got = dict(chat.approx_share_quantiles(spark, base).collect())
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == values[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, v in enumerate(values) if v == got[q]]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_top_domains_estimate(spark, folder):
    base = table_dir(folder)
    exact = {r["host"]: r["messages"] for r in chat.top_domains(spark, base, 10_000).collect()}
    n = sum(exact.values())
    got = chat.approx_top_domains(spark, base).orderBy("rank").collect()
    kth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for r in got:
        assert abs(r["messages_est"] - exact[r["host"]]) <= 0.001 * n
    must = {h for h, c in exact.items() if c > kth + 0.002 * n}
    assert must <= {r["host"] for r in got}


def test_late_messages_against_brute_force_with_tiny_blocks(spark):
    import random

    from pyspark.sql import functions as F

    from linkwatch import schemas
    from linkwatch.operators.messages import late_messages

    rnd = random.Random(11)
    rows = []
    for f in ["a.json", "b.json", "c.json"]:
        n = rnd.randint(1, 60)
        for pos in range(n):
            ts = rnd.randint(0, 50)
            rows.append((f, pos, ts))
            if rnd.random() < 0.1:  # an exact copy of the line
                rows.append((f, pos, ts))
    full = [(f, p, None, None, None, ts, None) for f, p, ts in rows]
    chat = spark.createDataFrame(full, schemas.CHAT_MESSAGES)
    expected = set()
    for f in {r[0] for r in rows}:
        lines = sorted({(p, ts) for ff, p, ts in rows if ff == f})
        for i, (p, ts) in enumerate(lines):
            before = [t for _, t in lines[:i]]
            if before and max(before) > ts:
                expected.add((f, p, max(before) - ts))
    for block in [1, 2, 3, 7, 4096]:
        got = {tuple(r) for r in late_messages(chat, block).select("export_file", "pos", F.col("lag_ms")).collect()}
        assert got == expected, block
