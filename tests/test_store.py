"""The table store: changed cells, added rows, and what a stop leaves behind."""

import os

from pyspark.sql import functions as F

from linkwatch.sinks import store as S

SCHEMA = "id long, a string, b array<string>"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_changes_are_merged_on_reading(spark, tmp_path):
    seed = spark.createDataFrame([(1, "x", ["L"]), (2, None, None), (3, "z", [])], SCHEMA)
    store = S.seeded_store(spark, str(tmp_path / "t"), seed.schema, seed)
    store.update(spark.createDataFrame([(1, "new", None), (9, "unknown id", None)], SCHEMA))
    store.update(spark.createDataFrame([(1, ["M"]), (2, ["N"])], "id long, b array<string>"))
    store.append(spark.createDataFrame([(4, "added", None)], SCHEMA))
    store.update(spark.createDataFrame([(3, None), (4, "later")], "id long, a string"), nulls=True)
    expected = [(1, "new", ["M"]), (2, None, ["N"]), (3, None, []), (4, "later", None)]
    assert rows(store.read()) == expected
    assert rows(store.read(1)) == rows(seed) and rows(store.read(2))[0] == (1, "new", ["L"])
    # A job that died while writing leaves a folder without its marker: it is never read.
    os.makedirs(store.path(6, "rows") + "/_temporary")
    assert rows(store.read()) == expected
    assert store.append(seed.limit(0)) == 7


def test_many_changes_end_in_a_whole_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_AFTER", 2)
    seed = spark.createDataFrame([(1, "0", None), (2, "0", None)], SCHEMA)
    store = S.seeded_store(spark, str(tmp_path / "t"), seed.schema, seed)
    for n in range(1, 6):
        store.update(seed.where("id = 1").select("id", F.lit(str(n)).alias("a")))
        assert rows(store.read()) == [(1, str(n), None), (2, "0", None)]
    whole = [f for f in os.listdir(store.root) if f.startswith("v=") and "." not in f]
    assert len(whole) == 3


def test_an_update_writes_its_own_rows_only(spark, tmp_path):
    seed = spark.range(5000).select("id", F.lit("x").alias("a"), F.lit(None).cast("array<string>").alias("b"))
    store = S.seeded_store(spark, str(tmp_path / "t"), seed.schema, seed)
    v = store.update(store.read().where("id < 3").select("id", F.lit("y").alias("a")))
    assert spark.read.parquet(store.path(v, "cells")).count() == 3
    assert store.read().where("a = 'y'").count() == 3 and store.read().count() == 5000
