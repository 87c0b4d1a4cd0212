"""The jobs: their rules on hand-made rows, the complete job against SQL, restarts and repeats."""

import pytest
from pyspark.sql import functions as F

from linkwatch import schemas
from linkwatch.operators import messages as M
from linkwatch.operators.taxonomy import category_refs
from linkwatch.plans import extract, newsletter
from linkwatch.sources.tables import read_table
from tests.conftest import assert_same, rows_of, table_dir

FOLDERS = ["sf0.01", "odd"]
STAMP = "2026-07-01 00:00:00"


def test_category_encoding(spark):
    # Categories and answers made up for the test.
    tax = spark.createDataFrame([(3, " A ", None, None), (1, "A", None, None), (2, "B", None, None), (4, "", None, None)], schemas.TAXONOMY)
    parsed = spark.createDataFrame([(1, False, ["B", "A", "x", "B"]), (2, False, ["a", ""]), (3, False, []), (4, True, None)], "id long, error boolean, categories array<string>")
    assert dict(category_refs(parsed, tax).collect()) == {1: [2, 1, 2], 2: None, 3: None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_section_assignment_places_once(spark, folder):
    base = table_dir(folder)
    df = newsletter.section_assignment(spark, base)
    assert df.count() == df.select("id").distinct().count()


def test_append_report(spark, medium, tmp_path):
    root = str(tmp_path / "x")
    rep = extract.append_report(spark, medium, "Watch", root=root).collect()[0]
    new = extract.extract_new_links(spark, medium).count()
    old = read_table(spark, medium, "watch_rows")
    start = old.agg(F.max("id")).first()[0]
    assert rep["added"] == new
    assert (rep["first_id"], rep["last_id"]) == (start + 1, start + new)
    assert rep["message"] == f"{new} records have been added to the Watch table, from id {start + 1} to {start + new}"
    from linkwatch import schemas
    from linkwatch.sinks.store import TableStore

    table = TableStore(spark, f"{root}/watch", schemas.WATCH_ROWS).read()
    assert_same(rows_of(table.where(F.col("id") <= start)), rows_of(old))
    added = table.where(F.col("id") > start)
    assert added.where(F.col("Traitement") != "").count() == 0
    order = [r["Lien_article"] for r in added.orderBy("id").collect()]
    ranked = M.message_links(read_table(spark, medium, "chat_messages"))
    exp = extract.extract_new_links(spark, medium)
    assert set(order) == {r["Lien_article"] for r in exp.collect()}
    again = extract.append_new_links(read_table(spark, medium, "chat_messages"), TableStore(spark, f"{root}/watch", schemas.WATCH_ROWS), "Watch")
    r2 = again.collect()[0]
    assert (r2["added"], r2["first_id"], r2["message"]) == (0, None, "No record has been added to the Watch table")
    assert ranked.count() >= new


def test_append_ids_follow_date_then_file_order(spark, medium, tmp_path):
    from linkwatch import schemas
    from linkwatch.sinks.store import TableStore

    root = str(tmp_path / "x")
    extract.append_report(spark, medium, root=root).collect()
    start = read_table(spark, medium, "watch_rows").agg(F.max("id")).first()[0]
    table = TableStore(spark, f"{root}/watch", schemas.WATCH_ROWS).read().where(F.col("id") > start)
    fresh = {r["Lien_article"]: (r["Date"], r["export_file"], r["pos"])
             for r in __import__("linkwatch.operators.extract", fromlist=["x"]).new_links(
                 read_table(spark, medium, "chat_messages"), read_table(spark, medium, "watch_rows")).collect()}
    got = [r["Lien_article"] for r in table.orderBy("id").collect()]
    assert got == sorted(fresh, key=lambda l: fresh[l])
    ids = [r["id"] for r in table.orderBy("id").collect()]
    assert ids == list(range(start + 1, start + 1 + len(ids)))
