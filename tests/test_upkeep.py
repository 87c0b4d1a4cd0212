"""Upkeep and publishing jobs run twice, stopped half-way, and on single hand-made cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linkwatch import schemas
from linkwatch.operators.intake import exact_medians
from linkwatch.operators.pages import changed_links, newest_fetches
from linkwatch.operators.repeats import merged_repeats, repeat_changes
from linkwatch.operators.taxonomy import category_names
from linkwatch.operators.watch import kept_rows, todo_rows
from linkwatch.plans import newsletter, streams, upkeep
from linkwatch.sinks.store import TableStore, committed_attempt
from linkwatch.sources.tables import read_table
from tests.conftest import as_counter, assert_same, duck, rows_of, table_dir

NOON = dt.datetime(2026, 6, 1, 12)


def watch_at(spark, root):
    return TableStore(spark, f"{root}/watch", schemas.WATCH_ROWS).read()


def pages_of(spark, rows):
    return spark.createDataFrame([(url, status, html, NOON + dt.timedelta(hours=h)) for url, status, html, h in rows], schemas.PAGE_SNAPSHOTS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_keeps_names_and_ends(spark, folder, tmp_path):
    base, tax = table_dir(folder), read_table(spark, table_dir(folder), "taxonomy")
    first = upkeep.repair_category_refs(spark, base, str(tmp_path))
    assert first.count() > 0
    names = lambda watch: category_names(watch, tax).select("id", F.array_sort(F.array_distinct("names")).alias("n"))
    before, after = read_table(spark, base, "watch_rows"), watch_at(spark, tmp_path)
    assert_same(rows_of(names(after)), rows_of(names(before)))
    assert_same(rows_of(after.drop("Categorie")), rows_of(before.drop("Categorie")))
    assert upkeep.repair_category_refs(spark, base, str(tmp_path)).isEmpty()


def watch_rows(spark, rows):
    """Watch rows of the given cells; all others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.WATCH_COLUMNS) for r in rows], schemas.WATCH_ROWS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merging_repeats_ends_and_keeps_links(spark, folder, tmp_path):
    base, tax = table_dir(folder), read_table(spark, table_dir(folder), "taxonomy")
    first = rows_of(upkeep.merge_repeat_rows(spark, base, str(tmp_path)))
    after = watch_at(spark, tmp_path)
    same = ("id", "Lien_article", "Doublon_lien", "Quel_chanel", "Message", "Date")
    assert_same(rows_of(after.select(*same)), rows_of(read_table(spark, base, "watch_rows").select(*same)))
    assert repeat_changes(after, merged_repeats(after, tax)).isEmpty()
    assert_same(rows_of(upkeep.merge_repeat_rows(spark, base, str(tmp_path))), first)


def test_repeats_fill_only_empty_cells(spark):
    # Rows made up for the test.
    a = "https://a.example/"
    watch = watch_rows(spark, [
        {"id": 1, "Lien_article": f"[x]({a})", "Titre_article": " None ", "Resume": "own", "Categorie": ["L", "99"], "Traitement": ""},
        {"id": 2, "Lien_article": a, "Titre_article": "title", "Resume": "other", "A_garder": True, "Lien_veille": ""},
        {"id": 3, "Lien_article": a, "Titre_article": "late", "Categorie": ["L", "1"], "A_garder": False, "Traitement": "done"},
        {"id": 4, "Lien_article": "no link"}, {"id": 5, "Lien_article": "no link"}, {"id": 6, "Lien_article": "https://b.example/"},
    ])
    tax = spark.createDataFrame([(1, "News", "Front", 1)], schemas.TAXONOMY)
    merged = merged_repeats(watch, tax)
    assert [tuple(r) for r in merged.collect()] == [(1, [2, 3], "title", "own", ["L", "1"], True, "")]
    changes = {r["id"]: {k: v for k, v in r.asDict().items() if v is not None and k != "id"} for r in repeat_changes(watch, merged).collect()}
    assert changes == {1: {"Titre_article": "title", "Categorie": ["L", "1"], "A_garder": True, "Lien_veille": ""},
                       2: {"A_garder": False, "Traitement": "Ignore : doublon"}}
    assert merged_repeats(watch.limit(0), tax).isEmpty()


def test_a_download_replaces_the_copy_only_when_whole(spark, tmp_path):
    # Records made up for the test.
    store = TableStore(spark, f"{tmp_path}/watch", schemas.WATCH_ROWS)
    store.write(watch_rows(spark, [{"id": 1, "Resume": None, "Message": "a"}, {"id": 2, "Resume": "x"}, {"id": 3, "Categorie": ["L", "1"]}]))
    before, file = rows_of(store.read()), tmp_path / "download.json"
    text = '{"records": [{"id": 1, "fields": {"Resume": "", "Message": "A"}}, {"id": 3, "fields": {"Categorie": ["L", "1"]}}, {"id": 4, "fields": {}}]}'
    for end in (0, 1, 9, 12, 13, 40, 67, 68, len(text) - 2, len(text) - 1):
        file.write_text(text[:end])
        with pytest.raises(Exception):
            upkeep.sync_watch_copy(spark, str(file), str(tmp_path))
        assert rows_of(store.read()) == before
    file.write_text(text)
    changes = {tuple(r)[:2]: r["columns"] for r in upkeep.sync_watch_copy(spark, str(file), str(tmp_path)).collect()}
    assert changes == {(1, "edited"): ["Message", "Resume"], (2, "deleted"): [], (4, "added"): []}
    assert upkeep.sync_watch_copy(spark, str(file), str(tmp_path)).isEmpty()


def test_requeued_rows_are_todo_again(spark, tmp_path):
    base = table_dir("sf0.01")
    rows = upkeep.requeue_rows(spark, base, str(tmp_path))
    todo = todo_rows(watch_at(spark, tmp_path)).select("id")
    assert rows.count() > 0 and rows.join(todo, "id", "left_anti").isEmpty()
    assert upkeep.requeue_rows(spark, base, str(tmp_path)).isEmpty()


def test_recheck_ends_and_never_goes_back_in_time(spark, tmp_path):
    base = table_dir("sf0.01")
    assert upkeep.recheck_links(spark, base, str(tmp_path)).count() > 0
    pages = TableStore(spark, f"{tmp_path}/pages", schemas.PAGE_SNAPSHOTS, key="url").read()
    latest = "SELECT url, max(fetched_at) FROM (FROM page_snapshots UNION ALL FROM page_fetches) GROUP BY url"
    assert_same(rows_of(pages.select("url", "fetched_at")), as_counter(duck(base, latest)))
    store = TableStore(spark, f"{tmp_path}/pages", schemas.PAGE_SNAPSHOTS, key="url")
    assert upkeep.store_pages(store, read_table(spark, base, "page_fetches")).isEmpty()
    assert changed_links(read_table(spark, base, "watch_rows"), store.read(), newest_fetches(read_table(spark, base, "page_fetches"), store.read())).isEmpty()


def test_links_lost_found_and_replaced(spark):
    # Links and pages made up for the test.
    a, b, c = (f"https://{x}.example/" for x in "abc")
    rows = [(1, a, b), (2, a, None), (3, c, None), (4, b, None), (5, None, None)]
    watch = spark.createDataFrame([(i, None, link, text, *[None] * 8) for i, link, text in rows], schemas.WATCH_ROWS)
    stored = pages_of(spark, [(a, 200, "x", 1), (b, 200, "x", 1)])
    fetches = pages_of(spark, [(a, 404, None, 3), (a, 200, "y", 2), (b, 500, "", 0), (c, 200, "z", 1), (c, 200, "z", 1), (b, 200, "x", 1)])
    newest = newest_fetches(fetches, stored)
    assert sorted((r["url"], r["status"]) for r in newest.collect()) == [(a, 404), (c, 200)]
    assert {tuple(r) for r in changed_links(watch, stored, newest).collect()} == {(1, a, b, "replaced"), (2, a, None, "lost"), (3, None, c, "found")}


def test_issue_is_published_once(spark, tmp_path):
    base, root = table_dir("sf0.01"), str(tmp_path)
    before = rows_of(newsletter.newsletter_lines(spark, base))
    published = newsletter.publish_issue(spark, base, root=root).collect()
    assert published and [r["ord"] for r in sorted(published)] == list(range(1, len(published) + 1))
    texts = [os.path.join(d, f) for d, _, files in os.walk(f"{root}/issues") for f in files if f.endswith(".txt")]
    with open(texts[0], encoding="utf-8") as f:
        text = f.read()
    assert text == "".join(line + "\n" for _, line in sorted(before))
    ids = {r["id"] for r in published}
    assert {r["id"] for r in kept_rows(watch_at(spark, root)).collect()}.isdisjoint(ids)
    assert newsletter.publish_issue(spark, base, root=root).isEmpty()
    assert newsletter.publish_issue(spark, base, "https://letters.example.org/later", root).isEmpty()
    assert [os.path.join(d, f) for d, _, files in os.walk(f"{root}/issues") for f in files if f.endswith(".txt")] == texts
    with pytest.raises(ValueError):
        newsletter.publish_issue(spark, base, " ", root)


def test_a_stop_after_the_text_neither_loses_nor_repeats_an_article(spark, tmp_path, monkeypatch):
    base, root = table_dir("sf0.001"), str(tmp_path)

    def stop(self, changes, nulls=False):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(TableStore, "update", stop)
        with pytest.raises(KeyboardInterrupt):
            newsletter.publish_issue(spark, base, root=root)
    own = f"{root}/issues/{os.listdir(f'{root}/issues')[0]}"
    text = committed_attempt(spark, f"{own}/text")
    assert text and watch_at(spark, root).where(F.col("Lien_veille") == newsletter.NEW_ISSUE).isEmpty()
    assert_same(rows_of(newsletter.publish_issue(spark, base, root=root)), as_counter(duck(base, newsletter.PUBLISH_ISSUE_SQL)))
    assert committed_attempt(spark, f"{own}/text") == text and len(os.listdir(f"{own}/text")) == 1


def test_exact_medians(spark):
    rows = [("even", v) for v in (4, 1, 3, 10)] + [("odd", v) for v in (7, 7, 1)] + [("one", 5), ("none", None)]
    found = {tuple(r) for r in exact_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()}
    assert found == {("even", 3.5), ("odd", 7.0), ("one", 5.0)}


def test_streams_write_their_tables_once(spark, tmp_path):
    base, root = table_dir("sf0.01"), str(tmp_path)
    for _ in range(2):  # a restart on the same folder
        links = streams.stream_new_links(spark, base, root=f"{root}/links")
        pages = streams.stream_page_snapshots(spark, base, root=f"{root}/pages", table="page_fetches")
    table = watch_at(spark, f"{root}/links")
    assert table.count() == read_table(spark, base, "watch_rows").count() + links.count() == table.select("id").distinct().count()
    assert_same(rows_of(pages.select("url", "fetched_at")), as_counter(duck(base, "SELECT url, max(fetched_at) FROM page_fetches GROUP BY url")))


def test_a_repeated_or_later_batch_of_links_changes_rows_in_place(spark, tmp_path):
    # Links made up for the test; the later batch holds an earlier message of the first link.
    schema = "Titre_article string, Lien_article string, Quel_chanel string, Message string, Date string, export_file string, pos long"
    store = TableStore(spark, f"{tmp_path}/watch", schemas.WATCH_ROWS)
    write = streams.store_new_links(store, 1)
    first = spark.createDataFrame([("t", "l1", "c", "text", "2026-01-02", "b", 1), ("u", "l2", "c", "", "2026-01-01", "b", 2)], schema)
    write(first, 0)
    write(first, 0)
    write(spark.createDataFrame([("s", "l1", "d", None, "2026-01-01", "a", 1)], schema), 1)
    found = [tuple(r) for r in store.read().orderBy("id").select("id", "Lien_article", "Titre_article", "Message").collect()]
    assert found == [(1, "l2", "u", ""), (2, "l1", "s", None)]
