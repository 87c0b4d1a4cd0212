"""Readers and writers: chat export files, record envelopes, the text file, consecutive ids."""

import json
import os

import pytest
from pyspark.sql import types as T

from linkwatch import schemas
from linkwatch.operators import messages as M
from linkwatch.plans import newsletter
from linkwatch.plans.extract import load_export_files
from linkwatch.sinks.store import TableStore
from linkwatch.sources import read_chat_export, read_records, to_records
from linkwatch.sources.tables import read_table
from tests.conftest import assert_same, load, rows_of, table_dir


def _message(r):
    content = r["content"]
    return {
        "event_id": r["event_id"], "room_id": r["room_id"], "sender": r["sender"],
        "origin_server_ts": r["origin_server_ts"],
        "content": None if content is None else {k: v for k, v in content.items() if v is not None},
    }


def test_chat_export_file_defaults_and_checks(spark, tmp_path):
    # A three-message export written by the test; ids, names and texts are made up.
    doc = {"messages": [
        {"event_id": "$a", "room_id": "!r:x", "sender": "@u:x", "origin_server_ts": 1760297400123,
         "content": {"msgtype": "m.text", "body": "voir https://example.org/a",
                     "formatted_body": '<p>voir <a href="https://example.org/a">Un <b>article</b></a></p>'}},
        {"event_id": "$b", "room_id": "!r:x", "sender": "@u:x", "origin_server_ts": 1760297401000,
         "content": {"msgtype": "m.text", "formatted_body": "<b>sans corps</b>"}},
        {"event_id": "$c", "origin_server_ts": 1760297402000, "content": {"msgtype": "m.text", "body": "sans salon"}},
    ]}
    path = tmp_path / "export-1.json"
    path.write_text(json.dumps(doc, ensure_ascii=False), encoding="utf-8")
    lines = read_chat_export(spark, str(path))
    scanned = [tuple(r) for r in M.chat_scan(lines).orderBy("pos").collect()]
    assert scanned == [
        ("export-1.json", 0, "$a", "!r:x", 1760297400123, "voir https://example.org/a",
         '<p>voir <a href="https://example.org/a">Un <b>article</b></a></p>'),
        ("export-1.json", 1, "$b", "!r:x", 1760297401000, "", "<b>sans corps</b>"),
        ("export-1.json", 2, "$c", None, 1760297402000, "sans salon", ""),
    ]
    assert [(r["pos"], r["reason"]) for r in M.validate_chat_export(lines).collect()] == [(2, "no room")]
    links = M.message_links(lines).select("hyperlink", "link_text", "msg_link").collect()
    assert [tuple(r) for r in links] == [("https://example.org/a", "Unarticle", "https://tchap.gouv.fr/#/room/!r:x/$a")]


def test_chat_export_round_trip(spark, tmp_path):
    """Export files written from the stored lines read back as the same lines, in order."""
    rows = load(table_dir("sf0.001"), "chat_messages")
    by_file = {}
    for r in sorted(rows, key=lambda r: (r["export_file"], r["pos"])):
        kept = by_file.setdefault(r["export_file"], [])
        if not kept or kept[-1]["pos"] != r["pos"]:  # exact copies of one line are one message
            kept.append(r)
    for name, msgs in by_file.items():
        doc = {"messages": [_message(m) for m in msgs]}
        (tmp_path / name).write_text(json.dumps(doc, ensure_ascii=False), encoding="utf-8")
    back = read_chat_export(spark, [str(tmp_path / n) for n in by_file])
    got = {}
    for r in back.orderBy("export_file", "pos").collect():
        got.setdefault(r["export_file"], []).append(r)
    assert sorted(got) == sorted(by_file)
    for name, msgs in by_file.items():
        assert [g["pos"] for g in got[name]] == list(range(len(msgs)))
        for g, m in zip(got[name], msgs):
            assert (g["event_id"], g["room_id"], g["sender"], g["origin_server_ts"]) == (
                m["event_id"], m["room_id"], m["sender"], m["origin_server_ts"])
            gc = None if g["content"] is None else g["content"].asDict()
            assert gc == m["content"]


def test_record_envelope_round_trip(spark, tmp_path):
    watch = read_table(spark, table_dir("odd"), "watch_rows")
    payloads = [r["payload"] for r in to_records(watch.repartition(3), batch=40).collect()]
    sizes = sorted(len(json.loads(p)["records"]) for p in payloads)
    assert sum(sizes) == watch.count() and max(sizes) == 40 and len(payloads) >= watch.count() / 40
    for i, p in enumerate(payloads):
        assert set(json.loads(p)) == {"records"}
        (tmp_path / f"batch-{i}.json").write_text(p, encoding="utf-8")
    fields = T.StructType([f for f in schemas.WATCH_ROWS.fields if f.name != "id"])
    back = read_records(spark, str(tmp_path), fields).select(*schemas.WATCH_COLUMNS)
    assert_same(rows_of(back), rows_of(watch))


def test_newsletter_file_holds_the_lines_in_order(spark, tmp_path):
    out = str(tmp_path / "issue")
    lines = newsletter.newsletter_lines(spark, table_dir("sf0.01"), out=out)
    expected = [r["line"] for r in lines.orderBy("ord").collect()]
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.read().split("\n")[:-1] == expected
    assert expected[0].startswith("## ")


def test_chat_export_file_names_as_written(spark, tmp_path):
    # File names made up for the test: a space, a plus and a percent sign.
    for name in ["export 1.json", "export 1+2%.json"]:
        doc = {"messages": [{"event_id": f"${name}", "room_id": "!r:x", "origin_server_ts": 1, "content": {"body": "x"}}]}
        (tmp_path / name).write_text(json.dumps(doc), encoding="utf-8")
    got = sorted(r["export_file"] for r in read_chat_export(spark, str(tmp_path)).collect())
    assert got == ["export 1+2%.json", "export 1.json"]


def test_damaged_export_files_do_not_stop_the_others(spark, tmp_path):
    # Export files made up for the test.
    whole = '{"messages": [{"event_id": "e1", "room_id": "r", "origin_server_ts": 5, "content": {"formatted_body": "<b>é</b>"}}, {"event_id": "e2", "origin_server_ts": 3}]}'
    files = {"a b+c.json": whole, "cut.json": whole[:-20], "blank.json": "", "none.json": "{}", "text.json": "no JSON",
             "wrong.json": '{"messages": [{"event_id": "e3", "origin_server_ts": "soon"}]}'}
    os.makedirs(tmp_path / "in")
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
    (tmp_path / "in" / "bytes.json").write_bytes(whole.encode("latin-1"))
    table = TableStore(spark, str(tmp_path / "out" / "chat_messages"), schemas.CHAT_MESSAGES)
    for _ in range(2):  # loading the same folder again adds nothing
        report = {r["export_file"]: tuple(r)[1:] for r in load_export_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
        assert report.pop("a b+c.json") == ("loaded", 2, 1, 3, 5) and report.pop("none.json") == ("loaded", 0, 0, None, None)
        assert set(report) == {"cut.json", "blank.json", "text.json", "wrong.json", "bytes.json"}
        assert set(report.values()) == {("unreadable", 0, 0, None, None)}
        assert sorted(r["event_id"] for r in table.read().collect()) == ["e1", "e2"]
        report.clear()


def test_a_truncated_record_envelope_stops_the_read(spark, tmp_path):
    # Records made up for the test.
    text = '{"records": [{"id": 1, "fields": {"Categories": "A"}}, {"id": 2, "fields": {"Categories": "B"}}]}'
    (tmp_path / "cut.json").write_text(text[:-10])
    with pytest.raises(Exception):
        read_records(spark, str(tmp_path / "cut.json"), T.StructType([schemas.TAXONOMY["Categories"]])).collect()
