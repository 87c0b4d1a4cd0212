"""Column functions on hand-written cases, and on whole tables against Python's own HTML parser."""

import pytest
from pyspark.sql import functions as F

from linkwatch.functions import links as LK
from linkwatch.functions.text import clean_text
from linkwatch.functions.times import paris_minute
from linkwatch.operators.watch import candidate_links, duplicate_flags
from linkwatch.plans import chat, watch
from tests.conftest import as_counter, assert_same, load, rows_of, table_dir
from tests.html_rules import html_link, page_text

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_html_links(spark, folder):
    base = table_dir(folder)
    exp = []
    for r in load(base, "chat_messages"):
        fb = (r["content"] or {}).get("formatted_body") or ""
        exp.append((r["export_file"], r["pos"], *html_link(fb)))
    assert_same(rows_of(chat.html_links(spark, base)), as_counter(exp))


def test_paris_time_example(spark):
    df = spark.createDataFrame([(1760297400,), (1760297400123,)], "t long")
    assert [r[0] for r in df.select(paris_minute(F.col("t"))).collect()] == ["2025-10-12 21:30", "2025-10-12 21:30"]


def texts(spark, values, column):
    """``column`` of the text column ``t`` for each of ``values``."""
    df = spark.createDataFrame(list(enumerate(values)), "i int, t string")
    return [r[0] for r in df.select("i", column.alias("v")).orderBy("i").select("v").collect()]


def test_empty_cells(spark):
    cases = {None: "", "": "", " \n\t": "", "None": "", " None ": "", "none": "none", "None.": "None.", "\u00a0a b\u2003": "a b", "\x1cx\x1f": "x"}
    assert texts(spark, list(cases), clean_text(F.col("t"))) == list(cases.values())


def test_links_of_a_cell(spark):
    cases = {
        None: [],
        "www.example.org, no scheme": [],
        "https://a.example/x. https://b.example/y,; (https://c.example/z)": ["https://a.example/x", "https://b.example/y", "https://c.example/z"],
        "[t](http://a.example/?q=1&r=2) http://a.example/?q=1&r=2": ["http://a.example/?q=1&r=2"],
        "https://tchap.gouv.fr/#/room/x https://matrix.to/#/y": ["https://matrix.to/#/y"],
        "<a href='https://a.example/1'>https://a.example/2</a>": ["https://a.example/1", "https://a.example/2"],
        "https://a.example/é\u00a0fin https://.,;": ["https://a.example/é", "https://"],
    }
    assert texts(spark, list(cases), LK.cell_links(F.col("t"))) == list(cases.values())


def test_candidates_start_with_the_link_cell(spark):
    rows = [(1, "https://b.example", "https://a.example https://b.example"), (2, None, "see https://c.example."), (3, "None", "")]
    found = candidate_links(spark.createDataFrame(rows, "id long, Lien_article string, Resume string"))
    assert dict(found.collect()) == {1: ["https://b.example", "https://a.example"], 2: ["https://c.example"], 3: []}


def test_duplicate_values(spark):
    # Loose share counts as curators type them.
    cases = {"1": False, "2": True, "x": False, "nan": False, "NaN": False, "inf": True, "-inf": False, "2.0": True, " 2 ": True, "2d": False,
             "-3": False, "1e1": True, "": False, None: False, "+Infinity": True, ".5": False, "1.0001": True, "1,5": False, "0x10": False}
    df = spark.createDataFrame(list(enumerate(cases)), "id long, Doublon_lien string")
    got = dict(duplicate_flags(df).collect())
    assert [got[i] for i in range(len(cases))] == list(cases.values())


# Model answers made up for the test, and the error flag, title, summary and categories they give.
BAD = (True, None, None, None)
ANSWERS = {
    '```json\n{"titre": " T ", "resume": "", "categories": "IA"}\n```': (False, "T", "", ["IA"]),
    '```JSON{"titre": "T"}``': (False, "T", "", []),
    'Voici : {"titre": "", "resume": "R", "categories": ["??"]} fin': (False, "", "R", ["??"]),
    "pas de json": (False, "", "", []),
    "": (False, "", "", []),
    None: (False, "", "", []),
    "[1, 2]": BAD,
    '"texte"': BAD,
    "null": BAD,
    '{"titre": null, "categories": null}': BAD,
    '{"titre": null}': (False, "None", "", []),
    '{"a": 1} {"b": 2}': (False, "", "", []),
    '{"titre": "x", "titre": "y"}': (False, "y", "", []),
    '{"categories": [1, null, true, " a ", "", "B"]}': (False, "", "", ["1", "None", "True", "a", "B"]),
    '{"categories": 5}': BAD,
    '{"categories": false}': BAD,
    "1], [2": (False, "", "", []),
    '{"categories": {"k": 1}}': (False, "", "", ["k"]),
    '{"titre": "cut off': (False, "", "", []),
    # Bare words for numbers are numbers; inside strings they are text.
    '{"titre": "x", "n": NaN, "m": [-Infinity]}': (False, "x", "", []),
    '{"titre": "NaN \\" Infinity", "categories": [NaN, "Infinity"]}': (False, 'NaN " Infinity', "", ["nan", "Infinity"]),
    '{"categories": Infinity}': BAD,
    # Numbers print in their shortest form.
    '{"titre": 12, "resume": 1.50, "categories": [1e3, -0.5, 1.0]}': (False, "12", "1.5", ["1000.0", "-0.5", "1"]),
}


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_text(spark, folder):
    base = table_dir(folder)
    exp = [(r["url"], page_text(r["html"])) for r in load(base, "page_snapshots")
           if r["status"] is not None and 1 <= r["status"] <= 399 and r["html"]]
    assert_same(rows_of(watch.page_text(spark, base)), as_counter(exp))


# Message HTML made up for the test: schemes spelled with character references,
# upper-case schemes, no link at all, and a plain-text url.
SPELLED = [
    '<a href="&#104;ttps://example.org/a">A</a>',
    '<a href="h&#x74;tp://example.org/b">B</a>',
    '<a href="HTTPS://example.org/c">C</a> HTTPS://example.org/c',
    "<p>rien ici &amp; là</p>",
    "voir www.example.org/d",
    "",
    None,
]


def test_link_finding_with_spelled_and_missing_schemes(spark):
    assert texts(spark, SPELLED, LK.html_link(F.col("t"))["link"]) == [html_link(t or "")[0] for t in SPELLED]
    assert texts(spark, SPELLED, LK.html_link(F.col("t"))["link"]) == ["https://example.org/a", "http://example.org/b", *[None] * 5]
    assert texts(spark, SPELLED, LK.raw_link(F.col("t"))) == [None, None, None, None, "www.example.org/d", None, None]
    assert texts(spark, SPELLED, LK.cell_links(F.col("t"))) == [[]] * 7


def test_first_plain_url(spark):
    cases = {"a https://a.example/x</p> http://b.example": "https://a.example/x</p>", "https://matrix.to/#/x https://a.example": None,
             "www.a.example www.b.example": "www.a.example", "xhttps://a.example": None, None: None}
    assert texts(spark, list(cases), LK.raw_link(F.col("t"))) == list(cases.values())
