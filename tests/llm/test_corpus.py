"""The corpus operators against brute force, round trips and held-out accuracy, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkwatch.llm import bpe, decontamination, exact_dedup, language, near_dedup, passages, personal_data, secrets, toxicity
from linkwatch.llm.tables import stored
from linkwatch.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(("ta", "ri", "mo", "el", "su"), k=rng.randint(1, 4))) for _ in range(n))


LONG = words(1, 300)
EDITED = LONG.replace(LONG.split()[150], "changed", 1)
TEXTS = [LONG, LONG, LONG.replace(" ", "\n", 3), EDITED, words(2, 200), words(2, 200) + " " + " ".join(LONG.split()[40:120]), "one two", "one two", "", None, None, "é😀 ß", " " * 50, "x" * 300_000]


def frame(spark, texts=TEXTS, **extra):
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({k: F.lit(v) for k, v in extra.items()})


def test_exact_copies_match_grouping_by_text(spark):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    # Columns of the input may have the names of the operator's own.
    found = exact_dedup.copy_groups(frame(spark, content="x", size=1, keep_id=0)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected
    kept = exact_dedup.drop_copies(frame(spark, maybe_in=True))
    assert kept.columns[-1] == "maybe_in" and {r["doc_id"] for r in kept.collect()} == {i for i, e in expected.items() if e[2]}


def test_near_copies_match_comparing_all_pairs(spark):
    texts = TEXTS + [" ".join(w if i % k else "new" for i, w in enumerate(LONG.split(), 1)) for k in (40, 60, 90, 150, 250)]

    def shingles(t):
        w = [x for x in SPACE.split((t or "").lower()) if x]
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets, least = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = near_dedup.near_groups(frame(spark, texts, node=1), words=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), least[i]) for i in range(len(texts))}


def test_rows_without_or_with_repeated_ids_are_dropped_one_by_one(spark):
    edited = LONG.replace(LONG.split()[150], "changed", 1)
    texts = [(1, LONG), (None, LONG), (None, words(60, 80)), (None, edited), (2, words(61, 80)), (2, LONG), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "made up", n) for n, (i, t) in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(LONG.split()[50:70]))], "item_id long, text string")
    left = [exact_dedup.drop_copies(docs), near_dedup.drop_near_copies(docs), decontamination.drop_contaminated(docs, items)]
    assert [{r["n_chars"] for r in d.collect()} for d in left] == [{0, 2, 3, 4, 6}, {0, 2, 4, 6}, {2, 4, 6}]
    assert all(d.columns == docs.columns for d in left)


def test_stages_tell_rows_apart_without_writing_the_documents_again(spark, tmp_path):
    # Ids are missing or come twice, and texts too.
    docs = frame(spark).withColumn("doc_id", F.expr("if(doc_id % 3 = 0, null, doc_id div 2)"))
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", " ".join(LONG.split()[50:70]))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    read, root = spark.read.parquet(f"{tmp_path}/documents.parquet"), Path(checkpoint_root(spark).removeprefix("file:"), "linkwatch")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        before = set(root.glob("rows-*"))
        left = Counter(r["text"] for r in stage(spark, read, str(tmp_path)).collect())
        assert set(root.glob("rows-*")) == before
        assert left == Counter(r["text"] for r in stage(spark, frame(spark, [r["text"] for r in read.collect()]), str(tmp_path)).collect()), name


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        return {p for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString() for p in Path(d).rglob("shuffle_*.data")}

    before = shuffled()
    counts = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before and counts.count() == 7


def test_benchmark_passages_are_found_word_for_word(spark):
    item = " ".join(LONG.split()[50:70])
    docs = [LONG, LONG.upper(), words(5, 100), " ".join(LONG.split()[50:59]), None, "", "short item", "a short-item b"]
    items = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (10, "")], "item_id long, text string")
    index = decontamination.build_index(frame(spark, docs))
    found = {r["key"]: r for r in decontamination.search(index, items).withColumn("n", decontamination.covered("spans")).collect()}
    assert [found[i]["n"] for i in range(len(docs))] == [20, 20, 0, 0, 0, 0, 2, 2]
    assert found[0]["items"] == ["7"] and found[7]["items"] == ["8"] and found[2]["items"] == []
    clean = decontamination.drop_contaminated(frame(spark, docs), items)
    assert {r["doc_id"] for r in clean.collect()} == {2, 3, 4, 5} and clean.columns == frame(spark).columns


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_tokens_equal_the_tokenizers_library_and_decode_to_the_text(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*TEXTS[:-1], "it's  two\n\n spaces ", "<|endoftext|> x<|endoftext|>", "aaaa" * 500, "日本語 ½ \x1c\x85 x́"]
    library = tokenizers.Tokenizer.from_file(path)
    both = bpe.decode(bpe.encode(frame(spark, texts), path), path)
    for row in both.collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids and row["decoded"] == text


def test_passages_of_fifty_words_are_found(spark):
    found = {r["doc_id"]: r for r in passages.repeated_passages(frame(spark)).collect()}
    assert len(found) == len(TEXTS) and found[5]["links"] and found[0]["copies"] == 2
    assert any(s["start"] <= 200 and s["end"] >= 280 for s in found[5]["spans"])
    assert not any(found[i]["links"] for i in range(6, len(TEXTS)))


def test_passages_are_found_whatever_other_texts_hold(spark):
    # Half of the texts hold five words of the passage elsewhere, so that they meet its windows without sharing it.
    shared = words(50, 60).split()
    pair = [f"{words(51, 90)} {' '.join(shared)} {words(52, 90)}", f"{words(53, 70)} {' '.join(shared)} {words(54, 90)}"]
    pieces = [f"{words(100 + i, 60)} {' '.join(shared[i : i + 5])} {words(200 + i, 60)}" for i in range(56)]
    others = [f"{words(300 + i, 60)} {' '.join(shared[i : i + 12])} {words(400 + i, 60)}" for i in range(49)]
    found = {r["doc_id"]: r for r in passages.repeated_passages(frame(spark, pair + pieces + others)).collect()}
    for i, start in ((0, 90), (1, 70)):
        covered = {w for s in found[i]["spans"] for w in range(s["start"], s["end"])}
        assert covered >= set(range(start, start + 60))
    assert not any(found[i]["links"] for i in range(2, len(found)))


def test_passages_with_a_changed_word_are_found_in_long_texts(spark):
    rng, texts = random.Random(5), []

    def made(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    for _ in range(400):
        passage = made(50)
        for own in (passage, [*passage[:25], "changed", *passage[26:]]):
            texts.append(" ".join(made(1500) + own + made(1500)))
    assert passages.repeated_passages(frame(spark, texts).repartition(8)).where("links > 0").count() >= 2 * 380


def test_repeated_passages_write_little_more_than_the_texts(spark):
    # Forty copies of one made-up text, each with other words at every 47th place.
    rng, root = random.Random(5), Path(checkpoint_root(spark).removeprefix("file:"), "linkwatch")
    base = [str(rng.random()) for _ in range(3000)]
    texts = [" ".join(f"other{i * 99 + j}" if j % 47 == i else w for j, w in enumerate(base)) for i in range(40)]
    before = set(root.glob("*"))
    assert passages.repeated_passages(frame(spark, texts)).where("links > 0").count() == 40
    assert sum(p.stat().st_size for d in set(root.glob("*")) - before for p in d.glob("*.parquet")) < 4 * sum(map(len, texts))


def test_passage_classes_match_comparing_all_passages(spark):
    # Ten passages, each in texts that change it at one place, near an end or in the middle; some twice or between common lines.
    rng, texts = random.Random(8), [None, "", words(70, 49), words(70, 49)]
    line = words(71, 12)
    for i in range(10):
        own = [f"w{rng.randrange(10**6)}" for _ in range(50)]
        at = rng.randrange(3, 47)
        for changed in (own, [*own[:at], "new", *own[at + 1 :]], [*own[:at], "more", *own[at:]], own[:at] + own[at + 1 :], own[:44], own[3:48], [*own[:at], "two", "words", *own[at + 2 :]]):
            texts.append(" ".join([words(rng.random(), 9), *changed, words(rng.random(), 9), *([line] * (i % 4))]))

    def passages_of(t):
        w = (t or "").split()
        return [{tuple(w[j : j + 5]) for j in range(i, i + 46)} for i in range(len(w) - 49)]

    sets, least = [passages_of(t) for t in texts], list(range(len(texts)))
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if any(5 * len(p & q) >= 4 * len(p | q) for p in sets[a] for q in sets[b])]
    for _ in texts:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    others = [[j for j, d in enumerate(least) if d == c and j != i] for i, c in enumerate(least)]
    expected = {i: (len(o), min(o, default=None)) for i, o in enumerate(others)}
    found = passages.repeated_passages(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["links"], r["first_id"]) for r in found} == expected


def test_toxic_texts_are_told_apart(spark):
    # Made-up insults in otherwise equal texts.
    texts = [words(i, 30) + (" grobnak" if i % 4 == 0 else "") for i in range(200)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(150, None)], "doc_id long, toxic int")
    model = toxicity.train(frame(spark, texts), labels, F.lit(True))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(frame(spark, texts), model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(150, 200)) and scores[200] == scores[201] < 0.5
    nothing = toxicity.train(frame(spark, []), labels, F.lit(True))
    assert toxicity.score(frame(spark, ["x"]), nothing).first()["score"] == 0.5


def test_languages_of_new_texts(spark):
    syllables = {"aa": "tha", "bb": "zuk"}  # two made-up languages
    rows = [(i, f"{words(i, 20)} " + (syllables[lang] + " ") * 30, lang, "x", 1) for i in range(40) for lang in syllables]
    docs = spark.createDataFrame([*rows, (99, None, "aa", "x", 1), (98, "text", None, "x", 1)], SCHEMA)
    filters = language.train(docs)
    new = frame(spark, ["tha tha tha", "zuk zuk", "12 !", None, ""])
    assert [r["lang_pred"] for r in language.predict(new, filters).orderBy("doc_id").collect()] == ["aa", "bb", "und", "und", "und"]
    assert language.predict(new, language.train(frame(spark, []))).first()["lang_pred"] == "und"


def test_more_languages_than_bits_in_a_mask(spark):
    # Made-up languages: each has three syllables of its own.
    consonants, vowels = "bcdfghjklmnpqrstvwxz", "aeiou"
    rng = random.Random(7)
    syllables = {f"l{i:02}": [consonants[(i + 3 * k) % 20] + vowels[(i // 20 + k) % 5] + consonants[(7 * i + k) % 20] for k in range(3)] for i in range(70)}
    write = lambda name, words: " ".join("".join(rng.choices(syllables[name], k=3)) for _ in range(words))
    rows = [(i, write(name, 60), name, "made up", 0) for i, name in enumerate(sorted(syllables) * 2)]
    filters = language.train(spark.createDataFrame(rows, SCHEMA))
    new = frame(spark, [write(name, 30) for name in sorted(syllables)])
    assert filters.names == sorted(syllables)
    assert [r["lang_pred"] for r in language.predict(new, filters).orderBy("doc_id").collect()] == sorted(syllables)


def test_personal_data_and_secrets(spark):
    # All numbers, addresses and keys are made up.
    texts = ["é a.b@c.org 10.0.0.300 10.0.0.30, 4111 1111 1111 1111 +33 1 23 45 67 89", "token:abc token = 'abcdefgh1'" + " 0f" + "0f" * 16, None, ""]
    private = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert private[0] == [("email", 2, 11), ("ip", 23, 32), ("card", 34, 53), ("phone", 54, 71)] and private[2] == private[3] == []
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert found[1] == [("assign", 10, 28), ("hex", 30, 64)] and found[0] == found[2] == []


def test_dropping_toxic_texts_keeps_columns_of_any_name(spark):
    # Documents and labels made up for the test: one telling word.
    texts = [words(i, 12) + (" vile" if i % 2 else "") for i in range(400)] + [None, ""]
    docs = frame(spark, texts, own_text="mine", toxicity_score=7)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {(r["own_text"], r["toxicity_score"]) for r in kept.collect()} == {("mine", 7)}
    ids = {r["doc_id"] for r in kept.collect()}
    assert sum(i in ids for i in range(0, 400, 2)) >= 190 and sum(i in ids for i in range(1, 400, 2)) <= 10
