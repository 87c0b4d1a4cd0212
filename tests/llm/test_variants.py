"""Spelling variants against comparing all pairs of words, on words made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from linkwatch.llm.variants import group_variants, letter_runs


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes one word the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 4 and n >= 2}
    forms, rows = {}, []
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= 3 * n else None
        rows.append((w, n, len(others)))

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {(w, forms[w], root(w), n, k, counts.get(forms[w])) for w, n, k in rows}


def test_variants_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    words = []
    for _ in range(60):
        w = "".join(rng.choices("abé", k=rng.randint(4, 7)))
        for _ in range(rng.randint(1, 6)):
            words += [w] * rng.choice((1, 2, 3, 9, 40))
            i = rng.randrange(len(w))
            w = rng.choice((w[:i] + w[i + 1 :], w[:i] + "a" + w[i:], w[:i] + "b" + w[i + 1 :]))
    chain = ["xxxxx"] * 2 + ["xxxxy"] * 6 + ["xxxyy"] * 18 + ["xxyyy"] * 54 + ["xyyyy"] * 162 + ["yyyyy"] * 486
    words += chain + ["abc"] * 5 + ["once only"]
    found = group_variants(spark.createDataFrame([(w,) for w in [*words, None, ""]], "word string"), length=4, ratio=3)
    rows = {tuple(r) for r in found.collect()}
    assert rows == expected(words) and ("xxxxx", "xxxxy", "yyyyy", 2, 1, 6) in rows
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Élan-VITAL ab1cdefg œuvres", "x"), (2, None, "x"), (None, "", "x"), (None, "Zebras", "x")], "doc_id long, text string, word string")
    assert [tuple(r) for r in letter_runs(docs, length=4).collect()] == [(1, "Élan"), (1, "vital"), (1, "cdefg"), (1, "uvres"), (None, "zebras")]


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string")).collect() == []
