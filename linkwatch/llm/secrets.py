"""Scan texts for secrets with a trigram inverted index.

Each rule's regex gives a Boolean query: strings of which a match must hold one,
as trigrams. Postings of these trigrams are intersected, and only documents that
answer some rule's query are checked with the rules' regexes. Rules whose matches
need no particular trigram scan every text.
"""

from __future__ import annotations

import re._constants as kinds
import re._parser as parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwatch.llm.spans import matches
from linkwatch.llm.tables import key_filter, maybe_in, stored

#: Alternative strings followed through one part of a pattern, at most; beyond, the part counts as unknown.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``value`` picks the part of a match whose length must reach ``least``; failing matches are dropped."""

    kind: str
    pattern: str
    least: int = 0
    value: str | None = None


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
)
BASE = ("assign", "access", "hex")


def strings(parts: list) -> tuple[set[str] | None, list[set[str]]]:
    """The strings that a parsed pattern can match, None if unknown, and sets of which each match holds a member."""
    run, needed = {""}, []
    for kind, value in parts:
        if kind is kinds.LITERAL:
            own = {chr(value).lower()}
        elif kind is kinds.SUBPATTERN:
            own, more = strings(value[3])
            needed += more
        elif kind is kinds.BRANCH:
            each = [strings(branch)[0] for branch in value[1]]
            own = None if None in each else set().union(*each)
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
            own = strings(value[2])[0]
            own = None if own is None else own | {""}
        else:
            own = None
        if own is None or len(run) * len(own) > MOST_STRINGS:
            needed.append(run)
            run = own or {""}
        else:
            run = {a + b for a, b in product(run, own)}
    needed.append(run)
    return (run if len(needed) == 1 else None), needed


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """All of: any of: all of these trigrams. Empty if a match needs no particular one."""
    parsed = parser.parse(re_common(pattern))
    sets = {frozenset(s) for s in strings(list(parsed))[1] if min(map(len, s)) >= 3}
    return [[[s[i : i + 3] for i in range(len(s) - 2)] for s in sorted(one)] for one in sorted(sets, key=sorted)]


def re_common(pattern: str) -> str:
    """The pattern without possessive marks, which change no match's text here."""
    return pattern.replace("}+", "}")


def answers(query: list[list[list[str]]], grams: Column) -> Column:
    """Whether a document with the trigrams ``grams`` answers the Boolean query."""
    clause = F.lit(True)
    for options in query:
        either = F.lit(False)
        for needed in options:
            either = either | (F.size(F.array_intersect(grams, F.array(*map(F.lit, needed)))) == len(set(needed)))
        clause = clause & either
    return clause


def build_index(docs: DataFrame, rules: tuple[Rule, ...], text: str) -> DataFrame:
    """Postings of all trigrams that some rule needs: ``gram`` and ``document``, the hash of a lower-cased text's original."""
    grams = sorted({g for r in rules for any_of in trigram_query(r.pattern) for all_of in any_of for g in all_of})
    lower = docs.select(F.xxhash64(text).alias("document"), F.lower(text).alias("lower"))
    held = F.filter(F.array(*map(F.lit, grams)), lambda g: F.contains(F.col("lower"), g))
    return stored(lower.select(F.explode(held).alias("gram"), "document").distinct(), "trigrams")


def found_by(rule: Rule, rank: int, text: str) -> Column:
    """The rule's spans in column ``text``, failing matches dropped."""
    value = (lambda s: F.regexp_extract(s["text"], rule.value, 1)) if rule.value else (lambda s: s["text"])
    good = F.filter(matches(text, rule.pattern), lambda s: F.length(value(s)) >= rule.least)
    return F.transform(good, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``key`` and ``spans`` (start, rank, end, kind), by start, then order of the rules.

    Positions count code points from 0, ends are exclusive. A null text reads as empty and has none.
    """
    read = docs.select(F.col(key).alias("own_id"), F.coalesce(F.col(text), F.lit("")).alias("own_text"))
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    indexed = tuple(rule for rule in rules if queries[rule])
    postings = build_index(read, indexed, "own_text").groupBy("document").agg(F.collect_set("gram").alias("grams"))
    hopeful = F.lit(False)
    for rule in indexed:
        hopeful = hopeful | answers(queries[rule], F.col("grams"))
    candidates = stored(postings.where(hopeful).select("document"), "candidates")
    marked = maybe_in(read, F.xxhash64("own_text"), key_filter(candidates, F.col("document")))
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    checked = [found_by(rule, rank, "own_text") for rank, rule in enumerate(rules)]
    checked = [F.when(F.col("maybe_in"), found).otherwise(none) if rule in indexed else found for rule, found in zip(rules, checked)]
    return marked.select(F.col("own_id").alias(key), F.array_sort(F.concat(*checked)).alias("spans"))
