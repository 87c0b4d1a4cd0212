"""The tree of conversation beginnings against a plain dictionary of all beginnings, on turns made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from linkwatch.llm.prefix_trie import gathered, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        parts = [below(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return sum(p[0] for p in parts) + (not parts), sum(p[1] for p in parts) + own

    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children[node]), *below(node), sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("batch", [3, 10_000])
def test_nodes_match_a_dictionary_of_all_beginnings(spark, batch):
    rng = random.Random(7)
    conversations = {0: [], 5: [("user", "")], 6: [("", "user")]}
    for c in range(10, 150):
        known = conversations[rng.choice(list(conversations))]
        start = known[: rng.randint(0, len(known))]
        conversations[c] = start + [(rng.choice(["user", "bot"]), " ".join(rng.choices("abc", k=rng.randint(0, 3)))) for _ in range(rng.randint(0, 3))]
    conversations |= {200 + i: conversations[20] for i in range(30)}
    conversations[300] = [("user", f"turn {i}") for i in range(300)]
    conversations[301] = conversations[300][:299]
    rows = [(c, i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = gathered(spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], SCHEMA))
    empty = spark.createDataFrame([(c, []) for c, turns in conversations.items() if not turns], found.schema)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert {tuple(r) for r in prefix_nodes(found.union(empty)).collect()} == expected(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_turns_are_ordered_with_null_first(spark):
    rows = [(1, 2, "user", "c", ""), (1, None, "user", "a", ""), (1, 1, "user", "b", ""), (2, 0, "user", "a", ""), (2, 1, "user", "b", ""), (2, 1, "user", "b", "")]
    nodes = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_nodes(gathered(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert nodes == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (1, 3): 1, (2, 3): 1}


def test_no_conversations(spark):
    assert prefix_nodes(gathered(spark.createDataFrame([], SCHEMA))).collect() == []
