"""The prefix trie against a plain trie built turn by turn."""

import hashlib

import pytest

from paymart.llm import prefix_trie as module
from paymart.llm.prefix_trie import end_digests, number_turns, prefix_trie

# Made-up chats: shared openings, a prefix of another, equal ones, nulls, repeated turn numbers, no id.
CHATS = [
    (1, 0, "user", "hi"), (1, 1, "bot", "hello"), (1, 2, "user", "bye"),
    (2, 0, "user", "hi"), (2, 1, "bot", "hello"),
    (3, 0, "user", "hi"), (3, 1, "bot", "hello"), (3, 2, "user", "bye"),
    (4, 5, "user", "hi"), (4, 9, "bot", "grüße 𝒳"), (4, 9, "bot", "grüße 𝒳"), (4, 9, "app", "z"),
    (5, None, None, None), (5, 1, "user", "hi"),
    (7, 0, "", ""), (7, 0, "user", "hi"), (7, 3, "user", "x" * 5000),
    (None, 0, "user", "lost"),
    *[(8, i, "user", f"turn {i}") for i in range(23)],
    *[(9, i, "user", f"turn {i}") for i in range(21)],
]


def plain_trie(chats, ids):
    talks = {i: [] for i in ids}
    for conv, turn, role, text in chats:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(own)) for c, own in talks.items()}
    members = {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(talk[:depth], []).append(conv)
    rows = {}
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[:-1] == m for o in members if o)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in own if talks[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        row = (parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
        rows[min(own), len(node)] = row
    return rows


@pytest.mark.parametrize("block_turns", [4, 1 << 16])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, block_turns):
    monkeypatch.setattr(module, "BLOCK_TURNS", block_turns)
    chats = spark.createDataFrame([(*c, "x") for c in CHATS], "conv_id long, turn long, role string, text string, part string")
    ids = [1, 6, 6, 9, None]
    nodes, ends = prefix_trie(chats, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    rows = nodes.join(end_digests(ends), module.NODE, "left").collect()
    none = hashlib.sha256(b"").hexdigest()
    got = {
        (r["conv_id"], r["depth"]): (
            r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_chars"], r["ends_sha256"] or none
        )
        for r in rows
    }
    assert len(got) == len(rows)
    assert got == plain_trie(CHATS, [i for i in ids if i])


def test_turns_are_numbered_across_ranges(spark):
    chats = spark.range(3000).selectExpr("7L conv_id", "2999 - id turn", "'user' role", "string(id) text")
    got = number_turns(chats).orderBy("place").select("place", "text").collect()
    assert [tuple(r) for r in got] == [(i, str(2999 - i)) for i in range(3000)]


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == 0 and end_digests(ends).count() == 0
