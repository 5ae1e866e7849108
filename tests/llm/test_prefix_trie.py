"""The conversation trie against one built from plain tuples."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from matchlog.llm import prefix_trie as trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children(node), sum(not children(n) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trie, "_SHARD_ROWS", 40)
    monkeypatch.setattr(trie, "_CHUNK", 8)
    rng = random.Random(4)
    # Made-up chat turns from a tiny vocabulary, so that many conversations begin alike.
    made_up = lambda: [(rng.choice(["user", "assistant"]), rng.choice(["hé", "yes", ""])) for _ in range(rng.choice([0, 1, 2, 4, 7]))]
    conversations = {i: made_up() for i in range(60)}
    conversations |= {100 + i: [("user", "same"), ("assistant", "again")] for i in range(30)} | {200: [("user", "long")] * 300, 201: [("user", "long")] * 299 + [("user", "end")]}
    rows = [(c, i, r or None, t or None, "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 0, "user", "nobody's", "")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id bigint")
    got = [tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(conversations)


def test_tables_without_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(nothing).count() == 0
    alone = trie.prefix_trie(nothing, spark.createDataFrame([(5,), (3,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in alone] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]


def test_closing_parentheses_are_found_across_blocks():
    rng, signs, depth = np.random.default_rng(2), [], 0
    while len(signs) < 5000 or depth:
        opens = depth == 0 or (len(signs) < 5000 and rng.random() < 0.55)
        signs.append(1 if opens else -1)
        depth += signs[-1]
    tree, stack = trie.Parentheses(np.array(signs, np.int8)), []
    for i, sign in enumerate(signs):
        if sign == 1:
            stack.append(i)
        else:
            assert tree.close(stack.pop()) == i
