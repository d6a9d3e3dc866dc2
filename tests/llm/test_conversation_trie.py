"""The trie of conversations' beginnings against plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from chargewatch.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, nodes = defaultdict(list), []
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        last = len(node[-1][1]) if node else 0
        saved[node] = (len(members[node]) - 1) * last + sum(saved[c] for c in children[node])
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        nodes.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return sorted(nodes, key=str)


@pytest.fixture(scope="module")
def conversations():
    # Made-up chat turns: short ones that share much, copies, one that is empty, and very long ones.
    rng = random.Random(12)
    say = lambda n: [(rng.choice(["user", "assistant", ""]), rng.choice(["hi", "é", "", "how are you"])) for _ in range(n)]
    found = {i * 7 - 100: say(rng.randint(1, 6)) for i in range(150)}
    found |= {5000 + i: [("user", "same"), ("assistant", "copy")] for i in range(50)}
    long = say(200)
    found |= {200_000: long, 200_001: [*long[:9], ("user", "other"), *long[10:]], 70_000: say(90), 9000: long[:4], 9001: long[:5]}
    return found


def test_trie_matches_plain_dictionaries(spark, conversations, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_IN_TEXT", 20)
    monkeypatch.setattr(conversation_trie, "SHALLOW", 4)
    rows = [(c, t or None, role or None, text or None, 1, "n") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([(c,) for c in [*conversations, 777_777]], "conv_id long")
    found = sorted(map(tuple, conversation_trie.build_trie(turns, known).collect()), key=str)
    assert found == plain_trie(conversations | {777_777: []})


def test_repeated_turns_and_missing_ids(spark):
    # Made-up rows: one turn landed twice, and turns without a conversation.
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "a")]
    turns = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_children) for r in conversation_trie.build_trie(turns).collect()}
    assert found == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (1, 0)}
    assert conversation_trie.build_trie(turns.limit(0)).count() == 0
