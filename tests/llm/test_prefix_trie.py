"""The trie of conversation prefixes against one built by hand; the chat turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from txnrisk.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def trie_by_hand(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if conversations[c] == node).encode()).hexdigest()
    return sorted(
        (min(found), len(node), min(members[node[:-1]]) if node else -1, len(found), children[node], leaves[node], saved[node], ends(node)) for node, found in members.items()
    )


@pytest.mark.parametrize("band", [2, 3, 8])
def test_trie_of_short_long_and_equal_conversations(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "CHUNK_CHARS", 20)
    rand = random.Random(band)
    say = lambda: (rand.choice(["user", "bot"]), rand.choice(["yes", "no", "é", ""]))
    long = tuple(say() for _ in range(40))
    conversations = {i: tuple(say() for _ in range(rand.randint(1, 5))) for i in range(60)}
    conversations |= {100 + i: long[: 20 + i] for i in range(20)} | {200 + i: long for i in range(30)} | {-7: (), 900: (("", ""),)}
    rows = [(c, t, *turn, "x", 1) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rows[rows.index((900, 0, "", "", "x", 1))] = (900, None, None, None, None, None)
    rand.shuffle(rows)
    extra = spark.createDataFrame([(-7,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "no conversation", None, None)], TURNS), extra, band).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found) == trie_by_hand(conversations)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
