"""The conversation trie against plain Python on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tabulon.llm import prefix_trie as trie
from tabulon.llm.prefix_trie import conversation_paths, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, shared int"


def plain(conversations):
    """All node columns, from whole sequences of turns."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        ends[turns].append(conv_id)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        out.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(out, key=str)


def nodes(spark, conversations):
    rows = [(c, i or None, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return sorted((tuple(r) for r in prefix_trie(conversation_paths(spark.createDataFrame(rows, SCHEMA))).collect()), key=str)


@pytest.mark.parametrize("sample_turns", [1000, 2])
def test_trie_equals_plain_python(spark, monkeypatch, sample_turns):
    monkeypatch.setattr(trie, "IDS_IN_ROW", 7)
    monkeypatch.setattr(trie, "SAMPLE_TURNS", sample_turns)
    rng = random.Random(2)
    said = [("user", "é" * n) for n in range(4)] + [("assistant", "a"), ("", ""), ("userx", ""), ("user", "x")]
    conversations = {i: tuple(rng.choice(said) for _ in range(rng.randint(1, 6))) for i in range(300)}
    # One conversation under a third of all ids, one very long, and one that is the opening of others.
    conversations |= {i: (said[1], said[4], said[1]) for i in range(1000, 1150)}
    conversations |= {5000: tuple(said[i % 8] for i in range(3000)), 5001: tuple(said[i % 8] for i in range(2999))}
    assert nodes(spark, conversations) == plain(conversations)


def test_nulls_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 2, "user", None), (1, None, None, "first"), (2, 0, "", "first"), (None, 0, "user", "x")],
                                  "conv_id bigint, turn bigint, role string, text string")
    got = sorted((tuple(r) for r in prefix_trie(conversation_paths(turns)).collect()), key=str)
    assert got == plain({1: (("", "first"), ("user", "")), 2: (("", "first"),)})
    assert prefix_trie(conversation_paths(turns.limit(0))).count() == 0
