"""The conversation trie against plain dictionaries, on made-up chat turns."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from ragweave.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, n_convs long, sequence string"


def made_up_turns():
    rng, rows = random.Random(3), []
    for conv in range(300):
        texts = [rng.choice(["hi", "Hello", "", None, "größer", "a" * 90]) for _ in range(rng.choice([1, 2, 3, 5]))]
        if conv % 3 == 0:  # one conversation that many repeat
            texts = ["hot", "again"]
        if conv in (7, 8):  # long ones that part late
            texts = ["long"] * 150 + [str(conv)]
        rows += [(conv, None if i == 0 else i, rng.choice(["user", None]) if i == 1 else "user", t, "x", 5, "y") for i, t in enumerate(texts)]
    rows += [r for r in rows if r[0] == 10] + [(None, 1, "user", "lost", "x", 5, "y")]
    rng.shuffle(rows)
    return rows


def expected_nodes(rows, ids):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    members = defaultdict(list)
    for conv, own in turns.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv)
    children = Counter(s[:-1] for s in members if s)
    leaves, saved = Counter(), Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (min(m), len(s), min(members[s[:-1]]) if s else -1, len(m), children[s], leaves[s], saved[s],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(turns[c]) == len(s)).encode()).hexdigest())
        for s, m in members.items())


@pytest.mark.parametrize("shard_turns", [3, 400, 200_000])
def test_trie_matches_plain_dictionaries(spark, shard_turns):
    # the repeated turns of conversation 10 tie, and equal texts sort alike however they are ordered
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i, 1) for i in range(305)], "conv_id long, turn int")
    got = conversation_trie(turns, ids, shard_turns=shard_turns).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got) == expected_nodes(rows, range(305))


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(turns).count() == 0
    only = conversation_trie(turns, spark.createDataFrame([(4,), (12,), (12,)], "conv_id long").distinct()).collect()
    assert [tuple(r) for r in only] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,12").hexdigest())]
