import hashlib
import random
from collections import defaultdict

import pytest

from starmart.llm.prefix_trie import ends_digests, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, chars string, high string"


def plain_trie(conversations):
    """Every node by definition, from a dictionary of id to list of (role, text)."""
    members, children = defaultdict(list), defaultdict(int)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for path in members:
        if path:
            children[path[:-1]] += 1
    nodes = {}
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        parent = min(members[path[:-1]]) if path else None
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        leaves = sum(not children[p] for p in below)
        nodes[min(ids), len(path)] = (parent, len(ids), children[path], leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def trie(spark, rows, ids=(), **options):
    turns = spark.createDataFrame([(*r, 1, "own", None) for r in rows], SCHEMA).repartition(3)
    nodes, ends = prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"), **options)
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in ends_digests(ends).collect()}
    none = hashlib.sha256().hexdigest()
    return {(r[0], r[1]): (*r[2:], digests.get((r[0], r[1]), none)) for r in nodes.collect()}


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_every_node_follows_the_definition(spark, block_turns):
    rng = random.Random(block_turns)
    # Made-up chat turns: few different ones, so that many conversations share beginnings.
    talks = {c: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "hello 🙂", ""])) for _ in range(rng.randint(0, 7))] for c in range(40)}
    talks |= {c: [("user", "same")] * 11 for c in range(50, 70)}  # one group of copies, longer than a block
    rows = [(c, t, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)]
    assert trie(spark, rows, talks, block_turns=block_turns) == plain_trie(talks)


def test_odd_conversations(spark):
    # Made-up turns: missing numbers, roles and texts, a repeated turn, and a turn without a conversation.
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"), (2, 0, "", ""), (None, 0, "user", "lost"), (3, 0, "", "é" * 50_000)]
    talks = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")], 3: [("", "é" * 50_000)], 4: []}
    assert trie(spark, rows, [4]) == plain_trie(talks)
    assert trie(spark, []) == {}


def test_a_role_is_not_part_of_the_text(spark):
    talks = {1: [("ab", "c")], 2: [("a", "bc")]}
    assert trie(spark, [(1, 0, "ab", "c"), (2, 0, "a", "bc")]) == plain_trie(talks)
