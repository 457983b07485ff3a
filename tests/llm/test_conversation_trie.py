"""The prefix trie of conversations against a plain reading of all prefixes. All turns are made up."""

import hashlib
import random

import pytest

from courtline.llm.conversation_trie import prefix_trie, turn_sequences, with_members_digest


def plain_trie(conversations):
    """Every node by going through all prefixes: {(first member, depth): values}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(prefix)))
        nodes[min(convs), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(convs), sum(len(p) == len(prefix) + 1 for p in below),
            sum(p not in parents for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def spark_trie(spark, rows, container_turns):
    sequences = turn_sequences(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns string, depth int"))
    got = with_members_digest(prefix_trie(sequences, container_turns), sequences).collect()
    nodes = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ends_sha256) for r in got}
    assert len(nodes) == len(got)
    return nodes


@pytest.mark.parametrize("container_turns", [1, 12, 150, 100_000])
def test_trie_equals_all_prefixes(spark, container_turns):
    rng = random.Random(3)
    words = ["hi", "", "où ?", "why"]
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice(words)) for _ in range(rng.randint(1, 5))] for c in range(120)}
    conversations |= {1000 + c: [("user", "same")] * 7 for c in range(40)}
    conversations |= {2000 + c: [("user", "same")] * 6 + [("bot", str(c % 9))] for c in range(40)}
    conversations[70_000] = conversations[5_000_000] = [("user", "same")] * 3
    rows = [(c, n, role, text, "x", n) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert spark_trie(spark, rows, container_turns) == plain_trie(conversations)


def test_odd_turns(spark):
    """Null numbers come first, null roles and texts are empty, and repeated rows count as turns."""
    rows = [(1, None, "user", None, None, None), (1, 0, None, "b", None, None), (1, 0, None, "b", None, None),
            (2, 5, "user", "", None, None), (2, 6, "", "b", None, None), (None, 1, "user", "lost", None, None)]
    conversations = {1: [("user", ""), ("", "b"), ("", "b")], 2: [("user", ""), ("", "b")]}
    assert spark_trie(spark, rows, 2) == spark_trie(spark, rows, 100) == plain_trie(conversations)
    assert spark_trie(spark, [], 100) == {}


def test_conversations_without_turns_belong_to_the_root(spark):
    sequences = spark.createDataFrame([(4, []), (3, None), (9, [("a", 2)])], "conv_id long, turns array<struct<id:string,bytes:long>>")
    for limit in (1, 100):
        got = {(r.conv_id, r.depth): r for r in with_members_digest(prefix_trie(sequences, limit), sequences).collect()}
        assert set(got) == {(3, 0), (9, 1)}
        root = got[3, 0]
        assert (root.parent_conv_id, root.n_convs, root.n_children, root.n_leaves, root.saved_bytes) == (None, 3, 1, 1, 0)
        assert root.ends_sha256 == hashlib.sha256(b"3,4").hexdigest()


def test_one_very_long_conversation(spark):
    long_one = [("user", "ü" * (n % 3)) for n in range(5000)]
    rows = [(c, n, role, text, None, None) for c in (8, 9) for n, (role, text) in enumerate(long_one)]
    nodes = spark_trie(spark, rows, 1000)
    assert len(nodes) == 5001 and nodes[8, 5000][:4] == (8, 2, 0, 1)
    assert nodes[8, 0][4] == sum(2 * (n % 3) for n in range(5000))
    assert nodes == spark_trie(spark, rows, 10 ** 6)
