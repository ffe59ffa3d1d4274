"""The tree of conversation starts against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from marketlake.llm.prefix_tree import end_digests, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_tree(conversations: dict[int, list[tuple[str, str]]]) -> tuple[set, dict]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in members:
        children[node[:-1]] += bool(node)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    rows = set()
    for node, ids in members.items():
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node]))
    return rows, {(min(members[node]), len(node)): sorted(ids) for node, ids in ends.items()}


def test_tree_equals_brute_force(spark):
    # Conversations made up for the test: shared starts, copies, one that is
    # the start of others, NULLs, repeated and unnumbered turns.
    talks = {i: [("user", "hi"), ("bot", "hello " * (i % 3)), ("user", f"é{i % 5}")][: i % 4] for i in range(60)}
    talks |= {100 + i: [("user", "copy"), ("bot", "of one text")] for i in range(40)}
    talks |= {200: [("", ""), ("user", "hi"), ("user", "hi")], 201: [("user", "word " * 50_000)], 202: [("user", "hi")] * 30}
    rows = [(c, t, role or None, text or None) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, None if c == 200 and not t else 1 if c == 200 else t, r, x) for c, t, r, x in rows]
    rows.append((None, 1, "user", "of no conversation"))
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS depth", "'x' AS k1").repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,), (0,)], "conv_id long")
    nodes, ends = prefix_tree(turns, ids)
    expected, lists = brute_tree(talks)
    found = [tuple(r) for r in nodes.collect()]
    assert len(found) == len(expected) and set(found) == expected
    held = defaultdict(list)
    for r in ends.collect():
        held[r.conv_id, r.depth].append(r.member)
    assert {k: sorted(v) for k, v in held.items()} == lists
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in end_digests(ends).collect()}
    assert digests == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in lists.items()}


def test_long_end_lists_are_hashed_in_pieces(spark):
    ids = [5, 99_999, 100_000, 250_000, 250_001]
    ends = spark.createDataFrame([(i, 5, 2) for i in ids] + [(7, 7, 0)], "member long, conv_id long, depth long")
    found = {r.conv_id: r.ends_sha256 for r in end_digests(ends).collect()}
    assert found == {5: hashlib.sha256(b"5,99999,100000,250000,250001").hexdigest(), 7: hashlib.sha256(b"7").hexdigest()}


def test_no_conversations_have_no_nodes(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0 and end_digests(ends).count() == 0
