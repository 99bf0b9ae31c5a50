"""The trie of conversation beginnings against a plain dictionary of all of them.  The turns are made up for the tests."""

import hashlib
import random

import pytest

from cellguard.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, head string, rest string"


def plain_version(conversations):
    """Nodes from each conversation's list of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    below = {prefix: [other for other in members if other[: len(prefix)] == prefix] for prefix in members}
    children = {prefix: [x for x in below[prefix] if len(x) == len(prefix) + 1] for prefix in members}
    saved = {prefix: (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0 for prefix, ids in members.items()}
    rows = []
    for prefix, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        leaves = sum(not children[x] for x in below[prefix])
        rows.append((min(ids), len(prefix), parent, len(ids), len(children[prefix]), leaves, sum(saved[x] for x in below[prefix]), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def conversations():
    draw = random.Random(3)
    texts = ["", "hé", "yes", "no", "𝒳 go on", "user:x"]
    found = {c: [(draw.choice(("user", "")), draw.choice(texts[: 2 + c % 5])) for _ in range(draw.randrange(7))] for c in range(120)}
    found |= {200 + c: [("user", "same")] * 30 + [("user", "")] * (c % 2) for c in range(25)}  # a large group of copies, far down
    found |= {9: [], 1000: [("user", "long")] * 300, 1001: [("user", "long")] * 299 + [("", "x")], -7: [("a", "bc")], 12: [("ab", "c")]}
    return found


@pytest.mark.parametrize("limit", [1, 12, 100_000])
def test_nodes_equal_the_plain_version(spark, limit):
    found = conversations()
    # Odd rows: null for an empty role or text, a null turn for the first, and rows without a conversation.
    rows = [(c, i if i else None, r or None, t or None, "h", None) for c, turns in found.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "lost", None, None)] * 3
    if limit == 1:
        found = {c: turns[:8] for c, turns in found.items()}
        rows = [r for r in rows if (r[1] or 0) < 8]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in found], "conv_id long")
    got = sorted((tuple(r) for r in conversation_trie(turns, ids, limit).collect()), key=str)
    assert got == plain_version(found)


def test_only_turnless_conversations_and_none_at_all(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    ids = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert [tuple(r) for r in conversation_trie(nothing, ids).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
    assert conversation_trie(nothing).count() == 0
