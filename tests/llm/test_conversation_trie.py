"""The trie of conversations against one built turn by turn. All turns are made up for the test."""

import hashlib
from zlib import crc32

import pytest

from tidewater.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, print long, piece string"


def brute_force(rows):
    own = {}
    for conv, turn, role, text, *_ in rows:
        content = (role or "", text or "")
        digest = hashlib.sha256(f"{len(content[0])}:{content[0]}{content[1]}".encode()).digest()
        own.setdefault(conv, []).append((turn is not None, turn or 0, digest, content))
    own = {c: [t[3] for t in sorted(turns)] for c, turns in own.items()}
    members = {}
    for c in own:
        h = crc32(str(c).encode()) % 9
        turns = own.get(c - c % 5, [])[:h] + own[c][h:]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((c, d == len(turns)))
    out = {}
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(c for c, last in held if last))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]])[0] if node else None
        out[min(held)[0], len(node)] = (parent, len(held), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def some_turns():
    rows = []
    for conv in range(60):
        for turn in range(conv * 7 % 12):
            text = "é" * (conv % 3) + f"turn {turn}" if conv % 4 else f"own {conv % 8} {turn}"
            rows.append((conv, turn, ["user", "assistant"][turn % 2], text, 0, "x"))
    rows += [(61, None, None, None, 0, "x"), (61, 3, "user", "", 0, "x"), (62, 0, "user", "a", 0, "x"), (62, 0, "user", "a", 0, "x"),
             (63, 0, "user", "b", 0, "x"), (63, 0, "user", "a", 0, "x"), (64, 1, "u", "ser", 0, "x"), (65, 1, "us", "er", 0, "x")]
    return rows + [(100, n, "user", f"line {n % 3}", 0, "x") for n in range(300)]


@pytest.mark.parametrize("rows", [some_turns(), []], ids=["turns", "empty"])
def test_trie_equals_one_built_turn_by_turn(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/conversations.parquet")
    got = conversation_trie(spark, scratch).collect()
    want = brute_force(rows)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == want
    assert len(got) == len(want)


def test_a_repeated_fingerprint_is_noticed(spark):
    """With base 1 the order of turns doesn't show in a fingerprint, so another base must be taken."""
    from tidewater.llm.conversation_trie import prefix_trie
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")],
                                  "conv long, turn long, role string, text string")
    heads = spark.createDataFrame([(1, 1, 0), (2, 2, 0)], "conv long, source long, head long")
    rows = prefix_trie(turns, heads, first_base=1).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in rows) == [(0, 1, 2), (1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 2, 1)]
