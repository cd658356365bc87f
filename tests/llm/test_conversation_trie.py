"""The trie of conversations against a plain one; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from ledgerlens.llm import conversation_trie

COLUMNS = "conv_id long, turn long, role string, text string, key string, ancestors int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for path, ids in members.items():
        subtree = [p for p in members if p[: len(path)] == path]
        ends = [c for c in ids if len(conversations[c]) == len(path)]
        rows.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), sum(len(p) == len(path) + 1 for p in subtree),
                  sum(not any(q[: len(p)] == p and len(q) > len(p) for q in members) for p in subtree),
                  sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in subtree if p),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def test_trie_matches_plain_one(spark):
    rnd = random.Random(11)
    rows = [(c, t if t % 4 else None, rnd.choice(["user", None]), rnd.choice(["a b", "c", None, " d\n e f"])) for c in range(-3, 40) for t in range(rnd.choice([1, 2, 3, 9]))]
    rows += [*rows[:4], (50, 1, "us", "era"), (51, 1, "user", "a"), (52, 2, "user", "long " * 9000)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in [*rows, (None, 1, "user", "x")]], COLUMNS).repartition(5)
    turns = conversation_trie.ordered_turns(table)
    turns = turns.unionByName(spark.createDataFrame([(45, None, "", ""), (50, None, "", "")], "conv_id long, position int, role string, text string"))
    conversations: dict[int, list] = {45: []}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(c, []).append((role or "", text or ""))
    for size in (4096, 3):
        got = conversation_trie.prefix_trie(turns, shard_conversations=size).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_trie(conversations)


def test_empty_table(spark):
    assert conversation_trie.prefix_trie(conversation_trie.ordered_turns(spark.createDataFrame([], COLUMNS))).count() == 0
