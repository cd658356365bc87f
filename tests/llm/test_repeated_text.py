"""Repeated passages against a plain search for every window, and suffix arrays against plain sorting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import repeated_text
from ledgerlens.llm.suffix_array import common_prefixes, suffix_array

COLUMNS = "doc_id long, text string, row int, core string"
SIZE = repeated_text.WINDOW


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"ab", b"aaab", b"\xff", b"\x01"]), max_size=40).map(b"".join), st.sampled_from([3, 8, 500]))
def test_suffix_array_matches_plain_sorting(text, depth):
    array = np.frombuffer(text, np.uint8)
    order = suffix_array(array, depth).tolist()
    assert sorted(order) == list(range(len(text)))
    keys = [text[i : i + depth] for i in order]
    assert keys == sorted(keys)
    common = common_prefixes(array, np.array(order, np.int64), depth).tolist()
    for n, a, b in zip(common[1:], keys, keys[1:]):
        assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def plain(texts: list[bytes]) -> list[tuple[int, int, bytes]]:
    seen = Counter(t[i : i + SIZE] for t in texts for i in range(len(t) - SIZE + 1))
    rows = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - SIZE + 1):
            if seen[t[i : i + SIZE]] > 1:
                gone[i : i + SIZE] = [True] * SIZE
        rows.append((sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), bytes(b for b, g in zip(t, gone) if not g)))
    return rows


def test_removed_bytes_match_plain_search(spark):
    rnd = random.Random(9)

    def prose(n: int) -> str:
        return "".join(rnd.choices("abcdé gh\n", k=n))

    passage, edge = prose(700), prose(SIZE)
    texts = [prose(rnd.randint(0, 900)) for _ in range(30)]
    texts += [prose(rnd.randint(0, 200)) + passage[rnd.randint(0, 200) :] + prose(rnd.randint(0, 200)) for _ in range(30)]
    base = prose(1500)
    texts += [base[:at] + "#" + base[at + 1 :] for at in rnd.sample(range(1500), 25)]
    texts += [edge, edge, "x" + edge.encode()[: SIZE - 1].decode(errors="ignore"), "y" * 5000, "ab" * 700, prose(300) * 5, None, "", texts[0], texts[1]]
    table = spark.createDataFrame([(i if i else None, t, 1, "clash") for i, t in enumerate(texts)], COLUMNS).repartition(3)
    want = plain([(t or "").encode() for t in texts])
    for crowded in (500, 8, 0):
        got = {r["doc_id"] or 0: r for r in repeated_text.remove_repeats(table, crowded).collect()}
        assert [(r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in map(got.get, range(len(texts)))] == want
        assert all(got[i]["n_bytes"] == len((t or "").encode()) for i, t in enumerate(texts))


def test_long_texts_are_cut_in_blocks():
    text = "".join(random.Random(2).choices("abc d", k=5000)).encode()
    for block in (1 << 20, 700):
        blocks = list(repeated_text.cut_windows([b"short", text, text[:450], b""], block))
        starts = [(t, s + i) for of, first, _, windows, _ in blocks for t, s, n in zip(of.tolist(), first.tolist(), windows.tolist()) for i in range(n)]
        assert starts == [(1, i) for i in range(5000 - SIZE + 1)] + [(2, i) for i in range(450 - SIZE + 1)]


def test_empty_table(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], COLUMNS)).count() == 0
