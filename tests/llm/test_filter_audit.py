"""The filter audit against filtering row by row in every order."""

from __future__ import annotations

import random
from itertools import permutations

from ledgerlens.llm import filter_audit

COLUMNS = "doc_id long, text string, lang string, mask int, part string"
LABELS = "doc_id long, quality int, toxic int"


def fails(name: str, doc_id, text: str, rows) -> bool:
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)}[name]


def test_every_order_matches_row_by_row_filtering(spark):
    rnd = random.Random(5)
    words = ["é" + "".join(rnd.choices("abcdefgh", k=5)) for _ in range(3000)]
    rows = [(i, " ".join(rnd.choices(words[: rnd.choice([150, 3000])], k=rnd.choice([40, 120, 150]))), rnd.choice(["en", "de", None])) for i in range(60)]
    rows += [(60 + i, rows[i][1], "en") for i in range(0, 20, 2)] + [(90, None, "fr"), (91, "", "fr"), (None, rows[0][1], None), rows[3], rows[3]]
    rows = [(i, t and t.upper() if i and i % 7 == 0 else t and t + "#" * (i == 5), lang) for i, t, lang in rows]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 90, 3)]
    documents = spark.createDataFrame([(*r, 1, "clash") for r in rows], COLUMNS).repartition(3)
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_documents(documents, spark.createDataFrame(labels, LABELS)).collect()}
    assert len(got) == 4 * 120 * 5
    marks = {i: (q, t) for i, q, t in labels}
    removed_by: dict = {}
    for part in ("en", "de", "fr", ""):
        mine = [(i, {f for f in "ABCDE" if fails(f, i, t or "", rows)}) for i, t, lang in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                row = got[part, "".join(order), step]
                failing = [r for r in mine if f in r[1]]
                assert (row["kept"], row["removed"], row["redundant"]) == (len(left), len(gone), len(failing) - len(gone))
                assert row["unique_fails"] == sum(r[1] == {f} for r in mine)
                assert row["good_lost"] == sum(marks.get(i, (0, 0))[0] for i, _ in gone)
                assert row["toxic_lost"] == sum(marks.get(i, (0, 0))[1] for i, _ in gone)
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
    assert all(r["shapley"] == removed_by[part, order[step - 1]] for (part, order, step), r in got.items())


def test_empty_tables(spark):
    assert filter_audit.audit_documents(spark.createDataFrame([], COLUMNS), spark.createDataFrame([], LABELS)).count() == 0
