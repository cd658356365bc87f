"""Near duplicates among many texts that share passages, against a comparison of all pairs."""

from __future__ import annotations

import random

from ledgerlens.llm import near_dedup


def made_texts() -> list[str]:
    """Drifting copies, which are linked in chains, and forms with one long text in common, most of which are not."""
    rnd = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(3):
        text = rnd.choices(words, k=60)
        for _ in range(70):
            text[rnd.randrange(60)] = rnd.choice(words)
            texts.append(" ".join(text))
    form = rnd.choices(words, k=44)
    for own in (8, 9, 10, 11, 12):
        texts += [" ".join(form + rnd.choices(words, k=own)) for _ in range(40)]
    rnd.shuffle(texts)
    return texts


def test_crowded_texts_match_brute_force(spark, monkeypatch):
    texts = made_texts()
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    root = list(range(len(texts)))
    links = [(i, j) for i in root for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while any(root[i] != root[j] for i, j in links):
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    searched = []
    by_rare_shingles = near_dedup._rest_pairs
    monkeypatch.setattr(near_dedup, "_rest_pairs", lambda *given: searched.append(1) or by_rare_shingles(*given))
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))
    assert searched and 1 < len(set(root)) < len(root)
