"""The corpus pipeline's stages on a small made-up table with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _id string, copies long, document string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rnd = random.Random(2)
    words = {"en": "the house and garden are old but people who live there like to walk".split(),
             "de": "das Haus und der Garten sind alt aber die Leute wohnen gern dort".split()}
    texts = [(" ".join(rnd.choices(words[lang], k=rnd.randint(20, 60))), lang) for lang in ("en", "de") for _ in range(30)]
    texts += [texts[0], texts[0], (texts[1][0] + " changed", "en"), (None, "en"), ("", None), ("12 34", None)]
    return [(i, text, lang, f"s{i % 3}" if i % 5 else None, None, "x", 9, "clash") for i, (text, lang) in enumerate(texts)]


def test_pipeline_stages(spark, rows, scratch):
    documents = spark.createDataFrame(rows, COLUMNS)
    kept = documents
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, scratch).write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        assert kept.columns == documents.columns
        seen[name] = [row["doc_id"] for row in kept.collect()]
    assert set(range(60)) <= set(seen["language ID"]) and not {63, 64, 65} & set(seen["language ID"])
    assert {0} == {0, 60, 61} & set(seen["exact dedup"]) and 62 in seen["exact dedup"]
    assert {1} == {1, 62} & set(seen["near dedup"]) and set(range(60)) == set(seen["near dedup"])
    assert max(map(seen["mixing"].count, seen["mixing"])) == 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, scratch)
    assert {row["doc_id"] for row in pieces.collect()} == set(seen["mixing"])


def test_pipeline_without_rows(spark, rows, scratch):
    none = spark.createDataFrame(rows[:1], COLUMNS).where("false")
    none.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
