"""Quality and language models against plain versions of their rules, on texts held out from learning, and on empty tables."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language, quality, token_store, top_vectors
from tests.conftest import data_root


def test_tree_scores_match_a_walk_from_node_to_node():
    rnd = np.random.default_rng(9)
    values = np.round(rnd.normal(size=(400, 5)), 1)  # many ties
    labels = (values[:, 0] * values[:, 1] + values[:, 2] > 0.2).astype(int)
    model = quality.fit_trees(values, labels)
    leaves = model.leaf.shape[1]
    for row, score in zip(values, model.scores(values)):
        total = model.base
        for feature, limit, leaf in zip(model.feature, model.limit, model.leaf):
            node = 0
            while node < leaves - 1:
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - leaves + 1]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))
    assert ((model.scores(values) >= 0.5) == labels).mean() > 0.9


def test_languages_match_plain_cosines(spark):
    words = {"en": "the house and garden are old but people like to walk".split(), "de": "das Haus und der Garten sind alt aber schön für Leute".split()}
    rnd = random.Random(2)
    rows = [(" ".join(rnd.choices(words[lang], k=n)), lang) for lang in words for n in range(1, 40)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))

    def slots(text: str) -> Counter:
        letters = " " + "".join(c if c.isalpha() else " " for c in text.lower())
        letters, found = " ".join(["", *letters.split(), ""]), Counter()
        for n in (1, 2, 3):
            for i in range(len(letters) - n + 1):
                run = 0
                for c, factor in zip(letters[i : i + n], map(int, language._FACTORS)):
                    run = (run * 31 + ord(c) * factor) % 2**32
                found[run >> 20] += 1
        return found

    texts = ["The old garden, 12 houses!", "Der Garten", "für  alle\nLeute & people", "x", "walk " * 300]
    for text, (lang, score, _) in zip(texts, model.predict(texts)):
        vector = {slot: math.log1p(n) * float(model.weights[slot]) for slot, n in slots(text).items()}
        length = math.sqrt(sum(v * v for v in vector.values()))
        cosines = [sum(v * float(centre[slot]) for slot, v in vector.items()) / length for centre in model.centroids]
        assert score == pytest.approx(max(0.0, *cosines), abs=1e-4) and lang == model.languages[int(np.argmax(cosines))]


def test_accuracy_on_texts_held_out_from_learning(spark):
    folder = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    scored = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] >= 0.95
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out and lang_pred <> 'und'").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97


def test_empty_tables(spark, scratch):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    measured = quality.document_statistics(documents)
    model = quality.fit_quality(measured, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(measured, model).count() == 0
    assert language.predict_languages(documents, language.fit_languages(documents)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert top_vectors.top_products(vectors, vectors).count() == 0
    token_store.write_store(documents, f"{scratch}/store", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert token_store.read_store(spark, f"{scratch}/store").count() == 0
