"""Language of texts by the nearest centroid of letter n-grams.

A text is a vector of its one- to three-letter runs, weighted by TF-IDF. Each language has a few
centroids, clustered from labelled texts. The centroid with the largest cosine gives the
language; a text that is much farther from it than known texts of its length is rejected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import fold, read_documents, small_batches

SIZE = 4096
UNKNOWN = "und"
#: Texts are of like length if their numbers of different n-grams have the same power of two below.
LENGTHS = SIZE.bit_length()
_OTHER = re.compile(r"[\W\d_]+")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; signs like a half or a circled number are none."""
    return any(map(str.isalpha, text or ""))


def ngram_counts(text: str | None, block: int = 1 << 20) -> np.ndarray:
    """Counts of hashed letter runs over the whole text, taken in blocks to bound memory.

    A block ends with a word, and the last letters go over into the next one, so blocks don't change the counts.
    """
    counts = np.zeros(SIZE, np.float32)
    at, before, counted = 0, " ", 0
    while text and at < len(text):
        rest = _OTHER.search(text, at + block)
        end = rest.start() if rest else len(text)
        letters = before + _OTHER.sub(" ", text[at:end].lower()).lstrip(" " if before[-1] == " " else "")
        at = end
        if at == len(text) or not has_letter(text[at:]):
            letters, at = letters.rstrip(" ") + " ", len(text)
        codes = np.frombuffer(letters.encode("utf-32-le", "replace"), "<u4")
        run = np.zeros(len(codes), np.uint32)
        for n, factor in enumerate(_FACTORS):
            if len(codes) <= n:
                break
            run = run[: len(codes) - n] * np.uint32(31) + codes[n:] * factor
            counts += np.bincount(run[max(0, counted - n) :] >> np.uint32(20), minlength=SIZE)
        before = letters[1 - len(_FACTORS) :]
        counted = len(before)
    return counts


@dataclass
class LanguageModel:
    """``centroids``: unit vectors; ``languages``: the language of each; ``least``: for each, the cosines below which texts of each length are rejected."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, logs: np.ndarray) -> np.ndarray:
        """Unit vectors from logarithms of counts."""
        made = logs * self.weights
        made /= np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-9)
        return made

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine from 0 to 1, and whether the text is rejected. Texts without letters are unknown and rejected."""
        if not texts:
            return []
        if not self.languages:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        logs = np.log1p([ngram_counts(text) for text in texts])
        near = self.vectors(logs) @ self.centroids.T
        best = near.argmax(1)
        return [(self.languages[b], float(np.clip(row[b], 0, 1)), bool(row[b] < self.least[b, length])) if has_letter(text) else (UNKNOWN, 0.0, True)
                for text, row, b, length in zip(texts, near, best, _lengths(logs))]


def _lengths(logs: np.ndarray) -> np.ndarray:
    """The power of two below each text's number of different n-grams."""
    return np.log2(np.maximum((logs > 0).sum(1), 1)).astype(int)


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids by k-means on cosines, from texts far apart."""
    centers = vectors[:1]
    while len(centers) < min(clusters, len(vectors)):
        centers = np.concatenate([centers, vectors[[(vectors @ centers.T).max(1).argmin()]]])
    for _ in range(rounds):
        own = (vectors @ centers.T).argmax(1)
        sums = np.stack([vectors[own == k].sum(0) if (own == k).any() else centers[k] for k in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers


def _least_cosines(vectors: np.ndarray, lengths: np.ndarray, clusters: int, few: int = 10) -> np.ndarray:
    """Cosines by length that texts of a language hardly ever fall below.

    Each half of the texts is compared with centroids of the other, as texts to come will be. A length
    with few texts borrows shorter ones, then longer ones, which a short text comes less near than.
    """
    near = np.ones(len(vectors))
    for half in (0, 1) if len(vectors) > 1 else ():
        near[half::2] = (vectors[half::2] @ _cluster(vectors[1 - half :: 2], clusters).T).max(1)
    least = []
    for length in range(LENGTHS):
        order = np.argsort(np.where(lengths <= length, length - lengths, LENGTHS + lengths), kind="stable")[: max(few, (lengths == length).sum())]
        least.append(0.6 * np.quantile(near[order] * np.sqrt(2.0 ** np.minimum(0, length - lengths[order])), 0.01))
    return np.array(least)


def fit_languages(labelled: DataFrame, clusters: int = 3, sample: int = 4000) -> LanguageModel:
    """Centroids from the ``text`` and ``lang`` of about ``sample`` different texts, as many of each language.

    Rows without letters or language are left out. Which rows are drawn depends on their text alone,
    and copies of a text count once, so that a large group of copies can't fill the sample.
    """
    small_batches(labelled.sparkSession)
    usable = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = {row["lang"]: max(1, row["texts"]) for row in usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    if not sizes:
        return LanguageModel(np.ones(SIZE, np.float32), np.zeros((0, SIZE), np.float32), [], np.zeros((0, LENGTHS)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / len(sizes) / n))])
    drawn = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).distinct().limit(2 * sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Half precision and compressed: the sample passes through the memory of the driver.
        for batch in batches:
            logs = [zlib.compress(np.log1p(ngram_counts(t)).astype("<f2").tobytes(), 1) if has_letter(t) else None for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(logs, pa.binary())], ["lang", "logs"])

    rows = sorted((lang, bytes(logs)) for lang, logs in drawn.mapInArrow(count, "lang string, logs binary").where("logs is not null").collect())
    if not rows:
        return LanguageModel(np.ones(SIZE, np.float32), np.zeros((0, SIZE), np.float32), [], np.zeros((0, LENGTHS)))
    langs, logs = np.array([r[0] for r in rows]), np.stack([np.frombuffer(zlib.decompress(r[1]), "<f2") for r in rows])
    model = LanguageModel((np.log((1 + len(rows)) / (1 + (logs > 0).sum(0))) + 1).astype(np.float32), np.zeros((0, SIZE), np.float32), [], np.zeros((0, LENGTHS)))
    vectors, lengths, centers, least = model.vectors(logs), _lengths(logs), [], []
    for lang in np.unique(langs):
        own = vectors[langs == lang]
        found = _cluster(own, clusters)
        centers.append(found)
        model.languages += [str(lang)] * len(found)
        least += [_least_cosines(own, lengths[langs == lang], clusters)] * len(found)
    model.centroids, model.least = np.concatenate(centers).astype(np.float32), np.array(least)
    return model


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every whole text."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*sent.value.predict(batch.column("text").to_pylist()))) or [[], [], []]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found[0], pa.string()), pa.array(found[1], pa.float64()), pa.array(found[2], pa.bool_())],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    small_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text the model does not reject, with all their columns."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([not rejected for _, _, rejected in sent.value.predict(texts.tolist())], dtype=bool)

    small_batches(documents.sparkSession)
    return documents.where(known(F.col("text").cast("string")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all stored documents; a quarter of them is held out from learning."""
    documents = read_documents(spark, folder)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    found = predict_languages(documents, fit_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
