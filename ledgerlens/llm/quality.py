"""Quality of texts by gradient-boosted trees over statistics of each document.

Trees are grown on histograms of the statistics. All trees of a model lie in flat arrays, so
that a batch of documents walks down one level of all trees at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import fold, read_documents, small_batches
from ledgerlens.session import materialize
from ledgerlens.sources.tables import table_path

#: Signs that prose seldom has.
SYMBOLS = "#$%&*|{}<>=\\^~_"
BINS = 64


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; of a null or empty one all are 0."""
    words = (text or "").split()
    n, length = max(len(words), 1), max(len(text or ""), 1)
    counts = Counter(words)
    return [
        float(np.log1p(len(words))), len(counts) / n, sum(map(eq, words, words[1:])) / n, max(counts.values(), default=0) / n,
        sum(map(len, words)) / n, sum(map(str.isupper, words)) / n, sum(map(str.isalpha, words)) / n, sum(map(str.isdigit, words)) / n,
        sum(map((text or "").count, SYMBOLS)) / length, (text or "").count("|") / n, (text or "").count("!") / n,
        sum(map((text or "").count, ".,;:?")) / n, (text or "").count("\n") / n,
    ]


@dataclass
class TreeModel:
    """Perfect trees of one depth: node ``i`` of a tree has its branches at ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(values), self.base)
        if len(self.leaf):
            trees, depth = np.arange(len(self.leaf)), int(np.log2(self.leaf.shape[1]))
            at = np.zeros((len(values), len(trees)), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (values[np.arange(len(values))[:, None], self.feature[trees, at]] > self.limit[trees, at])
            total += self.leaf[trees, at - (2**depth - 1)].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(values: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, smooth: float = 1.0) -> TreeModel:
    """Boosted trees for labels 0 and 1. Without rows of both labels, their share alone decides."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    nodes, model = 2**depth - 1, TreeModel(float(np.log(share / (1 - share))), np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 1)))
    if len(np.unique(labels)) < 2:
        return model
    edges = np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(e, v, side="left") for e, v in zip(edges.T, values.T)], 1)
    total, made = np.full(len(labels), model.base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        feature, limit, at = np.zeros(nodes, int), np.full(nodes, np.inf), np.zeros(len(labels), int)
        for level in range(depth):
            first = 2**level - 1
            # Sums of slope and curve by node, statistic and bin.
            cell = ((at - first)[:, None] * values.shape[1] + np.arange(values.shape[1])) * BINS + bins
            g, h = (np.bincount(cell.ravel(), np.repeat(x, values.shape[1]), 2**level * values.shape[1] * BINS).reshape(-1, values.shape[1], BINS).cumsum(2) for x in (slope, curve))
            right_g, right_h = g[..., -1:] - g, h[..., -1:] - h
            gain = (g**2 / (h + smooth) + right_g**2 / (right_h + smooth) - g[..., -1:] ** 2 / (h[..., -1:] + smooth))[..., :-1].reshape(2**level, -1)
            best = gain.argmax(1)
            split = gain[np.arange(len(best)), best] > 1e-9
            feature[first : first + len(best)] = best // (BINS - 1)
            limit[first : first + len(best)] = np.where(split, edges[best % (BINS - 1), best // (BINS - 1)], np.inf)
            at = 2 * at + 1 + (values[np.arange(len(at)), feature[at]] > limit[at])
        leaf = rate * np.bincount(at - nodes, slope, nodes + 1) / (np.bincount(at - nodes, curve, nodes + 1) + smooth)
        total += leaf[at - nodes]
        made.append((feature, limit, leaf))
    model.feature, model.limit, model.leaf = (np.stack(x) for x in zip(*made))
    return model


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([statistics(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))], ["doc_id", "statistics"])

    small_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, statistics array<double>")


def fit_quality(measured: DataFrame, labels: DataFrame, sample: int = 20_000) -> TreeModel:
    """A model from about ``sample`` labelled rows of ``doc_id, quality``; null labels are left out. Without any, all texts score 0.5."""
    usable = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, sample / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).limit(2 * sample)
    rows = sorted((r["doc_id"], r["quality"], *r["statistics"]) for r in measured.join(drawn, "doc_id").collect())
    if not rows:
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    table = np.array(rows, float)
    return fit_trees(table[:, 2:], table[:, 1])


def score_quality(measured: DataFrame, model: TreeModel) -> DataFrame:
    """``doc_id, score``: how likely label 1 is, from 0 to 1."""
    sent = measured.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(len(batch), -1) if len(batch) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sent.value.scores(values), pa.float64())], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all stored documents; a third of the labels is held out from learning."""
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    measured = materialize(document_statistics(read_documents(spark, folder)), "document-statistics")
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = score_quality(measured, fit_quality(measured, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
