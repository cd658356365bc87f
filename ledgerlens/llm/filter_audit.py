"""What each text filter removes, alone and after others, in every order of the filters.

A document's failures are a bit mask, so a part of the corpus is a small table of mask cells
with their numbers of documents. All subsets of the filters are visited in Gray-code order, in
which neighbours differ in one filter: toggling it moves the failure counter of the cells that
fail it by one, and the survivors change by those cells whose counter leaves or reaches zero. The
survivors of every subset are kept; a step of any order is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import read_documents, small_batches
from ledgerlens.session import materialize
from ledgerlens.sources.tables import table_path

#: Filters of the stored documents: too short, repetitive, loud, with symbols, copy of an earlier one.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT, SYMBOLS = 100, 80, 10, b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: What is counted of the documents of a cell.
COUNTS = ["documents", "good", "toxic"]
STEP_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
               "good_lost long, toxic_lost long, shapley long")


def failed_text_filters(text: bytes | None) -> int:
    """Bits 0 to 3 for the filters A to D that a text fails; null counts as empty."""
    text = text or b""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    # Bytes of the form 10xxxxxx continue a character.
    characters = int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * characters) << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def subset_survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Survivors of every subset of ``filters`` filters, by the subset's bit mask; ``counts`` has a row for each cell."""
    active, running = np.zeros(len(masks), np.int64), counts.sum(0)
    survivors = np.zeros((1 << filters, counts.shape[1]), np.int64)
    survivors[0], subset = running, 0
    for i in range(1, 1 << filters):
        toggled = i & -i  # the bit in which neighbours of the Gray code differ
        subset ^= toggled
        hit = masks & toggled != 0
        if subset & toggled:
            running = running - counts[hit & (active == 0)].sum(0)
            active[hit] += 1
        else:
            active[hit] -= 1
            running = running + counts[hit & (active == 0)].sum(0)
        survivors[subset] = running
    return survivors


def filter_steps(survivors: np.ndarray, names: Sequence[str]) -> pd.DataFrame:
    """A row for each order of the filters and step in it, from the survivors of all subsets."""
    everything, n = (1 << len(names)) - 1, len(names)
    removed_by = np.zeros(n, np.int64)
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, bit in enumerate(order, 1):
            after = before | 1 << bit
            removed, good, toxic = survivors[before] - survivors[after]
            removed_by[bit] += removed
            failing = survivors[0, 0] - survivors[1 << bit, 0]
            unique = survivors[everything ^ 1 << bit, 0] - survivors[everything, 0]
            rows.append(("".join(names[b] for b in order), step, survivors[after, 0], removed, failing - removed, unique, good, toxic, bit))
            before = after
    table = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])
    assert len(table) == n * factorial(n)
    return table.assign(shapley=removed_by[table["shapley"].to_numpy()])


def audit_filters(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every step of every order of the filters, for each part (see ``STEP_SCHEMA``).

    ``cells`` has ``part``, ``mask`` (bit i: fails filter i), ``documents``, ``good`` and ``toxic``; rows
    of one cell are added up. ``redundant`` counts documents that fail the step's filter but were
    removed before, ``unique_fails`` those that fail no other, and ``shapley`` what the filter removes
    in all orders together. An empty table gives an empty result.
    """
    parts = (cells.groupBy("part", "mask").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])
             .groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells")))  # 2^n cells at most

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = np.array([[cell["mask"], *(cell[c] for c in COUNTS)] for cell in row["cells"]], np.int64)
                steps = filter_steps(subset_survivors(table[:, 0], table[:, 1:], len(names)), names)
                steps.insert(0, "part", row["part"])
                yield pa.RecordBatch.from_pandas(steps.astype({"step": np.int32}), preserve_index=False)

    return parts.mapInArrow(walk, STEP_SCHEMA)


def document_failures(documents: DataFrame) -> DataFrame:
    """``doc_id, part, mask`` of every row, by whole texts.

    ``part`` is the language, empty for null. A text fails the last filter if a smaller ``doc_id`` has the
    same one; rows without an ID are no copies, and neither are repeated rows of one ID.
    """
    small_batches(documents.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = pa.array(map(failed_text_filters, (x.as_py() for x in batch.column("_text"))), pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "part", "digest")), masks], ["doc_id", "part", "digest", "mask"])

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("_text"))
    judged = materialize(rows.mapInArrow(judge, "doc_id long, part string, digest binary, mask int"), "judged-texts")
    # Joined by ID as well, so that the copies of one text are spread over the tasks.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("_first").isNull()
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", F.when(copy, F.col("mask") + F.lit(16)).otherwise(F.col("mask")).alias("mask"))


def audit_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_filters`` of documents by language; ``labels`` tells which are good (``quality`` 1) and toxic (``toxic`` 1)."""
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    cells = (document_failures(documents).join(marked, "doc_id", "left").groupBy("part", "mask")
             .agg(F.count("*").alias("documents"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:]]))
    return audit_filters(cells, FILTERS)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The effect of five filters on all stored documents, in all 120 orders."""
    return audit_documents(read_documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))
