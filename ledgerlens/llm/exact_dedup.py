"""Exact duplicates found batch by batch against immutable snapshots.

A snapshot has one row for each different text, and small static filters over their digests.
The digests of a new batch are grouped among themselves and screened by the filters. Only
those that a filter knows meet the snapshot's rows, where the SHA-256 and the length of the
text's bytes decide; texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import fuse_filter
from ledgerlens.llm.texts import SPACE, read_documents
from ledgerlens.session import materialize

TEXT_KEY = ["text_sha256", "n_bytes"]
KEYS_PER_FILTER = 50_000


@dataclass
class Snapshot:
    """``groups``: text_sha256, n_bytes, keep_id, group_size; ``filters``: part and content."""

    groups: DataFrame
    filters: DataFrame
    parts: int


def digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` with SHA-256 and byte length of the text, white space runs as one blank; null counts as empty."""
    text = F.encode(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " "), "UTF-8")
    return documents.select("doc_id", text.alias("_text")).select("doc_id", F.sha2("_text", 256).alias("text_sha256"), F.octet_length("_text").alias("n_bytes"))


def _grouped(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*TEXT_KEY).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _keyed(groups: DataFrame, parts: int) -> DataFrame:
    key = F.xxhash64("text_sha256")
    return groups.withColumn("_digest", key).withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))


def publish(groups: DataFrame, batch_rows: int = 0) -> Snapshot:
    """A snapshot of text groups, each text once, in parts that also suit a batch of so many rows."""
    groups = materialize(groups, "text-groups")
    parts = max(groups.count(), batch_rows) // KEYS_PER_FILTER + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"].iloc[:1], "content": [fuse_filter.build(rows["_digest"].to_numpy(np.int64).view(np.uint64))]})

    made = _keyed(groups, parts).select("part", "_digest").groupBy("part").applyInPandas(build, "part int, content binary")
    return Snapshot(groups, materialize(made, "digest-filters"), parts)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Adds ``known``: whether the snapshot's filters hold a group's digest."""
    keyed = _keyed(groups, snapshot.parts)

    def look_up(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        keys = rows["_digest"].to_numpy(np.int64).view(np.uint64)
        known = fuse_filter.contains(filters["content"].iloc[0], keys) if len(filters) and len(rows) else np.zeros(len(rows), bool)
        return rows.drop(columns=["_digest", "part"]).assign(known=known)

    schema = "text_sha256 string, n_bytes int, keep_id long, group_size long, known boolean"
    return keyed.groupBy("part").cogroup(snapshot.filters.groupBy("part")).applyInPandas(look_up, schema)


def add_batch(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Text groups of the snapshot and a new batch of digests together."""
    screened = materialize(screen(_grouped(batch), snapshot), "screened-digests")
    known = screened.where("known").select(*TEXT_KEY, F.col("keep_id").alias("_id"), F.col("group_size").alias("_size"))
    size = F.coalesce("group_size", F.lit(0)) + F.coalesce("_size", F.lit(0))
    joined = snapshot.groups.join(known, TEXT_KEY, "full").select(*TEXT_KEY, F.least("keep_id", "_id").alias("keep_id"), size.alias("group_size"))
    return joined.unionByName(screened.where("not known").drop("known"))


def dedup(batches: Iterator[DataFrame] | list[DataFrame]) -> DataFrame:
    """Text groups over batches of digests, each screened against the snapshot of those before."""
    groups = None
    for batch in batches:
        groups = _grouped(batch) if groups is None else add_batch(publish(groups, batch.count()), batch)
    return groups


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every document.

    Of equal texts (see ``digests``) the smallest ``doc_id`` is kept; repeated rows of it are all kept. A group without any ID has a null ``keep_id`` and is kept whole.
    The lower half of the IDs is taken in first and the upper half, with rows without ID, against its snapshot.
    An empty table gives an empty result.
    """
    rows = materialize(digests(documents), "digests")
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    first = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    groups = dedup([rows.where(first), rows.where(~first)])
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return rows.join(groups, TEXT_KEY).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all stored documents."""
    return duplicate_groups(read_documents(spark, folder))
