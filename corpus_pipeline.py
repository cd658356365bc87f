"""From stored documents to training sequences: language, copies, near copies, mix and packing.

Every stage takes the session, the documents that the stage before kept, and the folder of the
tables. All but the last return documents with the columns that they came with. Rows without
an ID are never taken for copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, language, mixing, near_dedup, packing
from ledgerlens.llm.texts import read_documents
from ledgerlens.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those far from every language that the documents are labelled with."""
    return language.keep_known_languages(docs, language.fit_languages(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return docs.join(exact_dedup.duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return docs.join(near_dedup.near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that the sources have their target sizes; rows without an ID stay once."""
    copies = mixing.mix_sources(docs, mixing.SOURCE_WEIGHTS).where("doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    # Documents stand in one column, so that theirs can have any names.
    joined = docs.select(F.struct("*").alias("document")).join(copies, F.col("document.doc_id") == copies["doc_id"], "left")
    times = F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))
    return joined.select("document", F.explode(times)).select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the tokens of every document into training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, sf_dir)
