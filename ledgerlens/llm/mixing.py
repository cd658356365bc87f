"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is first taken whole, as often as it fits. The rest of
the target is filled with documents in the order of exponential keys divided by their quality
weight (Efraimidis and Spirakis), up to the target by a running sum of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import WORD, read_documents
from ledgerlens.session import materialize

#: Weights of the stored sources, repeated over them in the order of their names.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
SYMBOL = r"[#$%&*|!]"


def quality_weight(text: Column, words: Column) -> Column:
    """1 to 3: one more for a mean word length of 3 to 10, and one for at most a symbol in ten words."""
    usual = (F.length(text) - words).between(3 * words, 10 * words)
    return 1 + F.coalesce(usual, F.lit(False)).cast("int") + F.coalesce(F.regexp_count(text, F.lit(SYMBOL)) <= words / 10, F.lit(False)).cast("int")


def source_targets(totals: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size`` and ``weight``.

    All targets sum to ``share`` of all sizes and follow the weights, but none exceeds
    ``max_epochs`` times its source's size; what is cut off goes to the others by weight. One
    task sees all sources, one row each.
    """
    full = max_epochs * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), "_source")
    before = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    # Words for a unit of weight if the sources before this one are full; the largest such level holds.
    level = (share * F.sum("source_size").over(whole) - before) / left
    return (totals.withColumn("_level", level).withColumn("_level", F.max("_level").over(whole))
            .withColumn("target", F.least(full, F.greatest(F.lit(0.0), F.col("_level") * F.col("weight")))).drop("_level"))


def mix_sources(documents: DataFrame, weights: DataFrame | tuple[float, ...], share: float = 1.5, max_epochs: int = 2, seed: int = 7) -> DataFrame:
    """How often each document is taken: ``doc_id, source, size, source_size, target, copies, taken``.

    ``weights`` has ``source`` and ``weight`` (above 0; sources that it lacks weigh 1), or
    is a tuple repeated over the sources by name, null last. ``size`` counts words and is 0 for null or
    empty texts; documents without words are never taken beyond whole rounds. Null is a source
    of its own. The document at the end of a target is taken if at least half of it fits, so a
    source misses its target by half a document at most. Draws depend on ``doc_id`` and ``seed`` alone;
    repeated rows are drawn together.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = materialize(documents.select("doc_id", F.col("source").alias("_source"), words.alias("size"), "text")
                        .select("doc_id", "_source", "size", (-F.log(uniform) / quality_weight(F.col("text"), F.col("size"))).alias("_key")), "sized-documents")
    totals = sized.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_documents"))
    if isinstance(weights, tuple):
        place = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
        totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    else:
        given = weights.select(F.col("source").alias("_given"), "weight")
        totals = totals.join(given, F.col("_source").eqNullSafe(F.col("_given")), "left").drop("_given").fillna(1.0, ["weight"])
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # As many slots as a slot has documents: neither list of a source outgrows a task.
    targets = materialize(source_targets(totals, share, float(max_epochs)).withColumn("_rounds", rounds)
                          .withColumn("_rest", F.col("target") - F.col("_rounds") * F.col("source_size"))
                          .withColumn("_slots", F.ceil(F.sqrt("_documents"))).withColumnRenamed("_source", "_of"), "source-targets")
    placed = (sized.join(targets, F.col("_source").eqNullSafe(F.col("_of")))
              .withColumn("_slot", F.floor((1 - F.exp(-F.col("_key"))) * F.col("_slots"))))
    running = Window.partitionBy("_of").orderBy("_slot")
    ends = (placed.groupBy("_of", "_slot", "_rest").agg(F.sum("size").alias("_words"))
            .withColumn("_before", F.sum("_words").over(running) - F.col("_words"))
            .where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") >= F.col("_rest")))
            .select(F.col("_of").alias("_end_of"), F.col("_slot").alias("_end"), "_before"))
    # Written first: its size is known then, and a short list is sent to the documents.
    placed = placed.join(materialize(ends, "source-ends"), F.col("_of").eqNullSafe(F.col("_end_of")), "left")
    inside = placed.where(F.col("_slot") == F.col("_end"))
    until = F.sum("size").over(Window.partitionBy("_of").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    inside = inside.withColumn("_drawn", (F.col("_before") + until - F.col("size") / 2 <= F.col("_rest")).cast("int"))
    outside = (placed.where(~F.coalesce(F.col("_slot") == F.col("_end"), F.lit(False)))
               .withColumn("_drawn", F.coalesce(F.col("_slot") < F.col("_end"), F.lit(False)).cast("int")))
    copies = (F.col("_rounds") + F.col("_drawn")).cast("int")
    return inside.unionByName(outside).select("doc_id", F.col("_source").alias("source"), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all stored documents, with the words it takes of each."""
    return mix_sources(read_documents(spark, folder), SOURCE_WEIGHTS)
