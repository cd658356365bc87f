"""Token ids of documents in compressed blocks that give access to single documents.

Each document's ids are a zstandard frame of their own, compressed with one dictionary for
all. A store is a folder with two Parquet tables. ``dictionary`` has one row: the dictionary
and its SHA-256. ``blocks`` has rows of neighbouring documents: the dictionary's hash, the
document IDs, the number of tokens of each, where its frame starts (``offsets``, with the end
of the last), and the frames. Blocks are in ascending order of document IDs; ``shard`` and
``start`` number the files' ranges and the ids before a block in its range. To read a
document, find its block by ``doc_ids`` and decompress its frame alone.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import read_documents, small_batches
from ledgerlens.llm.word_tokens import ID_TYPE, word_tokenizer
from ledgerlens.session import materialize, scratch_dir

END_ID = 1
BLOCK_SCHEMA = "shard int, start long, dictionary_sha256 string, doc_ids array<long>, n_tokens array<long>, offsets array<long>, frames binary"


def train_dictionary(documents: DataFrame, tokenizer_path: str, size: int = 64 << 10, sample: int = 1000, sample_bytes: int = 16 << 10) -> bytes:
    """A dictionary fitted on the ids of about ``sample`` documents from all over the table, of each up to ``sample_bytes``.

    With too few ids to train on, their plain bytes serve; without any, a dictionary of zeros.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([ids[:sample_bytes] for ids in tokenizer.ids(batch.column("text").to_pylist())], pa.binary())], ["ids"])

    drawn = documents.select("text").sample(min(1.0, sample / max(1, documents.count())), seed=7)
    rows = drawn.where("length(text) > 0").mapInArrow(encode, "ids binary").collect()
    samples = [bytes(row["ids"]) for row in rows if row["ids"]]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size] or bytes(8)


def write_store(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, block_bytes: int = 1 << 20) -> None:
    """Encode all texts, each with ``end_id`` after it, and write them as a store at ``path``.

    Null and empty texts have the end id alone. Documents without ID come first; repeated IDs are kept in any order.
    """
    spark, end = documents.sparkSession, ID_TYPE.type(end_id).tobytes()
    small_batches(spark)
    dictionary = train_dictionary(documents, tokenizer_path)
    digest = hashlib.sha256(dictionary).hexdigest()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = word_tokenizer(tokenizer_path), zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            ids = [x + end for x in tokenizer.ids(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(packer.compress, ids), pa.binary())],
                                             ["doc_id", "n_tokens", "frame"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, rows, size = TaskContext.get().partitionId(), 0, [], 0

        def made() -> pa.RecordBatch:
            doc_ids, tokens, frames = zip(*rows)
            values = {"shard": shard, "start": start, "dictionary_sha256": digest, "doc_ids": list(doc_ids), "n_tokens": list(tokens),
                      "offsets": list(accumulate(map(len, frames), initial=0)), "frames": b"".join(frames)}
            types = (pa.int32(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values.values(), types)], list(values))

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "frame"))):
                rows.append(row)
                size += len(row[2])
                if size >= block_bytes:
                    yield made()
                    start, rows, size = start + sum(r[1] for r in rows), [], 0
        if rows:
            yield made()

    # Written first: finding the ranges of IDs would else encode every text twice.
    frames = materialize(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compress, "doc_id long, n_tokens long, frame binary"), "token-frames")
    frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(block, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(bytearray(dictionary), digest)], "content binary, sha256 string").coalesce(1).write.parquet(f"{path}/dictionary")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document; ``start`` counts the ids of all documents before it."""
    content, digest = spark.read.parquet(f"{path}/dictionary").first()
    content = bytes(content)
    blocks = spark.read.parquet(f"{path}/blocks")
    before = F.sum("_tokens").over(Window.orderBy("shard")) - F.col("_tokens")  # a row for each range of IDs
    shards = (blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("_tokens"))
              .select("shard", before.alias("first")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != digest:
                    raise ValueError("a block was written with another dictionary")
                at, frames = row["offsets"], row["frames"]
                ids = [reader.decompress(frames[a:b]) for a, b in zip(at, at[1:])]
                starts = list(accumulate(row["n_tokens"], initial=row["first"] + row["start"]))[:-1]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(row["n_tokens"], pa.int64()), pa.array(ids, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    small_batches(spark, 16)
    return blocks.join(shards, "shard").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all stored documents as a token store beside the checkpoints, read it back and return each one's place and CRC-32."""
    path = scratch_dir(spark, f"token-store-{os.urandom(8).hex()}")
    write_store(read_documents(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
