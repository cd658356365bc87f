"""Packing documents into training sequences by power-of-two pieces.

Each document's ids are cut into full sequences and then into pieces whose lengths are the
binary digits of the rest. A piece is a sequence of its own, so none crosses documents and
none needs padding; training takes its batches from sequences of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import read_documents, small_batches
from ledgerlens.llm.word_tokens import ID_TYPE, word_tokenizer
from ledgerlens.session import scratch_dir

END_ID = 1
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
SEQUENCE_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths that sum to ``tokens``: full sequences, then falling powers of two."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(documents: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = END_ID) -> DataFrame:
    """Sequences of all documents: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``longest`` is a power of two. ``ids`` holds little-endian unsigned 32-bit integers. A null
    or empty text gives one sequence with the end id alone; repeated rows are packed each.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError("the longest sequence must be a power of two")
    end = ID_TYPE.type(end_id).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            doc_ids, columns = batch.column("doc_id").to_pylist(), ([], [], [], [], [])
            for doc_id, ids in zip(doc_ids, tokenizer.ids(batch.column("text").to_pylist())):
                ids, start = ids + end, 0
                for length in piece_lengths(len(ids) // 4, longest):
                    for column, value in zip(columns, (doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4)):
                        column.append(value)
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                                             ["doc_id", "start", "length", "ids", "doc_tokens"])

    small_batches(documents.sparkSession)
    pieces = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECE_SCHEMA)
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_sequences(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to ``path`` with a folder for each length, from which training draws equal batches."""
    sequences.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def read_sequences(spark: SparkSession, path: str, length: int | None = None) -> DataFrame:
    """Written sequences, all or those of one length."""
    stored = spark.read.schema(f"{SEQUENCE_SCHEMA}, bucket long").parquet(path)
    return (stored if length is None else stored.where(F.col("bucket") == length)).drop("bucket")


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids, by the byte-level vocabulary in ``$TOKENIZER_DIR``.

    The sequences are written by length beside the checkpoints and read back.
    """
    spark = documents.sparkSession
    path = scratch_dir(spark, f"sequences-{os.urandom(8).hex()}")
    write_sequences(pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), path)
    return read_sequences(spark, path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packed pieces of all stored documents."""
    return packed_pieces(read_documents(spark, folder))
