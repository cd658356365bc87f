"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import table_path

#: A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents table."""
    return spark.read.parquet(table_path(folder, "documents"))


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Hand texts to Python in batches of at most ``rows`` rows, so that long ones fit in memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def fold(key: str | Column, folds: int) -> Column:
    """Fold of a row, from 0: the CRC-32 of its key's decimal text modulo ``folds``. Null for null."""
    return F.pmod(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key), F.lit(folds))
