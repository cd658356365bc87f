"""Uploaded purchase files in CSV: their rows as text, and the reason for each file that can't be read.

Files lie in folders ``upload_id=<id>``, one in each, in UTF-8 with a header. They are read by lines. A task that
has a file whole joins the lines of a record as they come. A large file is split over many tasks. Whether one of its
lines begins inside a quoted field follows from the quotes before it in the file, a running total;
lines inside one are joined to the record that they continue.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import running_totals
from ledgerlens.session import materialize
from ledgerlens.sources.sinks import UPLOAD_COLUMNS

#: Columns that are read where a file has them.
TEXT_COLUMNS = ("client_id", "date", "amount", "note")
EMPTY, UNPARSABLE, INCOMPLETE = "EmptyFile", "ParseError", "MissingColumns"
_RECORDS = "upload_id long, fields array<string>, is_header boolean, unclosed boolean, block long, line long, value string"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def csv_fields(record: str) -> list[str]:
    """The fields of one CSV record, without their outer quotes and with inner ones single."""
    if '"' not in record:
        return record.split(",")
    fields, field = [], []
    for i, part in enumerate(record.split('"')):
        # Every other part lies between quotes, where a comma is text.
        first, *others = [part] if i % 2 else part.split(",")
        field.append(first if i == 0 else '"' + first)
        for other in others:
            fields.append("".join(field))
            field = [other]
    fields.append("".join(field))
    return [f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.list_(pa.string()), pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.string())
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["upload_id", "fields", "is_header", "unclosed", "block", "line", "value"])


def _whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of files that this task reads whole, whose lines follow one another. Lines of the others are handed on."""
    current, held, is_open, is_header = None, [], False, True

    def made(unclosed: bool) -> list[tuple]:
        # A return before the line feed belongs to the line's end.
        record = "\n".join(held).removesuffix("\r")
        return [(current, csv_fields(record), is_header, unclosed, None, None, None)] if record or is_header else []

    for batch in batches:
        rows = []
        for upload_id, whole, block, line, value in zip(*(column.to_pylist() for column in batch.columns)):
            if not whole:
                rows.append((upload_id, None, None, None, block, line, value))
                continue
            if upload_id != current:
                rows += made(True) if held else []
                current, held, is_open, is_header = upload_id, [], False, True
            held.append(value)
            is_open ^= value.count('"') % 2 == 1
            if not is_open:
                rows += made(False)
                held, is_header = [], False
        yield _batch(rows)
    if held:
        yield _batch(made(True))


def _with_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch([(upload_id, csv_fields(record), is_header, unclosed, None, None, None)
                      for upload_id, record, is_header, unclosed in zip(*(column.to_pylist() for column in batch.columns))])


def csv_records(lines: DataFrame, rows_per_range: int | None = None) -> DataFrame:
    """``upload_id, record, is_header, unclosed`` from ``upload_id, block, line, value``, lines in the order of block and line.

    ``unclosed`` tells that the file ends inside a quoted field. Blank lines between records are left out.
    """
    order, sizes = [("block", True), ("line", True)], {"partition_by": ["upload_id"], "rows_per_range": rows_per_range}
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    n = lines.count()
    counted = (running_totals(lines.withColumn("quotes", quotes), order, weight=F.col("quotes").cast("long"), n_rows=n, rank_col="place", cum_col="until", total_col="all", **sizes)
               .withColumn("begins", (F.col("until") - F.col("quotes")) % 2 == 0)
               .withColumn("unclosed", F.col("all") % 2 == 1).drop("until", "all"))
    whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    single = counted.where(whole).select("upload_id", F.col("value").alias("record"), "place", "unclosed")
    parts = running_totals(counted.where(~whole), order, weight=F.col("begins").cast("long"), n_rows=n, rank_col="_r", cum_col="number", **sizes)
    joined = (parts.groupBy("upload_id", "number").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("_lines"), F.max("unclosed").alias("unclosed"))
              .select("upload_id", F.array_join("_lines.value", "\n").alias("record"), F.col("_lines")[0]["place"].alias("place"), "unclosed"))
    # A return before the line feed belongs to the line's end.
    return (single.unionByName(joined).withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != '' or place = 1")
            .select("upload_id", "record", (F.col("place") == 1).alias("is_header"), "unclosed"))


def read_csv_uploads(spark: SparkSession, uploads: DataFrame, folder: str, rows_per_range: int | None = None) -> DataFrame:
    """Rows of all ``uploads`` (a table with ``upload_id``) from their files under ``folder``: ``upload_id, client_id, date, amount, note, reason``.

    Text is kept as it is, but for empty text, which becomes null. A file that can't be used gives one row, with its
    ``reason`` alone: EmptyFile (no bytes, or no file), ParseError (a record with more fields than the header, or a
    quote that is never closed), MissingColumns (no client_id, date or amount). It doesn't affect the others.
    Columns are found by name; further ones are left out, and so are fields that a short record lacks.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))  # not a task for each folder
    try:
        source = spark.read.schema("value string, upload_id long").option("lineSep", "\n").text(folder)
    finally:
        spark.conf.set(_LISTING_TASKS, before)
    block = F.col("_metadata.file_block_start")
    whole = (block == 0) & (F.col("_metadata.file_block_length") == F.col("_metadata.file_size"))
    lines = source.select("upload_id", whole.alias("whole"), block.alias("block"), F.monotonically_increasing_id().alias("line"), "value")
    read = materialize(lines.mapInArrow(_whole_files, _RECORDS), "csv-records")
    split = read.where("value is not null").select("upload_id", "block", "line", "value")
    records = read.where("value is null")
    if not split.isEmpty():
        records = records.unionByName(materialize(csv_records(split, rows_per_range).mapInArrow(_with_fields, _RECORDS), "csv-records"))
    header = F.transform(F.max("fields"), lambda name: F.ltrim(name, F.lit("\ufeff")))
    # By themselves, since the largest of arrays is found by sorting, which would hold the text of all records.
    headers = records.where("is_header").groupBy("upload_id").agg(header.alias("header"))
    wanted = uploads.select("upload_id").distinct()
    files = (records.join(wanted, "upload_id", "left_semi").groupBy("upload_id").agg(F.max(F.size("fields")).alias("most"), F.max("unclosed").alias("unclosed")).join(headers, "upload_id")
             .withColumn("reason", F.when(F.col("unclosed") | (F.col("most") > F.size("header")), F.lit(UNPARSABLE))
                         .when(~F.forall(F.array(*map(F.lit, UPLOAD_COLUMNS)), lambda name: F.array_contains("header", name)), F.lit(INCOMPLETE))))
    files = materialize(files, "csv-files")
    rejected = (wanted.join(files.select("upload_id", "reason", F.lit(True).alias("_read")), "upload_id", "left")
                .withColumn("reason", F.when(F.col("_read").isNull(), F.lit(EMPTY)).otherwise(F.col("reason"))).where("reason is not null")
                .select("upload_id", *[F.lit(None).cast("string").alias(c) for c in TEXT_COLUMNS], "reason"))
    text = [F.nullif(F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1), F.lit("")).alias(c) for c in TEXT_COLUMNS]
    good = (records.where("not is_header").join(files.where("reason is null").select("upload_id", "header"), "upload_id")
            .select("upload_id", *text, F.lit(None).cast("string").alias("reason")))
    return good.unionByName(rejected)
