"""Streaming jobs over an arriving purchase ledger."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlens.functions.numeric import MONEY
from ledgerlens.sources.sinks import folder_exists, subfolders
from ledgerlens.sources.tables import LEDGER_SCHEMA

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
LEDGER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA.fields)


def ledger_source(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream the ledger parquet files of ``folder`` (those matching ``pattern``), oldest first.

    Each micro-batch takes at most ``files_per_batch`` new files (all available files when
    None); files are expected to land in ``ingested_at`` order.
    """
    reader = spark.readStream.schema(LEDGER_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(folder)
                 .select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields]))


def ledger_table_source(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a stored ledger table: a folder of parquet files, or a single parquet file.

    A folder is streamed file by file; a single file becomes one micro-batch.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return ledger_source(spark, path, "*.parquet", files_per_batch)
    return ledger_source(spark, str(jvm_path.getParent().toString()), jvm_path.getName(), files_per_batch)


#: Batches after which a table's changes are folded into a snapshot, so that readers take this many folders at most.
SNAPSHOT_EVERY = 10


def _newest_snapshot(spark: SparkSession, table: str, before: int | None = None) -> tuple[str | None, int]:
    """Folder and last batch of a table's newest finished snapshot, of those before a batch if given; -1 without one."""
    for name in reversed(subfolders(spark, f"{table}-snapshots")):
        if (before is None or int(name.split("-")[0]) < before) and folder_exists(spark, f"{table}-snapshots/{name}/_SUCCESS"):
            return f"{table}-snapshots/{name}", int(name.split("-")[0])
    return None, -1


def _read_changelog(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Rows of the newest snapshot and of the batches after it, with their ``batch_id``; an empty table before the first batch."""
    schema = f"{schema}, batch_id int"
    snapshot, last = _newest_snapshot(spark, table)
    later = [f"{table}/{name}" for name in subfolders(spark, table) if name.startswith("batch_id=") and int(name.split("=")[1]) > last]
    rows = spark.read.schema(schema).parquet(snapshot) if snapshot else spark.createDataFrame([], schema)
    return rows.unionByName(spark.read.schema(schema).option("basePath", table).parquet(*later)) if later else rows


def _batch_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch_id={batch_id}")


def _write_batch(df: DataFrame, table: str, batch_id: int, keys: list[str]) -> None:
    """Write a batch's changed rows, and every ``SNAPSHOT_EVERY`` batches the latest row of each key as a snapshot.

    A replayed batch appends the same rows under the same batch_id again; readers keep one version
    per key, so the result does not change and nothing is ever deleted.
    """
    spark = df.sparkSession
    df.write.mode("append").parquet(_batch_path(table, batch_id))
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        columns = [c for c in df.columns if c not in keys]
        rows = _read_changelog(spark, table, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields))
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("_r"), F.max("batch_id").alias("batch_id"))
        latest.select(*keys, "_r.*", "batch_id").write.parquet(f"{table}-snapshots/{batch_id:012d}-{uuid.uuid4().hex}")


def _usable(stream: DataFrame) -> DataFrame:
    return stream.filter(F.col("date").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount")
                         & (F.col("amount") > F.lit(0.0)))


def merge_ledger_stream(source: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Upsert arriving rows into a ledger keyed by transaction_id, keeping the first arrival.

    The stream keeps, per transaction_id, the copy with the smallest ``ingested_at`` in
    its state store (distributed by key and checkpointed), so each micro-batch touches
    only its own keys however large the ledger has grown; copies in the same batch or
    years apart resolve the same way. Keys touched by a batch are written as that batch's
    folder; a replayed batch adds identical rows there. No row is dropped for missing or
    non-positive values.
    """
    first = (source.groupBy("transaction_id")
                   .agg(F.min_by(F.struct(*LEDGER_COLUMNS), F.col("ingested_at")).alias("r"))
                   .select("r.*"))
    return (first.writeStream.outputMode("update")
                 .foreachBatch(lambda df, bid: _write_batch(df, table, bid, ["transaction_id"]))
                 .option("checkpointLocation", checkpoint))


def read_merged_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The merged ledger: one row per transaction_id, its first arrival (latest batch's view)."""
    latest = (_read_changelog(spark, table, LEDGER_DDL)
              .groupBy("transaction_id")
                   .agg(F.max_by(F.struct(*LEDGER_COLUMNS), F.col("batch_id")).alias("r")))
    return latest.select("r.*")


def customer_metrics_stream(source: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Per-customer revenue, purchases and first/last date over usable rows, each transaction once.

    The stream keeps every seen transaction_id in its state store (distributed by key),
    so a copy is ignored however late it arrives; the aggregate state is one row per
    customer with partial aggregation before the shuffle. Changed customers of each
    batch are written as that batch's folder.
    """
    metrics = (_usable(source).select("transaction_id", "customer_id", "date", "amount")
               .dropDuplicates(["transaction_id"])
               .groupBy("customer_id")
               .agg(F.sum(F.col("amount").cast(MONEY)).alias("revenue_exact"),
                    F.count(F.lit(1)).alias("purchase_count"),
                    F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return (metrics.writeStream.outputMode("update")
                   .foreachBatch(lambda df, bid: _write_batch(df, table, bid, ["customer_id"]))
                   .option("checkpointLocation", checkpoint))


def read_customer_metrics(spark: SparkSession, table: str) -> DataFrame:
    """Latest metrics per customer from the metrics changelog."""
    latest = (_read_changelog(spark, table, "customer_id string, revenue_exact decimal(28,4), purchase_count bigint, "
                                             "first_date date, last_date date")
              .groupBy("customer_id")
                   .agg(F.max_by(F.struct("revenue_exact", "purchase_count", "first_date", "last_date"),
                                 F.col("batch_id")).alias("m")))
    return latest.select("customer_id", F.col("m.revenue_exact").cast("double").alias("total_revenue"),
                         F.col("m.purchase_count").alias("purchase_count"),
                         (F.col("m.revenue_exact").cast("double") / F.col("m.purchase_count")).alias("avg_check"),
                         F.col("m.first_date").alias("first_date"), F.col("m.last_date").alias("last_date"))


def monthly_revenue_stream(source: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Revenue and purchases per (month, customer) over usable rows, each transaction once.

    Late rows update the month of their date whenever they arrive. Keeping the customer
    in the key makes the month's distinct buyers exact without holding a set per month.
    """
    per = (_usable(source).select("transaction_id", "customer_id", "date", "amount")
           .dropDuplicates(["transaction_id"])
           .groupBy(F.trunc("date", "month").alias("month"), "customer_id")
           .agg(F.sum(F.col("amount").cast(MONEY)).alias("revenue_exact"), F.count(F.lit(1)).alias("purchases")))
    return (per.writeStream.outputMode("update")
               .foreachBatch(lambda df, bid: _write_batch(df, table, bid, ["month", "customer_id"]))
               .option("checkpointLocation", checkpoint))


def read_monthly_revenue(spark: SparkSession, table: str) -> DataFrame:
    """Latest revenue, purchases and buyers per month from the monthly changelog."""
    latest = (_read_changelog(spark, table, "month date, customer_id string, revenue_exact decimal(28,4), "
                                             "purchases bigint")
              .groupBy("month", "customer_id")
                   .agg(F.max_by(F.struct("revenue_exact", "purchases"), F.col("batch_id")).alias("m")))
    return (latest.groupBy("month")
                  .agg(F.sum("m.revenue_exact").cast("double").alias("revenue"),
                       F.sum("m.purchases").alias("purchases"), F.count(F.lit(1)).alias("customers")))


def run_to_completion(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    return query
