"""Live reports over an arriving ledger: customers who stay away, and months whose revenue was restated."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.functions.numeric import MONEY
from ledgerlens.streaming.ledger import _newest_snapshot, _read_changelog, _usable, _write_batch

PATIENCE = 3


def purchase_days_stream(source: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Keep the days on which each customer bought; the rows of changed customers are written with each batch.

    A customer has one entry for each day at most, however many purchases they make, and copies of a purchase add none.
    """
    days = _usable(source).groupBy("customer_id").agg(F.collect_set("date").alias("days"))
    return (days.writeStream.outputMode("update").foreachBatch(lambda df, bid: _write_batch(df, table, bid, ["customer_id"]))
            .option("checkpointLocation", checkpoint))


def read_overdue_customers(spark: SparkSession, table: str, profiles: DataFrame, patience: float = PATIENCE) -> DataFrame:
    """Silences of more than ``patience`` times a customer's usual gap: ``customer_id, last_purchase, overdue_since, returned_on``.

    Judged as of the latest purchase day of anyone that has arrived, so a customer is reported without a row
    of their own, and a late row changes or ends what was reported. ``returned_on`` is null while the customer is
    away. Customers without a profile or without a positive ``frequency_weeks`` are not watched.
    """
    latest = (_read_changelog(spark, table, "customer_id string, days array<date>").groupBy("customer_id").agg(F.max_by("days", "batch_id").alias("days")))
    today = latest.agg(F.max(F.array_max("days")).alias("today"))
    weeks = F.col("frequency_weeks")
    limits = profiles.where((weeks > 0) & ~F.isnan(weeks) & (weeks != float("inf"))).select("customer_id", (patience * 7 * weeks).alias("limit"))
    visits = (latest.join(limits, "customer_id").crossJoin(F.broadcast(today)).withColumn("days", F.array_sort("days"))
              .select("customer_id", "limit", "today", "days", F.posexplode("days").alias("_i", "last_purchase"))
              .withColumn("returned_on", F.get("days", F.col("_i") + 1)))
    away = F.datediff(F.coalesce("returned_on", "today"), "last_purchase") > F.col("limit")
    return visits.where(away).select("customer_id", "last_purchase", F.date_add("last_purchase", (F.floor("limit") + 1).cast("int")).alias("overdue_since"), "returned_on")


FIGURES = "month date, known date, purchases bigint, revenue decimal(38,4)"


def restatement_stream(source: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Add up revenue by its month and the month in which it became known; each transaction counts once.

    The first arrival of a transaction counts, so files must come in the order of ``ingested_at``. State is one entry for
    each transaction, which also tells in which batch it was new.
    """
    rows = source.where(F.col("date").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount")).withColumn("_batch", F.current_timestamp())
    seen = rows.groupBy("transaction_id").agg(F.min(F.struct("ingested_at", "date", "amount")).alias("row"), F.min("_batch").alias("since"), F.max("_batch").alias("latest"))
    return (seen.writeStream.outputMode("update").foreachBatch(lambda df, bid: _add_known(df, table, bid)).option("checkpointLocation", checkpoint))


def _add_known(seen: DataFrame, table: str, batch_id: int) -> None:
    """Write the figures after a batch. A replayed batch starts from the same figures."""
    _figures_after(seen, table, batch_id).write.parquet(f"{table}-snapshots/{batch_id:012d}-{uuid.uuid4().hex}")


def _figures_after(seen: DataFrame, table: str, batch_id: int) -> DataFrame:
    """The figures before a batch and its new transactions, in one partition.

    Only the finished sums are brought together. Were they added up in the task that writes them, it would hold the
    memory of every partition's sums at once.
    """
    spark = seen.sparkSession
    month = F.trunc("row.date", "month")
    new = (seen.where("since = latest").groupBy(month.alias("month"), F.greatest(month, F.trunc("row.ingested_at", "month")).alias("known"))
           .agg(F.count("*").alias("purchases"), F.sum(F.col("row.amount").cast(MONEY)).cast("decimal(38,4)").alias("revenue")))
    figures = _figures(spark, table, batch_id).unionByName(new).groupBy("month", "known").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    return figures.repartition(1)


def _figures(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    newest, _ = _newest_snapshot(spark, table, before)
    return spark.read.schema(FIGURES).parquet(newest) if newest else spark.createDataFrame([], FIGURES)


def read_restatements(spark: SparkSession, table: str) -> DataFrame:
    """How each month's revenue grew by calendar month: what was added, the total known by its end, and its share of today's total in percent.

    Reads one small table, however many batches there were.
    """
    so_far = Window.partitionBy("month").orderBy("known")
    known, whole = F.sum("revenue").over(so_far).cast("double"), F.sum("revenue").over(Window.partitionBy("month")).cast("double")
    return _figures(spark, table).select("month", F.last_day("known").alias("known_at"), F.col("purchases").alias("added_purchases"), F.col("revenue").cast("double").alias("added_revenue"),
                                         known.alias("revenue"), F.when(whole != 0, known / whole * 100).alias("complete_percent"))
