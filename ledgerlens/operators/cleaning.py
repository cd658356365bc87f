"""Cleaning: which ledger rows count, and how uploaded text becomes typed purchases.

Ledger copies: a transaction may be delivered more than once (exact copies, or
re-deliveries that differ only in ``ingested_at``). Every ledger operator first keeps
the rows it may use, then one row per transaction_id. That shuffles on the transaction
(unique apart from copies, which are collapsed before the shuffle), so a customer holding
a third of all rows does not land in one task; grouping by customer comes after, with a
map-side partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import client_number, strict_amount, strict_timestamp

LEDGER_ROW_COLUMNS = ("transaction_id", "customer_id", "segment", "date", "amount")


def _has_amount():
    return F.col("amount").isNotNull() & ~F.isnan("amount")


def once_per_transaction(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep one row per transaction_id - its first arrival - projected to ``columns``.

    Copies normally carry equal values; when a re-delivery differs (say, a missing
    amount), the earliest ``ingested_at`` wins, as in the merged ledger.

    One aggregate over one shuffle: copies collapse inside every input split first, so even a
    transaction repeated across a third of the ledger sends at most one row per split.
    Copies of one arrival time that differ are settled by their values.
    """
    cols = [c for c in dict.fromkeys(columns) if c != "transaction_id"]
    first = F.min(F.struct("ingested_at", *[F.col(c).alias(f"_{c}") for c in cols]))
    return (rows.groupBy("transaction_id").agg(first.alias("_first"))
                .select("transaction_id", *[F.col("_first")[f"_{c}"].alias(c) for c in cols]))


def ledger_rows(ledger: DataFrame, columns: Sequence[str] = LEDGER_ROW_COLUMNS) -> DataFrame:
    """Ledger rows with a date and an amount, each transaction once.

    Zero and negative amounts stay: the batch profile counts refunds.
    """
    return once_per_transaction(ledger.filter(F.col("date").isNotNull() & _has_amount()), columns)


def usable_filter(ledger: DataFrame) -> DataFrame:
    """Ledger rows with a date and a positive amount, copies not yet removed."""
    return ledger.filter(F.col("date").isNotNull() & _has_amount() & (F.col("amount") > F.lit(0.0)))


def usable_purchases(ledger: DataFrame, columns: Sequence[str] = ("transaction_id", "customer_id", "date", "amount")) -> DataFrame:
    """Ledger rows with a date and a positive amount, each transaction once."""
    return once_per_transaction(usable_filter(ledger), columns)


def dated_ledger_rows(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ledger rows with a date (amount may be missing), each transaction once."""
    return once_per_transaction(ledger.filter(F.col("date").isNotNull()), columns)


def tag_uploaded_rows(raw: DataFrame) -> DataFrame:
    """Add ``ts``, ``amount_value``, ``client_number`` and ``reason`` to uploaded rows.

    ``reason`` is ``bad_date`` when the date test fails, else ``bad_amount`` when the
    amount test fails, else NULL (the row is kept).
    """
    ts = strict_timestamp(F.col("date"))
    amount = strict_amount(F.col("amount"))
    return (raw.withColumn("ts", ts)
               .withColumn("amount_value", amount)
               .withColumn("client_number", client_number(F.col("client_id")))
               .withColumn("reason",
                           F.when(F.col("ts").isNull(), F.lit("bad_date"))
                            .when(F.col("amount_value").isNull() | (F.col("amount_value") <= F.lit(0)),
                                  F.lit("bad_amount"))))


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Typed purchases from uploaded rows: rows passing the date and amount tests, repeats kept.

    Columns: upload_id, client_number, ts (local timestamp), amount (decimal(18,4)).
    """
    return (tag_uploaded_rows(raw)
            .filter(F.col("reason").isNull())
            .select("upload_id", "client_number", "ts", F.col("amount_value").alias("amount")))


def purchase_rejects(raw: DataFrame) -> DataFrame:
    """Every uploaded row that cleaning drops, unchanged, with the reason."""
    return (tag_uploaded_rows(raw)
            .filter(F.col("reason").isNotNull())
            .select("upload_id", "client_id", "date", "amount", "reason"))
