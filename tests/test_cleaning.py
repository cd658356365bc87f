"""Ledger copies: one row per transaction, the first arrival, skew-proof."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import ledger_rows, once_per_transaction, usable_purchases
from ledgerlens.sources.tables import LEDGER_SCHEMA


def test_hot_copies_collapse_before_the_shuffle(spark):
    t0 = dt.datetime(2024, 1, 1, 8)
    rows = [("HOT", "A", "regular", dt.date(2024, 1, 1), 10.0, False, 0.0, t0 + dt.timedelta(minutes=i))
            for i in range(1, 3000)]
    # An earlier copy that lacks the segment, and ordinary purchases around it.
    rows.append(("HOT", "A", None, dt.date(2024, 1, 1), 10.0, False, 0.0, t0))
    rows += [(f"T{i}", "B", "premium", dt.date(2024, 1, 2), float(i), False, 0.0, t0) for i in range(50)]
    df = spark.createDataFrame(rows, LEDGER_SCHEMA).repartition(8)
    out = once_per_transaction(df, ("customer_id", "segment", "date", "amount"))
    got = {r["transaction_id"]: tuple(r) for r in out.collect()}
    assert len(got) == 51
    assert got["HOT"] == ("HOT", "A", None, dt.date(2024, 1, 1), 10.0)


def test_usable_filter_comes_first(spark):
    t0 = dt.datetime(2024, 1, 1, 8)
    rows = [("T1", "A", "regular", dt.date(2024, 1, 1), None, False, 0.0, t0),
            ("T1", "A", "regular", dt.date(2024, 1, 1), 25.0, False, 0.0, t0 + dt.timedelta(days=3)),
            ("T2", "A", "regular", dt.date(2024, 1, 2), -4.0, False, 0.0, t0)]
    df = spark.createDataFrame(rows, LEDGER_SCHEMA)
    assert [tuple(r) for r in usable_purchases(df).select("transaction_id", "amount").collect()] == [("T1", 25.0)]
    assert sorted(r["transaction_id"] for r in ledger_rows(df).collect()) == ["T1", "T2"]
    assert ledger_rows(df).filter(F.col("transaction_id") == "T1").first()["amount"] == 25.0
