"""Writers and readers: exports, manifests, localized export and fingerprints round-trip."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerlens.operators import drilldown, value
from ledgerlens.plans import ledger_jobs
from ledgerlens.sources import sinks
from tests.ledgers import SMALL_LEDGER, ledger


def test_analyst_export_round_trip(spark, scratch):
    df = ledger(spark, SMALL_LEDGER)
    out = os.path.join(scratch, "export")
    at = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
    stats = ledger_jobs.run_analyst_export(spark, df, out, {"seed": 42}, at).first()
    assert (stats["total_customers"], stats["total_transactions"], stats["total_revenue"]) == (5, 10, 22200.0)
    assert stats["clv_category_distribution"] == {"VIP": 2, "Medium": 1, "Low": 2}
    tx, res = sinks.read_exported(spark, out)
    assert [r["date"] for r in tx.collect()] == sorted(r["date"] for r in tx.collect())
    assert [r["customer_id"] for r in res.collect()] == ["CUST_00001", "CUST_00005", "CUST_00003", "CUST_00002",
                                                         "CUST_00004"]
    want = value.score_annual(df)
    assert sorted(map(tuple, res.collect())) == sorted(map(tuple, want.collect()))
    man = sinks.read_manifest(spark, out).first()
    assert man["generated_at"].startswith("2024-05-01T12:00") and man["total_customers"] == 5
    # A rerun replaces the earlier output: readers see the newest run.
    later = at + dt.timedelta(hours=1)
    ledger_jobs.run_analyst_export(spark, df.filter(F.col("customer_id") != "CUST_00005"), out, {}, later)
    assert sinks.read_exported(spark, out)[1].count() == 4
    assert sinks.read_manifest(spark, out).first()["generated_at"].startswith("2024-05-01T13:00")


def test_stopped_run_is_passed_over(spark, scratch):
    df, out = ledger(spark, SMALL_LEDGER), os.path.join(scratch, "export")
    ledger_jobs.run_analyst_export(spark, df, out, {}, dt.datetime(2024, 5, 1))
    os.makedirs(sinks.run_folder(out, dt.datetime(2024, 5, 2)) + "/transactions")
    assert sinks.read_exported(spark, out)[1].count() == 5


def test_localized_export_folder(spark, scratch):
    res = value.score_annual(ledger(spark, SMALL_LEDGER))
    at = dt.datetime(2024, 5, 1, 13, 14, 15)
    path = sinks.export_localized(drilldown.localized(res), scratch, at)
    assert path.endswith("clv_export_20240501_131415")
    back = spark.read.option("header", True).csv(path)
    got = {r["customer_id"]: (r["segment"], r["clv_category"]) for r in back.collect()}
    assert got["00001"] == ("Премиум", "VIP") and got["00002"] == ("Постоянный", "Низкий")


def test_table_fingerprint(spark):
    df = ledger(spark, SMALL_LEDGER)
    a = sinks.table_fingerprint(df, horizon_months=12).first()
    b = sinks.table_fingerprint(df.orderBy(F.col("amount").desc()).repartition(3), horizon_months=12).first()
    c = sinks.table_fingerprint(df, horizon_months=24).first()
    d = sinks.table_fingerprint(df.withColumn("segment", F.when(F.col("segment") == "premium", None)
                                              .otherwise(F.col("segment"))), horizon_months=12).first()
    assert a == b
    assert a["fingerprint"] != c["fingerprint"] and a["fingerprint"] != d["fingerprint"]
    assert json.loads(json.dumps(a.asDict()))["row_count"] == 10
