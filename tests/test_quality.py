"""Every status branch of the quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import quality, reports, value
from ledgerlens.operators.cleaning import ledger_rows
from tests.ledgers import SMALL_LEDGER, ledger


def results(spark, values, segments=None):
    rows = [(f"C{i}", v, (segments[i] if segments else None), "Low") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "customer_id string, clv_simple double, segment string, clv_category string")


def test_outlier_boundary(spark):
    ten = results(spark, [1000.0] + [100.0] * 10)
    assert quality.check_outliers(ten.coalesce(1)).first()["outliers"] == 1
    nine = results(spark, [1000.0] + [100.0] * 9)
    assert quality.check_outliers(nine.coalesce(1)).first()["outliers"] == 0
    assert reports.value_outliers(ten.coalesce(1)).first()["z"] > 3.16


def test_small_ledger_statuses(spark):
    df = ledger(spark, SMALL_LEDGER)
    res = value.score_annual(df)
    assert quality.check_tier_order(res).first()["status"] == "WARNING"          # High is empty
    assert quality.check_segment_order(res).first()["status"] == "WARNING"
    miss = {r["table_name"]: r["missing"] for r in quality.check_missing(df, res).collect()}
    assert miss["annual_clv"] == 1
    monthly = reports.monthly_revenue(ledger_rows(df))
    assert quality.check_seasonality(monthly).first()["status"] == "SKIPPED"
    assert quality.check_customer_counts(df, res).first()["status"] == "OK"


def test_order_checks_ok(spark):
    res = results(spark, [300.0, 200.0, 100.0], ["premium", "regular", "occasional"])
    assert quality.check_segment_order(res).first()["status"] == "OK"
    tiers = spark.createDataFrame([("a", 4.0, "VIP"), ("b", 3.0, "High"), ("c", 2.0, "Medium"), ("d", 1.0, "Low")],
                                  "customer_id string, clv_simple double, clv_category string")
    assert quality.check_tier_order(tiers).first()["status"] == "OK"


def test_seasonality_branches(spark):
    def monthly(revenues):
        return spark.createDataFrame([(dt.date(2023, m + 1, 1), r) for m, r in enumerate(revenues)],
                                     "month date, revenue double")
    assert quality.check_seasonality(monthly([1.0] * 11 + [5.0])).first()["status"] == "OK"
    assert quality.check_seasonality(monthly([5.0] * 11 + [1.0])).first()["status"] == "WARNING"
    no_dec = spark.createDataFrame([(dt.date(2022 + m // 11, m % 11 + 1, 1), 1.0) for m in range(12)],
                                   "month date, revenue double")
    assert quality.check_seasonality(no_dec).first()["status"] == "INFO"


def test_concentration_grades(spark):
    def grade(share):
        df = spark.createDataFrame([(share,)], "share_percent double")
        r = reports.concentration_grade(df).first()
        return r["grade"], r["status"]
    assert grade(70.0) == ("strong", "OK")
    assert grade(50.0) == ("moderate", "INFO")
    assert grade(49.9) == ("low", "WARNING")
    assert grade(None) == ("low", "WARNING")


def test_dates_check(spark):
    from ledgerlens.operators.cleaning import tag_uploaded_rows
    from tests.ledgers import raw_upload
    raw = raw_upload(spark, [("1", "2023-01-01", "1"), ("1", "  ", "1"), ("1", None, "1"), ("1", "31.01.2023", "1")])
    r = quality.check_dates(tag_uploaded_rows(raw)).first()
    assert (r["row_count"], r["missing"], r["unparsable"], r["status"]) == (4, 2, 1, "ERROR")


def test_histogram_edges(spark):
    vals = results(spark, [0.0, 2.0, 5.0, 10.0])
    counts = [r["customers"] for r in reports.value_histogram(vals, bins=5).orderBy("bin").collect()]
    assert counts == [1, 1, 1, 0, 1]
    flat = reports.value_histogram(results(spark, [3.0, 3.0]), bins=30).collect()
    assert [(r["bin"], r["bin_lo"], r["bin_hi"], r["customers"]) for r in flat] == [(1, 3.0, 3.0, 2)]


def test_pareto_below_five_customers(spark):
    r = reports.pareto_share(results(spark, [1.0, 2.0, 3.0, 4.0]).withColumn("total_revenue", F.col("clv_simple")))
    assert r.first()["top_revenue"] == 0.0 and r.first()["share_percent"] == 0.0
