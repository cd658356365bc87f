"""Golden values of the two value profiles on small hand-computed inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import reports, value
from ledgerlens.operators.cleaning import ledger_rows
from tests.ledgers import SAMPLE, SMALL_LEDGER, ledger


def by_id(df, *cols):
    return {r["customer_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_sample_horizon_profile(spark):
    scored = value.score_horizon(ledger(spark, SAMPLE))
    assert by_id(scored, "clv", "tier", "customer_age_months") == {
        "11": (1800.00, "Low", 4.0), "12": (1440.00, "Low", 1.0), "13": (10800.00, "VIP", 0.0),
        "14": (2160.00, "Medium", 1.0),
    }
    assert reports.summary_card(scored).first()["most_common_tier"] == "Low"


def test_sample_horizon_thresholds_and_summary(spark):
    scored, n = value.score_horizon_counted(ledger(spark, SAMPLE))
    th = value.tier_thresholds(scored, "clv", n_rows=n).first()
    assert th["n"] == 4
    assert [th["q40"], th["q70"], th["q90"]] == pytest.approx([1872.0, 3024.0, 8208.0], abs=1e-6)
    s = reports.value_summary(scored, n_rows=n).first()
    assert (s["total_revenue"], s["avg_clv"], s["median_clv"]) == (1800.0, 4050.0, 1980.0)


def test_sample_annual_profile(spark):
    res = by_id(value.score_annual(ledger(spark, SAMPLE)), "clv_simple", "clv_with_trend", "clv_normalized",
                "clv_category")
    assert res == {
        "11": (1800.00, 1980.00, 0.34, "Low"), "12": (1440.00, 1584.00, 0.00, "Low"),
        "13": (108000.00, 118800.00, 100.00, "VIP"), "14": (2160.00, 2376.00, 0.68, "Medium"),
    }


def test_profiles_diverge_on_a_single_purchase(spark):
    df = ledger(spark, [("21", "03-01", 100), ("21", "05-01", 100), ("22", "04-04", 50)])
    assert by_id(value.score_horizon(df), "clv", "tier") == {"21": (1200.00, "VIP"), "22": (600.00, "Low")}
    assert by_id(value.score_annual(df), "clv_simple", "clv_category", "std_check", "lifetime_months") == {
        "21": (1200.00, "Low", 0.00, 2.0), "22": (6000.00, "VIP", None, 0.0)}


def test_totals_beyond_a_hundred_trillion(spark):
    df = ledger(spark, [("31", "01-01", 9e13), ("31", "02-01", 9e13), ("32", "01-01", 1)])
    scored = value.score_horizon(df)
    assert reports.value_summary(scored, n_rows=2).first()["total_revenue"] == 180000000000001.0


def test_small_ledger_annual(spark):
    res = by_id(value.score_annual(ledger(spark, SMALL_LEDGER)), "lifetime_months", "std_check", "clv_simple",
                "clv_with_trend", "clv_normalized", "clv_category")
    assert res == {
        "CUST_00001": (3.0, 1000.00, 60000.00, 66000.00, 100.00, "VIP"),
        "CUST_00002": (3.0, 212.13, 10800.00, 11880.00, 12.14, "Low"),
        "CUST_00003": (1.9, 707.11, 18947.37, 20842.11, 26.69, "Medium"),
        "CUST_00004": (3.0, 141.42, 4000.00, 4400.00, 0.00, "Low"),
        "CUST_00005": (0.0, None, 60000.00, 66000.00, 100.00, "VIP"),
    }


def test_small_ledger_reports(spark):
    df = ledger(spark, SMALL_LEDGER)
    rows = ledger_rows(df, ("customer_id", "segment", "date", "amount", "has_discount"))
    res = value.score_annual(df)
    dense = {r["month_end"].isoformat(): r["revenue"] for r in reports.monthly_revenue_dense(rows).collect()}
    assert dense == {"2023-01-31": 5900.0, "2023-02-28": 6500.0, "2023-03-31": 0.0, "2023-04-30": 9800.0}
    assert reports.monthly_revenue(rows).count() == 3
    seg = {r["segment"]: r["avg_clv"] for r in reports.segment_value(res).collect()}
    assert seg == pytest.approx({"premium": 60000.0, "occasional": 32000.0, "regular": 14873.685})
    assert reports.discount_rate(rows).first()["discount_rate_percent"] == pytest.approx(20.0)
    eff = {r["segment"]: (r["avg_with_discount"], r["avg_without_discount"])
           for r in reports.discount_effect(rows).collect()}
    assert eff == {"premium": (5000.0, 5000.0), "regular": (1200.0, 1500.0)}
    share = reports.pareto_share(res).first()
    assert share["top_n"] == 1
    assert share["share_percent"] == pytest.approx(15000 / 22200 * 100)
    assert reports.concentration_grade(reports.pareto_share(res)).first()["status"] == "INFO"


def test_single_customer_and_equal_values(spark):
    one = value.score_annual(ledger(spark, [("A", "01-01", 100), ("A", "03-01", 200)])).first()
    assert one["clv_category"] == "VIP" and one["clv_normalized"] == 50.0
    same = value.score_annual(ledger(spark, [("A", "01-01", 100), ("B", "01-01", 100)]))
    assert {r["clv_normalized"] for r in same.collect()} == {50.0}


def test_ties_share_a_tier(spark):
    vals = spark.createDataFrame([(str(i), v) for i, v in enumerate([10.0, 10.0, 10.0, 10.0, 20.0])],
                                 "customer_id string, clv double")
    tiers = sorted(r["tier"] for r in value.assign_tiers(vals, "clv", "tier").collect())
    assert tiers == ["High", "High", "High", "High", "VIP"]


def test_427_distinct_values_split(spark):
    vals = spark.createDataFrame([(str(i), float(i * 7 % 1000) + i / 1000) for i in range(427)],
                                 "customer_id string, clv double")
    counts = {r["tier"]: r["count"] for r in value.assign_tiers(vals, "clv", "tier").groupBy("tier").count().collect()}
    assert counts == {"Low": 171, "Medium": 128, "High": 85, "VIP": 43}


def test_day_span_counts_elapsed_days(spark):
    df = spark.createDataFrame([("x",)], "k string").select(
        F.to_timestamp_ntz(F.lit("2023-01-01 23:00:00")).alias("a"),
        F.to_timestamp_ntz(F.lit("2023-01-03 01:00:00")).alias("b"))
    r = df.select(value.whole_days(F.col("a"), F.col("b"), True).alias("d"),
                  value.tenure_months(value.whole_days(F.col("a"), F.col("b"), True)).alias("t")).first()
    assert (r["d"], r["t"]) == (1, 0.0)


def test_empty_ledger_fails(spark):
    df = ledger(spark, [("A", "01-01", -5), ("B", "01-02", 0)])
    with pytest.raises(ValueError):
        value.score_horizon(df)
