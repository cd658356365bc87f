"""Scenarios on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import scenarios

ROWS = "transaction_id string, date date, amount double"


def test_seasonal_amounts(spark):
    days = {"2024-12-01": 250.0, "2024-11-19": 100.0, "2024-11-20": 300.0, "2024-07-31": 70.0, "2024-08-01": 70.0, "2024-09-01": 100.0}
    rows = spark.createDataFrame([(day, dt.date.fromisoformat(day), 100.0) for day in days], ROWS)
    found = {r["transaction_id"]: r["scenario_amount"] for r in scenarios.apply_seasonality(rows).collect()}
    assert found == pytest.approx(days)


def test_promotion_for_all_or_none(spark):
    rows = spark.createDataFrame([("T1", None, 200.0), ("T2", None, None)], ROWS)
    # A mean rate of half the least rate leaves 5% as the only rate.
    everyone = {r["transaction_id"]: r for r in scenarios.apply_promotion(rows, p=1.0, avg=0.025).collect()}
    assert everyone["T1"]["scenario_amount"] == pytest.approx(190.0) and everyone["T1"]["discount_percent"] == 5.0
    assert everyone["T2"]["has_discount"] and everyone["T2"]["scenario_amount"] is None
    nobody = scenarios.apply_promotion(rows, p=0.0).first()
    assert (nobody["has_discount"], nobody["discount_rate"], nobody["scenario_amount"]) == (False, 0.0, 200.0)


def test_noise_stays_in_its_range_and_repeats(spark):
    rows = spark.createDataFrame([(f"T{i}", None, 1000.0) for i in range(200)], ROWS)
    found = sorted((r["transaction_id"], r["scenario_amount"]) for r in scenarios.perturb_amounts(rows).collect())
    assert all(900 <= amount <= 1100 for _, amount in found) and len(set(found)) == 200
    assert found == sorted((r["transaction_id"], r["scenario_amount"]) for r in scenarios.perturb_amounts(rows.repartition(7)).collect())
    assert scenarios.perturb_amounts(rows, noise=0.0).first()["scenario_amount"] == 1000.0


def test_cohorts_follow_relative_shares(spark):
    customers = spark.createDataFrame([(f"CUST_{i:05d}",) for i in range(2000)], "customer_id string")
    settings = spark.createDataFrame([("occasional", 3.0), ("premium", 0.0), ("regular", 1.0)], "segment string, share double")
    drawn = {r["cohort"]: r["count"] for r in scenarios.assign_cohorts(customers, settings).groupBy("cohort").count().collect()}
    assert set(drawn) == {"regular", "occasional"} and 400 < drawn["regular"] < 600


def test_churn_dates_within_the_lifetime(spark):
    start = dt.date(2024, 1, 1)
    profiles = spark.createDataFrame([(f"C{i}", segment, start) for i in range(100) for segment in ("regular", "premium", "partner")],
                                     "customer_id string, segment string, first_purchase_date date")
    settings = spark.createDataFrame([("regular", 1), ("premium", 0)], "segment string, lifetime_months int")
    found = scenarios.project_churn_dates(profiles, settings, end="2024-01-26").collect()
    assert len(found) == 200  # a segment without settings has no dates
    assert {r["days"] for r in found if r["segment"] == "regular"} == set(range(21, 31))
    assert {r["projected_churn_date"] for r in found if r["segment"] == "premium"} == {start}
    assert max(r["projected_churn_date"] for r in found) == dt.date(2024, 1, 26)
