"""Customers over time: laws on the sample tables, and small ledgers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecast, history
from ledgerlens.operators.cleaning import ledger_rows, usable_purchases
from ledgerlens.plans import history_jobs, value_jobs
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import read_ledger
from tests.conftest import data_root
from tests.ledgers import ledger

DAY = dt.date(2024, 6, 30)


def folder(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


def test_calendar():
    assert history.quarter_ends(dt.date(2022, 8, 1), 3) == [dt.date(2022, 9, 30), dt.date(2022, 12, 31), dt.date(2023, 3, 31)]
    assert history.years_later(dt.date(2024, 2, 28)) == history.years_later(dt.date(2024, 2, 29)) == dt.date(2025, 2, 28)
    assert history.years_later(dt.date(2025, 2, 28), -1) == dt.date(2024, 2, 29)


def test_no_customer_leaves_the_tiers(spark):
    moves = history_jobs.tier_migration(spark, folder()).collect()
    dates = sorted({r["quarter_end"] for r in moves})
    for before, after in zip(dates, dates[1:]):
        for tier in ("VIP", "High", "Medium", "Low"):
            there = [r for r in moves if r["quarter_end"] == before and r["to_tier"] == tier]
            gone_on = [r for r in moves if r["quarter_end"] == after and r["from_tier"] == tier]
            assert sum(r["customers"] for r in there) == sum(r["customers"] for r in gone_on)
            assert sum(r["clv_after"] for r in there) == pytest.approx(sum(r["clv_before"] for r in gone_on))
    assert all(r["from_tier"] is None and r["clv_before"] is None for r in moves if r["quarter_end"] == dates[0])


def test_cohorts_hold_all_customers_and_revenue(spark):
    rows = history_jobs.cohort_revenue(spark, folder()).collect()
    starts = [r for r in rows if r["month_number"] == 0]
    assert all(r["retention_percent"] == 100 for r in starts) and len(starts) == len({r["cohort"] for r in rows})
    assert sum(r["cohort_customers"] for r in starts) == value_jobs.annual_clv(spark, folder()).count()
    total = ledger_rows(read_ledger(spark, folder()), ("amount",)).agg(F.sum("amount")).first()[0]
    assert sum(r["revenue"] for r in rows) == pytest.approx(total)


def test_backtest_by_hand(spark):
    # "gone" never returns, "new" is first seen after the cut-off, and "back" has a refund in the year after it.
    past = ledger(spark, [("gone", "06-01", 100), ("back", "06-01", 300), ("back", "06-30", -50)], 2023)
    later = ledger(spark, [("back", "07-01", 500), ("back", "08-01", -100), ("new", "07-02", 900)], 2023).withColumn("transaction_id", F.concat(F.lit("later"), "transaction_id"))
    both = past.unionByName(later).unionByName(ledger(spark, [("gone", "06-30", 1)], 2025).withColumn("transaction_id", F.lit("after a year")))
    rows = ledger_rows(both, ("customer_id", "date", "amount"))
    got = {(r["profile"], r["tier"]): tuple(r)[2:] for r in history.backtest(usable_purchases(both), rows, dt.date(2023, 6, 30)).collect()}
    assert got == {
        ("horizon", "VIP"): (1, 3600.0, 400.0, 3200.0, 800.0), ("horizon", "Low"): (1, 1200.0, 0.0, 1200.0, None),
        # 125 in the mean, twice in a month: 29 days are 1.0 months.
        ("annual", "Low"): (1, 3000.0, 400.0, 2600.0, 650.0), ("annual", "VIP"): (1, 12000.0, 0.0, 12000.0, None),
    }


def test_forecast_beats_plainer_estimates(spark, scratch):
    forecasts = history_jobs.forecast_revenue(spark, folder("sf0.01"), out_dir=scratch)
    assert forecasts.where("forecast is null or isnan(forecast) or forecast = double('inf')").isEmpty()
    errors = {r["estimate"]: r for r in sinks.read_results(spark, f"{scratch}/errors").collect()}
    assert errors["forecast"]["root_mean_squared_error"] <= 0.9 * errors["mean of all"]["root_mean_squared_error"]
    assert errors["forecast"]["mean_absolute_error"] < errors["annual value"]["mean_absolute_error"]


def test_later_rows_do_not_change_a_forecast(spark):
    rows = ledger_rows(read_ledger(spark, folder()), ("customer_id", "date", "amount"))
    known = rows.where(F.col("date") <= F.lit(DAY))

    def made(table):
        weights = forecast.fit_forecast(table, dt.date(2023, 6, 30))
        return {r["customer_id"]: r["forecast"] for r in forecast.forecast_revenue(table, DAY, weights).collect()}

    assert made(rows) == pytest.approx(made(known), rel=1e-6, abs=1e-3)


def test_forecast_without_anyone_to_learn_from(spark):
    rows = ledger_rows(ledger(spark, [("a", "03-01", 70), ("b", "04-01", -5)], 2024), ("customer_id", "date", "amount"))
    weights = forecast.fit_forecast(rows, dt.date(2023, 6, 30))
    assert {tuple(r) for r in forecast.forecast_revenue(rows, DAY, weights).collect()} == {("a", 70.0), ("b", 0.0)}
