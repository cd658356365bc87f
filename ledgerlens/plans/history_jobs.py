"""Jobs that look at the ledger over time: tiers, cohorts, and projections against what followed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import forecast, history, lifetime
from ledgerlens.operators.cleaning import ledger_rows, usable_purchases
from ledgerlens.session import materialize, output_dir
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import read_ledger

COLUMNS = ("customer_id", "date", "amount")
QUARTERS = tuple(history.quarter_ends(dt.date(2022, 9, 30), 12))
CUTOFF = dt.date(2024, 6, 30)
LAST_MONTH = dt.date(2025, 6, 30)
HOUSE_ACCOUNT = "CUST_00000"


def tier_migration(spark: SparkSession, folder: str, dates: Sequence[dt.date] = QUARTERS) -> DataFrame:
    """How many customers moved between value tiers from one quarter end to the next, and their value before and after."""
    return history.tier_migration(ledger_rows(read_ledger(spark, folder), COLUMNS), list(dates))


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Retention and revenue of customers by the month of their first purchase."""
    return history.cohort_revenue(ledger_rows(read_ledger(spark, folder), COLUMNS))


def clv_backtest(spark: SparkSession, folder: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Both value formulas as of a past date, held against the revenue of the following year."""
    ledger = read_ledger(spark, folder)
    return history.backtest(usable_purchases(ledger), materialize(ledger_rows(ledger, COLUMNS), "backtest_rows"), cutoff)


def forecast_revenue(spark: SparkSession, folder: str, day: dt.date = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Each customer's forecast revenue for the year after ``day``, with what it came to.

    The model learns from the year before ``day``. Its errors, and those of two plainer estimates, are written as the
    newest table under ``<out_dir>/errors``, the forecasts as that under ``<out_dir>/forecasts``.
    """
    target, learned = output_dir(spark, "forecast_revenue", out_dir), history.years_later(day, -1)
    rows = materialize(ledger_rows(read_ledger(spark, folder), COLUMNS), "forecast_rows")
    forecasts = forecast.forecast_revenue(rows, day, forecast.fit_forecast(rows, learned))
    actual = history.revenue_between(rows, day, history.years_later(day))
    written = sinks.write_results(forecasts.join(actual, "customer_id", "left").fillna(0.0, ["actual"]), f"{target}/forecasts")
    sinks.write_results(forecast.forecast_errors(written, rows, learned, day, HOUSE_ACCOUNT), f"{target}/errors")
    return written


def probabilistic_clv(spark: SparkSession, folder: str, until: dt.date = LAST_MONTH) -> DataFrame:
    """How likely each customer is still active at ``until``, and what to expect of them in the year after it."""
    return lifetime.probabilistic_value(usable_purchases(read_ledger(spark, folder), COLUMNS), until)
