"""Data-quality jobs over the ledger, the annual profile and the uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality, reports, value
from ledgerlens.operators.cleaning import ledger_rows, tag_uploaded_rows
from ledgerlens.plans.report_jobs import annual, rows
from ledgerlens.sources.tables import read_ledger, read_raw_purchases


def check_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells in the stored ledger and in the annual results."""
    return quality.check_missing(read_ledger(spark, folder), annual(spark, folder)[0])


def check_negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Negative amounts among all stored ledger rows."""
    return quality.check_negative_amounts(read_ledger(spark, folder))


def check_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file, missing and unparsable dates."""
    return quality.check_dates(tag_uploaded_rows(read_raw_purchases(spark, folder)))


def check_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ledger customers against annual result rows."""
    return quality.check_customer_counts(read_ledger(spark, folder), annual(spark, folder)[0])


def check_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent of annual-value outliers (|z| > 3, population deviation)."""
    return quality.check_outliers(annual(spark, folder)[0])


def check_tier_order(spark: SparkSession, folder: str) -> DataFrame:
    """Mean annual value must fall strictly from VIP to Low."""
    return quality.check_tier_order(annual(spark, folder)[0])


def check_segment_order(spark: SparkSession, folder: str) -> DataFrame:
    """Mean annual value must fall strictly from premium through regular to occasional."""
    return quality.check_segment_order(annual(spark, folder)[0])


def check_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """December revenue against the mean month, given a year of months with sales."""
    return quality.check_seasonality(reports.monthly_revenue(rows(spark, folder, ("date", "amount"))))


def check_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Grade of the top fifth's revenue share."""
    res, n = annual(spark, folder)
    return reports.concentration_grade(reports.pareto_share(res, n_rows=n))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every check's status and figure on the ledger and annual results, one row per check."""
    ledger = read_ledger(spark, folder)
    led_rows = ledger_rows(ledger, ("customer_id", "segment", "date", "amount", "has_discount"))
    res, n = value.score_annual_counted(ledger_rows(ledger))
    res = value.customer_table(res, "annual_results")[0]
    return quality.quality_report(ledger, led_rows, res, n_rows=n)
