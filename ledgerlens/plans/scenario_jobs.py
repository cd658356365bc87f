"""What-if jobs over the ledger and the customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import scenarios, segments, value
from ledgerlens.operators.cleaning import ledger_rows, usable_purchases
from ledgerlens.session import output_dir
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import read_ledger, read_profiles, read_segment_settings


def _rows(spark: SparkSession, folder: str, columns=("customer_id", "date", "amount")) -> DataFrame:
    return ledger_rows(read_ledger(spark, folder), columns)


def apply_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger amounts scaled by their seasonal factor."""
    return scenarios.apply_seasonality(_rows(spark, folder)).select(
        "transaction_id", "customer_id", "date", "amount", "factor", "scenario_amount")


def apply_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable random 30% of purchases discounted."""
    return scenarios.apply_promotion(_rows(spark, folder, ("amount",))).select(
        "transaction_id", "amount", "has_discount", "discount_rate", "discount_percent", "scenario_amount")


def perturb_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger amounts moved by a repeatable factor within 10%."""
    return scenarios.perturb_amounts(_rows(spark, folder, ("amount",))).select(
        "transaction_id", "amount", "factor", "scenario_amount")


def assign_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Every profiled customer drawn into a segment with the configured shares."""
    return scenarios.assign_cohorts(read_profiles(spark, folder), read_segment_settings(spark, folder))


def project_churn_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Projected churn date of each profiled customer from the segment lifetime."""
    return scenarios.project_churn_dates(read_profiles(spark, folder), read_segment_settings(spark, folder))


def scenario_clv_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Annual value and tier before and after seasonality, promotion and noise together."""
    base_rows = _rows(spark, folder, ("customer_id", "segment", "date", "amount"))
    baseline = value.score_annual_rows(base_rows)
    scenario = value.score_annual_rows(scenarios.combined_scenario_amount(base_rows))
    b = baseline.select("customer_id", F.col("clv_simple").alias("baseline_clv"),
                        F.col("clv_category").alias("baseline_tier"))
    s = scenario.select("customer_id", F.col("clv_simple").alias("scenario_clv"),
                        F.col("clv_category").alias("scenario_tier"))
    return b.join(s, "customer_id", "left")


def behaviour_segments(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each customer's segment as found from buying behaviour, whatever segment the ledger names.

    The settings that scenarios need of each segment are written as the newest table under ``<out_dir>/settings``,
    the customers as that under ``<out_dir>/customers``.
    """
    target = output_dir(spark, "behaviour_segments", out_dir)
    customers = sinks.write_results(segments.behaviour_segments(usable_purchases(read_ledger(spark, folder))), f"{target}/customers")
    sinks.write_results(segments.segment_settings(customers), f"{target}/settings")
    return customers.select("customer_id", "avg_check", "weeks_between", "group_number")
