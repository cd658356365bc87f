"""Report jobs over the annual profile and the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import reports, value
from ledgerlens.operators.cleaning import ledger_rows
from ledgerlens.sources.tables import read_ledger


def annual(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The annual profile of the ledger in ``folder`` and its number of customers."""
    ledger = read_ledger(spark, folder)
    return value.score_annual_counted(ledger_rows(ledger))


def rows(spark: SparkSession, folder: str, columns=("customer_id", "segment", "date", "amount")) -> DataFrame:
    """Ledger rows with a date and an amount, each transaction once."""
    return ledger_rows(read_ledger(spark, folder), columns)


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and percent per tier in chart order VIP, High, Medium, Low."""
    return reports.tier_distribution(annual(spark, folder)[0])


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and percent per segment, ranked by size."""
    return reports.segment_distribution(annual(spark, folder)[0])


def segment_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean annual value, customers and percent per segment, ranked by mean value."""
    return reports.segment_value(annual(spark, folder)[0])


def tier_value(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, percent and mean annual value per non-empty tier."""
    return reports.tier_value(annual(spark, folder)[0])


def segment_revenue_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: annual value mean and median, customers and revenue, to two places."""
    res, n = annual(spark, folder)
    return reports.segment_revenue_stats(res, n_rows=n)


def segment_range_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: annual value mean, median, min and max in whole units, and customers."""
    res, n = annual(spark, folder)
    return reports.segment_range_stats(res, n_rows=n)


def segment_tier_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, mean annual value and revenue per (segment, tier) cell."""
    return reports.segment_tier_matrix(annual(spark, folder)[0])


def clv_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Annual value distribution in 30 equal-width bins."""
    return reports.value_histogram(annual(spark, folder)[0], "clv_simple", 30)


def clv_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest annual value, ranked."""
    top = reports.top_by_value(annual(spark, folder)[0], "clv_simple", "customer_id", 10)
    return top.select(F.col("rank").cast("int"), "customer_id", "segment", "clv_simple")


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue over customers by revenue, for the concentration curve."""
    res, n = annual(spark, folder)
    return reports.cumulative_revenue(res, n_rows=n)


def pareto_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of revenue from the top fifth of customers by revenue."""
    res, n = annual(spark, folder)
    return reports.pareto_share(res, n_rows=n)


def clv_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose annual value is more than three population deviations from the mean."""
    out = reports.value_outliers(annual(spark, folder)[0])
    return out.select("customer_id", "segment", "clv_simple", "clv_category", "z")


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger revenue per month with sales, with Russian labels."""
    return reports.monthly_revenue(rows(spark, folder, ("date", "amount")))


def monthly_revenue_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free monthly revenue by month end."""
    return reports.monthly_revenue_dense(rows(spark, folder, ("date", "amount")))


def customer_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's spend per month with purchases."""
    return reports.customer_monthly_spend(rows(spark, folder, ("customer_id", "date", "amount")))


def monthly_revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, purchases and buyers per month and segment."""
    return reports.monthly_revenue_by_segment(rows(spark, folder))


def data_period(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase date and months with sales."""
    return reports.data_period(rows(spark, folder, ("date",)))


def discount_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of ledger purchases with a discount."""
    return reports.discount_rate(rows(spark, folder, ("has_discount",)))


def discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Mean purchase with and without a discount per segment."""
    return reports.discount_effect(rows(spark, folder, ("segment", "amount", "has_discount")))


def static_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """The static value report as one long table of ``(section, item, position, value, label)``.

    Sections: value distribution (30 bins), tiers, segment values, top 10, monthly trend
    (gap-free) and revenue concentration (share of the top fifth and the curve's deciles).
    """
    ledger = read_ledger(spark, folder)
    res, n = value.score_annual_counted(ledger_rows(ledger))
    res = value.customer_table(res, "annual_results")[0]
    led_rows = ledger_rows(ledger, ("date", "amount"))

    def part(df: DataFrame, section: str, item, position, val, label=None) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         position.cast("long").alias("position"), val.cast("double").alias("value"),
                         (label if label is not None else F.lit(None)).cast("string").alias("label"))

    hist = reports.value_histogram(res, "clv_simple", 30)
    tiers = reports.tier_distribution(res, "clv_category")
    segs = reports.segment_value(res)
    top = reports.top_by_value(res, "clv_simple", "customer_id", 10)
    trend = reports.monthly_revenue_dense(led_rows)
    share = reports.pareto_share(res, n_rows=n)
    stats = res.agg(F.avg("clv_simple").alias("mean"))
    med = reports.exact_quantiles(res, "clv_simple", {"median": 0.5}, midpoint=True, n_rows=n)
    parts = [
        part(hist, "distribution", F.col("bin"), F.col("bin"), F.col("customers"),
             F.concat_ws("..", F.col("bin_lo").cast("string"), F.col("bin_hi").cast("string"))),
        part(stats, "distribution_mean", F.lit("mean"), F.lit(0), F.col("mean")),
        part(med, "distribution_median", F.lit("median"), F.lit(0), F.col("median")),
        part(tiers, "tiers", F.col("tier"), F.col("position"), F.col("customers"), F.col("percent").cast("string")),
        part(segs, "segment_value", F.col("segment"), F.col("rank"), F.col("avg_clv"), F.col("customers").cast("string")),
        part(top, "top10", F.col("customer_id"), F.col("rank"), F.col("clv_simple"), F.col("segment")),
        part(trend, "monthly_trend", F.col("month_end"), F.lit(None), F.col("revenue")),
        part(share, "concentration", F.lit("top_fifth_share_percent"), F.lit(0), F.col("share_percent")),
    ]
    return reduce(DataFrame.unionByName, parts)
