"""Customers over time: their value as of past dates, cohorts, and projections held against what followed.

All take ledger rows of which each transaction's copy is already chosen, and only then cut them by date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import MONEY, money_sum, total_sum
from ledgerlens.operators.value import assign_tiers, customer_table, horizon_value, purchase_metrics, with_annual_value

YEAR_MONTHS = 12


def quarter_ends(first: dt.date, quarters: int) -> list[dt.date]:
    """The last days of ``quarters`` calendar quarters from that of ``first`` on."""
    start = first.year * 4 + (first.month - 1) // 3 + 1
    return [dt.date(q // 4, q % 4 * 3 + 1, 1) - dt.timedelta(days=1) for q in range(start, start + quarters)]


def value_as_of(rows: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """``customer_id, as_of, place, clv_simple`` for each of the ascending ``dates`` and all customers with a row up to it.

    The ledger is aggregated once, by customer and the first date that a row counts for. Figures as of a
    date add up those of the dates before, at most ``len(dates)`` rows a customer.
    """
    day = F.array(*map(F.lit, dates))
    place = F.size(F.filter(day, lambda d: d < F.col("date")))
    parts = (rows.where(F.col("date") <= F.lit(dates[-1])).groupBy("customer_id", place.alias("place"))
             .agg(F.sum(F.col("amount").cast(MONEY)).alias("_sum"), F.count("amount").alias("frequency"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    known = parts.groupBy("customer_id").agg(F.min("place").alias("_from")).select("customer_id", F.explode(F.sequence("_from", F.lit(len(dates) - 1))).alias("place"))
    so_far = Window.partitionBy("customer_id").orderBy("place")
    totals = known.join(parts, ["customer_id", "place"], "left").select(
        "customer_id", "place", F.sum("_sum").over(so_far).cast("double").alias("_sum"), F.sum("frequency").over(so_far).alias("frequency"),
        F.min("first_date").over(so_far).alias("first_date"), F.max("last_date").over(so_far).alias("last_date"))
    return with_annual_value(totals).select("customer_id", F.get(day, F.col("place")).alias("as_of"), "place", "clv_simple")


def tier_migration(rows: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Customers and their annual value by tier at each date and at the date before.

    ``from_tier`` and ``clv_before`` are null for customers without a row up to the date before, and at the first date.
    """
    values, n = customer_table(value_as_of(rows, dates), "values_as_of")
    tiers = assign_tiers(values, "clv_simple", "to_tier", group_by=["as_of"], n_rows=n)
    before = Window.partitionBy("customer_id").orderBy("place")
    moves = tiers.withColumn("from_tier", F.lag("to_tier").over(before)).withColumn("_before", F.lag("clv_simple").over(before))
    return moves.groupBy(F.col("as_of").alias("quarter_end"), "from_tier", "to_tier").agg(
        F.count("*").alias("customers"), total_sum(F.col("_before")).alias("clv_before"), total_sum(F.col("clv_simple")).alias("clv_after"))


def cohort_revenue(rows: DataFrame) -> DataFrame:
    """Active customers and revenue of each cohort (month of the first row) by months since then; empty months are absent."""
    months = (rows.groupBy("customer_id", F.trunc("date", "month").alias("month")).agg(F.sum(F.col("amount").cast(MONEY)).alias("_revenue"))
              .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id"))))
    number = (F.year("month") - F.year("cohort")) * YEAR_MONTHS + F.month("month") - F.month("cohort")
    by_month = months.groupBy("cohort", number.alias("month_number")).agg(F.count("*").alias("active_customers"), F.sum("_revenue").alias("_revenue"))
    # A few years of months in each cohort; all its customers are active in the first.
    so_far = Window.partitionBy("cohort").orderBy("month_number")
    customers, total = F.first("active_customers").over(so_far), F.sum("_revenue").over(so_far).cast("double")
    return by_month.select("cohort", F.col("month_number").cast("int"), customers.alias("cohort_customers"), "active_customers",
                           (F.col("active_customers") / customers * 100).alias("retention_percent"), F.col("_revenue").cast("double").alias("revenue"),
                           total.alias("cumulative_revenue"), (total / customers).alias("revenue_per_customer"))


def revenue_between(rows: DataFrame, after: dt.date, until: dt.date) -> DataFrame:
    """``customer_id, actual``: revenue dated after ``after`` up to ``until``; customers without rows are absent."""
    return rows.where((F.col("date") > F.lit(after)) & (F.col("date") <= F.lit(until))).groupBy("customer_id").agg(money_sum(F.col("amount")).alias("actual"))


def years_later(day: dt.date, years: int = 1) -> dt.date:
    """The same day ``years`` on, or back; month ends stay month ends."""
    after = day + dt.timedelta(days=1)
    if (after.month, after.day) == (2, 29):
        after += dt.timedelta(days=1)
    return after.replace(year=after.year + years) - dt.timedelta(days=1)


def backtest(purchases: DataFrame, rows: DataFrame, cutoff: dt.date) -> DataFrame:
    """Both value formulas as of ``cutoff`` against the revenue of the year after it, by profile and tier.

    ``purchases`` are usable purchases (horizon profile), ``rows`` all ledger rows (annual profile and actual revenue).
    ``bias_percent`` is null where no revenue followed. Customers first seen after the cut-off don't count.
    """
    past = purchase_metrics(purchases.where(F.col("date") <= F.lit(cutoff)), ["customer_id"])
    horizon, n = customer_table(past.select("customer_id", horizon_value(F.col("avg_check"), F.col("frequency_per_month"), YEAR_MONTHS).alias("projected")), "past_horizon")
    annual, m = customer_table(value_as_of(rows, [cutoff]).select("customer_id", F.col("clv_simple").alias("projected")), "past_annual")
    scored = (assign_tiers(horizon, "projected", "tier", n_rows=n).withColumn("profile", F.lit("horizon"))
              .unionByName(assign_tiers(annual, "projected", "tier", n_rows=m).withColumn("profile", F.lit("annual"))))
    held = scored.join(revenue_between(rows, cutoff, years_later(cutoff)), "customer_id", "left").fillna(0.0, ["actual"])

    def mean(col: Column) -> Column:
        return total_sum(col) / F.count("*")

    projected, actual = F.col("mean_projected"), F.col("mean_actual")
    return (held.groupBy("profile", "tier").agg(F.count("*").alias("customers"), mean(F.col("projected")).alias("mean_projected"), mean(F.col("actual")).alias("mean_actual"),
                                                mean(F.abs(F.col("projected") - F.col("actual"))).alias("mean_absolute_error"))
            .withColumn("bias_percent", F.when(actual != 0, (projected - actual) / actual * 100)))
