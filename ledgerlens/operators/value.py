"""Customer value: metrics, the two value profiles, and value tiers.

Two profiles are kept because both are in use and they disagree:

* the *horizon* profile projects ``avg_check x purchases per month x horizon`` and
  treats a zero tenure as one month of purchases;
* the *annual* profile rounds revenue and mean purchase first, divides by
  ``max(tenure, 0.1)`` and always projects 12 months, so a single purchase of 500 is
  worth 60,000 here and 6,000 in the horizon profile.

Tiers compare each value with the 0.4, 0.7 and 0.9 quantiles of all values, so equal
values always share a tier (unlike ``ntile``, which splits ties).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import money_sum, round_half_even
from ledgerlens.operators.cleaning import ledger_rows, usable_purchases
from ledgerlens.operators.ranking import exact_quantiles
from ledgerlens.session import materialize

DAYS_PER_MONTH = 30.44
TIER_QUANTILES = {"q40": 0.4, "q70": 0.7, "q90": 0.9}
TIERS = ("VIP", "High", "Medium", "Low")
DEFAULT_HORIZON = 12
ANNUAL_MONTHS = 12
MIN_TENURE = 0.1
TREND_UPLIFT = 1.1


def tenure_months(days: Column) -> Column:
    """Whole days between first and last purchase over 30.44, to one decimal."""
    return round_half_even(days.cast("double") / F.lit(DAYS_PER_MONTH), 1)


def whole_days(first: Column, last: Column, timestamps: bool) -> Column:
    """Elapsed whole days: calendar days for dates, 24-hour periods for timestamps."""
    if timestamps:
        return F.timestamp_diff("DAY", first, last)
    return F.datediff(last, first)


def purchase_metrics(tx: DataFrame, keys: Sequence[str], ts: str = "date", amount: str = "amount",
                     timestamps: bool = False) -> DataFrame:
    """Per customer: total_revenue, purchase_count, avg_check, first/last date and tenure.

    Nothing is rounded except the tenure; ``frequency_per_month`` is purchases per month
    of tenure, or the purchase count when the tenure rounds to 0.
    """
    m = tx.groupBy(*keys).agg(
        money_sum(F.col(amount)).alias("total_revenue"),
        F.count(F.col(amount)).alias("purchase_count"),
        F.min(ts).alias("first_date"),
        F.max(ts).alias("last_date"),
    )
    age = tenure_months(whole_days(F.col("first_date"), F.col("last_date"), timestamps))
    return (m.withColumn("avg_check", F.col("total_revenue") / F.col("purchase_count"))
             .withColumn("customer_age_months", age)
             .withColumn("frequency_per_month",
                         F.when(F.col("customer_age_months") > 0,
                                F.col("purchase_count") / F.col("customer_age_months"))
                          .otherwise(F.col("purchase_count").cast("double"))))


def horizon_value(avg_check: Column, frequency_per_month: Column, horizon: Column | int) -> Column:
    """``(avg_check x frequency_per_month) x horizon`` to two decimals."""
    h = horizon if isinstance(horizon, Column) else F.lit(horizon)
    return round_half_even(avg_check * frequency_per_month * h.cast("double"), 2)


def tier_thresholds(values: DataFrame, value: str, *, group_by: Sequence[str] = (),
                    n_rows: int | None = None) -> DataFrame:
    """Exact 0.4, 0.7 and 0.9 quantiles of ``value`` (per group): columns n, q40, q70, q90."""
    return exact_quantiles(values, value, TIER_QUANTILES, group_by=group_by, n_rows=n_rows)


def tier_of(value: Column, q40: Column, q70: Column, q90: Column) -> Column:
    """VIP at or above q90, High at q70, Medium at q40, else Low."""
    return (F.when(value >= q90, F.lit("VIP"))
             .when(value >= q70, F.lit("High"))
             .when(value >= q40, F.lit("Medium"))
             .otherwise(F.lit("Low")))


def assign_tiers(values: DataFrame, value: str, tier_col: str, *, group_by: Sequence[str] = (),
                 n_rows: int | None = None) -> DataFrame:
    """Add ``tier_col`` from the quantiles of ``value`` over all rows (or per group).

    The global thresholds are one row and join as a broadcast; per-group thresholds join
    on the group key (one row per group).
    """
    th = tier_thresholds(values, value, group_by=group_by, n_rows=n_rows).drop("n")
    if group_by:
        joined = values.join(th, list(group_by), "left")
    else:
        joined = values.crossJoin(F.broadcast(th))
    return (joined.withColumn(tier_col, tier_of(F.col(value), F.col("q40"), F.col("q70"), F.col("q90")))
                  .drop("q40", "q70", "q90"))


def customer_table(metrics: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write a customer-level table once and count it exactly.

    Every later pass (counts, range edges, quantiles, the final plan) reads the written
    table instead of re-aggregating the ledger, and a lost executor re-reads it too.
    """
    written = materialize(metrics, name)
    return written, written.count()


# ---------------------------------------------------------------------------
# Horizon profile


def horizon_metrics(ledger: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Per-customer metrics and unrounded-input horizon value of the usable ledger rows."""
    tx = usable_purchases(ledger)
    m = purchase_metrics(tx, ["customer_id"])
    return m.withColumn("clv", horizon_value(F.col("avg_check"), F.col("frequency_per_month"), horizon))


HORIZON_COLUMNS = ["customer_id", "clv", "total_revenue", "purchase_count", "avg_check", "tier",
                   "customer_age_months", "frequency_per_month"]


def score_horizon(ledger: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Each ledger customer's projected value over ``horizon`` months and value tier.

    Usable rows have a date and a positive amount; copies of a transaction count once.
    The customer table is written once, then tiered against its own quantiles.
    Raises ``ValueError`` when no usable row remains.
    """
    return score_horizon_counted(ledger, horizon)[0]


def score_horizon_counted(ledger: DataFrame, horizon: int = DEFAULT_HORIZON) -> tuple[DataFrame, int]:
    """``score_horizon`` and its number of customers."""
    if not 1 <= horizon <= 60:
        raise ValueError(f"horizon must be 1 to 60 months, got {horizon}")
    m, n = customer_table(horizon_metrics(ledger, horizon), "horizon_metrics")
    if n == 0:
        raise ValueError("no usable purchase rows remain after cleaning")
    return assign_tiers(m, "clv", "tier", n_rows=n).select(*HORIZON_COLUMNS), n


# ---------------------------------------------------------------------------
# Annual profile


ANNUAL_COLUMNS = ["customer_id", "total_revenue", "avg_check", "frequency", "std_check", "segment",
                  "first_date", "last_date", "lifetime_months", "clv_simple", "clv_with_trend",
                  "clv_normalized", "clv_category"]


def annual_metrics(rows: DataFrame) -> DataFrame:
    """Per-customer annual figures before normalization and tiers.

    ``rows`` are ledger rows (transaction_id, customer_id, segment, date, amount), each
    transaction once. The segment is that of the customer's earliest row with a segment.
    """
    seg_order = F.when(F.col("segment").isNotNull(), F.struct("date", "transaction_id"))
    m = rows.groupBy("customer_id").agg(
        money_sum(F.col("amount")).alias("_sum"),
        F.count("amount").alias("frequency"),
        F.stddev_samp("amount").alias("_std"),
        F.min_by("segment", seg_order).alias("segment"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return with_annual_value(m).withColumn("std_check", round_half_even(F.col("_std"), 2)).drop("_sum", "_std")


def with_annual_value(m: DataFrame) -> DataFrame:
    """Add revenue, mean purchase, lifetime and both annual values from ``_sum, frequency, first_date, last_date``."""
    lifetime = tenure_months(F.datediff(F.col("last_date"), F.col("first_date")))
    span = F.greatest(F.col("lifetime_months"), F.lit(MIN_TENURE))
    return (m.withColumn("total_revenue", round_half_even(F.col("_sum"), 2))
             .withColumn("avg_check", round_half_even(F.col("_sum") / F.col("frequency"), 2))
             .withColumn("lifetime_months", lifetime)
             .withColumn("clv_simple",
                         round_half_even(F.col("avg_check") * (F.col("frequency") / span) * F.lit(float(ANNUAL_MONTHS)), 2))
             .withColumn("clv_with_trend",
                         round_half_even(F.col("total_revenue") / span * F.lit(float(ANNUAL_MONTHS)) * F.lit(TREND_UPLIFT), 2)))


def finish_annual(m: DataFrame, n: int) -> DataFrame:
    """Add min-max normalized value and tier to materialized annual figures."""
    # Min and max are the 0 and 1 quantiles, so one aggregate gives all five figures.
    stats = exact_quantiles(m, "clv_simple", {**TIER_QUANTILES, "_lo": 0.0, "_hi": 1.0}, n_rows=n).drop("n")
    scaled = round_half_even((F.col("clv_simple") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(100.0), 2)
    return (m.crossJoin(F.broadcast(stats))
             .withColumn("clv_normalized", F.when(F.col("_hi") == F.col("_lo"), F.lit(50.0)).otherwise(scaled))
             .withColumn("clv_category", tier_of(F.col("clv_simple"), F.col("q40"), F.col("q70"), F.col("q90")))
             .select(*ANNUAL_COLUMNS))


def score_annual(ledger: DataFrame) -> DataFrame:
    """Each ledger customer's annual value profile (13 columns), from ledger rows with a
    date and an amount, each transaction once; refunds and zero amounts count."""
    return score_annual_counted(ledger_rows(ledger))[0]


def score_annual_rows(rows: DataFrame) -> DataFrame:
    """The annual profile of already-deduplicated ledger rows."""
    return score_annual_counted(rows)[0]


def score_annual_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """The annual profile of deduplicated ledger rows, and its number of customers."""
    m, n = customer_table(annual_metrics(rows), "annual_metrics")
    return finish_annual(m, n), n
