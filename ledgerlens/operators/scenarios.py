"""What-if scenarios on a user's own tables, repeatable on any partitioning.

Random draws come from ``functions.hashing.uniform`` (a hash of seed, purpose and row
key), so reruns, retried tasks and resized clusters draw the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.hashing import uniform
from ledgerlens.functions.numeric import round_half_even

SEED = 42
# Seasonal amount factors: December, 20-30 November, July and August.
DECEMBER_FACTOR = 2.5
LATE_NOVEMBER_FACTOR = 3.0
LATE_NOVEMBER_FROM_DAY = 20
SUMMER_FACTOR = 0.7
SUMMER_MONTHS = (7, 8)
# Promotion: share of purchases discounted and mean discount rate.
PROMO_PROBABILITY = 0.3
PROMO_AVG_RATE = 0.15
PROMO_MIN_RATE = 0.05
# Sensitivity noise: amounts move by up to this fraction either way.
NOISE = 0.1
# Segment order for cohort draws, and churn settings.
COHORT_ORDER = ("premium", "regular", "occasional")
DAYS_PER_LIFETIME_MONTH = 30
CHURN_MIN_SHARE = 0.7


def seasonal_factor(date: F.Column) -> F.Column:
    m, d = F.month(date), F.dayofmonth(date)
    return (F.when(m == 12, F.lit(DECEMBER_FACTOR))
             .when((m == 11) & (d >= LATE_NOVEMBER_FROM_DAY), F.lit(LATE_NOVEMBER_FACTOR))
             .when(m.isin(*SUMMER_MONTHS), F.lit(SUMMER_FACTOR))
             .otherwise(F.lit(1.0)))


def apply_seasonality(rows: DataFrame) -> DataFrame:
    """Scale amounts by the seasonal factor of their date (unrounded)."""
    return (rows.withColumn("factor", seasonal_factor(F.col("date")))
                .withColumn("scenario_amount", F.col("amount") * F.col("factor")))


def promotion_rate(key: F.Column, seed: int = SEED, p: float = PROMO_PROBABILITY,
                   avg: float = PROMO_AVG_RATE) -> tuple[F.Column, F.Column]:
    """(has_discount, discount_rate) for a row key: a share ``p`` gets a rate in [0.05, 2 x avg)."""
    has = uniform(seed, "promo", key) < F.lit(p)
    rate = F.lit(PROMO_MIN_RATE) + uniform(seed, "promo_rate", key) * F.lit(2 * avg - PROMO_MIN_RATE)
    return has, F.when(has, rate).otherwise(F.lit(0.0))


def apply_promotion(rows: DataFrame, seed: int = SEED, p: float = PROMO_PROBABILITY,
                    avg: float = PROMO_AVG_RATE) -> DataFrame:
    """Discount a repeatable random share of purchases; record flag, rate and percent."""
    has, rate = promotion_rate(F.col("transaction_id"), seed, p, avg)
    return (rows.withColumn("has_discount", has)
                .withColumn("discount_rate", rate)
                .withColumn("discount_percent", round_half_even(F.col("discount_rate") * F.lit(100.0), 1))
                .withColumn("scenario_amount", F.col("amount") * (F.lit(1.0) - F.col("discount_rate"))))


def noise_factor(key: F.Column, seed: int = SEED, noise: float = NOISE) -> F.Column:
    return F.lit(1.0 - noise) + F.lit(2.0 * noise) * uniform(seed, "noise", key)


def perturb_amounts(rows: DataFrame, seed: int = SEED, noise: float = NOISE) -> DataFrame:
    """Multiply amounts by a repeatable factor in [1 - noise, 1 + noise), rounded to cents."""
    return (rows.withColumn("factor", noise_factor(F.col("transaction_id"), seed, noise))
                .withColumn("scenario_amount", round_half_even(F.col("amount") * F.col("factor"), 2)))


def combined_scenario_amount(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Seasonality, then promotion, then noise, rounded to cents, as the new ``amount``."""
    key = F.col("transaction_id")
    _, rate = promotion_rate(key, seed)
    amount = F.col("amount") * seasonal_factor(F.col("date")) * (F.lit(1.0) - rate) * noise_factor(key, seed)
    return rows.withColumn("amount", round_half_even(amount, 2))


def _ordered_settings(settings: DataFrame) -> DataFrame:
    """The cohort segments' settings as one row holding an array in the order premium, regular, occasional."""
    order = F.array(*[F.lit(s) for s in COHORT_ORDER])
    rank = F.array_position(order, F.col("segment"))
    return (settings.filter(F.col("segment").isin(*COHORT_ORDER))
                    .agg(F.sort_array(F.collect_list(F.struct(rank.alias("r"), F.col("segment").alias("s"),
                                                              F.col("share").alias("w")))).alias("segs")))


def assign_cohorts(customers: DataFrame, settings: DataFrame, seed: int = SEED) -> DataFrame:
    """Draw a segment per customer with the relative shares of the settings table.

    The settings hold one row per segment, so they travel as one broadcast row.
    """
    segs = _ordered_settings(settings).select(
        F.transform("segs", lambda x: x["w"]).alias("ws"), F.col("segs"))
    cum = segs.select(
        F.col("segs"),
        F.aggregate("ws", F.lit(0.0), lambda acc, x: acc + x).alias("total"),
    ).select(
        F.transform("segs", lambda x, i: F.struct(
            x["s"].alias("s"),
            F.aggregate(F.slice(F.col("segs"), 1, i + 1), F.lit(0.0), lambda acc, y: acc + y["w"]).alias("c"))
        ).alias("cum"), "total")
    u = uniform(seed, "cohort", F.col("customer_id"))
    chosen = F.filter("cum", lambda x: x["c"] / F.col("total") > F.col("u"))
    return (customers.select("customer_id").withColumn("u", u)
                     .crossJoin(F.broadcast(cum))
                     .select("customer_id", "u", F.element_at(chosen, 1)["s"].alias("cohort")))


def project_churn_dates(profiles: DataFrame, settings: DataFrame, end: str = "2025-06-30",
                        seed: int = SEED) -> DataFrame:
    """First purchase plus a repeatable whole number of days in [floor(0.7 L), L], capped at ``end``.

    ``L`` is 30 days per month of the segment's lifetime; customers whose segment has no
    settings row are left out.
    """
    life = settings.select("segment", (F.col("lifetime_months") * F.lit(DAYS_PER_LIFETIME_MONTH)).alias("L"))
    lo = F.floor(F.lit(CHURN_MIN_SHARE) * F.col("L"))
    days = lo + F.floor(uniform(seed, "churn", F.col("customer_id")) * (F.col("L") - lo + F.lit(1)))
    return (profiles.join(life, "segment")
                    .withColumn("days", days.cast("int"))
                    .select("customer_id", "segment", "first_purchase_date", "days",
                            F.least(F.date_add("first_purchase_date", F.col("days")),
                                    F.to_date(F.lit(end))).alias("projected_churn_date")))
