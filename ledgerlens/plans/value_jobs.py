"""Value jobs over the purchase ledger: the two profiles and what is built directly on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import reports, value
from ledgerlens.operators.cleaning import ledger_rows
from ledgerlens.session import output_dir
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import read_ledger


def horizon_clv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each ledger customer's 12-month projected value and tier (the upload service's formula).

    The result table is written as the newest run under ``out_dir`` and returned from there.
    """
    scored = value.score_horizon(read_ledger(spark, folder), 12)
    return sinks.write_results(scored, output_dir(spark, "horizon_clv", out_dir))


def annual_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger customer's annual value profile (the batch analysis formula)."""
    return value.score_annual(read_ledger(spark, folder))


def _annual(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    ledger = read_ledger(spark, folder)
    return value.score_annual_counted(ledger_rows(ledger))


def tier_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The 0.4 / 0.7 / 0.9 value cut-offs of both profiles (rows 'horizon' and 'annual')."""
    horizon, nh = value.score_horizon_counted(read_ledger(spark, folder))
    annual, na = _annual(spark, folder)
    h = value.tier_thresholds(horizon, "clv", n_rows=nh).select(F.lit("horizon").alias("profile"), "*")
    a = value.tier_thresholds(annual, "clv_simple", n_rows=na).select(F.lit("annual").alias("profile"), "*")
    return h.unionByName(a)


def approx_tier_thresholds(spark: SparkSession, folder: str, rank_error: float = 0.001) -> DataFrame:
    """Tier cut-offs from mergeable quantile sketches (``percentile_approx``) for huge tables.

    The sketch's accuracy is set from the allowed rank error, so memory stays bounded
    however many customers there are; ``n`` is exact.
    """
    accuracy = int(10 / rank_error)
    ledger = read_ledger(spark, folder)

    def approx(df: DataFrame, col: str, name: str) -> DataFrame:
        q = F.percentile_approx(col, [0.4, 0.7, 0.9], accuracy)
        return df.agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
            F.lit(name).alias("profile"), "n", F.col("_q")[0].alias("q40"), F.col("_q")[1].alias("q70"),
            F.col("_q")[2].alias("q90"))

    return (approx(value.horizon_metrics(ledger), "clv", "horizon")
            .unionByName(approx(value.annual_metrics(ledger_rows(ledger)), "clv_simple", "annual")))


def approx_segment_medians(spark: SparkSession, folder: str, rank_error: float = 0.01) -> DataFrame:
    """Median annual value per segment from bounded quantile sketches; counts are exact."""
    annual = value.annual_metrics(ledger_rows(read_ledger(spark, folder)))
    return (annual.filter(F.col("segment").isNotNull()).groupBy("segment")
                  .agg(F.count(F.lit(1)).alias("customers"),
                       F.percentile_approx("clv_simple", 0.5, int(10 / rank_error)).alias("clv_median")))


def profile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's horizon value and tier beside the annual value and tier, flagging changes."""
    horizon = value.score_horizon(read_ledger(spark, folder)).select(
        "customer_id", F.col("clv").alias("horizon_clv"), F.col("tier").alias("horizon_tier"))
    annual, _ = _annual(spark, folder)
    a = annual.select("customer_id", F.col("clv_simple").alias("annual_clv"), F.col("clv_category").alias("annual_tier"))
    return (horizon.join(a, "customer_id", "full")
                   .withColumn("tier_changed", F.when(F.col("horizon_tier").isNotNull() & F.col("annual_tier").isNotNull(),
                                                      F.col("horizon_tier") != F.col("annual_tier"))))


SWEEP_HORIZONS = (1, 3, 6, 12, 24, 36, 60)


def clv_horizon_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Value and tier of every customer for each allowed horizon (1, 3, 6, 12, 24, 36, 60 months).

    The customer table is computed once and fanned out by horizon; tiers use the
    quantiles of each horizon separately.
    """
    ledger = read_ledger(spark, folder)
    m, n = value.customer_table(value.horizon_metrics(ledger), "sweep_metrics")
    fanned = (m.select("customer_id", "avg_check", "frequency_per_month")
               .withColumn("horizon_months", F.explode(F.array(*[F.lit(h) for h in SWEEP_HORIZONS])))
               .withColumn("clv", value.horizon_value(F.col("avg_check"), F.col("frequency_per_month"),
                                                      F.col("horizon_months"))))
    return (value.assign_tiers(fanned, "clv", "tier", group_by=["horizon_months"], n_rows=n * len(SWEEP_HORIZONS))
                 .select(F.col("horizon_months").cast("int"), "customer_id", "clv", "tier"))


def top_results(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The first 100 horizon result rows, highest value first, with their rank."""
    top = reports.top_by_value(value.score_horizon(read_ledger(spark, folder)), "clv", "customer_id", k)
    return top.select(F.col("rank").cast("int"), *value.HORIZON_COLUMNS)


def top_clients(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most valuable customers with value rounded to whole units after selection."""
    top = reports.top_by_value(value.score_horizon(read_ledger(spark, folder)), "clv", "customer_id", k)
    return top.select(F.col("rank").cast("int"), "customer_id", F.rint("clv").cast("long").alias("clv"),
                      "total_revenue", "purchase_count", "tier")


def value_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's purchase count, horizon value and tier, for scatter charts."""
    return value.score_horizon(read_ledger(spark, folder)).select("customer_id", "purchase_count", "clv", "tier")


def clv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, revenue, value mean/median/min/max and customers per tier (horizon profile)."""
    scored, n = value.score_horizon_counted(read_ledger(spark, folder))
    return reports.value_summary(scored, n_rows=n)


def summary_card(spark: SparkSession, folder: str) -> DataFrame:
    """The response's summary card: rounded mean and median value, revenue, most common tier."""
    scored, n = value.score_horizon_counted(read_ledger(spark, folder))
    return reports.summary_card(scored, n_rows=n)
