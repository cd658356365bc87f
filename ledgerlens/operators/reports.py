"""Reports over a customer result table and over the ledger.

Customer-level reports take the result of ``value.score_horizon`` (``clv``, ``tier``) or
``value.score_annual`` (``clv_simple``, ``clv_category``, ``segment``). Grouped reports
aggregate with partial (map-side) aggregation; medians and other order statistics use
the exact distributed quantiles of ``ranking``. Windows without a partition run only
over already-aggregated rows whose count is bounded by the number of tiers, segments
or months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.labels import month_label
from ledgerlens.functions.numeric import money_sum, round_half_even, total_sum
from ledgerlens.operators.ranking import exact_quantiles, running_totals
from ledgerlens.operators.value import TIERS

TIER_ORDER = list(TIERS)  # chart order: VIP, High, Medium, Low


def _exact_mean(col: str) -> Column:
    """Mean of a column of values with at most four decimals, summed exactly."""
    return F.try_divide(total_sum(F.col(col)), F.count(F.col(col)))


def _tier_counts(tier_col: str) -> list[Column]:
    return [F.count_if(F.col(tier_col) == F.lit(t)).alias(f"{t.lower()}_count") for t in TIER_ORDER]


def value_summary(results: DataFrame, value: str = "clv", tier: str = "tier", *, group_by: list[str] | None = None,
                  n_rows: int | None = None) -> DataFrame:
    """Customers, revenue, value mean, median, min and max, and customers per tier. Unrounded."""
    group_by = group_by or []
    base = results.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("total_clients"),
        total_sum(F.col("total_revenue")).alias("total_revenue"),
        _exact_mean(value).alias("avg_clv"),
        F.min(value).alias("min_clv"),
        F.max(value).alias("max_clv"),
        *_tier_counts(tier),
    )
    med = exact_quantiles(results, value, {"median_clv": 0.5}, group_by=group_by, midpoint=True, n_rows=n_rows).drop("n")
    joined = base.crossJoin(med) if not group_by else base.join(med, group_by, "left")
    return joined.select(*group_by, "total_clients", "total_revenue", "avg_clv", "median_clv", "min_clv", "max_clv",
                         "vip_count", "high_count", "medium_count", "low_count")


def summary_card(results: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Customers, mean and median value and revenue to 2 places, and the most common tier.

    Ties between tiers go to the alphabetically first; 'N/A' when there are no customers.
    """
    s = value_summary(results, n_rows=n_rows)
    counts = F.array(*[F.struct((-F.col(f"{t.lower()}_count")).alias("neg"), F.lit(t).alias("tier"))
                       for t in TIER_ORDER])
    top = F.array_min(counts)
    return s.select(
        "total_clients",
        round_half_even(F.col("avg_clv"), 2).alias("avg_clv"),
        round_half_even(F.col("median_clv"), 2).alias("median_clv"),
        round_half_even(F.col("total_revenue"), 2).alias("total_revenue"),
        F.when(F.col("total_clients") > 0, top["tier"]).otherwise(F.lit("N/A")).alias("most_common_tier"),
    )


def tier_distribution(results: DataFrame, tier: str = "clv_category") -> DataFrame:
    """Customers and percent per tier, all four tiers in chart order (empty tiers give 0)."""
    spark = results.sparkSession
    tiers = spark.createDataFrame([(t, i + 1) for i, t in enumerate(TIER_ORDER)], "tier string, position int")
    counts = results.groupBy(F.col(tier).alias("tier")).agg(F.count(F.lit(1)).alias("customers"))
    total = results.agg(F.count(F.lit(1)).alias("_all"))
    return (tiers.join(counts, "tier", "left").crossJoin(total)
                 .select("tier", "position", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                         (F.try_divide(F.coalesce("customers", F.lit(0)), F.col("_all")) * F.lit(100.0)).alias("percent"))
                 .orderBy("position"))


def _with_total(grouped: DataFrame, results: DataFrame) -> DataFrame:
    return grouped.crossJoin(results.agg(F.count(F.lit(1)).alias("_all")))


def segment_distribution(results: DataFrame) -> DataFrame:
    """Customers and percent per non-null segment; rank 1 for the most customers (ties by name)."""
    g = results.filter(F.col("segment").isNotNull()).groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    ranked = Window.orderBy(F.col("customers").desc(), F.col("segment").asc())
    return (_with_total(g, results)
            .select("segment", "customers", (F.try_divide(F.col("customers"), F.col("_all")) * F.lit(100.0)).alias("percent"),
                    F.row_number().over(ranked).alias("rank")))


def segment_value(results: DataFrame, value: str = "clv_simple") -> DataFrame:
    """Mean value, customers and percent per non-null segment; rank 1 for the highest mean."""
    g = (results.filter(F.col("segment").isNotNull()).groupBy("segment")
                .agg(F.count(F.lit(1)).alias("customers"), _exact_mean(value).alias("avg_clv")))
    ranked = Window.orderBy(F.col("avg_clv").desc(), F.col("segment").asc())
    return (_with_total(g, results)
            .select("segment", "customers", (F.try_divide(F.col("customers"), F.col("_all")) * F.lit(100.0)).alias("percent"),
                    "avg_clv", F.row_number().over(ranked).alias("rank")))


def tier_value(results: DataFrame, value: str = "clv_simple", tier: str = "clv_category") -> DataFrame:
    """Customers, percent and mean value per tier that has customers."""
    g = (results.groupBy(F.col(tier).alias("tier"))
                .agg(F.count(F.lit(1)).alias("customers"), _exact_mean(value).alias("avg_clv")))
    return (_with_total(g, results)
            .select("tier", "customers", (F.try_divide(F.col("customers"), F.col("_all")) * F.lit(100.0)).alias("percent"),
                    "avg_clv"))


def segment_revenue_stats(results: DataFrame, value: str = "clv_simple", n_rows: int | None = None) -> DataFrame:
    """Per non-null segment: value mean and median, customers and revenue, to 2 places."""
    seg = results.filter(F.col("segment").isNotNull())
    g = seg.groupBy("segment").agg(_exact_mean(value).alias("_mean"), F.count(F.lit(1)).alias("customers"),
                                   total_sum(F.col("total_revenue")).alias("_rev"))
    med = exact_quantiles(seg, value, {"_median": 0.5}, group_by=["segment"], midpoint=True, n_rows=n_rows)
    return (g.join(med.drop("n"), "segment")
             .select("segment", round_half_even(F.col("_mean"), 2).alias("clv_mean"),
                     round_half_even(F.col("_median"), 2).alias("clv_median"), "customers",
                     round_half_even(F.col("_rev"), 2).alias("revenue")))


def segment_range_stats(results: DataFrame, value: str = "clv_simple", n_rows: int | None = None) -> DataFrame:
    """Per non-null segment: value mean, median, min and max rounded to whole units, and customers."""
    seg = results.filter(F.col("segment").isNotNull())
    g = seg.groupBy("segment").agg(_exact_mean(value).alias("_mean"), F.min(value).alias("_min"),
                                   F.max(value).alias("_max"), F.count(F.lit(1)).alias("customers"))
    med = exact_quantiles(seg, value, {"_median": 0.5}, group_by=["segment"], midpoint=True, n_rows=n_rows)
    return (g.join(med.drop("n"), "segment")
             .select("segment", F.rint("_mean").alias("clv_mean"), F.rint("_median").alias("clv_median"),
                     F.rint("_min").alias("clv_min"), F.rint("_max").alias("clv_max"), "customers"))


def segment_tier_matrix(results: DataFrame, value: str = "clv_simple", tier: str = "clv_category") -> DataFrame:
    """Customers, mean value and revenue per (segment, tier); a NULL segment is its own row."""
    return (results.groupBy("segment", F.col(tier).alias("tier"))
                   .agg(F.count(F.lit(1)).alias("customers"), _exact_mean(value).alias("avg_clv"),
                        total_sum(F.col("total_revenue")).alias("revenue")))


def value_histogram(results: DataFrame, value: str = "clv_simple", bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max (the last bin holds the max); empty bins give 0.

    When all values are equal there is one bin holding everyone.
    """
    spark = results.sparkSession
    bounds = results.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    counted = (results.select(value).crossJoin(F.broadcast(bounds))
               .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1))
                           .otherwise(F.least(F.floor((F.col(value) - F.col("lo")) / width).cast("int") + F.lit(1),
                                              F.lit(bins))))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("customers")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.crossJoin(F.broadcast(bounds))
                .filter((F.col("hi") > F.col("lo")) | (F.col("bin") == F.lit(1)))
                .join(counted, "bin", "left")
                .select("bin",
                        F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                         .otherwise(F.col("lo") + (F.col("bin") - F.lit(1)) * width).alias("bin_lo"),
                        F.when(F.col("hi") == F.col("lo"), F.col("hi"))
                         .otherwise(F.col("lo") + F.col("bin") * width).alias("bin_hi"),
                        F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))


def value_outliers(results: DataFrame, value: str = "clv_simple", z: float = 3.0) -> DataFrame:
    """Rows whose |value - mean| / population std exceeds ``z``, with ``z``; none when std is 0."""
    stats = results.agg(F.avg(value).alias("_m"), F.stddev_pop(value).alias("_s"))
    return (results.crossJoin(F.broadcast(stats))
                   .withColumn("z", F.try_divide(F.col(value) - F.col("_m"), F.col("_s")))
                   .filter((F.col("_s") > F.lit(0.0)) & (F.abs(F.col("z")) > F.lit(z)))
                   .drop("_m", "_s"))


def sort_by_value(results: DataFrame, value: str = "clv", key: str = "customer_id") -> DataFrame:
    """Highest value first, ties by key ascending; a range-partitioned sort for output only."""
    return results.orderBy(F.col(value).desc(), F.col(key).asc())


def top_by_value(results: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``value`` (ties by ``key`` ascending), with ``rank`` 1..k.

    The limit is a distributed top-k (each task keeps k rows); the rank window then runs
    over at most k rows.
    """
    top = results.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc())))


def revenue_ranking(results: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Customers ranked by revenue (highest first, ties by ID) with exact running revenue."""
    return running_totals(results, [("total_revenue", False), ("customer_id", True)],
                          weight=F.col("total_revenue").cast("decimal(24,4)"), n_rows=n_rows,
                          rank_col="rank", cum_col="_cum", total_col="_total")


def cumulative_revenue(results: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Running revenue over customers by revenue, highest first, and its percent of the total."""
    r = revenue_ranking(results, n_rows)
    return r.select("customer_id", "rank", "total_revenue",
                    F.col("_cum").cast("double").alias("cumulative_revenue"),
                    F.when(F.col("_total") != F.lit(0),
                           F.col("_cum").cast("double") / F.col("_total").cast("double") * F.lit(100.0))
                     .alias("cumulative_percent"))


def pareto_share(results: DataFrame, fraction: float = 0.2, n_rows: int | None = None) -> DataFrame:
    """Percent of revenue from the top ``floor(n x fraction)`` customers by revenue."""
    r = revenue_ranking(results, n_rows)
    totals = results.agg(F.count(F.lit(1)).alias("customers"),
                         F.sum(F.col("total_revenue").cast("decimal(24,4)")).alias("_total"))
    top_n = F.floor(F.col("customers") * F.lit(fraction)).cast("long")
    top = (r.crossJoin(F.broadcast(totals.select(top_n.alias("_top_n"))))
            .filter(F.col("rank") <= F.col("_top_n"))
            .agg(F.sum(F.col("total_revenue").cast("decimal(24,4)")).alias("_top")))
    return (totals.crossJoin(top)
                  .select("customers", top_n.alias("top_n"),
                          F.coalesce(F.col("_top").cast("double"), F.lit(0.0)).alias("top_revenue"),
                          F.coalesce(F.col("_total").cast("double"), F.lit(0.0)).alias("total_revenue"))
                  .withColumn("share_percent",
                              F.when(F.col("total_revenue") != F.lit(0.0),
                                     F.col("top_revenue") / F.col("total_revenue") * F.lit(100.0))))


def concentration_grade(share: DataFrame) -> DataFrame:
    """Grade a Pareto share: strong (OK) at 70 or more, moderate (INFO) at 50, else low (WARNING)."""
    s = F.col("share_percent")
    return share.select(
        "share_percent",
        F.when(s >= 70, "strong").when(s >= 50, "moderate").otherwise("low").alias("grade"),
        F.when(s >= 70, "OK").when(s >= 50, "INFO").otherwise("WARNING").alias("status"),
    )


# ---------------------------------------------------------------------------
# Ledger reports (rows from cleaning.ledger_rows)


def monthly_revenue(rows: DataFrame) -> DataFrame:
    """Revenue per calendar month with sales, with a Russian month label."""
    return (rows.groupBy(F.trunc("date", "month").alias("month"))
                .agg(money_sum(F.col("amount")).alias("revenue"))
                .select("month", month_label(F.col("month")).alias("month_label"), "revenue"))


def monthly_revenue_dense(rows: DataFrame) -> DataFrame:
    """Revenue for every month from the first to the last month with sales, labelled by month end."""
    monthly = rows.groupBy(F.trunc("date", "month").alias("month")).agg(money_sum(F.col("amount")).alias("revenue"))
    span = rows.agg(F.trunc(F.min("date"), "month").alias("lo"), F.trunc(F.max("date"), "month").alias("hi"))
    calendar = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (calendar.join(monthly, "month", "left")
                    .select(F.last_day("month").alias("month_end"),
                            F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def customer_monthly_spend(rows: DataFrame) -> DataFrame:
    """Spend and purchases per customer and calendar month with purchases."""
    return (rows.groupBy("customer_id", F.trunc("date", "month").alias("month"))
                .agg(money_sum(F.col("amount")).alias("spend"), F.count(F.lit(1)).alias("purchases"))
                .select("customer_id", "month", month_label(F.col("month")).alias("month_label"), "spend",
                        "purchases"))


def monthly_revenue_by_segment(rows: DataFrame) -> DataFrame:
    """Revenue, purchases and distinct buyers per month and segment (NULL segment is a group)."""
    month = F.trunc("date", "month").alias("month")
    per_customer = (rows.groupBy(month, "segment", "customer_id")
                        .agg(F.sum(F.col("amount").cast("decimal(18,4)")).alias("_rev"),
                             F.count(F.lit(1)).alias("_n")))
    return (per_customer.groupBy("month", "segment")
                        .agg(F.sum("_rev").cast("double").alias("revenue"), F.sum("_n").alias("purchases"),
                             F.count(F.lit(1)).alias("customers")))


def data_period(rows: DataFrame) -> DataFrame:
    """First and last purchase date and the number of calendar months with sales."""
    months = rows.select(F.trunc("date", "month").alias("m")).distinct().agg(F.count(F.lit(1)).alias("months_with_sales"))
    span = rows.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return span.crossJoin(months)


def discount_rate(rows: DataFrame) -> DataFrame:
    """Purchases, discounted purchases and the discounted percent."""
    return (rows.agg(F.count(F.lit(1)).alias("purchases"),
                     F.count_if(F.col("has_discount")).alias("discounted"))
                .withColumn("discount_rate_percent", F.try_divide(F.col("discounted"), F.col("purchases")) * F.lit(100.0)))


def discount_effect(rows: DataFrame) -> DataFrame:
    """Per segment with a discounted purchase: mean amount with and without a discount."""
    disc = F.col("has_discount") == F.lit(True)
    amt = F.col("amount").cast("decimal(18,4)")
    g = (rows.filter(F.col("segment").isNotNull()).groupBy("segment")
             .agg(F.sum(F.when(disc, amt)).alias("_sw"), F.count_if(disc).alias("discounted"),
                  F.sum(F.when(~disc | F.col("has_discount").isNull(), amt)).alias("_so"),
                  F.count_if(~disc | F.col("has_discount").isNull()).alias("undiscounted")))
    return (g.filter(F.col("discounted") > 0)
             .select("segment", (F.col("_sw").cast("double") / F.col("discounted")).alias("avg_with_discount"),
                     F.when(F.col("undiscounted") > 0, F.col("_so").cast("double") / F.col("undiscounted"))
                      .alias("avg_without_discount"),
                     "discounted", "undiscounted"))


def segment_means(results: DataFrame, order: list[str], value: str = "clv_simple", by: str = "segment") -> DataFrame:
    """Mean value for each listed group (NULL when empty), for order checks."""
    return results.agg(*[
        F.try_divide(money_sum(F.when(F.col(by) == F.lit(g), F.col(value))),
                     F.count_if(F.col(by) == F.lit(g))).alias(g) for g in order
    ])


def strictly_falling(cols: list[str]) -> Column:
    """True when every column exists and each exceeds the next."""
    cond = F.lit(True)
    for a, b in zip(cols, cols[1:]):
        cond = cond & (F.col(a) > F.col(b))
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return F.coalesce(cond, F.lit(False))
