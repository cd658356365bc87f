"""Data-quality and business-plausibility checks.

Each check returns a small DataFrame with its figures and a ``status`` of OK, INFO,
WARNING, ERROR or SKIPPED. ``quality_report`` flattens them all into one table of
``(check, status, figure, detail)`` rows. Every check is one aggregate pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import is_blank
from ledgerlens.operators import reports


def _missing_cells(df: DataFrame) -> F.Column:
    cells = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            cells.append(F.count_if(c.isNull() | F.isnan(c)))
        else:
            cells.append(F.count_if(c.isNull()))
    return reduce(lambda a, b: a + b, cells)


def missing_cells(df: DataFrame, table_name: str) -> DataFrame:
    """Null (or NaN) cells over all columns and rows of ``df``."""
    return df.agg(_missing_cells(df).cast("long").alias("missing")).select(
        F.lit(table_name).alias("table_name"), "missing", F.lit("INFO").alias("status"))


def check_missing(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """Missing cells in the stored ledger (all rows) and in the result table."""
    return missing_cells(ledger, "purchase_ledger").unionByName(missing_cells(results, "annual_clv"))


def check_negative_amounts(ledger: DataFrame) -> DataFrame:
    """Rows with a negative amount among all stored rows; zero and missing do not count."""
    return ledger.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_if(F.col("amount") < F.lit(0.0)).alias("negative")).withColumn("status", F.lit("INFO"))


def check_dates(tagged: DataFrame) -> DataFrame:
    """Per upload: rows, missing dates and unparsable dates; ERROR when any date fails.

    ``tagged`` comes from ``cleaning.tag_uploaded_rows``.
    """
    missing = is_blank(F.col("date"))
    return (tagged.groupBy("upload_id")
                  .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(missing).alias("missing"),
                       F.count_if(~missing & F.col("ts").isNull()).alias("unparsable"))
                  .withColumn("status", F.when(F.col("unparsable") > 0, "ERROR").otherwise("OK")))


def check_customer_counts(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """OK when distinct ledger customers equal result rows, else WARNING (counts, not IDs)."""
    ledger_customers = ledger.select("customer_id").distinct().agg(F.count("customer_id").alias("ledger_customers"))
    result_customers = results.agg(F.count(F.lit(1)).alias("result_customers"))
    return (ledger_customers.crossJoin(result_customers)
            .withColumn("status", F.when(F.col("ledger_customers") == F.col("result_customers"), "OK")
                        .otherwise("WARNING")))


def check_outliers(results: DataFrame, value: str = "clv_simple", z: float = 3.0) -> DataFrame:
    """Customers whose value lies more than ``z`` population deviations from the mean."""
    stats = results.agg(F.count(F.lit(1)).alias("customers"), F.avg(value).alias("_m"),
                        F.stddev_pop(value).alias("_s"))
    flagged = (results.crossJoin(F.broadcast(stats.select("_m", "_s")))
               .agg(F.count_if((F.col("_s") > 0) & (F.abs(F.col(value) - F.col("_m")) / F.col("_s") > F.lit(z)))
                    .alias("outliers")))
    return (stats.crossJoin(flagged)
            .select("customers", "outliers",
                    (F.try_divide(F.col("outliers"), F.col("customers")) * F.lit(100.0)).alias("percent"),
                    F.lit("INFO").alias("status")))


def check_tier_order(results: DataFrame, value: str = "clv_simple", tier: str = "clv_category") -> DataFrame:
    """OK when mean value falls strictly from VIP to Low and no tier is empty, else WARNING."""
    means = reports.segment_means(results, ["VIP", "High", "Medium", "Low"], value, by=tier)
    cols = ["vip_mean", "high_mean", "medium_mean", "low_mean"]
    renamed = means.toDF(*cols)
    return renamed.withColumn("status", F.when(reports.strictly_falling(cols), "OK").otherwise("WARNING"))


def check_segment_order(results: DataFrame, value: str = "clv_simple",
                        order: tuple[str, ...] = ("premium", "regular", "occasional")) -> DataFrame:
    """OK when mean value falls strictly through the listed segments, else WARNING."""
    cols = [f"{s}_mean" for s in order]
    means = reports.segment_means(results, list(order), value).toDF(*cols)
    return means.withColumn("status", F.when(reports.strictly_falling(cols), "OK").otherwise("WARNING"))


def check_seasonality(monthly: DataFrame, month: int = 12, min_months: int = 12) -> DataFrame:
    """Compare mean revenue of the given calendar month with the mean month.

    ``monthly`` has one row per month with sales (``month``, ``revenue``). SKIPPED under
    ``min_months`` months, INFO when that month never had sales, else OK when it beats
    the mean of all months (itself included) and WARNING otherwise.
    """
    is_month = F.month("month") == F.lit(month)
    g = monthly.agg(F.count(F.lit(1)).alias("months"),
                    F.try_divide(F.sum(F.when(is_month, F.col("revenue"))), F.count_if(is_month)).alias("_dec"),
                    F.avg("revenue").alias("_all"))
    enough = F.col("months") >= F.lit(min_months)
    return g.select(
        "months",
        F.when(enough, F.col("_dec")).alias("december_mean"),
        F.when(enough, F.col("_all")).alias("all_mean"),
        F.when(~enough, "SKIPPED").when(F.col("_dec").isNull(), "INFO")
         .when(F.col("_dec") > F.col("_all"), "OK").otherwise("WARNING").alias("status"),
    )


def quality_report(ledger: DataFrame, rows: DataFrame, results: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Every check and figure as ``(check, status, figure, detail)`` rows.

    ``rows`` are the ledger rows of ``cleaning.ledger_rows`` and ``results`` the annual
    profile. Figures without a verdict carry status INFO.
    """
    def row(df: DataFrame, name: str, figure: F.Column, status: F.Column | None = None) -> DataFrame:
        detail = F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "status"]))
        return df.select(F.lit(name).alias("check"),
                         (status if status is not None else F.col("status")).alias("status"),
                         figure.cast("double").alias("figure"), detail.alias("detail"))

    miss = check_missing(ledger, results)
    parts = [
        row(miss, "missing_cells", F.col("missing")).withColumn("check", F.concat(F.lit("missing_cells:"),
                                                                                   F.get_json_object("detail", "$.table_name"))),
        row(check_negative_amounts(ledger), "negative_amounts", F.col("negative")),
        row(check_customer_counts(ledger, results), "customer_counts", F.col("result_customers")),
        row(check_outliers(results), "outliers", F.col("outliers")),
        row(check_tier_order(results), "tier_order", F.col("vip_mean")),
        row(check_segment_order(results), "segment_order", F.col("premium_mean")),
        row(check_seasonality(reports.monthly_revenue(rows)), "seasonality", F.col("december_mean")),
        row(reports.concentration_grade(reports.pareto_share(results, n_rows=n_rows)), "concentration",
            F.col("share_percent")),
        row(reports.data_period(rows), "data_period", F.col("months_with_sales"), F.lit("INFO")),
        row(reports.discount_rate(rows), "discount_rate", F.col("discount_rate_percent"), F.lit("INFO")),
        row(reports.discount_effect(rows), "discount_effect", F.col("avg_with_discount"), F.lit("INFO"))
        .withColumn("check", F.concat(F.lit("discount_effect:"), F.get_json_object("detail", "$.segment"))),
        row(reports.segment_revenue_stats(results, n_rows=n_rows), "segment_stats", F.col("clv_mean"), F.lit("INFO"))
        .withColumn("check", F.concat(F.lit("segment_stats:"), F.get_json_object("detail", "$.segment"))),
    ]
    return reduce(DataFrame.unionByName, parts)
