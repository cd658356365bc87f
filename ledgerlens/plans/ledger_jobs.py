"""Ledger jobs: renumbering, drill-down, exports, profile matching and live streams."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.labels import format_count, format_money
from ledgerlens.functions.numeric import money_sum, total_sum
from ledgerlens.operators import drilldown, reports, value
from ledgerlens.operators.cleaning import dated_ledger_rows, ledger_rows
from ledgerlens.operators.ranking import exact_quantiles, running_totals
from ledgerlens.session import materialize, output_dir
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import read_ledger, read_profiles, table_path
from ledgerlens import streaming

DEFAULT_IDS = ("CUST_00000", "CUST_00001", "CUST_00002")
SEQ_DIGITS = 4


def renumber_transactions(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Number each customer's purchases from 0 by (date, transaction_id) as ``TXN_<customer>_<nnnn>``.

    The per-customer order comes from the bucketed ranking, so a customer holding a third
    of all rows is spread over many tasks.
    """
    ranked = running_totals(rows, [("date", True), ("transaction_id", True)], partition_by=["customer_id"],
                            n_rows=n_rows, rank_col="_rank", cum_col="_c")
    seq = (F.col("_rank") - F.lit(1)).cast("long")
    return ranked.select("transaction_id", "customer_id", "date", seq.alias("seq"),
                         F.concat(F.lit("TXN_"), F.col("customer_id"), F.lit("_"),
                                  F.format_string(f"%0{SEQ_DIGITS}d", seq)).alias("new_transaction_id"))


def number_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Renumber each customer's ledger purchases from 0 in date order."""
    ledger = read_ledger(spark, folder)
    rows, n = value.customer_table(dated_ledger_rows(ledger, ("customer_id", "date")), "dated_rows")
    return renumber_transactions(rows, n)


def customer_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Display ID to stored ID in order of annual value."""
    ledger = read_ledger(spark, folder)
    res, n = value.score_annual_counted(ledger_rows(ledger))
    return drilldown.customer_directory(res, n_rows=n)


def _annual(spark: SparkSession, folder: str) -> DataFrame:
    return value.score_annual(read_ledger(spark, folder))


def customer_profile(spark: SparkSession, folder: str, ids: Sequence[str] = DEFAULT_IDS) -> DataFrame:
    """Profile cards of the chosen customers."""
    return drilldown.customer_profile(_annual(spark, folder), list(ids))


HISTORY_COLUMNS = ("customer_id", "date", "amount", "has_discount", "discount_percent")


def _chosen_rows(ledger: DataFrame, ids: Sequence[str]) -> DataFrame:
    # Copies of a transaction share its customer, so selecting customers before removing
    # copies gives the same rows and shuffles only the chosen customers' purchases.
    return ledger_rows(drilldown.chosen(ledger, ids), HISTORY_COLUMNS)


def customer_history(spark: SparkSession, folder: str, ids: Sequence[str] = DEFAULT_IDS) -> DataFrame:
    """Purchase lists of the chosen customers."""
    chosen = list(ids)
    return drilldown.customer_history(_chosen_rows(read_ledger(spark, folder), chosen), chosen)


def customer_slice(spark: SparkSession, folder: str, segment: str = "premium", tier: str = "VIP") -> DataFrame:
    """Annual results of one segment and tier."""
    res = _annual(spark, folder)
    return res.filter((F.col("segment") == F.lit(segment)) & (F.col("clv_category") == F.lit(tier)))


def frequency_check_points(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase count against mean purchase with value, segment and a bubble weight."""
    res = _annual(spark, folder)
    weight = F.least(F.greatest(F.col("frequency") * F.lit(20), F.lit(15)), F.lit(200)).cast("long")
    return res.select("customer_id", "segment", "frequency", "avg_check", "clv_simple", weight.alias("weight"))


def top_customers_display(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard top-10 bars with display names and Russian segment labels, lowest first."""
    return drilldown.top_customers_display(_annual(spark, folder))


def localized_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Annual results with display IDs and Russian labels, also written as CSV under ``out_dir``."""
    results = materialize(drilldown.localized(_annual(spark, folder)), "localized_results")
    sinks.export_localized(results, output_dir(spark, "localized_export", out_dir))
    return results


def customer_drilldown(spark: SparkSession, folder: str, ids: Sequence[str] = ("CUST_00001",)) -> DataFrame:
    """One chosen customer's profile, monthly spend and purchase list as one long table.

    Columns: customer_id, section ('profile', 'month' or 'purchase'), day, label, amount,
    purchases, detail. A customer with many purchases stays many rows.
    """
    chosen = list(ids)
    ledger = read_ledger(spark, folder)
    mine = _chosen_rows(ledger, chosen)
    profile = drilldown.customer_profile(value.score_annual(ledger), chosen)
    monthly = reports.customer_monthly_spend(mine)
    history = drilldown.customer_history(mine, chosen)
    cols = ["customer_id", "section", "day", "label", "amount", "purchases", "detail"]
    parts = [
        profile.select("customer_id", F.lit("profile").alias("section"), F.lit(None).cast("date").alias("day"),
                       F.col("clv_category").alias("label"), F.col("clv_simple").alias("amount"),
                       F.col("frequency").alias("purchases"),
                       F.to_json(F.struct("display_id", "segment", "total_revenue", "avg_check")).alias("detail")),
        monthly.select("customer_id", F.lit("month").alias("section"), F.col("month").alias("day"),
                       F.col("month_label").alias("label"), F.col("spend").alias("amount"), "purchases",
                       F.lit(None).cast("string").alias("detail")),
        history.select("customer_id", F.lit("purchase").alias("section"), F.to_date("date_text").alias("day"),
                       F.col("transaction_id").alias("label"), "amount", F.lit(1).cast("long").alias("purchases"),
                       F.to_json(F.struct("has_discount", "discount_percent")).alias("detail")),
    ]
    return reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])


def dataset_statistics(rows: DataFrame, results: DataFrame, n_rows: int | None = None) -> DataFrame:
    """One row: customers, transactions, revenue, mean purchase, value statistics and count maps."""
    tx = rows.agg(F.count(F.lit(1)).alias("total_transactions"), money_sum(F.col("amount")).alias("total_revenue"))
    stats = results.agg(F.count(F.lit(1)).alias("total_customers"),
                        F.try_divide(total_sum(F.col("clv_simple")), F.count("clv_simple")).alias("mean"),
                        F.stddev_samp("clv_simple").alias("std"), F.min("clv_simple").alias("min"),
                        F.max("clv_simple").alias("max"))
    med = exact_quantiles(results, "clv_simple", {"median": 0.5}, midpoint=True, n_rows=n_rows).drop("n")
    segs = (results.filter(F.col("segment").isNotNull()).groupBy("segment").count()
                   .agg(F.map_from_entries(F.collect_list(F.struct("segment", "count"))).alias("segment_distribution")))
    tiers = (results.groupBy("clv_category").count()
                    .agg(F.map_from_entries(F.collect_list(F.struct("clv_category", "count")))
                         .alias("clv_category_distribution")))
    return (stats.crossJoin(tx).crossJoin(med).crossJoin(segs).crossJoin(tiers)
                 .select("total_customers", "total_transactions", "total_revenue",
                         F.try_divide(F.col("total_revenue"), F.col("total_transactions")).alias("avg_transaction"),
                         F.struct("mean", "median", "std", "min", "max").alias("clv_stats"),
                         F.coalesce("segment_distribution", F.create_map().cast("map<string,bigint>"))
                          .alias("segment_distribution"),
                         F.coalesce("clv_category_distribution", F.create_map().cast("map<string,bigint>"))
                          .alias("clv_category_distribution")))


def analyst_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score the ledger, write it with its results and manifest under ``out_dir``, and return the manifest's figures."""
    return run_analyst_export(spark, read_ledger(spark, folder), output_dir(spark, "analyst_export", out_dir))


def run_analyst_export(spark: SparkSession, ledger: DataFrame, out_dir: str, settings: dict | None = None,
                       run_time: dt.datetime | None = None) -> DataFrame:
    """Batch run: score the ledger, write ledger and results, and write the manifest.

    Each run writes a new folder ``<out_dir>/runs/<run time>`` holding ``transactions``
    (ledger rows by date, then transaction_id), ``clv_results`` (by value, highest first,
    then customer_id) and ``metadata`` (one JSON row: run time, settings, statistics).
    Readers (``sinks.read_exported``, ``sinks.read_manifest``) take the newest run, so a
    rerun replaces the earlier output without deleting it. Returns the statistics row.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    folder = sinks.run_folder(out_dir, run_time)
    rows = materialize(ledger_rows(ledger, ("customer_id", "segment", "date", "amount", "has_discount",
                                            "discount_percent")), "export_rows")
    res, n = value.score_annual_counted(rows.select("transaction_id", "customer_id", "segment", "date", "amount"))
    res = materialize(res, "export_results")
    sinks.write_csv_table(rows.orderBy("date", "transaction_id"), f"{folder}/transactions")
    sinks.write_csv_table(reports.sort_by_value(res, "clv_simple"), f"{folder}/clv_results")
    stats = materialize(dataset_statistics(rows, res, n), "export_statistics")
    sinks.write_manifest(stats, f"{folder}/metadata", settings or {}, run_time)
    return stats


def dashboard_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures as display text: counts with separators, money in whole roubles."""
    rows = ledger_rows(read_ledger(spark, folder))
    s = dataset_statistics(rows, *value.score_annual_counted(rows))
    return s.select(F.col("total_customers").cast("string").alias("customers"),
                    format_count(F.col("total_transactions")).alias("transactions"),
                    format_money(F.col("total_revenue")).alias("revenue"),
                    format_money(F.col("clv_stats.mean")).alias("clv_mean"),
                    format_money(F.col("clv_stats.median")).alias("clv_median"),
                    format_money(F.col("clv_stats.max")).alias("clv_max"),
                    format_money(F.col("clv_stats.min")).alias("clv_min"))


def profile_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger customers matched with profiles: missing profiles, segment mismatches, first-date gaps."""
    res = _annual(spark, folder).select("customer_id", F.col("segment").alias("ledger_segment"), "first_date",
                                        F.lit(True).alias("_l"))
    prof = read_profiles(spark, folder).select("customer_id", F.col("segment").alias("profile_segment"),
                                               "first_purchase_date", F.lit(True).alias("_p"))
    return (res.join(prof, "customer_id", "full")
               .select("customer_id", F.coalesce("_l", F.lit(False)).alias("in_ledger"),
                       F.coalesce("_p", F.lit(False)).alias("in_profiles"), "ledger_segment", "profile_segment",
                       (F.col("ledger_segment") == F.col("profile_segment")).alias("segment_match"),
                       F.datediff("first_date", "first_purchase_date").alias("first_gap_days")))


def ledger_fingerprint(spark: SparkSession, folder: str, horizon_months: int = 12) -> DataFrame:
    """Content fingerprint of the stored ledger plus the projection horizon.

    Equal exactly when the multiset of ledger rows and the horizon are equal; row order
    and file layout do not matter. A scheduled scoring run compares it with the last
    run's fingerprint and skips an unchanged ledger.
    """
    return sinks.table_fingerprint(read_ledger(spark, folder), horizon_months=horizon_months)


def _stream_dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    """Table and checkpoint of a stream; with the same ``out_dir``, a later call takes up where the last one stopped."""
    base = output_dir(spark, name, out_dir)
    return f"{base}/table", f"{base}/checkpoint"


def ledger_dedup_merge(spark: SparkSession, folder: str, out_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream the ledger into a table keyed by transaction_id that keeps first arrivals."""
    table, ckpt = _stream_dirs(spark, "merged_ledger", out_dir)
    src = streaming.ledger_table_source(spark, table_path(folder, "purchase_ledger"), files_per_batch)
    streaming.run_to_completion(streaming.merge_ledger_stream(src, table, ckpt))
    return streaming.read_merged_ledger(spark, table)


def stream_customer_metrics(spark: SparkSession, folder: str, out_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Stream the ledger into live per-customer metrics."""
    table, ckpt = _stream_dirs(spark, "customer_metrics", out_dir)
    src = streaming.ledger_table_source(spark, table_path(folder, "purchase_ledger"), files_per_batch)
    streaming.run_to_completion(streaming.customer_metrics_stream(src, table, ckpt))
    return streaming.read_customer_metrics(spark, table)


def stream_monthly_revenue(spark: SparkSession, folder: str, out_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Stream the ledger into live revenue per month."""
    table, ckpt = _stream_dirs(spark, "monthly_revenue", out_dir)
    src = streaming.ledger_table_source(spark, table_path(folder, "purchase_ledger"), files_per_batch)
    streaming.run_to_completion(streaming.monthly_revenue_stream(src, table, ckpt))
    return streaming.read_monthly_revenue(spark, table)


def stream_overdue_customers(spark: SparkSession, folder: str, out_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Stream the ledger and report customers who stay away much longer than usual, and when they return."""
    table, ckpt = _stream_dirs(spark, "purchase_days", out_dir)
    src = streaming.ledger_table_source(spark, table_path(folder, "purchase_ledger"), files_per_batch)
    streaming.run_to_completion(streaming.purchase_days_stream(src, table, ckpt))
    return streaming.read_overdue_customers(spark, table, read_profiles(spark, folder))


def revenue_restatements(spark: SparkSession, folder: str, out_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Stream the ledger and show how each month's revenue changed afterwards as late rows arrived."""
    table, ckpt = _stream_dirs(spark, "restatements", out_dir)
    src = streaming.ledger_table_source(spark, table_path(folder, "purchase_ledger"), files_per_batch)
    streaming.run_to_completion(streaming.restatement_stream(src, table, ckpt))
    return streaming.read_restatements(spark, table)
