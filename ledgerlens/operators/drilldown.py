"""Customer drill-down and display tables for dashboards.

A few chosen customers are a filter that reaches the scan; a table of IDs is a semi join, so
the same code serves a million without collecting anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.labels import display_id, display_name, segment_label, tier_label
from ledgerlens.operators.ranking import running_totals


def chosen(df: DataFrame, ids: DataFrame | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose customer_id is among ``ids``: a list, which the scan filters by, or a table."""
    if not isinstance(ids, DataFrame):
        return df.where(F.col("customer_id").isin(*ids))
    return df.join(ids.distinct(), "customer_id", "left_semi")


def customer_directory(results: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Display ID to stored ID, positioned by annual value (highest first, ties by ID)."""
    ranked = running_totals(results.select("customer_id", "clv_simple"), [("clv_simple", False), ("customer_id", True)],
                            n_rows=n_rows, rank_col="position", cum_col="_c")
    return ranked.select("position", display_id(F.col("customer_id")).alias("display_id"), "customer_id")


def customer_profile(results: DataFrame, ids: DataFrame | Sequence[str]) -> DataFrame:
    """Profile card of the chosen customers."""
    return chosen(results, ids).select("customer_id", display_id(F.col("customer_id")).alias("display_id"), "segment",
                                       "total_revenue", "avg_check", "frequency", "clv_simple", "clv_category")


def customer_history(rows: DataFrame, ids: DataFrame | Sequence[str]) -> DataFrame:
    """Purchase list of the chosen customers with ISO dates (rows from ``cleaning.ledger_rows``)."""
    return chosen(rows, ids).select("transaction_id", "customer_id",
                                    F.date_format("date", "yyyy-MM-dd").alias("date_text"), "amount",
                                    "has_discount", "discount_percent")


def top_customers_display(results: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` by annual value for a bar chart, listed lowest first, with display labels."""
    top = results.orderBy(F.col("clv_simple").desc(), F.col("customer_id").asc()).limit(k)
    order = Window.orderBy(F.col("clv_simple").asc(), F.col("customer_id").desc())
    return top.select(F.row_number().over(order).alias("display_order"), "customer_id",
                      display_name(F.col("customer_id")).alias("display_name"),
                      segment_label(F.col("segment")).alias("segment_label"), "clv_simple", "total_revenue")


def localized(results: DataFrame) -> DataFrame:
    """Annual results with display IDs and Russian segment and tier labels."""
    return results.withColumns({
        "customer_id": display_id(F.col("customer_id")),
        "segment": segment_label(F.col("segment")),
        "clv_category": tier_label(F.col("clv_category")),
    })
