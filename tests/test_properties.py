"""Properties: results do not depend on row order or partitioning, and totals agree."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import reports, scenarios, value
from ledgerlens.operators.cleaning import ledger_rows
from ledgerlens.sources.tables import read_ledger, read_profiles, read_segment_settings
from tests.conftest import data_root


@pytest.fixture(scope="module")
def ledger(spark):
    return read_ledger(spark, os.path.join(data_root(), "odd"))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_profiles_ignore_order_and_partitioning(spark, ledger):
    shuffled = ledger.orderBy(F.xxhash64("transaction_id", "ingested_at")).repartition(13)
    assert rows_of(value.score_annual(ledger)) == rows_of(value.score_annual(shuffled))
    assert rows_of(value.score_horizon(ledger)) == rows_of(value.score_horizon(shuffled))


def test_scenarios_ignore_partitioning(spark, ledger):
    rows = ledger_rows(ledger, ("customer_id", "date", "amount"))
    again = ledger_rows(ledger.repartition(7, "customer_id"), ("customer_id", "date", "amount"))
    for op in (scenarios.apply_seasonality, scenarios.apply_promotion, scenarios.perturb_amounts):
        assert rows_of(op(rows)) == rows_of(op(again))
    folder = os.path.join(data_root(), "odd")
    prof, sets = read_profiles(spark, folder), read_segment_settings(spark, folder)
    assert rows_of(scenarios.assign_cohorts(prof, sets)) == rows_of(scenarios.assign_cohorts(prof.repartition(5), sets))


def test_totals_agree_across_reports(spark, ledger):
    rows = ledger_rows(ledger)
    res = value.score_annual(ledger)
    total = rows.agg(F.sum(F.col("amount").cast("decimal(18,4)")).alias("t")).first()["t"]
    monthly = reports.monthly_revenue(rows).agg(F.sum(F.col("revenue").cast("decimal(18,4)"))).first()[0]
    by_segment = reports.monthly_revenue_by_segment(rows).agg(F.sum(F.col("revenue").cast("decimal(18,4)"))).first()[0]
    customers = res.agg(F.sum(F.col("total_revenue").cast("decimal(18,4)"))).first()[0]
    assert monthly == total == by_segment
    assert abs(float(customers) - float(total)) < 0.005 * res.count()
    hist = reports.value_histogram(res).agg(F.sum("customers")).first()[0]
    assert hist == res.count()
    matrix = reports.segment_tier_matrix(res).agg(F.sum("customers")).first()[0]
    assert matrix == res.count()


def test_tiers_are_monotonic_in_value(spark, ledger):
    order = {"Low": 0, "Medium": 1, "High": 2, "VIP": 3}
    for df, v, t in ((value.score_annual(ledger), "clv_simple", "clv_category"), (value.score_horizon(ledger), "clv", "tier")):
        pairs = sorted((r[v], order[r[t]]) for r in df.select(v, t).collect())
        ranks = [p[1] for p in pairs]
        assert ranks == sorted(ranks)
