"""Jobs without reference SQL, checked against brute-force forms of the same result."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import ledger_jobs, quality_jobs, report_jobs, value_jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def within_rank_error(values: np.ndarray, v: float, q: float, err: float) -> bool:
    n = len(values)
    return (values < v).sum() / n <= q + err and (values <= v).sum() / n >= q - err


def test_approx_tier_thresholds_rank_error(spark, folder):
    approx = {r["profile"]: r for r in value_jobs.approx_tier_thresholds(spark, folder).collect()}
    horizon = np.array([r["clv"] for r in value_jobs.horizon_clv(spark, folder).select("clv").collect()])
    annual = np.array([r["clv_simple"] for r in value_jobs.annual_clv(spark, folder).select("clv_simple").collect()])
    for profile, vals in (("horizon", horizon), ("annual", annual)):
        row = approx[profile]
        assert row["n"] == len(vals)
        for name, q in (("q40", 0.4), ("q70", 0.7), ("q90", 0.9)):
            assert within_rank_error(vals, row[name], q, 0.001), (profile, name)


def test_approx_segment_medians_rank_error(spark, folder):
    annual = value_jobs.annual_clv(spark, folder).toPandas()
    for r in value_jobs.approx_segment_medians(spark, folder).collect():
        vals = annual[annual.segment == r["segment"]].clv_simple.to_numpy()
        assert r["customers"] == len(vals)
        assert within_rank_error(vals, r["clv_median"], 0.5, 0.01)


def test_analyst_export_matches_brute_force(spark, folder):
    stats = ledger_jobs.analyst_export(spark, folder).first()
    annual = value_jobs.annual_clv(spark, folder).toPandas()
    assert stats["total_customers"] == len(annual)
    s = stats["clv_stats"]
    assert s["median"] == pytest.approx(float(np.median(annual.clv_simple)), rel=1e-12)
    assert s["std"] == pytest.approx(float(annual.clv_simple.std(ddof=1)), rel=1e-9)
    assert s["min"] == annual.clv_simple.min() and s["max"] == annual.clv_simple.max()
    assert stats["clv_category_distribution"] == annual.clv_category.value_counts().to_dict()
    assert stats["segment_distribution"] == annual.segment.dropna().value_counts().to_dict()
    tx = report_jobs.discount_rate(spark, folder).first()["purchases"]
    assert stats["total_transactions"] == tx


def test_drilldown_agrees_with_history_and_monthly_spend(spark, folder):
    dd = ledger_jobs.customer_drilldown(spark, folder, ids=("CUST_00001",)).toPandas()
    hist = ledger_jobs.customer_history(spark, folder, ids=("CUST_00001",)).toPandas()
    monthly = report_jobs.customer_monthly_spend(spark, folder).filter(F.col("customer_id") == "CUST_00001").toPandas()
    assert sorted(dd[dd.section == "purchase"].label) == sorted(hist.transaction_id)
    assert dd[dd.section == "month"].amount.sum() == pytest.approx(monthly.spend.sum())
    assert (dd.section == "profile").sum() == 1


def test_quality_report_carries_every_check(spark, folder):
    rows = quality_jobs.quality_report(spark, folder).collect()
    checks = {r["check"].split(":")[0] for r in rows}
    assert {"missing_cells", "negative_amounts", "customer_counts", "outliers", "tier_order", "segment_order",
            "seasonality", "concentration", "data_period", "discount_rate", "discount_effect",
            "segment_stats"} <= checks
    assert {r["status"] for r in rows} <= {"OK", "INFO", "WARNING", "ERROR", "SKIPPED"}
    seasonality = [r for r in rows if r["check"] == "seasonality"][0]
    assert seasonality["status"] == quality_jobs.check_seasonality(spark, folder).first()["status"]


def test_static_report_sections(spark, folder):
    rep = report_jobs.static_value_report(spark, folder).toPandas()
    assert rep[rep.section == "distribution"].value.sum() == value_jobs.annual_clv(spark, folder).count()
    assert len(rep[rep.section == "top10"]) == 10
    assert set(rep[rep.section == "tiers"]["item"]) == {"VIP", "High", "Medium", "Low"}
    months = report_jobs.monthly_revenue_dense(spark, folder).count()
    assert len(rep[rep.section == "monthly_trend"]) == months
