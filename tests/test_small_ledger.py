"""Value, report and dashboard jobs on a ledger of three customers whose figures are worked out by hand.

The first customer buys for 100 and 300 within 2.0 months, the second once for 500, and the third for 50 and
150 within 4.0 months, with 20 paid back in between. Only the annual profile counts what is paid back.
"""

from __future__ import annotations

import pytest

from ledgerlens.plans import ledger_jobs, quality_jobs, report_jobs, value_jobs
from tests.ledgers import ledger

A, B, C = "CUST_00001", "CUST_00002", "CUST_00003"
THIRD = pytest.approx(100 / 3)
PURCHASES = [
    (A, "01-01", 100, "premium"), (A, "03-03", 300, "premium"), (B, "02-02", 500, "occasional"),
    (C, "01-01", 50, "premium"), (C, "02-01", -20, "premium"), (C, "05-03", 150, "premium"), (C, "05-04", None, "premium"),
]
EXPECTED = [
    # 200 x 1 a month, 500 x 1 and 100 x 0.5 a month, for 12 months.
    (value_jobs.value_points, [(A, 2, 2400.0, "Medium"), (B, 1, 6000.0, "VIP"), (C, 2, 600.0, "Low")]),
    (value_jobs.top_results, [(1, B, 6000.0, 500.0, 1, 500.0, "VIP", 0.0, 1.0), (2, A, 2400.0, 400.0, 2, 200.0, "Medium", 2.0, 1.0), (3, C, 600.0, 200.0, 2, 100.0, "Low", 4.0, 0.5)]),
    (value_jobs.top_clients, [(1, B, 6000, 500.0, 1, "VIP"), (2, A, 2400, 400.0, 2, "Medium"), (3, C, 600, 200.0, 2, "Low")]),
    # A single purchase counts as one in a tenth of a month in the annual profile.
    (value_jobs.profile_comparison, [(A, 2400.0, "Medium", 2400.0, "Medium", False), (B, 6000.0, "VIP", 60000.0, "VIP", False), (C, 600.0, "Low", 540.0, "Low", False)]),
    (report_jobs.tier_distribution, [("High", 2, 0, 0.0), ("Low", 4, 1, THIRD), ("Medium", 3, 1, THIRD), ("VIP", 1, 1, THIRD)]),
    (report_jobs.tier_value, [("Low", 1, THIRD, 540.0), ("Medium", 1, THIRD, 2400.0), ("VIP", 1, THIRD, 60000.0)]),
    (report_jobs.segment_range_stats, [("occasional", 60000.0, 60000.0, 60000.0, 60000.0, 1), ("premium", 1470.0, 1470.0, 540.0, 2400.0, 2)]),
    (report_jobs.clv_leaderboard, [(1, B, "occasional", 60000.0), (2, A, "premium", 2400.0), (3, C, "premium", 540.0)]),
    (quality_jobs.check_negative_amounts, [(7, 1, "INFO")]),
    (ledger_jobs.frequency_check_points, [(A, "premium", 2, 200.0, 2400.0, 40), (B, "occasional", 1, 500.0, 60000.0, 20), (C, "premium", 3, 60.0, 540.0, 60)]),
    (ledger_jobs.top_customers_display, [(1, C, "Клиент 00003", "Премиум", 540.0, 180.0), (2, A, "Клиент 00001", "Премиум", 2400.0, 400.0), (3, B, "Клиент 00002", "Эпизодический", 60000.0, 500.0)]),
    (ledger_jobs.dashboard_headline, [("3", "6", "1,080 ₽", "20,980 ₽", "2,400 ₽", "60,000 ₽", "540 ₽")]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("ledger"))
    ledger(spark, PURCHASES).write.parquet(f"{path}/purchase_ledger.parquet")
    return path


@pytest.mark.parametrize("job, rows", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_figures_worked_out_by_hand(spark, folder, job, rows):
    assert sorted(map(tuple, job(spark, folder).collect())) == rows
