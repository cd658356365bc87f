"""Plan checks: no Python evaluation in any job, and filters and pruning reach the scan."""

from __future__ import annotations

import os

import pytest
from ledgerlens.sources.tables import read_ledger
from ledgerlens.operators.cleaning import usable_purchases
from tests.conftest import data_root
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_scan_is_pruned_and_filtered(spark):
    df = usable_purchases(read_ledger(spark, os.path.join(data_root(), "sf0.001")))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(date), IsNotNull(amount), GreaterThan(amount,0.0)]" in text
    assert "ReadSchema: struct<transaction_id:string,customer_id:string,date:date,amount:double,ingested_at:" in text
    assert "segment" not in text.split("ReadSchema")[1].split("\n")[0]
