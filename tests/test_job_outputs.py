"""Jobs that write leave their result in the given folder, and take up or replace it in a later call."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import ledger_jobs, value_jobs
from ledgerlens.sources import sinks
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [value_jobs.horizon_clv])
def test_results_are_written_and_replaced(spark, folder, scratch, job):
    first = _rows(job(spark, folder, scratch))
    assert first and _rows(sinks.read_results(spark, scratch)) == first
    assert _rows(job(spark, folder, scratch)) == first == _rows(sinks.read_results(spark, scratch))
    assert len(os.listdir(f"{scratch}/runs")) == 2


def test_exports_hold_what_the_jobs_return(spark, folder, scratch):
    stats = ledger_jobs.analyst_export(spark, folder, f"{scratch}/batch").first()
    ledger, results = sinks.read_exported(spark, f"{scratch}/batch")
    assert (ledger.count(), results.count()) == (stats["total_transactions"], stats["total_customers"])
    localized = ledger_jobs.localized_export(spark, folder, f"{scratch}/localized")
    name, = os.listdir(f"{scratch}/localized")
    written = spark.read.option("header", True).schema(localized.schema).csv(f"{scratch}/localized/{name}")
    assert _rows(written) == _rows(localized)


def test_stream_takes_up_where_it_stopped(spark, folder, scratch):
    first = _rows(ledger_jobs.stream_customer_metrics(spark, folder, scratch))
    batches = os.listdir(f"{scratch}/table")
    assert first and _rows(ledger_jobs.stream_customer_metrics(spark, folder, scratch)) == first
    assert os.listdir(f"{scratch}/table") == batches
