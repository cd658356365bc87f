"""Streaming jobs: final state equals the batch result; restarts and replays change nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlens import streaming
from ledgerlens.operators.cleaning import usable_purchases
from ledgerlens.sources.tables import LEDGER_SCHEMA
from ledgerlens.streaming import watch


def _row(txn, cust, day, amount, at, segment="regular"):
    return (txn, cust, segment, day, amount, False, 0.0, at)


def _batches():
    d = dt.date
    t = dt.datetime
    first = [_row("T1", "A", d(2024, 1, 5), 100.0, t(2024, 1, 5, 10)),
             _row("T2", "A", d(2024, 1, 9), 50.0, t(2024, 1, 9, 10)),
             _row("T3", "B", d(2024, 2, 1), 70.0, t(2024, 2, 1, 9)),
             _row("T3", "B", d(2024, 2, 1), 70.0, t(2024, 2, 1, 9)),        # exact copy in the same batch
             _row("T4", "B", d(2024, 2, 2), -5.0, t(2024, 2, 2, 9))]        # refund: not usable
    second = [_row("T2", "A", d(2024, 1, 9), 50.0, t(2024, 3, 1, 8)),      # re-delivery, weeks later
              _row("T5", "C", d(2024, 1, 20), 30.0, t(2024, 3, 2, 8)),     # late row for January
              _row("T6", "C", None, 30.0, t(2024, 3, 2, 9)),
              _row("T7", "A", d(2024, 3, 3), 25.0, t(2024, 3, 3, 9))]
    third = [_row("T1", "A", d(2024, 1, 5), 100.0, t(2024, 4, 1, 8)),      # re-delivery after a restart
             _row("T8", "B", d(2024, 1, 31), 10.0, t(2024, 4, 2, 8))]
    return [first, second, third]


def _write_batch(spark, folder, i, rows):
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def _stage(spark, folder, i, rows):
    # Each arriving file lands in the watched folder under its own name.
    tmp = os.path.join(folder, "_staging", str(i))
    _write_batch(spark, tmp, i, rows)
    src = [f for f in os.listdir(os.path.join(tmp, f"part{i:03d}")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, f"part{i:03d}", src), os.path.join(folder, f"ledger_{i:03d}.parquet"))


def test_customer_metrics_survive_restart(spark, scratch):
    src_dir, table, ckpt = (os.path.join(scratch, x) for x in ("in", "metrics", "ckpt"))
    os.makedirs(src_dir)
    batches = _batches()
    for i, rows in enumerate(batches[:2]):
        _stage(spark, src_dir, i, rows)
    streaming.run_to_completion(streaming.customer_metrics_stream(
        streaming.ledger_source(spark, src_dir, "ledger_*.parquet", 1), table, ckpt))
    _stage(spark, src_dir, 2, batches[2])
    # A new query on the same checkpoint resumes after the committed batches.
    streaming.run_to_completion(streaming.customer_metrics_stream(
        streaming.ledger_source(spark, src_dir, "ledger_*.parquet", 1), table, ckpt))
    got = {r["customer_id"]: (r["total_revenue"], r["purchase_count"], str(r["first_date"]), str(r["last_date"]))
           for r in streaming.read_customer_metrics(spark, table).collect()}
    assert got == {"A": (175.0, 3, "2024-01-05", "2024-03-03"), "B": (80.0, 2, "2024-01-31", "2024-02-01"),
                   "C": (30.0, 1, "2024-01-20", "2024-01-20")}
    everything = spark.createDataFrame([r for b in batches for r in b], LEDGER_SCHEMA)
    batch = usable_purchases(everything).groupBy("customer_id").agg(F.sum("amount").alias("rev")).collect()
    assert {r["customer_id"]: r["rev"] for r in batch} == {k: v[0] for k, v in got.items()}


def test_monthly_revenue_updates_old_months(spark, scratch):
    src_dir, table, ckpt = (os.path.join(scratch, x) for x in ("in", "monthly", "ckpt"))
    os.makedirs(src_dir)
    for i, rows in enumerate(_batches()):
        _stage(spark, src_dir, i, rows)
    streaming.run_to_completion(streaming.monthly_revenue_stream(
        streaming.ledger_source(spark, src_dir, "ledger_*.parquet", 1), table, ckpt))
    got = {str(r["month"]): (r["revenue"], r["purchases"], r["customers"])
           for r in streaming.read_monthly_revenue(spark, table).collect()}
    assert got == {"2024-01-01": (190.0, 4, 3), "2024-02-01": (70.0, 1, 1), "2024-03-01": (25.0, 1, 1)}


def test_merge_keeps_first_arrival_and_replay_is_noop(spark, scratch):
    src_dir, table = os.path.join(scratch, "in"), os.path.join(scratch, "merged")
    os.makedirs(src_dir)
    for i, rows in enumerate(_batches()):
        _stage(spark, src_dir, i, rows)
    streaming.run_to_completion(streaming.merge_ledger_stream(
        streaming.ledger_source(spark, src_dir, "ledger_*.parquet", 1), table, os.path.join(scratch, "c1")))
    first = sorted(tuple(r) for r in streaming.read_merged_ledger(spark, table).collect())
    assert [r[0] for r in first] == ["T1", "T2", "T3", "T4", "T5", "T6", "T7", "T8"]
    assert {r[0]: r[7] for r in first}["T2"] == dt.datetime(2024, 1, 9, 10)
    # Replaying a batch (its folder rewritten) and restarting on the checkpoint change nothing.
    ckpt = os.path.join(scratch, "c1")
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # Forget the last commit, as if the run had stopped before committing it.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    streaming.run_to_completion(streaming.merge_ledger_stream(
        streaming.ledger_source(spark, src_dir, "ledger_*.parquet", 1), table, ckpt))
    assert sorted(tuple(r) for r in streaming.read_merged_ledger(spark, table).collect()) == first


def test_folder_table_and_empty_stream(spark, scratch):
    folder = os.path.join(scratch, "ledger_table")
    _write_batch(spark, folder, 0, _batches()[0])
    table, ckpt = os.path.join(scratch, "metrics"), os.path.join(scratch, "ckpt")
    source = streaming.ledger_table_source(spark, os.path.join(folder, "part000"))
    streaming.run_to_completion(streaming.customer_metrics_stream(source, table, ckpt))
    got = {r["customer_id"]: r["purchase_count"] for r in streaming.read_customer_metrics(spark, table).collect()}
    assert got == {"A": 2, "B": 1}
    assert streaming.read_monthly_revenue(spark, os.path.join(scratch, "never_written")).count() == 0
    assert streaming.read_merged_ledger(spark, os.path.join(scratch, "never_written")).count() == 0


def _arrivals(customers: int = 3) -> list[list]:
    """25 made-up batches of a purchase for each customer, 10 days apart; some arrive two batches late, and each is delivered again."""
    start, batches = dt.date(2024, 1, 1), [[] for _ in range(25)]
    for i in range(25):
        for c in range(customers):
            if c == 1 and 8 <= i < 20:
                continue  # stays away for 130 days
            day = start + dt.timedelta(days=10 * i)
            for at in {min(i + 2 * (i % 5 == 3), 24), min(i + 6, 24)}:
                batches[at].append(_row(f"T{i}-{c}", f"C{c}", day, 10.0 + i, dt.datetime.combine(start, dt.time()) + dt.timedelta(days=10 * at, hours=c)))
    return batches


def test_snapshots_bound_what_readers_take(spark, scratch):
    src_dir = os.path.join(scratch, "in")
    os.makedirs(src_dir)
    profiles = spark.createDataFrame([("C0", 2.0), ("C1", 2.0), ("C2", float("nan")), ("C9", 1.0)], "customer_id string, frequency_weeks double")
    batches = _arrivals()

    def run() -> None:
        for stream, name in ((streaming.purchase_days_stream, "days"), (streaming.restatement_stream, "restated"), (streaming.customer_metrics_stream, "metrics")):
            source = streaming.ledger_source(spark, src_dir, "ledger_*.parquet", 1)
            streaming.run_to_completion(stream(source, f"{scratch}/{name}", f"{scratch}/{name}-ckpt"))

    def overdue() -> set:
        return {tuple(r) for r in streaming.read_overdue_customers(spark, f"{scratch}/days", profiles).collect()}

    for i, rows in enumerate(batches[:15]):
        _stage(spark, src_dir, i, rows)
    run()
    left, back = dt.date(2024, 1, 1) + dt.timedelta(days=70), dt.date(2024, 1, 1) + dt.timedelta(days=200)
    since = left + dt.timedelta(days=43)
    assert overdue() == {("C1", left, since, None)}
    for i, rows in enumerate(batches[15:], 15):
        _stage(spark, src_dir, i, rows)
    run()
    assert overdue() == {("C1", left, since, back)}
    everything = spark.createDataFrame([r for b in batches for r in b], LEDGER_SCHEMA)
    want = {r["customer_id"]: (r["n"], r["s"]) for r in usable_purchases(everything).groupBy("customer_id").agg(F.count("*").alias("n"), F.sum("amount").alias("s")).collect()}
    assert {r["customer_id"]: (r["purchase_count"], r["total_revenue"]) for r in streaming.read_customer_metrics(spark, f"{scratch}/metrics").collect()} == want
    restated = streaming.read_restatements(spark, f"{scratch}/restated").collect()
    assert sum(r["added_purchases"] for r in restated) == sum(n for n, _ in want.values())
    assert sum(r["added_revenue"] for r in restated) == sum(s for _, s in want.values())
    assert len({r["month"] for r in restated}) < len(restated) and all(r["complete_percent"] <= 100 for r in restated)
    # Batches before the newest snapshot are not read.
    files = streaming.read_customer_metrics(spark, f"{scratch}/metrics").inputFiles()
    assert files and not any(f"batch_id={i}/" in f for f in files for i in range(20))


def test_restated_sums_are_not_added_up_in_one_task(spark, scratch):
    arrived = dt.datetime(2024, 2, 3)
    seen = spark.createDataFrame([(f"T{i}", (arrived, dt.date(2024, 1 + i % 2, 1), 2.0), arrived, arrived) for i in range(20)],
                                 "transaction_id string, row struct<ingested_at: timestamp_ntz, date: date, amount: double>, since timestamp, latest timestamp")
    # As in a stream, which runs without adaptive execution.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    before = {key: spark.conf.get(key) for key in settings}
    group, context = f"restated-{scratch}", spark.sparkContext
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        context.setJobGroup(group, "figures of a batch")
        watch._add_known(seen, f"{scratch}/restated", 0)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    status = context.statusTracker()
    tasks = [status.getStageInfo(stage).numTasks for job in status.getJobIdsForGroup(group) for stage in status.getJobInfo(job).stageIds]
    assert 7 in tasks and 1 in tasks
    assert len([f for folder in os.listdir(f"{scratch}/restated-snapshots") for f in os.listdir(f"{scratch}/restated-snapshots/{folder}") if f.endswith(".parquet")]) == 1
    assert {tuple(r)[2:4] for r in streaming.read_restatements(spark, f"{scratch}/restated").collect()} == {(10, 20.0)}
