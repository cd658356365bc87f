"""Segments found from behaviour: against every possible division of a few customers, and on the sample tables."""

from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
import pytest

from ledgerlens.operators import scenarios, segments
from ledgerlens.plans import scenario_jobs
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import read_profiles
from tests.conftest import data_root
from tests.ledgers import ledger


def cost(points: np.ndarray, groups: np.ndarray) -> float:
    return sum(((points[groups == g] - points[groups == g].mean(0)) ** 2).sum() for g in set(groups))


def points_of(rows: list) -> np.ndarray:
    logs = np.log([(r["avg_check"], r["weeks_between"]) for r in rows])
    return (logs - logs.mean(0)) / logs.std(0)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_no_division_is_much_better(spark, seed):
    rnd = random.Random(seed)
    rows = [(f"c{i}", day, rnd.choice([20, 90, 700]) + rnd.randint(0, 30)) for i in range(9) for day in ("01-03", f"0{rnd.randint(2, 9)}-11")]
    found = segments.behaviour_segments(ledger(spark, [*rows, ("once", "05-05", 80)])).collect()
    assert [(r["weeks_between"], r["group_number"]) for r in found if r["customer_id"] == "once"] == [(None, None)]
    found = [r for r in found if r["customer_id"] != "once"]
    points, groups = points_of(found), np.array([r["group_number"] for r in found])
    assert cost(points, groups) <= 1.02 * min(cost(points, np.array(g)) for g in product(range(3), repeat=len(found)))
    means = [points[groups == g, 0].mean() for g in (1, 2, 3)]
    assert means == sorted(means, reverse=True)


def test_few_different_customers(spark):
    alike = [(f"c{i}", day, amount) for i, amount in enumerate([50, 50, 80, 50]) for day in ("01-01", "01-15")]
    found = {r["customer_id"]: r["group_number"] for r in segments.behaviour_segments(ledger(spark, alike)).collect()}
    assert found == {"c0": 2, "c1": 2, "c2": 1, "c3": 2}
    assert {r["group_number"] for r in segments.behaviour_segments(ledger(spark, alike[:4])).collect()} == {1}
    assert {r["group_number"] for r in segments.behaviour_segments(ledger(spark, alike[:1])).collect()} == {None}
    assert segments.behaviour_segments(ledger(spark, alike).where("false")).count() == 0


def test_coarse_summaries_lead_to_the_same_groups(spark, monkeypatch):
    folder = os.path.join(data_root(), "sf0.01")
    fine = scenario_jobs.behaviour_segments(spark, folder).collect()
    monkeypatch.setattr(segments, "MAX_SQUARES", 1)
    coarse = scenario_jobs.behaviour_segments(spark, folder).collect()
    divided = [[r for r in rows if r["group_number"]] for rows in (fine, coarse)]
    assert cost(points_of(divided[1]), np.array([r["group_number"] for r in divided[1]])) <= 1.005 * cost(
        points_of(divided[0]), np.array([r["group_number"] for r in divided[0]]))


def test_settings_serve_scenarios(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    customers = scenario_jobs.behaviour_segments(spark, folder, out_dir=scratch)
    assert customers.columns == ["customer_id", "avg_check", "weeks_between", "group_number"]
    settings = sinks.read_results(spark, f"{scratch}/settings")
    rows = settings.collect()
    sizes = {r["group_number"]: r["count"] for r in customers.where("group_number is not null").groupBy("group_number").count().collect()}
    assert {r["group_number"]: r["share"] for r in rows} == {g: pytest.approx(n / sum(sizes.values())) for g, n in sizes.items()}
    cohorts = scenarios.assign_cohorts(read_profiles(spark, folder), settings)
    assert {r["cohort"] for r in cohorts.select("cohort").distinct().collect()} == set(segments.SEGMENTS)
