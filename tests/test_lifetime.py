"""Probabilistic lifetimes: likelihoods by plain sums, and parameters recovered from simulated customers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from ledgerlens.operators import lifetime
from tests.ledgers import ledger


def plain_likelihood(bought, last, observed, a, b, theta, grid=20000):
    """By numerical integration over the probability to buy."""
    p = (np.arange(grid) + 0.5) / grid
    density = p ** (a - 1) * (1 - p) ** (b - 1) * math.gamma(a + b) / math.gamma(a) / math.gamma(b) / grid

    def through(month):
        return (1 - theta) ** month * (density * p**bought * (1 - p) ** (month - bought)).sum()

    return through(observed) + sum(theta * through(m) for m in range(last, observed)), through(observed)


def test_likelihoods_match_plain_integration():
    for bought, last, observed in [(0, 0, 0), (0, 0, 5), (2, 3, 3), (3, 4, 9), (6, 6, 20)]:
        whole, still = lifetime._likelihoods(*(np.array([v]) for v in (bought, last, observed)), np.array([[1.5, 2.5, 0.1]]))
        assert (whole[0, 0], still[0, 0]) == pytest.approx(plain_likelihood(bought, last, observed, 1.5, 2.5, 0.1), rel=1e-4)


def test_known_parameters_are_recovered(spark):
    rng = np.random.default_rng(3)
    rows: dict[tuple, int] = {}
    for p in rng.beta(2.0, 3.0, 20000):
        observed = int(rng.integers(1, 36))
        active = min(observed, int(rng.geometric(0.05)) - 1)
        months = np.flatnonzero(rng.random(active) < p) + 1
        key = (len(months), int(months[-1]) if len(months) else 0, observed)
        rows[key] = rows.get(key, 0) + 1
    histories = spark.createDataFrame([(*k, n) for k, n in rows.items()], "bought int, last int, observed int, customers long")
    alpha, beta, theta = lifetime.fit_lifetimes(histories)
    assert alpha == pytest.approx(2.0, rel=0.12) and beta == pytest.approx(3.0, rel=0.12) and theta == pytest.approx(0.05, rel=0.1)


def test_months_of_a_small_ledger(spark):
    table = ledger(spark, [("a", "01-31", 10), ("a", "01-01", 20), ("a", "04-02", 30), ("a", "07-01", 99), ("b", "06-30", 5)])
    got = {r["customer_id"]: tuple(r)[1:] for r in lifetime.buying_months(table, dt.date(2023, 6, 30)).collect()}
    assert got == {"a": (2, dt.date(2023, 4, 1), 60.0, 1, 3, 5), "b": (1, dt.date(2023, 6, 1), 5.0, 0, 0, 0)}
    value = {r["customer_id"]: r for r in lifetime.probabilistic_value(table, dt.date(2023, 6, 30)).collect()}
    assert value["b"]["active_probability"] == 1 and 0 < value["a"]["active_probability"] < 1
    assert value["a"]["expected_revenue"] == pytest.approx(value["a"]["expected_months"] * 30)
    assert lifetime.probabilistic_value(table.limit(0), dt.date(2023, 6, 30)).isEmpty()
