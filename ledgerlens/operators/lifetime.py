"""How likely customers are still active, and what they will spend, from the months in which they bought.

The model: before each month after the first buying month a customer leaves for good with probability
``theta``. While active, they buy in a month with a probability of their own, drawn for each customer from a Beta
distribution with ``alpha`` and ``beta``. What counts of a customer is the number of buying months after the first, the
last of them, and the months observed. So the likelihood needs one row for each such combination, whose
number depends on the length of the ledger and not on its customers. Each step of the search rates many
parameters in one pass over these rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import MONEY
from ledgerlens.session import materialize

HISTORY = ["bought", "last", "observed"]
FORECAST_MONTHS = 12
#: Bounds of the search: logit of alpha / (alpha + beta), logarithm of alpha + beta, logit of theta.
LIMITS = np.array([[-9.0, 9.0], [-6.0, 9.0], [-12.0, 6.0]])


def buying_months(purchases: DataFrame, until: dt.date) -> DataFrame:
    """``customer_id, buying_months, last_month, total`` and ``HISTORY`` in months after the first, from purchases up to ``until``'s month."""
    month = F.trunc("date", "month")
    months = purchases.where(F.col("date") <= F.last_day(F.lit(until))).groupBy("customer_id", month.alias("month")).agg(F.sum(F.col("amount").cast(MONEY)).alias("_sum"))
    table = months.groupBy("customer_id").agg(F.count("*").alias("buying_months"), F.min("month").alias("_first"), F.max("month").alias("last_month"),
                                              F.sum("_sum").cast("double").alias("total"))

    def since_first(day: Column) -> Column:
        return ((F.year(day) - F.year("_first")) * 12 + F.month(day) - F.month("_first")).cast("int")

    return (table.withColumn("bought", (F.col("buying_months") - 1).cast("int")).withColumn("last", since_first(F.col("last_month")))
            .withColumn("observed", since_first(F.lit(until))).drop("_first"))


def _likelihoods(bought: np.ndarray, last: np.ndarray, observed: np.ndarray, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Likelihood of each history, and its part in which the customer is still active, by row of ``alpha, beta, theta``."""
    alpha, beta, theta = (parameters[:, i : i + 1] for i in range(3))
    steps = np.arange(max(int(observed.max(initial=0)), 1))
    # Logarithms of rising products, which the ratios of Beta functions consist of.
    buys, skips, both = (np.concatenate([np.zeros((len(parameters), 1)), np.cumsum(np.log(c + steps), 1)], 1) for c in (alpha, beta, alpha + beta))

    def active_through(month: np.ndarray | int) -> np.ndarray:
        skipped = np.maximum(month - bought, 0)
        at = np.broadcast_to(month, bought.shape)
        return np.exp(buys[:, bought] + skips[:, skipped] - both[:, at] + at * np.log1p(-theta))

    still = active_through(observed)
    left = np.zeros_like(still)
    for month in steps:
        left += np.where((last <= month) & (month < observed), theta * active_through(month), 0.0)
    return still + left, still


def _parameters(points: np.ndarray) -> np.ndarray:
    """``alpha, beta, theta`` of points in the space of the search."""
    share, size, theta = 1 / (1 + np.exp(-points[:, 0])), np.exp(points[:, 1]), 1 / (1 + np.exp(-points[:, 2]))
    return np.stack([share * size, (1 - share) * size, theta], 1)


def fit_lifetimes(histories: DataFrame, precision: float = 0.01) -> tuple[float, float, float]:
    """``alpha, beta, theta`` of the greatest likelihood. ``histories`` has ``HISTORY`` and the number of ``customers`` with it.

    A grid of five values for each parameter moves to its best point, and narrows where that lies inside.
    """
    center, width = np.array([-1.0, 1.0, -3.0]), np.array([4.0, 4.0, 4.0])
    grid = np.array(list(product((-1.0, -0.5, 0.0, 0.5, 1.0), repeat=3)))
    while (width > precision).any():
        points = np.clip(center + grid * width, LIMITS[:, 0], LIMITS[:, 1])
        parameters = _parameters(points)

        def rate(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for t in tables:
                whole, _ = _likelihoods(*(t[c].to_numpy() for c in HISTORY), parameters)
                yield pd.DataFrame({"point": np.arange(len(parameters)), "fit": np.log(whole) @ t["customers"].to_numpy()})

        fits = histories.mapInPandas(rate, "point int, fit double").groupBy("point").agg(F.sum("fit").alias("fit")).toPandas()
        if fits.empty:
            break
        # Of equally good points the nearest: at a bound several are the same.
        fits["far"] = np.abs(grid[fits["point"]]).sum(1)
        best = int(fits.sort_values(["fit", "far"], ascending=[False, True])["point"].iloc[0])
        inside = (np.abs(grid[best]) < 1) | (points[best] == LIMITS[:, 0]) | (points[best] == LIMITS[:, 1])
        center, width = points[best], np.where(inside, width / 2, width)
    alpha, beta, theta = _parameters(center[None])[0]
    return float(alpha), float(beta), float(theta)


def expected_value(customers: DataFrame, histories: DataFrame, alpha: float, beta: float, theta: float) -> DataFrame:
    """Chance of being active in the last month observed, and buying months and revenue expected in the twelve months after it."""
    def outlook(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for t in tables:
            bought, last, observed = (t[c].to_numpy() for c in HISTORY)
            whole, still = _likelihoods(bought, last, observed, np.array([[alpha, beta, theta]]))
            active = still[0] / whole[0]
            months = active * (alpha + bought) / (alpha + beta + observed) * ((1 - theta) ** np.arange(1, FORECAST_MONTHS + 1)).sum()
            yield t[HISTORY].assign(active_probability=active, expected_months=months)

    by_history = materialize(histories.mapInPandas(outlook, "bought int, last int, observed int, active_probability double, expected_months double"), "outlooks")
    return (customers.join(by_history, HISTORY).withColumn("expected_revenue", F.col("expected_months") * F.col("total") / F.col("buying_months"))
            .select("customer_id", "buying_months", "last_month", "active_probability", "expected_months", "expected_revenue",
                    F.lit(alpha).alias("alpha"), F.lit(beta).alias("beta"), F.lit(theta).alias("theta")))


def probabilistic_value(purchases: DataFrame, until: dt.date) -> DataFrame:
    """``expected_value`` of every customer with a purchase up to ``until``'s month, with the fitted parameters."""
    customers = materialize(buying_months(purchases, until), "buying_months")
    histories = materialize(customers.groupBy(*HISTORY).agg(F.count("*").alias("customers")), "histories")
    return expected_value(customers, histories, *fit_lifetimes(histories))
