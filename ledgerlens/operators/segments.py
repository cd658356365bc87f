"""Customer segments found from buying behaviour: how much customers spend at a time, and how often.

Both figures are compared by their logarithms, in units of their spread. Customers fall into groups around
a centre (k-means). A bad choice of first centres can end in a poor division, so many are tried, on a
summary: customers in the same small square of the plane are one weighted point there. The best centres are
then settled on all customers, one aggregate per step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.value import purchase_metrics
from ledgerlens.session import materialize

#: Names of the groups, by mean purchase from the highest on.
SEGMENTS = ("premium", "regular", "occasional")
#: Decimals to which the summary may round its points; the most that MAX_SQUARES allow are taken.
DECIMALS = (12, 4, 3, 2, 1)
MAX_SQUARES = 20_000
#: Points further out than this many spreads share the outermost squares, which bounds the number of squares.
FURTHEST = 7.0
STARTS, MAX_STEPS = 50, 100


def _square(decimals: int) -> Column:
    bound = F.lit(FURTHEST)
    inside = lambda c: F.round(F.greatest(-bound, F.least(bound, F.col(c))) if decimals == DECIMALS[-1] else F.col(c), decimals)
    return F.struct(inside("x").alias("x"), inside("y").alias("y"))


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - centres) ** 2).sum(2)
    return distances.argmin(1), distances.min(1)


def first_centres(points: np.ndarray, weights: np.ndarray, groups: int) -> np.ndarray:
    """Centres of the best division found of weighted points; the points themselves if there are no more than ``groups``."""
    if len(points) <= groups:
        return points
    rnd, best = np.random.default_rng(11), (np.inf, points[:groups])
    for _ in range(STARTS):
        centres = points[rnd.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < groups:  # far points are likelier to be the next centre
            chance = weights * _nearest(points, centres)[1]
            centres = np.vstack([centres, points[rnd.choice(len(points), p=chance / chance.sum())]])
        for _ in range(MAX_STEPS):
            group = _nearest(points, centres)[0]
            mass = np.bincount(group, weights, groups)
            sums = np.stack([np.bincount(group, weights * column, groups) for column in points.T], 1)
            moved = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1)[:, None], centres)
            if np.allclose(moved, centres, 0, 1e-9):
                break
            centres = moved
        best = min(best, ((weights * _nearest(points, centres)[1]).sum(), centres), key=lambda found: found[0])
    return best[1]


def _group(centres: np.ndarray) -> Column:
    """Position of the nearest centre; equal points always get the same."""
    distances = [F.pow(F.col("x") - float(x), F.lit(2)) + F.pow(F.col("y") - float(y), F.lit(2)) for x, y in centres]
    return F.array_position(F.array(*distances), F.array_min(F.array(*distances))).cast("int")


def behaviour_segments(purchases: DataFrame) -> DataFrame:
    """``customer_id, avg_check, weeks_between, lifetime_months, group_number`` of every customer, from purchases that each stand once.

    Group 1 has the highest mean logarithm of ``avg_check``. Customers who bought on one day only have no
    ``weeks_between`` and no group. With fewer different customers than groups, each kind forms one.
    """
    metrics = purchase_metrics(purchases, ["customer_id"])
    days = F.datediff("last_date", "first_date")
    table = materialize(metrics.select(
        "customer_id", "avg_check", F.when(days > 0, days / 7 / (F.col("purchase_count") - 1)).alias("weeks_between"),
        F.col("customer_age_months").alias("lifetime_months")), "buying-behaviour")
    placed = table.where("weeks_between is not null")
    logs = {"x": F.ln("avg_check"), "y": F.ln("weeks_between")}
    spread = placed.agg(*[f(c).alias(f"{f.__name__}_{n}") for n, c in logs.items() for f in (F.avg, F.stddev_pop)]).first()
    for name, log in logs.items():
        deviation = spread[f"stddev_pop_{name}"]
        table = table.withColumn(name, (log - spread[f"avg_{name}"]) / deviation if deviation else F.lit(0.0))
    placed = table.where("weeks_between is not null")

    squares = placed.agg(*[F.approx_count_distinct(_square(d)) for d in DECIMALS]).first()
    decimals = next((d for d, n in zip(DECIMALS, squares) if n <= MAX_SQUARES), DECIMALS[-1])
    summary = placed.groupBy(_square(decimals).alias("square")).agg(F.avg("x"), F.avg("y"), F.count("*")).orderBy("square").drop("square")
    found = np.array(summary.collect(), float).reshape(-1, 3)
    centres = first_centres(found[:, :2], found[:, 2], len(SEGMENTS))
    for _ in range(MAX_STEPS if len(centres) else 0):
        means = {r[0]: r[1:] for r in placed.groupBy(_group(centres)).agg(F.avg("x"), F.avg("y")).collect()}
        moved = np.array([means.get(i + 1, centre) for i, centre in enumerate(centres)], float)
        settled = np.allclose(moved, centres, 0, 1e-9)
        centres = moved
        if settled:
            break
    centres = centres[np.lexsort((centres[:, 1], -centres[:, 0]))]
    group = F.when(F.col("weeks_between").isNotNull(), _group(centres)) if len(centres) else F.lit(None).cast("int")
    return table.withColumn("group_number", group).drop("x", "y")


def segment_settings(customers: DataFrame) -> DataFrame:
    """Scenario settings of each group: its share of the grouped customers, their purchases, and how long they stay."""
    grouped = customers.where("group_number is not null")
    everyone = grouped.agg(F.count("*").alias("_all"))
    return (grouped.groupBy("group_number").agg(
                F.count("*").alias("_n"), F.avg("avg_check").alias("avg_check"), F.stddev_pop("avg_check").alias("check_std"),
                F.avg("weeks_between").alias("frequency_weeks"), F.greatest(F.lit(1), F.round(F.avg("lifetime_months")).cast("int")).alias("lifetime_months"))
            .crossJoin(F.broadcast(everyone))
            .select("group_number", F.element_at(F.array(*map(F.lit, SEGMENTS)), F.col("group_number")).alias("segment"),
                    (F.col("_n") / F.col("_all")).alias("share"), "avg_check", "check_std", "frequency_weeks", "lifetime_months"))
