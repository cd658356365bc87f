"""Ranking by ranges equals the plain single-window form, including hot keys and ties."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import exact_quantiles, running_totals


@pytest.fixture(scope="module")
def skewed(spark):
    # A third of the rows sit on one group key, and values repeat heavily.
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else f"g{rnd.randrange(40)}"
        rows.append((group, f"k{i:05d}", float(rnd.choice([1, 2, 2, 3, 5, 8, 13]) * 10 + (i % 7 == 0) * rnd.random())))
    rows.append((None, "knull", 4.0))
    return spark.createDataFrame(rows, "grp string, key string, v double")


@pytest.mark.parametrize("rows_per_range", [400, 1_000_000])
def test_running_totals_match_plain_window(spark, skewed, rows_per_range):
    got = running_totals(skewed, [("v", False), ("key", True)], partition_by=["grp"],
                         weight=F.col("v").cast("decimal(20,4)"), rows_per_range=rows_per_range,
                         rank_col="r", cum_col="c", total_col="t", size_col="s")
    w = Window.partitionBy("grp").orderBy(F.col("v").desc(), F.col("key").asc())
    want = skewed.select(
        "key", F.row_number().over(w).alias("r"),
        F.sum(F.col("v").cast("decimal(20,4)")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"),
        F.sum(F.col("v").cast("decimal(20,4)")).over(Window.partitionBy("grp")).alias("t"),
        F.count(F.lit(1)).over(Window.partitionBy("grp")).alias("s"))
    g = {r["key"]: (r["r"], r["c"], r["t"], r["s"]) for r in got.select("key", "r", "c", "t", "s").collect()}
    e = {r["key"]: (r["r"], r["c"], r["t"], r["s"]) for r in want.collect()}
    assert g == e


def test_global_rank_uses_many_ranges(spark, skewed):
    got = running_totals(skewed, [("v", True), ("key", True)], rows_per_range=400, rank_col="r", cum_col="c")
    ranks = sorted(r["r"] for r in got.select("r").collect())
    assert ranks == list(range(1, skewed.count() + 1))


@pytest.mark.parametrize("rows_per_range", [700, 1_000_000])
def test_exact_quantiles_match_numpy(spark, skewed, rows_per_range):
    qs = {"q10": 0.1, "q40": 0.4, "q50": 0.5, "q70": 0.7, "q90": 0.9, "q100": 1.0, "q0": 0.0}
    got = exact_quantiles(skewed, "v", qs, group_by=["grp"], rows_per_range=rows_per_range)
    pdf = skewed.toPandas()
    for r in got.collect():
        vals = pdf[pdf.grp.isna()].v if r["grp"] is None else pdf[pdf.grp == r["grp"]].v
        assert r["n"] == len(vals)
        for name, q in qs.items():
            assert r[name] == pytest.approx(float(np.quantile(vals.to_numpy(), q)), rel=1e-12, abs=1e-12)


def test_median_midpoint(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    r = exact_quantiles(df, "v", {"m": 0.5}, midpoint=True, rows_per_range=1).first()
    assert r["m"] == 3.0 and r["n"] == 4
