"""Scalar column functions: rounding, parsing, labels, formatting and repeatable draws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens import functions as L


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_round_half_even_on_scaled_double(spark):
    vals = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (2.5,), (3.5,)], "x double")
    got = [r["v"] for r in vals.select(L.round_half_even(F.col("x"), 2).alias("v")).collect()]
    assert got == [0.12, 0.55, 1.01, 2.5, 3.5]
    assert [r["v"] for r in vals.select(L.round_half_even(F.col("x"), 0).alias("v")).collect()] == [0, 1, 1, 2, 4]


def test_uniform_matches_known_draws(spark):
    assert one(spark, L.uniform(42, "promo", F.lit("1"))) == 0.4869051568675786
    assert one(spark, L.uniform(42, "promo", F.lit("2"))) == 0.1672233627177775
