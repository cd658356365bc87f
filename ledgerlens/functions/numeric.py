"""Rounding and money arithmetic that give the same cents on every engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed exactly as a decimal with four places, then turned into a double.
# A double sum depends on the order rows arrive in, which differs between runs and
# partitionings; the decimal sum does not.
MONEY = "decimal(18,4)"
# Customer totals and values, up to 10^24.
TOTAL = "decimal(28,4)"


def round_half_even(col: Column, places: int = 0) -> Column:
    """Round ``col`` to ``places`` decimals by scaling, rounding half to even, and scaling back.

    This is ``rint(x * 10^k) / 10^k``. Spark's ``round`` and ``bround`` work on the
    decimal expansion instead and turn 1.015 into 1.02; scaling the double first gives 1.01.
    """
    if places == 0:
        return F.rint(col)
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def money_sum(col: Column) -> Column:
    """Exact sum of a money column, returned as a double."""
    return F.sum(col.cast(MONEY)).cast("double")


def total_sum(col: Column) -> Column:
    """Exact sum of customer totals or values, which outgrow the width of single purchases."""
    return F.sum(col.cast(TOTAL)).cast("double")


def lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation between ``lo`` and ``hi`` at ``t`` in [0, 1].

    Interpolates from the nearer end, so ``t = 0`` gives ``lo`` and equal ends give
    exactly that value.
    """
    diff = hi - lo
    return F.when(t >= F.lit(0.5), hi - diff * (F.lit(1.0) - t)).otherwise(lo + diff * t)
