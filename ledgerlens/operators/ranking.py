"""Global ranks, running totals and exact quantiles without a single-task window.

A window ordered over a whole table (``Window.orderBy`` with no partition) runs in one
task, and so does Spark's exact ``percentile``, which keeps every distinct value of a
group in one buffer. Both break on a table of a billion customers, and both break when
one key holds a third of the rows.

Instead the rows are dealt into ranges of the sort key, so that each range is a
contiguous slice of the global order:

1. ``repartitionByRange`` deals the rows by the whole key, and they are written with the
   number of their range, so later steps and retried tasks see the same ranges;
2. each (range, group) is totalled - a table with at most ranges + groups rows;
3. running totals over that small table give each range the count and weight before it;
4. a window *within* each (range, group) finishes the job, plus those offsets.

The sort key always includes the tie-breaking columns, so a value shared by a third of
the rows still spreads over many ranges. The number of ranges grows with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import lerp
from ledgerlens.session import materialize

# Rows that one task sorts, about.
ROWS_PER_RANGE = 500_000

Order = Sequence[tuple[str, bool]]


def _sort_exprs(order: Order) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def running_totals(df: DataFrame, order: Order, *, partition_by: Sequence[str] = (), weight: Column | None = None,
                   n_rows: int | None = None, rank_col: str = "rank", cum_col: str = "cumulative",
                   total_col: str | None = None, size_col: str | None = None,
                   rows_per_range: int | None = None) -> DataFrame:
    """Add a rank and a running sum of ``weight`` in ``order`` within each ``partition_by`` group.

    ``rank_col`` counts rows from 1; ``cum_col`` sums ``weight`` (1 per row by default) over
    the rows up to and including this one. ``total_col`` and ``size_col``, when named, give
    the group's total weight and row count. ``order`` must make rows unique within a group
    (add the key as the last column), otherwise ties are ranked arbitrarily. Partition keys
    may be NULL; a NULL key is its own group.

    ``n_rows`` is the number of rows, about, and sets the number of ranges; when omitted the
    input is counted, so pass a materialized input.
    """
    partition_by = list(partition_by)
    w = weight if weight is not None else F.lit(1).cast("long")
    if n_rows is None:
        n_rows = df.count()
    ranges = n_rows // (rows_per_range or ROWS_PER_RANGE) + 1
    frame = (Window.unboundedPreceding, Window.currentRow)

    # Group keys travel as one struct: equal structs match even with NULL fields, so the join
    # below is a plain equi-join on (range, key) and reuses the window's partitioning.
    key = F.struct(*[F.col(p) for p in partition_by]) if partition_by else F.lit(0)
    dealt = (df.withColumn("__rt_w", w).withColumn("__rt_key", key)
               .repartitionByRange(ranges, "__rt_key", *_sort_exprs(order)))
    b = materialize(dealt.withColumn("__rt_bucket", F.spark_partition_id()), "ranges")
    totals = b.groupBy("__rt_bucket", "__rt_key").agg(F.count(F.lit(1)).alias("__rt_n"),
                                                      F.sum("__rt_w").alias("__rt_wsum"))
    before = Window.partitionBy("__rt_key").orderBy("__rt_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("__rt_key")
    offsets = totals.select(
        "__rt_bucket", "__rt_key",
        F.coalesce(F.sum("__rt_n").over(before), F.lit(0)).alias("__rt_n_before"),
        F.coalesce(F.sum("__rt_wsum").over(before), F.lit(0)).alias("__rt_w_before"),
        F.sum("__rt_n").over(whole).alias("__rt_size"),
        F.sum("__rt_wsum").over(whole).alias("__rt_total"),
    )
    inner = Window.partitionBy("__rt_bucket", "__rt_key").orderBy(*_sort_exprs(order))
    out = (b.withColumn("__rt_r", F.row_number().over(inner))
            .withColumn("__rt_c", F.sum("__rt_w").over(inner.rowsBetween(*frame)))
            .join(offsets, ["__rt_bucket", "__rt_key"])
            .withColumn(rank_col, (F.col("__rt_r") + F.col("__rt_n_before")).cast("long"))
            .withColumn(cum_col, F.col("__rt_c") + F.col("__rt_w_before")))
    if total_col:
        out = out.withColumn(total_col, F.col("__rt_total"))
    if size_col:
        out = out.withColumn(size_col, F.col("__rt_size"))
    return out.drop("__rt_bucket", "__rt_key", "__rt_w", "__rt_r", "__rt_c", "__rt_n_before", "__rt_w_before",
                    "__rt_size", "__rt_total")


def _interpolate(v0: Column, v1: Column, t: Column, midpoint: bool) -> Column:
    if midpoint:
        return F.when(t > F.lit(0.0), (v0 + v1) / F.lit(2.0)).otherwise(v0)
    return F.when(v0 == v1, v0).otherwise(lerp(v0, v1, t))


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], *, group_by: Sequence[str] = (),
                    midpoint: bool = False, n_rows: int | None = None,
                    rows_per_range: int | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, one row per group with ``n`` and one column per name.

    Quantile ``q`` interpolates linearly at position ``q * (n - 1)`` of the ascending values,
    equal values kept, so equal neighbours give exactly their value. With ``midpoint`` the
    two neighbours are averaged instead, which is the usual median of an even count.
    NULL values are ignored.

    Values are first reduced to (value, multiplicity), so a value repeated by a third of the
    rows is one row, and ranks of the distinct values come from ``running_totals``.
    """
    group_by = list(group_by)
    present = df.filter(F.col(value).isNotNull())
    if n_rows is None:
        n_rows = present.count()
    distinct = present.groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("__eq_m"))
    ranked = running_totals(distinct, [(value, True)], partition_by=group_by, weight=F.col("__eq_m"),
                            n_rows=n_rows, rank_col="__eq_rk", cum_col="__eq_hi", total_col="__eq_n",
                            rows_per_range=rows_per_range)
    # The copies of a value occupy 0-based ranks [_hi - _m, _hi).
    lo_rank = F.col("__eq_hi") - F.col("__eq_m")
    aggs = [F.max("__eq_n").alias("n")]
    cols = []
    for name, q in probs.items():
        pos = F.lit(float(q)) * (F.col("__eq_n") - F.lit(1)).cast("double")
        k0 = F.floor(pos)
        k1 = F.least(k0 + F.lit(1), F.col("__eq_n") - F.lit(1))
        ranked = ranked.withColumn(f"__eq_f_{name}", pos - k0)
        aggs += [
            F.max(F.when((lo_rank <= k0) & (k0 < F.col("__eq_hi")), F.col(value))).alias(f"__eq_v0_{name}"),
            F.max(F.when((lo_rank <= k1) & (k1 < F.col("__eq_hi")), F.col(value))).alias(f"__eq_v1_{name}"),
            F.max(f"__eq_f_{name}").alias(f"__eq_t_{name}"),
        ]
        cols.append(_interpolate(F.col(f"__eq_v0_{name}"), F.col(f"__eq_v1_{name}"), F.col(f"__eq_t_{name}"), midpoint)
                    .alias(name))
    return ranked.groupBy(*group_by).agg(*aggs).select(*group_by, F.col("n").cast("long").alias("n"), *cols)
