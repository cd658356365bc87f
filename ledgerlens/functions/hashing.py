"""Repeatable uniform numbers for what-if scenarios.

``rand(seed)`` depends on how rows are partitioned, so a rerun on a resized cluster
would draw different numbers. Here the draw is a pure function of seed, purpose and
row key: the first 8 hex digits of ``md5('seed|purpose|key')`` over 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(seed: int, purpose: str, key: Column) -> Column:
    """A value in [0, 1) that depends only on ``seed``, ``purpose`` and ``key``."""
    text = F.concat(F.lit(f"{seed}|{purpose}|"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("long").cast("double") / F.lit(TWO_POW_32)
