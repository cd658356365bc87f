"""Row-set comparison of a Spark result with a pandas frame (order-free, tolerant floats)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        # Dates come back as midnight timestamps from some readers; compare them as dates.
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.astype(object).itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            key.append((1, float(v)))
        else:
            key.append((2, str(v)))
    return key


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, label: str = "") -> None:
    assert list(got.columns) == list(want.columns), f"{label}: columns {list(got.columns)} != {list(want.columns)}"
    g, w = sorted(_rows(got), key=_sort_key), sorted(_rows(want), key=_sort_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows != {len(w)} rows"
    bad = [(x, y) for x, y in zip(g, w) if not all(same(p, q) for p, q in zip(x, y))]
    assert not bad, f"{label}: {len(bad)} rows differ, e.g. {bad[:3]}"
