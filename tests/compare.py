"""Comparing a DataFrame with rows from another engine, as multisets, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, round_floats: bool = True):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") if round_floats else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, round_floats) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, round_floats)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), round_floats)
    return v


def _coarse(v):
    """Sort key that tolerates last-digit float differences: floats rounded to 6 digits, None first."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (2, float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return (3, tuple(_coarse(x) for x in v))
    return (4, repr(v)) if not isinstance(v, (int, str)) else (5, v) if isinstance(v, int) else (6, v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _same_within_tolerance(got, want) -> bool:
    """Multiset equality where floats may differ by summation order (relative 1e-9)."""
    if len(got) != len(want):
        return False
    g = sorted((tuple(_norm(x, False) for x in r) for r in got), key=lambda r: tuple(_coarse(x) for x in r))
    w = sorted((tuple(_norm(x, False) for x in r) for r in want), key=lambda r: tuple(_coarse(x) for x in r))
    return all(_close(a, b) for a, b in zip(g, w))


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, duck_rows, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rows]
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in want]
        return
    g, w = normalise(got), normalise(want)
    if g != w and not _same_within_tolerance(got, want):
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
