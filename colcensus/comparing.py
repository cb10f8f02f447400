"""Order-free comparison of query results, used to check jobs against reference SQL."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def normalise_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def diff_rows(actual, expected, digits: int = 9, show: int = 5) -> str:
    """Empty string when equal as multisets, otherwise a short description of the difference."""
    a, e = normalise_rows(actual, digits), normalise_rows(expected, digits)
    if a == e:
        return ""
    extra = list((a - e).elements())[:show]
    missing = list((e - a).elements())[:show]
    return (f"{sum(a.values())} rows vs {sum(e.values())} expected; "
            f"unexpected {extra}; missing {missing}")
