"""Comparing a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def json_equal(a, b) -> bool:
    return json.loads(a) == json.loads(b)


def _canonical_json(text: str) -> str:
    """JSON text with every number as a float, so 1 and 1.0 compare equal."""
    def fix(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, list):
            return [fix(x) for x in v]
        return {k: fix(x) for k, x in v.items()}
    return json.dumps(fix(json.loads(text)), sort_keys=True)


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_=1e-9, json_cols=()):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if json_cols:
        left = [tuple(_canonical_json(v) if i in json_cols and v is not None else v
                      for i, v in enumerate(r)) for r in left]
        right = [tuple(_canonical_json(v) if i in json_cols and v is not None else v
                       for i, v in enumerate(r)) for r in right]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for a, b in zip(left, right):
        assert close(a, b, rel, abs_), f"{a} != {b}"
