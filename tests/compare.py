"""Order-insensitive comparison of query results, with a tolerance for doubles."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

import duckdb

from parcelpoint.schemas import TABLES


def duck_views(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table under ``path`` registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}" if math.isfinite(v) else str(v)))
        elif isinstance(v, bool):
            out.append((2, str(v)))
        elif isinstance(v, (_dt.datetime, _dt.date)):
            out.append((3, v.isoformat()))
        else:
            out.append((4, repr(v)))
    return out


def _same(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff_rows(got: list, want: list, ordered: bool = False, rel: float = 1e-9, abs_: float = 1e-6) -> str | None:
    """None when both results hold the same rows, else a short description of the first difference."""
    g = [tuple(_norm(v) for v in r) for r in got]
    w = [tuple(_norm(v) for v in r) for r in want]
    if len(g) != len(w):
        return f"row count {len(g)} != {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    for a, b in zip(g, w):
        if not _same(a, b, rel, abs_):
            return f"first difference: {a} != {b}"
    return None
