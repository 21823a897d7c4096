"""Comparing query results as multisets of plain Python values."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

from pyspark.sql import Row


def plain(v):
    """A hashable, comparable form of a value from Spark or DuckDB."""
    if isinstance(v, Row):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(plain(x) for x in r) for r in rows)


def diff(got, want, limit: int = 5) -> str:
    """'' when the two row collections are equal as multisets, else a short report."""
    g, w = multiset(got), multiset(want)
    if g == w:
        return ""
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"{sum(g.values())} rows vs {sum(w.values())} expected; unexpected {extra}; missing {missing}"
