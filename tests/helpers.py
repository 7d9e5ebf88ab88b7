"""Comparison helpers for tests: rows as normalised, order-free multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def rows_of(spark, rows, schema):
    """A small DataFrame of made-up rows."""
    return spark.createDataFrame(rows, schema)
