"""Comparison helpers: rows as sorted, rounded tuples."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)
