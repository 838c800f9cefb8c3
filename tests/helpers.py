"""Comparison helpers for tests: order-free row multisets with float tolerance."""

from __future__ import annotations

import math


def norm(v, places: int = 6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows(df, places: int = 6) -> list:
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str, places: int = 6) -> tuple[list[str], list]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x, places) for x in r) for r in res.fetchall()), key=repr)
