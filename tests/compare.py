"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ("date", ts.date().isoformat())
        return ("ts", ts.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool):
        return ("num", float(value))
    if isinstance(value, (int, float)):
        return ("num", float(value))
    return ("str", value)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df[list(columns)].itertuples(index=False)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9,
                     round_for_sort: int = 6):
    """Same columns, same multiset of rows; doubles compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                           list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))

    def sort_key(row):
        out = []
        for v in row:
            if v is None:
                out.append((0, ""))
            elif v[0] == "num":
                out.append((1, f"{round(v[1], round_for_sort):.{round_for_sort}f}"))
            else:
                out.append((1, repr(v)))
        return tuple(out)

    a = sorted(rows_of(actual, actual.columns), key=sort_key)
    e = sorted(rows_of(expected, expected.columns), key=sort_key)
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)), (ra, re_)
