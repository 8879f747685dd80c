"""Comparison of result tables, order-insensitive, exact except for doubles."""

from __future__ import annotations

import math

import pandas as pd


def _normal(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NA else v for v in rec))
    return rows


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-12) -> None:
    """Same columns and the same multiset of rows (doubles within ``rel``)."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    expected = expected[list(actual.columns)]
    a = sorted(_normal(actual), key=_sort_key)
    b = sorted(_normal(expected), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for col, va, vb in zip(actual.columns, ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9), (col, ra, rb)
            else:
                assert va == vb, (col, ra, rb)
