"""Order-insensitive comparison of Spark results with rows from DuckDB or hand-built expectations.

Floats compare with a relative tolerance of 1e-9; rows are paired after sorting on a coarse form.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame, Row

TOLERANCE = 1e-9


def norm(v):
    """A hashable, comparable form of a value; nested values become tuples, structs compare by name."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else (0.0 if v == 0 else v)
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Row):
        return norm(v.asDict(recursive=False))
    if isinstance(v, dict):
        return tuple(sorted(((norm(k), norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def coarse(v):
    """Sort key: floats rounded to 4 places so tiny differences do not reorder rows."""
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, tuple):
        return tuple(coarse(x) for x in v)
    return v


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def assert_same(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), f"columns differ: {a_cols} vs {e_cols}"
    a = sorted(a_rows, key=lambda r: (repr(coarse(r)), repr(r)))
    e = sorted(e_rows, key=lambda r: (repr(coarse(r)), repr(r)))
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert close(x, y), f"first differing row:\n  spark:    {x}\n  expected: {y}"
