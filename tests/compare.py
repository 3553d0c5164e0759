"""Compare a Spark result with an expected result, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", round(f, 6))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a = normalise(actual)
    e = normalise(expected)
    if a != e:
        sa, se = set(a), set(e)
        only_a = [r for r in a if r not in se][:5]
        only_e = [r for r in e if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected\nonly in actual: {only_a}\nonly in expected: {only_e}"
        )


def assert_matches_sql(df, con, sql: str, label: str = "") -> None:
    """Spark frame ``df`` equals the DuckDB result of ``sql`` (same column order)."""
    expected = con.execute(sql).fetchall()
    assert_same_rows(spark_rows(df), expected, label)
