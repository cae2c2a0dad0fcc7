"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duck_tables(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` in ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    if hasattr(v, "toArray"):
        return _norm(list(v.toArray()), digits)
    return v


def normalize(rows, digits: int = 9) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(spark_rows, duck_rows, digits: int = 9) -> None:
    a, b = normalize(spark_rows, digits), normalize(duck_rows, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
