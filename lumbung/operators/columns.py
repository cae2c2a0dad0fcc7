"""Column transforms over any DataFrame: struct flattening, widened products,
date parts and JSON encoding.  All are built-in expressions (no Python)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_struct(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Replace struct column ``col`` by its fields as top-level columns."""
    fields = df.schema[col].dataType.fieldNames()
    others = [c for c in df.columns if c != col]
    return df.select(*others, *[F.col(f"{col}.{f}").alias(prefix + f) for f in fields])


def multiply_columns(a: Column, b: Column) -> Column:
    """``a * b`` with both sides widened to 64-bit integers first (no 32-bit overflow)."""
    return a.cast("bigint") * b.cast("bigint")


def date_parts(ts: Column) -> dict[str, Column]:
    """Year, month and weekday (Sunday 1 to Saturday 7) of a date or timestamp."""
    return {"year": F.year(ts), "month": F.month(ts), "weekday": F.dayofweek(ts)}


def encode_json(cols: Sequence[str]) -> Column:
    """UTF-8 JSON bytes of the given columns as one object; nulls are written as JSON null."""
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")
