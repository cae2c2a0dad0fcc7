"""Grouped aggregates over any DataFrame.

Each is a single ``groupBy().agg()`` with a map-side partial aggregate, so
a group holding a large share of the rows is pre-aggregated in every task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_count_avg(df: DataFrame, keys: Sequence[str], count_col: str, avg_col: str, count_out: str, avg_out: str) -> DataFrame:
    """Non-null count of ``count_col`` and mean of ``avg_col`` per group (null keys form a group)."""
    return df.groupBy(*keys).agg(F.count(count_col).alias(count_out), F.avg(avg_col).alias(avg_out))


def group_extremes(df: DataFrame, keys: Sequence[str], max_col: str, min_col: str, max_out: str, min_out: str) -> DataFrame:
    """Largest ``max_col`` and smallest ``min_col`` per group; null when a group has no value."""
    return df.groupBy(*keys).agg(F.max(max_col).alias(max_out), F.min(min_col).alias(min_out))


def group_mean(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Mean of ``col`` per value of ``key``, in ascending key order."""
    return df.groupBy(key).agg(F.avg(F.col(col).cast("double")).alias(out)).orderBy(key)
