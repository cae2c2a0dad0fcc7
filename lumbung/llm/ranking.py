"""Ranks within groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group is ranked in this many slices of the order's hash range.
SLICE_BITS = 10


def rank_by_hash(rows: DataFrame, groups: list[str], order: str, rank: str = "rank") -> DataFrame:
    """Add the 0-based ``rank`` of each row by the 64-bit hash ``order`` within its group.

    A window over the group would sort a hot group in one task.  Here each
    group is cut into slices of the hash range: a row's rank is its rank in
    the slice plus the number of rows in the slices before.  ``order`` must be
    spread over the whole range; null group values form a group.
    """
    slice_of = F.shiftrightunsigned(F.col(order), 64 - SLICE_BITS).cast("int")
    sliced = rows.withColumn("_slice", slice_of)
    counts = sliced.groupBy(*groups, "_slice").agg(F.count("*").alias("_count"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(name).alias(f"_of_{name}") for name in (*groups, "_slice")],
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"),
    )
    within = Window.partitionBy(*groups, "_slice").orderBy(order)
    ranked = sliced.withColumn("_within", F.row_number().over(within) - 1)
    same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in (*groups, "_slice")])
    joined = ranked.join(offsets, same)
    return joined.select(*[c for c in rows.columns if c != rank], (F.col("_before") + F.col("_within")).alias(rank))
