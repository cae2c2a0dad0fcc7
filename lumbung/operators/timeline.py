"""Values as of an earlier time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_before(
    rows: DataFrame, group: str, time: str, values: Sequence[str], distance: Column, slice_seconds: int = 6 * 3600, out: str = "earlier"
) -> DataFrame:
    """``rows`` with the struct ``out``: the group's last ``time`` at least ``distance`` earlier, and its ``values``.

    ``distance`` is an interval.  Of rows with equal times, the one with the
    greatest ``values`` counts; without an earlier row the struct is null.
    ``time`` is a timestamp and must not be null.

    Time is cut into slices of ``slice_seconds``.  A row looks back within the
    slice that its earlier time falls in, to which the last row of the slices
    before is added.  So a task sorts one slice of a group at a time, however
    many rows the group has, and only one row per slice is carried forward.
    Slices so short that most hold a single row would carry every row.
    """

    def slice_of(at: Column) -> Column:
        return F.window(at, f"{slice_seconds} seconds")["start"]

    # Each row stands in the table twice: at its own time with its values, and as a question at the earlier time.
    at = F.when(F.col("_asks"), F.col(time) - distance).otherwise(F.col(time))
    found = F.max(F.when(~F.col("_asks"), F.struct(F.col(time), *values)))
    both = rows.withColumn("_own", slice_of(F.col(time))).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_asks"))
    both = both.withColumn("_slice", slice_of(at))
    # Questions count here only where they bring a slice that their rows do not.
    last = both.where(~F.col("_asks") | (F.col("_slice") != F.col("_own"))).groupBy(group, "_slice").agg(found.alias("_last"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("_last", F.max("_last").over(before)).where(F.col("_last").isNotNull())
    kept = [F.col("_last")[name].alias(name) for name in dict.fromkeys([time, *values]) if name != group]
    carried = last.select(group, "_slice", F.lit(False).alias("_asks"), *kept)
    upto = Window.partitionBy(group, "_slice").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answered = both.drop("_own").unionByName(carried, allowMissingColumns=True).withColumn(out, found.over(upto))
    return answered.where("_asks").select(*rows.columns, out)
