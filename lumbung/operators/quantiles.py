"""Exact quantiles of many groups at once, whatever their sizes.

No group is sorted or gathered.  Every group starts with one range from its
smallest to its largest value.  Each round cuts the ranges that hold too many
rows into equal parts, counts the rows of all parts of all groups in one
grouped aggregate, and goes on with the parts that hold a wanted rank.  Once a
range holds few rows, its distinct values are ranked.  A round reads the keys
and one column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.session import store

#: Ranges with at most so many rows are ranked by one task.
RANKED_ROWS = 100_000
#: Parts that a range is cut into.
PARTS = 1000


def _same(keys: Sequence[str], other: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"r.{key}").eqNullSafe(F.col(f"{other}.{key}")) for key in keys])


def _inside(rows: DataFrame, ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that fall into a range, with the range's columns."""
    fits = _same(keys, "g") & F.col("r._v").between(F.col("g._low"), F.col("g._high"))
    return rows.alias("r").join(ranges.alias("g"), fits).select("r.*", "g._low", "g._high", "g._below", "g._ranks")


def _part() -> Column:
    """The number of the part that a value falls into; it never falls as the value rises."""
    width, v = F.col("_high") - F.col("_low"), F.col("_v")
    even = F.least(F.floor((v - F.col("_low")) / width * PARTS), F.lit(PARTS - 1))
    # A range that reaches to infinity, or is wider than any number, is cut at its ends and at zero.
    ends = F.when(v == F.col("_low"), 0).when(v == F.col("_high"), PARTS - 1).when(v < 0, 1).otherwise(2)
    return F.when(width < float("inf"), even).otherwise(ends)


def ranked_values(rows: DataFrame, keys: Sequence[str], wanted: DataFrame) -> DataFrame:
    """The values at the wanted ranks of every group: ``keys``, ``rank``, ``value``.

    ``rows`` holds ``keys``, ``_v`` (double) and how often it counts, ``_c``.
    ``wanted`` holds one row per group: ``keys``, its smallest and largest
    value ``_low`` and ``_high``, its number of rows ``_rows`` and the wanted
    0-based ranks ``_ranks``.
    """
    keys = list(keys)
    ranges = store(wanted.select(*keys, "_low", "_high", F.lit(0).cast("long").alias("_below"), "_rows", "_ranks"), "ranges")
    wide = (F.col("_rows") > RANKED_ROWS) & (F.col("_low") < F.col("_high"))
    done = []
    while not ranges.where(wide).isEmpty():
        done.append(ranges.where(~wide))
        parts = _inside(rows, ranges.where(wide), keys).groupBy(*keys, F.col("_low").alias("_from"), "_below", "_ranks", _part().alias("_part")).agg(
            F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.sum("_c").alias("_rows")
        )
        before = Window.partitionBy(*keys, "_from").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.withColumn("_below", F.col("_below") + F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        held = F.filter("_ranks", lambda rank: (rank >= F.col("_below")) & (rank < F.col("_below") + F.col("_rows")))
        ranges = store(parts.withColumn("_ranks", held).where(F.size("_ranks") > 0).select(*ranges.columns), "ranges")
    ranges = reduce(DataFrame.unionByName, done, ranges)
    counts = _inside(rows, ranges, keys).groupBy(*keys, "_low", "_below", "_ranks", "_v").agg(F.sum("_c").alias("_c"))
    upto = Window.partitionBy(*keys, "_low").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ends = counts.withColumn("_end", F.col("_below") + F.sum("_c").over(upto))
    here = F.filter("_ranks", lambda rank: (rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c")))
    return ends.select(*keys, F.explode(here).alias("rank"), F.col("_v").alias("value"))


def grouped_quantiles(
    df: DataFrame, keys: Sequence[str], col: str, probs: Mapping[str, float], between: bool = True, times: str | None = None
) -> DataFrame:
    """Per group: its number of ``rows`` and one exact quantile for each name in ``probs``.

    With ``between``, a quantile interpolates linearly at the 0-based position
    (rows - 1) * p; otherwise it is the value at the 1-based position
    ceil(rows * p).  ``times`` names a column that tells how often a row
    counts.  Null and NaN values are left out; null keys form groups.
    """
    keys = list(keys)
    v = F.col(col).cast("double")
    rows = df.select(*keys, v.alias("_v"), (F.col(times) if times else F.lit(1)).cast("long").alias("_c")).where(v.isNotNull() & ~F.isnan(v))
    count = F.col("_rows")

    def place(prob: float) -> Column:
        return (count - 1) * F.lit(prob) if between else F.greatest(F.ceil(count * F.lit(prob)) - 1, F.lit(0))

    ranks = F.array_distinct(F.array(*[end(place(p)).cast("long") for p in probs.values() for end in (F.floor, F.ceil)]))
    sizes = rows.groupBy(*keys).agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.sum("_c").alias("_rows"))
    wanted = store(sizes.withColumn("_ranks", ranks), "groups")
    found = ranked_values(rows, keys, wanted).groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("_at"))

    def quantile(prob: float) -> Column:
        low, high = (F.col("_at")[end(place(prob)).cast("long")] for end in (F.floor, F.ceil))
        return F.when(low == high, low).otherwise(low + (place(prob) - F.floor(place(prob))) * (high - low))

    joined = wanted.alias("r").join(found.alias("g"), _same(keys, "g")).select("r.*", "g._at")
    return joined.select(*keys, count.alias("rows"), *[quantile(p).alias(name) for name, p in probs.items()])
