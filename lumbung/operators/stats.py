"""Descriptive statistics: moments, quantiles, histograms, densities, box plots, modes.

Everything is an aggregate that Spark computes with a map-side partial step,
so the work per task is bounded by its input split and the shuffle carries
partial states, not rows.

Exact order statistics (``order_statistics``) never gather a column into one
buffer.  They narrow the search instead: an approximate quantile sketch cuts
the values into about a thousand ranges, one grouped count finds the range
holding the wanted rank, and the search repeats inside that range until it
holds few enough distinct values to rank them exactly.  Each round reads one
column and ships at most a thousand counts to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.operators.quantiles import grouped_quantiles

# Largest number of distinct values ranked exactly in one task.
EXACT_DISTINCT_LIMIT = 200_000
# Ranges per narrowing round of an exact order statistic.
NARROWING_RANGES = 1000


def _values(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: name, non-null count, mean, sample sd, min and max (doubles).

    All columns are summarised in one aggregate pass.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            )
        )
    return df.agg(F.array(*aggs).alias("s")).select(F.inline("s"))


def moments(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Population skewness, sample variance, mean and sample standard deviation."""
    x = F.col(col).cast("double")
    return df.agg(
        F.skewness(x).alias(f"{prefix}_skewness"),
        F.var_samp(x).alias(f"{prefix}_variance"),
        F.avg(x).alias(f"{prefix}_mean"),
        F.stddev_samp(x).alias(f"{prefix}_stddev"),
    )


def _accuracy(rank_error: float) -> int:
    """Sketch accuracy that stays well inside ``rank_error * n`` ranks, small inputs included."""
    return math.ceil(10 / rank_error)


def quantile_approx(spark: SparkSession, df: DataFrame, col: str, prob: float, rank_error: float, out: str) -> DataFrame:
    """A data value whose 1-based rank is within ``rank_error * n`` of ``ceil(prob * n)``; null without values."""
    return _values(df, col).agg(F.percentile_approx("v", prob, _accuracy(rank_error)).cast("double").alias(out))


def summary_percentiles(
    spark: SparkSession, df: DataFrame, cols: Sequence[str], percents: Sequence[int] = (50,), rank_error: float = 1e-4
) -> DataFrame:
    """A summary table of percentiles: one row per percent (``"50%"``), one double column per input column.

    Each value is a data value within ``rank_error * n`` ranks of its target.
    All columns and percents come from one pass.
    """
    probs = [p / 100.0 for p in percents]
    found = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, _accuracy(rank_error)).alias(c) for c in cols])
    names = F.array(*[F.lit(f"{p}%") for p in percents])
    rows = found.select("*", F.posexplode(names).alias("_at", "summary"))
    return rows.select("summary", *[F.get(F.col(c), F.col("_at")).alias(c) for c in cols])


def grouped_quantile_approx(
    df: DataFrame, keys: Sequence[str], col: str, prob: float, rank_error: float, out: str
) -> DataFrame:
    """Per group: row count ``n`` and a value within ``rank_error * n`` ranks of ``ceil(prob * n)``."""
    sketch = F.percentile_approx(col, prob, _accuracy(rank_error))
    return df.where(F.col(col).isNotNull()).groupBy(*keys).agg(F.count("*").alias("n"), sketch.alias(out))


def _size(part: DataFrame):
    return part.agg(F.count("*").alias("n"), F.approx_count_distinct("v").alias("d")).first()


def _exact_ranks(part: DataFrame, targets: dict[int, int]) -> dict[int, float]:
    """Values at ``targets`` (rank -> rank inside ``part``) by a running count over distinct values."""
    counts = part.groupBy("v").agg(F.count("*").alias("c"))
    running = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("cum", F.sum("c").over(running))
    row = cum.agg(*[F.min(F.when(F.col("cum") >= F.lit(t), F.col("v"))).alias(f"r{r}") for r, t in targets.items()])
    hit = row.first()
    return {r: hit[f"r{r}"] for r in targets}


def _order_statistics(values: DataFrame, ranks: Iterable[int], first_size) -> dict[int, float]:
    # Each pending rank carries its current range [lo, hi) and its rank inside it.
    pending = {r: (None, None, r) for r in set(ranks)}
    out: dict[int, float] = {}
    size = first_size
    while pending:
        lo, hi, _ = next(iter(pending.values()))
        group = {r: t for r, (a, b, t) in pending.items() if (a, b) == (lo, hi)}
        part = values
        if lo is not None:
            part = part.where(F.col("v") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("v") < F.lit(hi))
        if size is None:
            size = _size(part)
        for r in [r for r, t in group.items() if t < 1 or t > size.n]:
            group.pop(r)
            pending.pop(r)
        if not group:
            size = None
            continue
        if size.d <= EXACT_DISTINCT_LIMIT:
            out.update(_exact_ranks(part, group))
            for r in group:
                pending.pop(r)
            size = None
            continue
        probs = [i / NARROWING_RANGES for i in range(1, NARROWING_RANGES)]
        cuts = part.agg(F.percentile_approx("v", probs, NARROWING_RANGES * 10).alias("q")).first().q
        splits = [-math.inf] + sorted(set(cuts)) + [math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="b").transform(part)
        counts = sorted((int(r.b), r.c) for r in bucketed.groupBy("b").agg(F.count("*").alias("c")).collect())
        stalled = {}
        for r, target in group.items():
            seen = 0
            for b, c in counts:
                if seen + c >= target:
                    new_lo = splits[b] if splits[b] != -math.inf else lo
                    new_hi = splits[b + 1] if splits[b + 1] != math.inf else hi
                    if (new_lo, new_hi) == (lo, hi):
                        stalled[r] = target
                    else:
                        pending[r] = (new_lo, new_hi, target - seen)
                    break
                seen += c
        if stalled:
            # One value holds nearly every row of the range, so every cut
            # equals it; rank that value directly and go on strictly below
            # or above it.
            heavy = sorted(cuts)[len(cuts) // 2]
            v = F.col("v")
            split = part.agg(
                F.count_if(v < F.lit(heavy)).alias("below"), F.count_if(v == F.lit(heavy)).alias("equal")
            ).first()
            for r, target in stalled.items():
                if target <= split.below:
                    pending[r] = (lo, heavy, target)
                elif target <= split.below + split.equal:
                    out[r] = heavy
                    pending.pop(r)
                else:
                    pending[r] = (math.nextafter(heavy, math.inf), hi, target - split.below - split.equal)
        size = None
    return out


def order_statistics(df: DataFrame, col: str, ranks: Iterable[int]) -> dict[int, float]:
    """Exact values at 1-based ascending ``ranks`` among the non-null values of ``col``.

    See the module notes for the narrowing search.  Ranks that share a range
    are resolved together.  Ranks outside ``1..n`` are left out.
    """
    return _order_statistics(_values(df, col), ranks, None)


def quantile_exact(df: DataFrame, col: str, prob: float) -> float | None:
    """The value at 1-based position ``ceil(prob * n)`` (a data value, never an average)."""
    values = _values(df, col)
    size = _size(values)
    if size.n == 0:
        return None
    rank = max(1, math.ceil(prob * size.n))
    return _order_statistics(values, [rank], size).get(rank)


def interpolated_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Quantiles interpolated linearly at 0-based position ``(n - 1) * p``."""
    values = _values(df, col)
    size = _size(values)
    n = size.n
    if n == 0:
        return [None for _ in probs]
    plan = []
    ranks = set()
    for p in probs:
        pos = (n - 1) * p
        f = math.floor(pos)
        frac = pos - f
        r1, r2 = f + 1, min(f + 2, n)
        ranks.update((r1, r2))
        plan.append((r1, r2, frac))
    vals = _order_statistics(values, ranks, size)
    return [vals[r1] + frac * (vals[r2] - vals[r1]) for r1, r2, frac in plan]


def box_stats(spark: SparkSession, df: DataFrame, col: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, Tukey whiskers and the outlier count of a column (one row)."""
    q1, median, q3 = interpolated_quantiles(df, col, [0.25, 0.5, 0.75])
    schema = "q1 double, median double, q3 double, lower_whisker double, upper_whisker double, outliers bigint"
    if q1 is None:
        return spark.createDataFrame([(None, None, None, None, None, 0)], schema)
    iqr = q3 - q1
    low_fence, high_fence = q1 - whisker * iqr, q3 + whisker * iqr
    v = F.col("v")
    tails = _values(df, col).agg(
        F.min(F.when(v >= F.lit(low_fence), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.lit(high_fence), v)).alias("upper_whisker"),
        F.count_if((v < F.lit(low_fence)) | (v > F.lit(high_fence))).alias("outliers"),
    )
    return tails.select(
        F.lit(q1).alias("q1"),
        F.lit(median).alias("median"),
        F.lit(q3).alias("q3"),
        "lower_whisker",
        "upper_whisker",
        "outliers",
    )


def grouped_box_stats(df: DataFrame, key: str, col: str, whisker: float = 1.5) -> DataFrame:
    """:func:`box_stats` within each group, exact, with the group's number of ``rows``."""
    quartiles = grouped_quantiles(df, [key], col, {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumnRenamed(key, "_key")
    v = F.col("_v")
    values = df.select(key, F.col(col).cast("double").alias("_v")).where(v.isNotNull() & ~F.isnan(v))
    reach = (F.col("q3") - F.col("q1")) * whisker
    above, below = v >= F.col("q1") - reach, v <= F.col("q3") + reach
    return values.join(quartiles, F.col(key).eqNullSafe(F.col("_key"))).groupBy(key, "rows", "q1", "median", "q3").agg(
        F.min(F.when(above, v)).alias("lower_whisker"),
        F.max(F.when(below, v)).alias("upper_whisker"),
        F.count_if(~(above & below)).alias("outliers"),
    )


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins ``[lo + i*w, lo + (i+1)*w)`` over min..max, the last closed.

    Empty bins are emitted; a constant column gives one bin holding every
    value; no values give no rows.  Bin membership is decided against the
    edges themselves, so a value equal to an edge lands above it.
    """
    values = _values(df, col)
    rng = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if rng.lo is None:
        return spark.createDataFrame([], "bin int, low double, high double, rows bigint")
    lo, hi = F.lit(rng.lo), F.lit(rng.hi)
    nbins = 1 if rng.lo == rng.hi else bins
    width = (hi - lo) / F.lit(float(bins))
    v = F.col("v")

    def edge(i: Column) -> Column:
        return lo + i.cast("double") * width

    guess = F.least(F.floor((v - lo) / width).cast("int"), F.lit(bins - 1))
    refined = (
        F.when(v < edge(guess), guess - 1)
        .when((guess < F.lit(bins - 1)) & (v >= edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    assign = F.lit(0) if nbins == 1 else refined
    counts = values.select(assign.alias("bin")).groupBy("bin").agg(F.count("*").alias("rows"))
    grid = spark.range(nbins).select(F.col("id").cast("int").alias("bin"))
    last = F.col("bin") == nbins - 1
    low = lo if nbins == 1 else edge(F.col("bin"))
    high = F.when(last, hi).otherwise(edge(F.col("bin") + 1))
    return grid.join(counts, "bin", "left").select(
        "bin",
        low.alias("low"),
        high.alias("high"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth ``h = sd * n^(-1/5)`` (Scott's rule).  Equal values are counted
    first, so the kernel sum runs over distinct values; each distinct value
    then adds its weight to every grid point and a partial aggregate folds the
    contributions per task before the shuffle.  A single distinct value (zero
    spread) gives null densities.
    """
    values = _values(df, col)
    stats = values.agg(
        F.count("*").alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).first()
    if stats.n == 0:
        return values.sparkSession.createDataFrame([], "point int, x double, density double")
    n, lo, hi = F.lit(float(stats.n)), F.lit(stats.lo), F.lit(stats.hi)
    step = (hi - lo) / F.lit(float(points - 1))
    if not stats.sd:
        # Zero or undefined spread: no bandwidth, so no density.
        grid_rows = values.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
        return grid_rows.select(
            "point",
            (lo + F.col("point").cast("double") * step).alias("x"),
            F.lit(None).cast("double").alias("density"),
        )
    h = F.lit(stats.sd * stats.n ** -0.2)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    weights = values.groupBy("v").agg(F.count("*").alias("c"))
    spread = weights.select("v", "c", F.posexplode(grid).alias("point", "_"))
    x = lo + F.col("point").cast("double") * step
    z = (x - F.col("v")) / h
    contrib = F.col("c") * F.exp(F.lit(-0.5) * z * z)
    summed = spread.groupBy("point").agg(F.sum(contrib).alias("s"))
    norm = n * h * F.lit(math.sqrt(2 * math.pi))
    return summed.select(
        F.col("point").cast("int").alias("point"),
        (lo + F.col("point").cast("double") * step).alias("x"),
        (F.col("s") / norm).alias("density"),
    )


def column_mode(df: DataFrame, col: str) -> DataFrame:
    """The most frequent non-null value and its count; ties go to the smallest value.

    Counted with a grouped aggregate and picked with a distributed top-1.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc(col)).limit(1)


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement.

    With ``key``, a row is kept when a seeded 64-bit hash of its key falls
    under ``fraction``: the same seed keeps the same rows however the input
    is split into partitions.  Without it, Spark's per-partition sampler is
    used, which repeats only for the same partitioning.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    unit = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return df.where(unit < F.lit(fraction))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, planned as a distributed top-k (no full sort)."""
    return df.orderBy(*order).limit(k)
