"""Gem listings: descriptive statistics and the numbers behind distribution plots."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.operators import stats
from lumbung.operators.aggregate import group_mean
from lumbung.operators.quantiles import grouped_quantiles
from lumbung.session import store
from lumbung.sources.tables import read_table

TABLE = "gems"
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
MEASURES = ["carat", "depth", "table_pct"]
GRADES = ["cut", "color", "clarity"]


def read_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def gem_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, min and max of carat, depth and price, one row per column."""
    return stats.describe_columns(read_gems(spark, data_dir), ["carat", "depth", "price"])


def gem_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.moments(read_gems(spark, data_dir), "price", "price")


def gem_carat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    x = F.col("carat").cast("double")
    return read_gems(spark, data_dir).agg(
        F.avg(x).alias("mean_carat"),
        F.stddev_samp(x).alias("stddev_carat"),
        F.min(x).alias("min_carat"),
        F.max(x).alias("max_carat"),
    )


def gem_depth_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_gems(spark, data_dir).agg(F.skewness(F.col("depth").cast("double")).alias("depth_skewness"))


def gem_price_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per color in ascending color order."""
    return group_mean(read_gems(spark, data_dir), "color", "price", "avg_price")


def gem_color_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.column_mode(read_gems(spark, data_dir), "color")


def gem_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any five whole rows, for a quick look."""
    return read_gems(spark, data_dir).limit(5)


def gem_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price within relative rank error 0.01."""
    return stats.quantile_approx(spark, read_gems(spark, data_dir), "price", 0.5, 0.01, "median_approx")


def gem_summary_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50% row of a price summary: a median within rank error n / 10000."""
    return stats.quantile_approx(spark, read_gems(spark, data_dir), "price", 0.5, 1e-4, "price_50")


def gem_median_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price as a data value (the lower middle for an even count)."""
    value = stats.quantile_exact(read_gems(spark, data_dir), "price", 0.5)
    return spark.createDataFrame([(value,)], "median_exact double")


def gem_price_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.box_stats(spark, read_gems(spark, data_dir), "price")


def gem_price_histogram(spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return stats.histogram(spark, read_gems(spark, data_dir), "price", bins)


def gem_price_density(spark: SparkSession, data_dir: str, points: int = DENSITY_POINTS) -> DataFrame:
    return stats.kernel_density(read_gems(spark, data_dir), "price", points)


def gem_price_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10% sample of whole gem rows, reproducible for the same seed and input."""
    return stats.sample_rows(read_gems(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED, key="gem_id")


def gem_price_quartiles_by_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier count of the price within each cut grade."""
    return stats.grouped_box_stats(read_gems(spark, data_dir), "cut", "price")


def gem_carat_quartiles_by_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of carat per cut grade."""
    return stats.grouped_box_stats(read_gems(spark, data_dir), "cut", "carat")


def price_cube(gems: DataFrame) -> DataFrame:
    """Number, mean and median price of the gems for every combination of grades, all subtotals and the total.

    The rows are counted per price and combination once; all levels add up
    those counts.
    """
    counts = gems.groupBy(*GRADES, "price").agg(F.count("*").alias("n"))
    sets = [[grade for k, grade in enumerate(GRADES) if level >> k & 1] + ["price"] for level in range(1 << len(GRADES))]
    levels = counts.groupingSets(sets, *GRADES, "price").agg(F.grouping_id().alias("level"), F.sum("n").alias("n"))
    levels = store(levels, "price-levels")
    keys = ["level", *GRADES]
    medians = grouped_quantiles(levels, keys, "price", {"median": 0.5}, between=False, times="n").alias("m")
    means = levels.groupBy(*keys).agg(F.sum("n").alias("gems"), (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("mean_price"))
    same = reduce(lambda a, b: a & b, [F.col(f"l.{key}").eqNullSafe(F.col(f"m.{key}")) for key in keys])
    joined = means.alias("l").join(medians, same)
    return joined.select(*[f"l.{grade}" for grade in GRADES], "gems", "mean_price", F.col("m.median").cast("bigint").alias("median_price"))


def comparable_prices(gems: DataFrame, distance: float = 0.055) -> DataFrame:
    """Every gem's price against the mean price of the others of equal grades and nearly equal carat.

    The carats of two comparable gems differ by less than ``distance``.  Gems
    are counted per carat first, so that a popular grade is one row per carat.
    """
    carat = F.col("carat")
    finite = carat.isNotNull() & ~F.isnan(carat) & (F.abs(carat) < float("inf"))
    sizes = gems.where(finite).groupBy(*GRADES, "carat").agg(F.count("*").alias("n"), F.sum("price").alias("sum"))
    reach = distance - 1e-12  # a range holds its ends
    near = f"OVER (PARTITION BY {', '.join(GRADES)} ORDER BY carat RANGE BETWEEN {reach}D PRECEDING AND {reach}D FOLLOWING)"
    sizes = sizes.select(*GRADES, "carat", *[F.expr(f"sum({name}) {near}").alias(name) for name in ("n", "sum")])
    others = F.coalesce(F.col("n") - 1, F.lit(0))
    mean = F.when(others > 0, (F.col("sum") - F.col("price")) / others)
    return gems.join(sizes, [*GRADES, "carat"], "left").select(
        "gem_id", "price", others.alias("comparables"), mean.alias("comparable_price"), (F.col("price") - mean).alias("price_difference")
    )


def gem_comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparable_prices(read_gems(spark, data_dir))


def gem_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_cube(read_gems(spark, data_dir))


def fit_price(gems: DataFrame) -> PipelineModel:
    """Least squares of price on the measures and an effect per grade; the rarest level of a grade has effect 0."""
    whole = gems
    for name in MEASURES:
        whole = whole.where(F.col(name).isNotNull() & ~F.isnan(name))
    numbers, effects = [f"{g}_number" for g in GRADES], [f"{g}_effect" for g in GRADES]
    stages = [
        StringIndexer(inputCols=GRADES, outputCols=numbers, stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=numbers, outputCols=effects, dropLast=True),
        VectorAssembler(inputCols=MEASURES + effects, outputCol="features"),
        LinearRegression(labelCol="price", solver="normal"),
    ]
    return Pipeline(stages=stages).fit(whole.withColumn("price", F.col("price").cast("double")))


def price_effects(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per term of the fitted price model."""
    levels, fitted = model.stages[0].labelsArray, model.stages[-1]
    terms = [(name, "") for name in MEASURES]
    terms += [(grade, level) for grade, found in zip(GRADES, levels, strict=True) for level in found[:-1]]
    rows = [(*term, float(value)) for term, value in zip(terms, fitted.coefficients, strict=True)]
    rows += [(grade, found[-1], 0.0) for grade, found in zip(GRADES, levels, strict=True)]
    rows.append(("intercept", "", float(fitted.intercept)))
    return spark.createDataFrame(rows, "attribute string, level string, coefficient double")


def gem_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_effects(spark, fit_price(read_gems(spark, data_dir)))


def run_gem_price_regression(spark: SparkSession, data_dir: str, model_dir: str) -> dict[str, float]:
    """Job: fit the price model, save it with its encodings, return the root mean squared training error."""
    model = fit_price(read_gems(spark, data_dir))
    model.write().save(model_dir)
    return {"rmse": model.stages[-1].summary.rootMeanSquaredError}


# Reference SQL (DuckDB dialect) for the gem queries with one exact answer.
GEM_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM gems"
    for c in ("carat", "depth", "price")
)

# DuckDB's skewness is bias-corrected; (n - 2) / sqrt(n * (n - 1)) turns it into the population form.
PRICE_MOMENTS_SQL = """
SELECT skewness(price) * (count(price) - 2) / sqrt(count(price) * (count(price) - 1)) AS price_skewness,
       var_samp(price) AS price_variance, avg(price) AS price_mean, stddev_samp(price) AS price_stddev
FROM gems
"""

CARAT_STATS_SQL = """
SELECT avg(carat) AS mean_carat, stddev_samp(carat) AS stddev_carat, min(carat) AS min_carat, max(carat) AS max_carat
FROM gems
"""

DEPTH_SKEWNESS_SQL = """
SELECT skewness(depth) * (count(depth) - 2) / sqrt(count(depth) * (count(depth) - 1)) AS depth_skewness FROM gems
"""

MEAN_PRICE_PER_COLOR_SQL = "SELECT color, avg(price) AS avg_price FROM gems GROUP BY color"

MOST_FREQUENT_COLOR_SQL = """
SELECT color, count(*) AS rows FROM gems WHERE color IS NOT NULL GROUP BY color ORDER BY rows DESC, color LIMIT 1
"""

LOWER_MEDIAN_PRICE_SQL = "SELECT CAST(quantile_disc(price, 0.5) AS DOUBLE) AS median_exact FROM gems"

PRICE_BOX_SQL = """
WITH q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
                  quantile_cont(price, 0.75) AS q3 FROM gems),
f AS (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT q1, median, q3,
       CAST(min(price) FILTER (WHERE price >= lf) AS DOUBLE) AS lower_whisker,
       CAST(max(price) FILTER (WHERE price <= hf) AS DOUBLE) AS upper_whisker,
       count(*) FILTER (WHERE price < lf OR price > hf) AS outliers
FROM gems, f WHERE price IS NOT NULL GROUP BY q1, median, q3
"""

PRICE_HISTOGRAM_SQL = """
WITH r AS (SELECT CAST(min(price) AS DOUBLE) AS lo, CAST(max(price) AS DOUBLE) AS hi FROM gems),
w AS (SELECT lo, hi, (hi - lo) / 30.0 AS w FROM r),
g AS (SELECT least(CAST(floor((price - lo) / w) AS INTEGER), 29) AS b, price, lo, w FROM gems, w WHERE price IS NOT NULL),
b AS (SELECT CASE WHEN price < lo + b * w THEN b - 1
                  WHEN b < 29 AND price >= lo + (b + 1) * w THEN b + 1 ELSE b END AS bin FROM g),
c AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS low, CASE WHEN i = 29 THEN hi ELSE lo + (i + 1) * w END AS high,
       coalesce(c.rows, 0) AS rows
FROM w, range(30) t(i) LEFT JOIN c ON c.bin = t.i
"""

PRICE_DENSITY_SQL = """
WITH s AS (SELECT count(price) AS n, stddev_samp(price) AS sd, CAST(min(price) AS DOUBLE) AS lo,
                  CAST(max(price) AS DOUBLE) AS hi FROM gems),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo, (hi - lo) / 199.0 AS step FROM s),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + i * step AS gx, n, h FROM p, range(200) t(i))
SELECT point, gx AS x, sum(exp(-0.5 * ((gx - price) / h) * ((gx - price) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, gems WHERE price IS NOT NULL GROUP BY point, gx, n, h
"""

PRICE_BOX_BY_CUT_SQL = """
WITH q AS (SELECT cut, count(*) AS n, quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1,
                  quantile_cont(CAST(price AS DOUBLE), 0.5) AS median, quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3
           FROM gems GROUP BY cut)
SELECT cut, n AS rows, q1, median, q3,
       CAST(min(price) FILTER (price >= q1 - 1.5 * (q3 - q1)) AS DOUBLE) AS lower_whisker,
       CAST(max(price) FILTER (price <= q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS upper_whisker,
       count(*) FILTER (price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS outliers
FROM gems JOIN q USING (cut) GROUP BY ALL
"""

CARAT_BOX_BY_CUT_SQL = PRICE_BOX_BY_CUT_SQL.replace("price", "carat")

PRICE_BY_ALL_GRADES_SQL = """
SELECT cut, color, clarity, count(*) AS gems, avg(price) AS mean_price, CAST(quantile_disc(price, 0.5) AS BIGINT) AS median_price
FROM gems GROUP BY CUBE (cut, color, clarity) HAVING count(*) > 0
"""

MEAN_PRICE_OF_SIMILAR_GEMS_SQL = """
SELECT a.gem_id, a.price, count(b.price) AS comparables, avg(b.price) AS comparable_price, a.price - avg(b.price) AS price_difference
FROM gems a LEFT JOIN gems b ON a.cut = b.cut AND a.color = b.color AND a.clarity = b.clarity AND a.gem_id <> b.gem_id
     AND isfinite(a.carat) AND isfinite(b.carat) AND abs(a.carat - b.carat) < 0.055
GROUP BY a.gem_id, a.price
"""
