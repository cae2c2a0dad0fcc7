"""Statistics: exact order statistics (both search paths), approximate quantile bounds,
histogram and density laws, modes and samples."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lumbung.operators import stats
from lumbung.plans import gems


def prices(odd: str) -> list[float]:
    return [float(p) for p in pq.read_table(os.path.join(odd, "gems.parquet")).column("price").to_pylist() if p is not None]


def rank_ok(value: float, values: list[float], prob: float, slack: float) -> bool:
    """Some 1-based rank of ``value`` lies within ``slack`` of ceil(prob * n)."""
    v = sorted(values)
    n = len(v)
    target = math.ceil(prob * n)
    lo = sum(1 for x in v if x < value) + 1
    hi = sum(1 for x in v if x <= value)
    return value in v and lo - slack <= target <= hi + slack


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up values: a heavy repeated value (a third of the rows), a long tail and duplicates.
    rng = np.random.default_rng(7)
    values = np.concatenate([np.full(3000, 5.0), rng.lognormal(3, 1, 6000).round(3), rng.integers(0, 50, 1000)])
    return spark.createDataFrame([(float(x),) for x in values], "v double"), sorted(float(x) for x in values)


@pytest.mark.parametrize("limit", [stats.EXACT_DISTINCT_LIMIT, 50])
def test_order_statistics_exact(spark, skewed, monkeypatch, limit):
    monkeypatch.setattr(stats, "EXACT_DISTINCT_LIMIT", limit)
    monkeypatch.setattr(stats, "NARROWING_RANGES", 20)
    df, values = skewed
    ranks = [1, 2, 1500, 3001, 5000, 9999, 10000]
    got = stats.order_statistics(df, "v", ranks)
    assert got == {r: values[r - 1] for r in ranks}


def test_interpolated_quantiles_match_numpy(spark, skewed):
    df, values = skewed
    got = stats.interpolated_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert np.allclose(got, np.quantile(values, [0.25, 0.5, 0.75]))


def test_exact_median_is_lower_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    assert stats.quantile_exact(df, "v", 0.5) == 2.0


def test_approximate_medians_meet_rank_bounds(spark, odd):
    values = prices(odd)
    approx = gems.gem_median_approx(spark, odd).first().median_approx
    assert rank_ok(approx, values, 0.5, 0.01 * len(values))
    summary = gems.gem_summary_median(spark, odd).first().price_50
    assert rank_ok(summary, values, 0.5, len(values) / 10000)


def test_revenue_medians_meet_rank_bounds(spark, odd):
    from lumbung.plans import sales

    rev = sales.with_revenue(sales.transaction_decode(spark, odd)).where(F.col("revenue").isNotNull())
    groups = {}
    for r in rev.select("product", "revenue").collect():
        groups.setdefault(r.product, []).append(float(r.revenue))
    got = sales.sales_revenue_median_approx(spark, odd).collect()
    assert len(got) == len(groups)
    for r in got:
        assert r.n == len(groups[r.product])
        assert rank_ok(float(r.median_revenue), groups[r.product], 0.5, 0.01 * r.n)


def test_histogram_sums_to_count_and_covers_range(spark, odd):
    rows = gems.gem_price_histogram(spark, odd).orderBy("bin").collect()
    values = prices(odd)
    assert len(rows) == 30 and sum(r.rows for r in rows) == len(values)
    assert rows[0].low == min(values) and rows[-1].high == max(values)


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [(r.bin, r.low, r.high, r.rows) for r in stats.histogram(spark, const, "v", 5).collect()] == [(0, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert stats.histogram(spark, empty, "v", 5).count() == 0


def test_density_integrates_to_one(spark, odd):
    rows = gems.gem_price_density(spark, odd).orderBy("point").collect()
    assert len(rows) == 200
    xs, ys = [r.x for r in rows], [r.density for r in rows]
    # The grid covers min..max; most of the mass lies inside it.
    area = sum((xs[i + 1] - xs[i]) * (ys[i] + ys[i + 1]) / 2 for i in range(199))
    assert 0.8 < area < 1.05


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "c string")
    row = stats.column_mode(df, "c").first()
    assert (row.c, row.rows) == ("a", 2)


def test_sample_is_reproducible_and_within_bound(spark, odd):
    s1 = gems.gem_price_sample(spark, odd)
    s2 = gems.gem_price_sample(spark, odd).repartition(7)
    ids1 = sorted(r.gem_id for r in s1.collect())
    assert ids1 == sorted(r.gem_id for r in s2.collect())
    n = spark.read.parquet(os.path.join(odd, "gems.parquet")).count()
    assert abs(len(ids1) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_describe_handles_all_null_column(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    rows = {r.column: r for r in stats.describe_columns(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"].mean is None
    assert rows["b"]["count"] == 2 and rows["b"].stddev == pytest.approx(math.sqrt(0.5))


def test_density_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    rows = stats.kernel_density(df, "v", 5).collect()
    assert len(rows) == 5 and all(r.density is None and r.x == 4.0 for r in rows)


def test_order_statistics_with_one_dominant_value(spark, monkeypatch):
    # Made-up values: one value holds 99% of the rows and the rest are more
    # distinct values than the exact step accepts, so every cut equals it.
    monkeypatch.setattr(stats, "EXACT_DISTINCT_LIMIT", 50)
    monkeypatch.setattr(stats, "NARROWING_RANGES", 10)
    values = [7.0] * 20000 + [float(i) for i in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    ranks = [1, 5, 8, 100, 10000, 20107, 20200]
    assert stats.order_statistics(df, "v", ranks) == {r: ordered[r - 1] for r in ranks}


def test_preview_shows_five_different_whole_rows(spark, odd):
    every = gems.read_gems(spark, odd)
    shown = gems.gem_preview_rows(spark, odd)
    assert shown.columns == every.columns and shown.count() == 5
    rows = shown.collect()
    assert len({r.gem_id for r in rows}) == 5
    assert set(map(tuple, rows)) <= set(map(tuple, every.collect()))
