"""Reports and model jobs that SQL cannot state, checked by brute force and by their laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumbung.plans import gems, models, text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_effects_are_least_squares(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = [r for r in gems.read_gems(spark, data_dir).collect() if r.depth is not None and not math.isnan(r.depth)]
    rows = [r for r in rows if r.table_pct is not None and r.carat is not None]
    found = {(r.attribute, r.level): r.coefficient for r in gems.gem_price_regression(spark, data_dir).collect()}
    terms = [t for t, value in found.items() if value != 0.0]
    columns = {"intercept": lambda r: 1.0} | {m: (lambda r, m=m: r[m]) for m in gems.MEASURES}
    x = np.array([[columns[a](r) if a in columns else float(r[a] == level) for a, level in terms] for r in rows])
    y = np.array([float(r.price) for r in rows])
    best = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(x @ best, x @ np.array([found[t] for t in terms]), rtol=1e-5, atol=1e-3 * y.std())
    for grade in gems.GRADES:
        counts = {level: sum(r[grade] == level for r in rows) for level in {r[grade] for r in rows}}
        assert found[grade, max(counts, key=lambda level: (-counts[level], level))] == 0.0


def test_cross_validation_matches_pairwise_comparison(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = {r.fold: r for r in models.churn_cross_validation(spark, data_dir).collect()}
    accounts = spark.read.parquet(f"{data_dir}/churn_accounts.parquet").dropna(subset=models.CHURN_FEATURES)
    assert sum(r.test_rows for r in got.values()) == accounts.count()
    fold = accounts.where("pmod(account_id, 5) = 2")
    model = models.models.logistic_fit(accounts.where("pmod(account_id, 5) != 2"), models.CHURN_FEATURES, "churn")
    scored = models.models.probability_columns(model.transform(fold)).select("churn", "probability_1").collect()
    yes, no = ([r.probability_1 for r in scored if r.churn == c] for c in (1, 0))
    auc = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    loss = -sum(math.log(p) for p in [*yes, *(1 - p for p in no)]) / len(scored)
    assert got[2].auc == pytest.approx(auc, rel=1e-9) and got[2].log_loss == pytest.approx(loss, rel=1e-6)


def test_cross_validation_covers_odd_accounts(spark, odd):
    accounts = spark.read.parquet(f"{odd}/churn_accounts.parquet").dropna(subset=models.CHURN_FEATURES)
    rows = models.churn_cross_validation(spark, odd).collect()
    assert sum(r.test_rows for r in rows) == accounts.count()
    assert all(r.train_rows + r.test_rows == accounts.count() for r in rows)


def test_cluster_counts_keep_their_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = models.shopper_cluster_count(spark, data_dir).collect()
    shoppers = spark.read.parquet(f"{data_dir}/mall_shoppers.parquet").dropna(subset=models.SHOPPER_FEATURES)
    points = np.array([[float(r.income), float(r.score)] for r in shoppers.collect()])
    total, last, ratios = ((points - points.mean(axis=0)) ** 2).sum(), math.inf, {}
    assert sorted((r.k, r.cluster) for r in rows) == [(k, i) for k in range(2, 9) for i in range(k)]
    for k in range(2, 9):
        found = sorted((r for r in rows if r.k == k), key=lambda r: r.cluster)
        centres = np.array([[r.income, r.score] for r in found])
        distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        cost = distances.min(axis=1).sum()
        assert found[0].cost == pytest.approx(cost) and cost <= last * (1 + 1e-9)
        assert [r.rows for r in found] == np.bincount(distances.argmin(axis=1), minlength=k).tolist()
        ratios[k] = (total - cost) / (k - 1) / (cost / (len(points) - k))
        assert found[0].ratio == pytest.approx(ratios[k])
        last = cost
    assert {r.k for r in rows if r.chosen} == {max(ratios, key=ratios.get)}


def test_stored_word_index_is_sorted(spark, data_root, scratch):
    text.run_log_search_index(spark, os.path.join(data_root, "odd"), f"{scratch}/index")
    stored = spark.read.parquet(f"{scratch}/index")
    word = stored.agg(F.min("word")).first()[0]
    assert stored.where(F.col("word") == word).select("files").distinct().first()[0] == stored.where(F.col("word") == word).count()
    assert "EqualTo(word" in stored.where(F.col("word") == word)._jdf.queryExecution().toString()
