"""Model fits checked by their defining conditions."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq

from lumbung.plans import models


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_least_squares_matches_numpy(spark, odd):
    rows = [r for r in table(odd, "salary_survey") if None not in (r["salary"], r["experience"], r["age"])]
    x = np.array([[1.0, r["experience"], r["age"]] for r in rows])
    y = np.array([float(r["salary"]) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fit = models.salary_regression_fit(spark, odd).first()
    assert np.allclose([fit.intercept, fit.coef_experience, fit.coef_age], beta, rtol=1e-6)
    assert fit.rows == len(rows)
    assert math.isclose(fit.rmse, math.sqrt(np.mean((y - x @ beta) ** 2)), rel_tol=1e-6)


def test_logistic_fit_solves_the_score_equations(spark, odd):
    rows = [r for r in table(odd, "churn_accounts") if None not in (r["usage_duration"], r["complaints"])]
    fit = models.churn_logistic_fit(spark, odd).first()
    x = np.array([[1.0, r["usage_duration"], r["complaints"]] for r in rows])
    y = np.array([float(r["churn"]) for r in rows])
    p = 1 / (1 + np.exp(-(x @ np.array([fit.intercept, fit.coef_usage_duration, fit.coef_complaints]))))
    gradient = x.T @ (y - p) / len(rows)
    assert np.all(np.abs(gradient) < 1e-4 * np.abs(x).mean(axis=0))


def test_logistic_predictions_follow_probabilities(spark, odd):
    rows = models.churn_logistic_predict(spark, odd).collect()
    assert len(rows) == sum(1 for r in table(odd, "churn_accounts") if None not in (r["usage_duration"], r["complaints"]))
    for r in rows:
        assert math.isclose(r.probability_0 + r.probability_1, 1.0, rel_tol=1e-12)
        assert r.prediction == (1.0 if r.probability_1 > 0.5 else 0.0)


def test_kmeans_is_a_fixed_point(spark, odd):
    fit = sorted(models.shopper_kmeans_fit(spark, odd).collect(), key=lambda r: r.cluster)
    assign = models.shopper_kmeans_assign(spark, odd).collect()
    centres = np.array([[r.income, r.score] for r in fit])
    assert [r.cluster for r in fit] == [0, 1, 2]
    assert list(centres[:, 0]) == sorted(centres[:, 0])
    points = np.array([[r.income, r.score] for r in assign], dtype=float)
    labels = np.array([r.cluster for r in assign])
    nearest = np.argmin(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.999
    for k, r in enumerate(fit):
        members = points[labels == k]
        assert r.rows == len(members) > 0
        assert np.allclose(members.mean(axis=0), centres[k], rtol=1e-4)


def test_scores_use_the_fitted_model(spark, odd):
    fit = models.salary_regression_fit(spark, odd).first()
    for r in models.salary_regression_score(spark, odd).collect():
        want = fit.intercept + fit.coef_experience * r.experience + fit.coef_age * r.age
        assert math.isclose(r.prediction, want, rel_tol=1e-9, abs_tol=1e-6)
