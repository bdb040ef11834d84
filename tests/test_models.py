"""Quality and shape checks of the model-backed queries at sf0.01."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabulon.plans.air import jobs as air_jobs
from tabulon.plans.traffic import queries as traffic


def _kmeans_pp_best(X, k, starts=10, seed=0, iters=300):
    """Best within-cluster sum of squares of plain k-means++ / Lloyd runs (NumPy)."""
    rng = np.random.default_rng(seed)
    best = math.inf
    for _ in range(starts):
        c = [X[rng.integers(len(X))]]
        for _ in range(k - 1):
            d = np.min(((X[:, None, :] - np.array(c)[None]) ** 2).sum(-1), axis=1)
            c.append(X[rng.choice(len(X), p=d / d.sum())])
        c = np.array(c)
        for _ in range(iters):
            lab = ((X[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([X[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((X - c[lab]) ** 2).sum())
    return best


def test_forecaster_beats_persistence_on_test_windows(spark, sf001):
    row = air_jobs.forecast_model_vs_persistence(spark, sf001).first()
    assert row["model_rmse"] < row["persistence_rmse"]
    job = air_jobs.air_quality_job(spark, sf001).first()
    assert job["windows_train"] > 0 and job["windows_test"] > 0
    assert math.isclose(job["rmse"], row["model_rmse"], rel_tol=1e-9)


@pytest.mark.parametrize("k", [5])
def test_congestion_job_returns_the_hourly_profile(spark, sf001, k):
    from tabulon.plans.traffic.jobs import traffic_congestion_job
    got = {r["hour"]: (r["observations"], r["mean_severity"])
           for r in traffic_congestion_job(spark, sf001).collect()}
    want = {r["hour"]: (r["observations"], r["mean_severity"])
            for r in traffic.hourly_congestion_profile(spark, sf001).collect()}
    assert got == want
