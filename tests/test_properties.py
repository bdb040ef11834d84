"""Properties of order-dependent operators, imputation, splits and models.

Where no SQL states the answer, results are checked against a brute-force
computation, an exact round trip or held-out accuracy.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tabulon.operators.ordering import positional_index
from tabulon.operators.stats import kernel_density_curves
from tabulon.plans.air.prepare import sequence_windows
from tabulon.plans.air.queries import cluster_risk, trend_table
from tabulon.plans.passengers import queries as passengers
from tabulon.plans.passengers.prepare import (
    age_predictors, all_passengers, fill_age, fill_from_group_median, title_col,
)
from tabulon.plans.traffic import queries as traffic

T0 = dt.datetime(2025, 1, 1)


def _readings(spark, series):
    rows = []
    rid = 0
    for (x, y), values in series.items():
        for i, v in enumerate(values):
            rid += 1
            rows.append((rid, T0 + dt.timedelta(hours=i), float(x), float(y), v))
    return spark.createDataFrame(rows, "reading_id long, ts timestamp_ntz, x_coord double, "
                                       "y_coord double, pm25 double")


def test_trend_of_last_24_readings(spark):
    clean = _readings(spark, {(1, 1): [10.0 + 2 * i for i in range(30)],
                              (2, 2): [5.0] * 23})
    got = {(r["x_coord"], r["y_coord"]): (r["readings"], r["trend"]) for r in trend_table(clean).collect()}
    assert got[(1.0, 1.0)][0] == 30 and math.isclose(got[(1.0, 1.0)][1], 2.0)
    assert got[(2.0, 2.0)] == (23, None)


def test_windows_per_station_match_a_sliding_loop(spark):
    rng = np.random.default_rng(3)
    series = {(0, 0): rng.normal(size=29).tolist(), (1, 0): rng.normal(size=30).tolist(),
              (2, 0): rng.normal(size=31).tolist(), (3, 0): rng.normal(size=77).tolist()}
    df = _readings(spark, series)
    # A tiny block size exercises windows that cross block boundaries.
    win = sequence_windows(df, ["x_coord", "y_coord"], ["ts", "reading_id"], "pm25", "ts", 24, 6,
                           block=4).collect()
    got = {(r["x_coord"], r["window_start"]): (r["inputs"], r["targets"]) for r in win}
    want = {}
    for (x, _), vals in series.items():
        for w in range(len(vals) - 29):
            want[(float(x), w)] = (vals[w:w + 24], vals[w + 24:w + 30])
    assert got.keys() == want.keys()
    for k, (inp, tgt) in want.items():
        assert np.allclose(got[k][0], inp) and np.allclose(got[k][1], tgt)
    assert sum(1 for k in got if k[0] == 2.0) == 2 and not any(k[0] == 0.0 for k in got)


def test_equal_times_are_ordered_by_id(spark):
    rows = [(i, T0, 0.0, 0.0, float(100 - i)) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "reading_id long, ts timestamp_ntz, x_coord double, "
                                     "y_coord double, pm25 double")
    w = sequence_windows(df, ["x_coord", "y_coord"], ["ts", "reading_id"], "pm25", "ts").first()
    assert w["inputs"][:3] == [99.0, 98.0, 97.0]


def test_cluster_risk_weights(spark):
    clean = _readings(spark, {(0, 0): [40.0, 50.0, 60.0, 500.0]})
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, -1)], "reading_id long, cluster int")
    r = cluster_risk(clean, labels).first()
    assert r["readings"] == 3 and math.isclose(r["risk"], 0.7 * 50 + 0.3 / 3)


def test_group_median_fill_leaves_empty_groups_missing(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (2, 1, None), (3, 2, None), (4, 1, 30.0)],
                               "passenger_id long, pclass int, fare double")
    got = {r["passenger_id"]: (r["fare"], r["fare_imputed"])
           for r in fill_from_group_median(df, df, "fare", "pclass", "fare_imputed").collect()}
    assert got == {1: (10.0, False), 2: (20.0, True), 3: (None, False), 4: (30.0, False)}


def test_density_curves_of_continuous_values_equal_the_kernel_sum(spark):
    rng = np.random.default_rng(5)
    groups = {1: rng.normal(10, 2, 4000), 2: np.append(rng.uniform(0, 1, 3000), [40.0]), 3: np.array([4.0, 4.0])}
    pdf = pd.DataFrame([(g, v) for g, values in groups.items() for v in values], columns=["g", "v"])
    got = kernel_density_curves(spark.createDataFrame(pdf), "v", "g", points=50).toPandas().sort_values(["g", "point"])
    assert set(got.g) == {1, 2}
    for g, found in got.groupby("g"):
        values = groups[g]
        h = values.std(ddof=1) * len(values) ** -0.2
        at = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 50)
        want = np.exp(-((at[:, None] - values) / h) ** 2 / 2).sum(1) / (len(values) * h * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(found["at"], at, rtol=1e-9)
        np.testing.assert_allclose(found.density, want, atol=1e-9 / h)


def test_age_fill_equals_numpy_least_squares(spark, sf001):
    got = {r["passenger_id"]: (r["age"], r["age_imputed"])
           for r in passengers.age_regression_imputation(spark, sf001).collect()}
    people = all_passengers(spark, sf001).withColumn("title", title_col())
    predictors = age_predictors()
    pdf = people.select("passenger_id", "age", "title", *[c.alias(n) for n, c in predictors.items()]).toPandas()
    isna = pdf.age.isna()
    X = pdf[list(predictors)].assign(one=1.0)
    for title in sorted(pdf.title[~isna].dropna().unique())[1:]:
        X[title] = (pdf.title == title).astype(float)
    known, missing = pdf[~isna], pdf[isna]
    beta, *_ = np.linalg.lstsq(X[~isna].to_numpy(), known.age.to_numpy(), rcond=None)
    Xm = X[isna].to_numpy()
    for pid, pred in zip(missing.passenger_id, Xm @ beta):
        assert got[pid][1] is True and math.isclose(got[pid][0], pred, rel_tol=1e-7, abs_tol=1e-7)
    for pid, age in zip(known.passenger_id, known.age):
        assert got[pid] == (age, False)


def test_age_model_takes_any_number_of_titles(spark):
    # Made-up passengers: every title has a level of its own, and ages follow the model exactly.
    people = spark.range(30_000).selectExpr(
        "id AS passenger_id", "concat('T', lpad(id % 5000, 4, '0')) AS title", "int(id % 3 + 1) AS pclass",
        "int(hash(id) % 4 + 4) AS sib_sp", "int(hash(id, 1) % 2 + 1) AS parch",
        "if(hash(id, 2) % 2 = 0, 'male', 'female') AS sex")
    exact = people.selectExpr(
        "*", "double(int(substr(title, 2)) % 50 + 2 * pclass - 3 * sib_sp + parch + if(sex = 'male', 5, 0)) AS truth")
    odd = spark.createDataFrame([(-1, None, 1, 0, 0, "male", 7.0), (-2, "Unseen", 1, 0, 0, "male", 7.0)],
                                "passenger_id long, title string, pclass int, sib_sp int, parch int, sex string, truth double")
    given = exact.unionByName(odd).withColumn("age", F.expr("if(passenger_id < 5000, NULL, truth)"))
    wrong = fill_age(given).where("abs(age - truth) > 1e-6 OR age IS NULL OR age_imputed != (passenger_id < 5000)")
    assert wrong.count() == 0


def test_stratified_folds_are_balanced_and_partition_free(spark, sf001):
    folds = passengers.stratified_folds(spark, sf001).toPandas()
    train = spark.read.parquet(f"{sf001}/passenger_train.parquet").select("passenger_id", "survived")
    merged = folds.merge(train.toPandas(), on="passenger_id")
    sizes = merged.groupby(["survived", "fold"]).size().unstack()
    assert ((sizes.max(axis=1) - sizes.min(axis=1)) <= 1).all()
    again = passengers.stratified_fold_labels(train.repartition(13), "passenger_id", "survived", 5, 42)
    assert dict(zip(folds.passenger_id, folds.fold)) == \
        {r["passenger_id"]: r["fold"] for r in again.collect()}


def test_holdout_has_exact_test_size(spark, sf001):
    split = traffic.holdout_split(spark, sf001).toPandas()
    n = len(split)
    assert split.obs_id.is_unique
    assert (split.split == "test").sum() == math.ceil(n / 5)


def test_positional_index_ignores_partitioning(spark):
    pdf = pd.DataFrame({"k": np.arange(500) % 7, "v": np.arange(500)[::-1]})
    a = positional_index(spark.createDataFrame(pdf), ["v"], ["k"], "p").toPandas()
    b = positional_index(spark.createDataFrame(pdf).repartition(11), ["v"], ["k"], "p").toPandas()
    assert a.sort_values("v").p.tolist() == b.sort_values("v").p.tolist()
