"""Pollution episodes, the gap split and station forecasts against plain loops over built readings."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from tabulon.plans.air import jobs
from tabulon.plans.air.prepare import clean_readings, forecast_windows_of, gap_split, ordered_split, split_windows
from tabulon.plans.air.queries import episodes
from tabulon.sources.tables import read_table

START = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def readings(spark):
    """Made-up readings: one station with most rows and long episodes, small ones, and missing values."""
    rng, rows = random.Random(2), []
    for station, size in ((0, 6000), (1, 200), (2, 29), (3, 24), (4, 1), (5, 24)):
        level = 40.0
        for i in range(size):
            level = min(max(level + rng.choice([-6, 6]), 10.0), 90.0) if i % 900 > 400 else 75.0
            value = None if rng.random() < 0.02 else 50.0 if rng.random() < 0.01 else level
            if station in (3, 5):
                value = 30.0 + i
            rows.append((len(rows), START + timedelta(hours=i), float(station), 1.0, value))
    rng.shuffle(rows)
    return rows, spark.createDataFrame(
        rows, "reading_id long, ts timestamp_ntz, x_coord double, y_coord double, pm25 double").repartition(6).checkpoint()


def _by_station(rows):
    known = sorted((r for r in rows if r[4] is not None), key=lambda r: (r[2], r[1], r[0]))
    return {x: list(g) for x, g in groupby(known, key=lambda r: r[2])}


def test_episodes_equal_a_plain_loop(readings):
    rows, table = readings
    expected = []
    for x, own in _by_station(rows).items():
        for above, run in groupby(own, key=lambda r: r[4] > 50):
            run = list(run)
            if above:
                values = [r[4] for r in run]
                expected.append((x, 1.0, run[0][1], run[-1][1], len(run), max(values), sum(values) / len(values)))
    found = sorted(tuple(r) for r in episodes(table).collect())
    assert max(e[4] for e in expected) > 300 and len(found) == len(expected)
    for f, e in zip(found, sorted(expected)):
        assert f[:6] == e[:6] and math.isclose(f[6], e[6])
    assert episodes(table.where("false")).count() == 0


def test_no_tested_reading_is_trained_on(readings):
    windows = forecast_windows_of(readings[1])
    order = {(r["x_coord"], r["window_start"]): (r["order_no"], r["split"]) for r in ordered_split(windows).collect()}
    split = {(r["x_coord"], r["window_start"]): (r["order_no"], r["split"]) for r in gap_split(windows).collect()}
    tested = {(x, p + k) for (x, p), (_, s) in split.items() if s == "test" for k in range(30)}
    assert len(split) == len(order)
    for (x, p), (number, part) in split.items():
        assert order[x, p][0] == number and (part == "test") == (order[x, p][1] == "test")
        if part != "test":
            assert (part == "gap") == any((x, p + k) in tested for k in range(30))
    rest = [part for _, part in sorted(v for v in split.values() if v[1] in ("train", "validation"))]
    fitted = 9 * len(rest) // 10
    assert rest == ["train"] * fitted + ["validation"] * (len(rest) - fitted)


def test_windows_split_by_key_as_by_number(readings):
    windows = forecast_windows_of(readings[1])
    keys = ["x_coord", "window_start", "split"]
    assert sorted(split_windows(windows).select(keys).collect()) == sorted(ordered_split(windows).select(keys).collect())


def test_forecasts_of_few_windows(readings):
    table = readings[1]
    assert jobs.forecast_stations(table.where("x_coord >= 2")).count() == 0
    few = table.where("x_coord = 5").unionByName(table.where("x_coord = 1 AND pm25 IS NOT NULL").orderBy("ts").limit(31))
    found = {r["x_coord"]: r["predicted"] for r in jobs.forecast_stations(few).collect()}
    assert found[5.0] == 53.0 and len(found) == 2


def test_forecast_beats_the_last_value(spark, sf001):
    clean = clean_readings(read_table(spark, sf001, "air_readings"))
    both = jobs.forecast_model_vs_persistence(spark, sf001).first()
    errors = [r[0] for r in jobs.forecast_stations(clean).select("expected_error", "horizon").distinct().collect()]
    assert len(errors) == 6 and math.sqrt(sum(e * e for e in errors) / 6) < both["persistence_rmse"]
