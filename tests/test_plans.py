"""Plan checks: queries stay JVM-side and push their filters into the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from tabulon.plans.air import queries as air
from tabulon.plans.passengers import queries as passengers
from tabulon.plans.traffic import queries as traffic

# Only the t-tests call Python, once, on their one-row aggregate (the Student-t tail).
PYTHON_ALLOWED = {"rush_hour_speed_ttest", "fare_welch_ttest"}

QUERIES = [
    traffic.hourly_congestion_profile, traffic.traffic_features, traffic.congestion_severity,
    traffic.cell_hour_congestion, traffic.severity_grid_pivot, traffic.top_congested_observations,
    traffic.traffic_coordinate_quantiles, traffic.traffic_null_counts, traffic.rush_hour_speed_ttest,
    traffic.holdout_split, passengers.passenger_features, passengers.passenger_describe,
    passengers.passenger_model_ready, passengers.fare_box_stats, passengers.fare_welch_ttest,
    passengers.dummy_encode_passengers, air.station_risk_report, air.forecast_windows,
    air.forecast_split, air.weather_index,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_row_at_a_time_python(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    assert "BatchEvalPython" not in plan
    if fn.__name__ not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_cleaning_filters_reach_the_scan(spark, sf0001):
    plan = _plan(traffic.hourly_congestion_profile(spark, sf0001))
    assert "PushedFilters: [In(vehicle_type, [Bus,Car,Motorcycle]), In(traffic_density, [High,Low,Medium])" in plan
    # Only the columns the query needs are read.
    assert "ReadSchema: struct<obs_id:bigint,ts:timestamp_ntz,x_coord:double,y_coord:double," in plan
    assert "Subquery" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
