"""Hotspot clustering of the real readings equals brute-force DBSCAN."""

from __future__ import annotations

from brute import dbscan_brute
from tabulon.plans.air import queries as air


def test_pollution_hotspots_match_brute_force(spark, sf001):
    got = {r["reading_id"]: (r["cluster"], r["is_core"])
           for r in air.pollution_hotspots(spark, sf001).collect()}
    z = air.standardize_air_features(spark, sf001).toPandas()
    want = dbscan_brute(z["reading_id"].to_numpy(), z[["z_x", "z_y", "z_pm25"]].to_numpy(),
                        air.HOTSPOT_EPS, air.HOTSPOT_MIN_POINTS)
    assert got == want
