"""Edge cases of the column functions and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tabulon.functions.distributions import student_t_two_sided_p
from tabulon.functions.numeric import round_half_even
from tabulon.functions.temporal import parse_reading_time, rush_hour_flag, weekday_monday0
from tabulon.operators.encoding import standardize_columns
from tabulon.operators.profile import most_frequent
from tabulon.operators.quantiles import exact_quantiles
from tabulon.operators.stats import welch_t_test
from tabulon.plans.traffic.prepare import equal_width_bin, severity


def test_rush_hour_flag_uses_whole_hours(spark):
    times = ["06:59", "07:00", "09:59", "10:00", "16:00", "19:00"]
    rows = [(dt.datetime.fromisoformat(f"2025-05-05T{t}:00"),) for t in times]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r[0] for r in df.select(rush_hour_flag("ts")).collect()]
    assert got == [0, 1, 1, 0, 1, 0]


def test_weekday_starts_monday_at_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 5, 5),), (dt.datetime(2025, 5, 11),)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(weekday_monday0("ts")).collect()] == [0, 6]


def test_rounding_is_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(0.25,), (0.75,), (0.35,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 1)).collect()]
    # 0.35 * 10 is exactly 3.5 in binary, which rounds to the even 4 (as NumPy does).
    assert got == [0.2, 0.8, 0.4]


def test_reading_time_layouts(spark):
    # Made-up timestamps covering every accepted and rejected layout.
    texts = ["2025-01-02 03:04:05", "2025-01-02T03:04:05", "2025/01/02 03:04", "2025-02-30 10:00:00",
             " 2025-01-02 03:04:05", "", "N/A", None, "2025-01-02 25:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_reading_time("t")).collect()]
    want = [dt.datetime(2025, 1, 2, 3, 4, 5), dt.datetime(2025, 1, 2, 3, 4, 5),
            dt.datetime(2025, 1, 2, 3, 4), None, None, None, None, None, None]
    assert got == want


def test_equal_width_bins_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (2.1,), (10.0,)], "v double")
    got = [r[0] for r in df.select(equal_width_bin(F.col("v"), F.lit(0.0), F.lit(10.0), 5)).collect()]
    assert got == [0, 0, 1, 4]
    same = [r[0] for r in df.select(equal_width_bin(F.col("v"), F.lit(3.0), F.lit(3.0), 5)).collect()]
    assert same == [0, 0, 0, 0]


def test_severity_extremes(spark):
    df = spark.createDataFrame([(2, 0.0), (1, 30.0), (0, 60.0)], "code int, speed double")
    got = [r[0] for r in df.select(severity(F.col("code"), F.col("speed"), F.lit(60.0))).collect()]
    assert got == [100.0, 50.0, 0.0]
    zero = df.select(severity(F.col("code"), F.col("speed"), F.lit(0.0))).collect()
    assert all(r[0] is None for r in zero)


def test_mode_ties_go_to_the_smallest(spark):
    df = spark.createDataFrame([(v,) for v in "bacba"], "v string")
    assert most_frequent(df, "v").first()["v"] == "a"


def test_interpolated_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    got = {r["prob"]: r["value"] for r in exact_quantiles(df, "v", [0.25, 0.5]).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5}


def test_standardize_population_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = standardize_columns(df, {"a": "za", "b": "zb"}).orderBy("a").collect()
    assert [round(r["za"], 4) for r in out] == [-1.2247, 0.0, 1.2247]
    assert [r["zb"] for r in out] == [0.0, 0.0, 0.0]


def test_welch_t_test_values(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (0, 2.0), (0, 4.0), (0, 6.0)],
                               "g int, v double")
    r = welch_t_test(df, "v", F.col("g") == 1, F.col("g") == 0).first()
    assert round(r["t"], 4) == -1.5492 and round(r["df"], 4) == 2.9412
    assert 0 < r["p_value"] < 1 and r["significant"] is False
    one = welch_t_test(df.where("g = 0 or v = 1"), "v", F.col("g") == 1, F.col("g") == 0).first()
    assert one["t"] is None and one["p_value"] is None and one["significant"] is False


def test_student_t_tail():
    assert math.isclose(student_t_two_sided_p(2.0, 10.0), 0.0733880348, rel_tol=1e-8)
    assert math.isclose(student_t_two_sided_p(0.0, 5.0), 1.0)
