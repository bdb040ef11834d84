"""Cases that small samples rarely hold: hot values, changed settings, huge counts, odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabulon.functions.temporal import parse_reading_time
from tabulon.operators.clustering import dbscan
from tabulon.operators.quantiles import exact_quantiles
from tabulon.plans.air.queries import quarantine_report, trend_table


def test_clusters_keep_every_row_when_the_partitions_change(spark):
    values = spark.range(4000).select("id", (F.rand(3) * 7).alias("v"), (F.rand(4) * 7).alias("w"))
    stats = values.agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
    scaled = values.crossJoin(stats).select("id", ((F.col("v") - F.col("m")) / F.col("s")).alias("a"), "w")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        found = dbscan(scaled, "id", ["a", "w"], 0.1, 5)
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        assert found.count() == 4000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_quantiles_with_one_value_in_most_rows(spark):
    rows = [("a", 5.0)] * 900 + [("a", float(i)) for i in range(100)] + [(None, 1.0), (None, 2.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["prob"]): r["value"] for r in exact_quantiles(df, "v", [0.0, 0.25, 0.95, 1.0], ["g"]).collect()}
    a = [v for g, v in rows if g == "a"]
    assert got == {("a", p): float(np.quantile(a, p)) for p in (0.0, 0.25, 0.95, 1.0)} | {
        (None, p): 1.0 + p for p in (0.0, 0.25, 0.95, 1.0)}
    assert [r["value"] for r in exact_quantiles(df, "v", [0.5]).collect()] == [5.0]


def test_a_final_newline_is_no_reading_time(spark):
    df = spark.createDataFrame([("2025-01-01 10:00:00\n",), ("2025/01/01 10:00\n",), ("2025-01-01 10:00:00",)], "t string")
    assert [r[0] is not None for r in df.select(parse_reading_time("t")).collect()] == [False, False, True]


def test_a_station_without_values_has_a_trend_row(spark):
    clean = spark.sql("SELECT 1L reading_id, timestamp_ntz'2025-01-01' ts, 1D x_coord, 2D y_coord, CAST(NULL AS DOUBLE) pm25")
    assert [(r["readings"], r["trend"]) for r in trend_table(clean).collect()] == [(0, None)]


def test_quarantine_report_accounts_for_every_row(spark):
    rows = [(1, "2025-01-01 10:00:00"), (1, "2025-01-01 10:00:00"), (2, None), (3, ""), (4, "2025-02-30 10:00:00"),
            (5, "soon"), (6, "soon")]
    got = {(r["line"], r["ts_text"]): (r["kind"], r["readings"]) for r in quarantine_report(
        spark.createDataFrame(rows, "reading_id long, ts_text string")).collect()}
    assert got == {("read", None): (None, 7), ("repeated", None): (None, 1), ("quarantined", None): (None, 5),
                   ("kept", None): (None, 1), ("text", None): ("missing", 1), ("text", ""): ("empty", 1),
                   ("text", "2025-02-30 10:00:00"): ("impossible", 1), ("text", "soon"): ("other", 2)}
