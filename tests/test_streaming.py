"""Streaming jobs survive a restart and end with the batch result."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tabulon.plans.traffic import queries as traffic
from tabulon.streaming.jobs import CLEAN_SCHEMA_DDL, start_traffic_clean, start_traffic_hourly
from tabulon.streaming.feeds import latest_per_key


def _write_parts(frame: pd.DataFrame, folder, names):
    schema = pa.schema([("obs_id", pa.int64()), ("ts", pa.timestamp("us")), ("x_coord", pa.float64()),
                        ("y_coord", pa.float64()), ("vehicle_type", pa.string()), ("speed", pa.float64()),
                        ("traffic_density", pa.string())])
    parts = [frame.iloc[i::len(names)] for i in range(len(names))]
    for part, name in zip(parts, names):
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), folder / name)


def test_clean_stream_restart_equals_batch(spark, sf0001, tmp_path):
    raw = pd.read_parquet(f"{sf0001}/traffic_observations.parquet")
    # Arrival order: shuffled, with every tenth row sent again in a later file.
    feed = pd.concat([raw.sample(frac=1.0, random_state=1), raw.iloc[::10]], ignore_index=True)
    src = tmp_path / "feed"
    src.mkdir()
    _write_parts(feed.iloc[: len(feed) // 2], src, ["a.parquet", "b.parquet"])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_traffic_clean(spark, str(src), out, ckpt, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(f"{out}/clean").count()
    _write_parts(feed.iloc[len(feed) // 2:], src, ["c.parquet", "d.parquet"])
    start_traffic_clean(spark, str(src), out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark.read.schema(CLEAN_SCHEMA_DDL + ", batch_id long").parquet(f"{out}/clean") \
        .drop("batch_id").toPandas().sort_values("obs_id").reset_index(drop=True)
    want = traffic.traffic_ingest(spark, sf0001).toPandas().sort_values("obs_id").reset_index(drop=True)
    assert 0 < first < len(got)
    assert got.obs_id.is_unique
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == raw.obs_id.nunique() - len(want)


def test_hourly_stream_restart_equals_batch(spark, sf0001, tmp_path):
    raw = pd.read_parquet(f"{sf0001}/traffic_observations.parquet")
    feed = pd.concat([raw.sample(frac=1.0, random_state=2), raw.iloc[::7]], ignore_index=True)
    src = tmp_path / "feed"
    src.mkdir()
    _write_parts(feed.iloc[: len(feed) // 3], src, ["a.parquet"])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_traffic_hourly(spark, str(src), out, ckpt).awaitTermination()
    _write_parts(feed.iloc[len(feed) // 3:], src, ["b.parquet", "c.parquet"])
    start_traffic_hourly(spark, str(src), out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = latest_per_key(spark, f"{out}/updates", ["window_start", "x_cell", "y_cell"]).toPandas()
    clean = traffic.traffic_ingest(spark, sf0001).toPandas()
    clean["window_start"] = clean.ts.dt.floor("h")
    clean["x_cell"] = (clean.x_coord * 10).round() / 10
    clean["y_cell"] = (clean.y_coord * 10).round() / 10
    want = clean.groupby(["window_start", "x_cell", "y_cell"]).agg(
        observations=("obs_id", "size"), mean_speed=("speed", "mean")).reset_index()
    merged = want.merge(got, on=["window_start", "x_cell", "y_cell"], suffixes=("", "_got"))
    assert len(merged) == len(want) == len(got)
    assert (merged.observations == merged.observations_got).all()
    assert ((merged.mean_speed - merged.mean_speed_got).abs() < 1e-9).all()
