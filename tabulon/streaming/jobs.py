"""The streaming jobs: clean traffic, hourly traffic per cell, daily air quality per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.functions.numeric import nan_to_null, scaled_int
from tabulon.functions.temporal import parse_reading_time
from tabulon.plans.traffic.prepare import RAW_COLUMNS, density_code, is_high, is_valid
from tabulon.session import run_dir
from tabulon.sources.tables import AIR_READINGS_SCHEMA, TRAFFIC_SCHEMA
from tabulon.streaming.feeds import (
    batch_writer, latest_per_key, read_batches, read_feed, start, table_source_pattern,
)

CLEAN_SCHEMA_DDL = ("obs_id bigint, ts timestamp_ntz, x_coord double, y_coord double, "
                    "vehicle_type string, speed double, traffic_density string, density_code int")


def _valid() -> F.Column:
    return F.coalesce(is_valid(), F.lit(False))


def _reason() -> F.Column:
    checks = [
        (~F.coalesce(F.col("vehicle_type").isin("Car", "Motorcycle", "Bus"), F.lit(False)),
         "vehicle_type"),
        (~F.coalesce(F.col("traffic_density").isin("Low", "Medium", "High"), F.lit(False)),
         "traffic_density"),
        (F.col("ts").isNull(), "ts"), (F.col("x_coord").isNull(), "x_coord"),
        (F.col("y_coord").isNull(), "y_coord"), (F.col("speed").isNull(), "speed"),
    ]
    return F.concat(F.lit("missing or invalid: "),
                    F.concat_ws(", ", *[F.when(c, F.lit(t)) for c, t in checks]))


def start_traffic_clean(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True
                        ) -> StreamingQuery:
    """Clean the traffic feed into ``out_dir/clean``; dropped rows go to ``out_dir/quarantine``.

    Repeated obs_id are dropped across batches by streaming de-duplication
    (its state lives in the checkpoint, so a restart remembers every id seen).
    No watermark is set, so late rows are kept whatever their delay.
    """
    feed = read_feed(spark, source, TRAFFIC_SCHEMA, max_files_per_trigger).dropDuplicates(["obs_id"])
    writer = batch_writer({
        "clean": lambda b: b.where(_valid()).select(*RAW_COLUMNS, density_code().alias("density_code")),
        "quarantine": lambda b: b.where(~_valid()).withColumn("reason", _reason()),
    }, out_dir)
    return start(feed, writer, checkpoint, "append", available_now)


def traffic_clean_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the cleaning stream over the traffic table and return the written clean table."""
    out = run_dir(spark, "traffic_clean_stream")
    q = start_traffic_clean(spark, table_source_pattern(base_dir, "traffic_observations"),
                            f"{out}/tables", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(CLEAN_SCHEMA_DDL + ", batch_id long").parquet(f"{out}/tables/clean") \
        .drop("batch_id")


def start_traffic_hourly(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         watermark: str | None = None) -> StreamingQuery:
    """Per-cell hourly counts, mean speed and High share, updated as rows arrive.

    Rows are cleaned and de-duplicated as in the cleaning stream. Without a
    watermark every window stays open, so late rows always update it; with
    one, state older than the watermark is dropped.
    """
    feed = read_feed(spark, source, TRAFFIC_SCHEMA, max_files_per_trigger)
    if watermark:
        feed = feed.withWatermark("ts", watermark)
    clean = feed.where(_valid()).dropDuplicates(["obs_id"])
    agg = clean.groupBy(F.window("ts", "1 hour").alias("w"),
                        scaled_int("x_coord", 1).alias("__x"), scaled_int("y_coord", 1).alias("__y")) \
        .agg(F.count(F.lit(1)).alias("observations"), F.avg("speed").alias("mean_speed"),
             F.avg(is_high()).alias("high_share"))
    out = agg.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                     (F.col("__x") / 10.0).alias("x_cell"), (F.col("__y") / 10.0).alias("y_cell"),
                     "observations", "mean_speed", "high_share")
    return start(out, batch_writer({"updates": lambda b: b}, out_dir), checkpoint, "update",
                 available_now)


def traffic_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the hourly per-cell stream over the traffic table and return its final values."""
    out = run_dir(spark, "traffic_hourly_stream")
    q = start_traffic_hourly(spark, table_source_pattern(base_dir, "traffic_observations"),
                             f"{out}/tables", f"{out}/checkpoint")
    q.awaitTermination()
    return latest_per_key(spark, f"{out}/tables/updates", ["window_start", "x_cell", "y_cell"])


def start_air_daily(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True
                    ) -> tuple[StreamingQuery, StreamingQuery]:
    """Daily PM2.5 mean and exceedance share per station, plus a quarantine stream.

    Two queries share the source: one writes readings whose time does not
    parse to ``quarantine``; the other de-duplicates reading ids and keeps the
    per-(day, station) aggregates up to date in ``updates``.
    """
    feed = read_feed(spark, source, AIR_READINGS_SCHEMA, max_files_per_trigger) \
        .withColumn("ts", parse_reading_time("ts_text"))
    bad = feed.where(F.col("ts").isNull()).withColumn("reason", F.lit("unparseable time"))
    q_bad = start(bad, batch_writer({"quarantine": lambda b: b}, out_dir), f"{checkpoint}/quarantine",
                  "append", available_now)
    good = feed.where(F.col("ts").isNotNull()).dropDuplicates(["reading_id"]) \
        .withColumn("pm25", nan_to_null(F.col("pm25")))
    agg = good.groupBy(F.to_date("ts").alias("day"), "x_coord", "y_coord").agg(
        F.count(F.lit(1)).alias("readings"), F.count("pm25").alias("pm25_readings"),
        F.avg("pm25").alias("mean_pm25"), F.avg((F.col("pm25") > 50).cast("int")).alias("exceed_share"))
    q_agg = start(agg, batch_writer({"updates": lambda b: b}, out_dir), f"{checkpoint}/daily",
                  "update", available_now)
    return q_bad, q_agg


def air_daily_exceedance_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily per-station stream over the readings and return its final values."""
    out = run_dir(spark, "air_daily_exceedance_stream")
    q_bad, q_agg = start_air_daily(spark, table_source_pattern(base_dir, "air_readings"),
                                   f"{out}/tables", f"{out}/checkpoint")
    q_bad.awaitTermination()
    q_agg.awaitTermination()
    return latest_per_key(spark, f"{out}/tables/updates", ["day", "x_coord", "y_coord"])


__all__ = ["start_traffic_clean", "traffic_clean_stream", "start_traffic_hourly",
           "traffic_hourly_stream", "start_air_daily", "air_daily_exceedance_stream",
           "read_batches"]
