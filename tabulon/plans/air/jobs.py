"""Air-quality jobs that publish tables: ingest with quarantine, and the full analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.models.forecast import MultiStepForecaster, persistence_forecast
from tabulon.operators.metrics import pooled_rmse
from tabulon.plans.air.prepare import (
    CLEAN_COLUMNS, STATION, WINDOW_ORDER, clean_readings, forecast_windows_of, parsed, quarantined_readings,
    split_windows, weather_index_expr,
)
from tabulon.plans.air.queries import TABLE, cluster_risk, hotspot_labels, latest_readings, trend_table
from tabulon.session import run_dir
from tabulon.sources.tables import read_table


def ingest_readings(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Parse, de-duplicate and publish clean readings; quarantine unparseable ones.

    Writes ``clean``, ``quarantine`` (raw rows with a reason) and ``report``
    (rows read, repeated copies, quarantined and kept), and returns the
    published clean table read back.
    """
    raw = read_table(spark, base_dir, TABLE)
    clean_readings(raw).select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/clean")
    quarantined_readings(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts = parsed(raw).agg(F.count(F.lit(1)).alias("read"),
                             F.count_distinct("reading_id").alias("distinct_ids"))
    published = spark.read.parquet(f"{out_dir}/clean")
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    report = counts.select(
        "read", (F.col("read") - F.col("distinct_ids")).alias("repeated"),
        F.lit(quarantined.count()).alias("quarantined"), F.lit(published.count()).alias("kept"))
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return published


def air_readings_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Publish clean readings (parsed time, one per id, NaN as missing) with quarantine and report."""
    return ingest_readings(spark, base_dir, out_dir or run_dir(spark, "air_readings_ingest"))


def forecast_model(split: DataFrame) -> MultiStepForecaster:
    """Fit on the training windows only (validation and test are never seen)."""
    return MultiStepForecaster(horizon=6).fit(split.where(F.col("split") == "train"))


def pm25_multistep_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast the 6 targets of every test window from its 24 inputs."""
    clean = clean_readings(read_table(spark, base_dir, TABLE))
    split = split_windows(forecast_windows_of(clean))
    model = forecast_model(split)
    tests = model.predict(split.where(F.col("split") == "test"))
    return tests.select(*STATION, "window_start", F.col("targets").alias("actual"), "predicted")


def air_quality_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hotspots, risk, weather index, trends and the PM2.5 forecast, each written out.

    Returns one row: training windows, test windows and the pooled test RMSE.
    """
    out = out_dir or run_dir(spark, "air_quality_job")
    clean = ingest_readings(spark, base_dir, f"{out}/ingest")
    labels = hotspot_labels(clean)
    labels.write.mode("overwrite").parquet(f"{out}/hotspot_labels")
    labels = spark.read.parquet(f"{out}/hotspot_labels")
    cluster_risk(clean, labels).write.mode("overwrite").parquet(f"{out}/cluster_risk")
    trends = trend_table(clean).select(*STATION, "trend")
    per_reading = clean.withColumn("weather_index", weather_index_expr(clean)) \
        .join(trends, list(STATION), "left").select("reading_id", "weather_index", "trend")
    per_reading.write.mode("overwrite").parquet(f"{out}/weather_and_trend")
    split = split_windows(forecast_windows_of(clean))
    split.write.mode("overwrite").parquet(f"{out}/windows")
    split = spark.read.parquet(f"{out}/windows")
    model = forecast_model(split)
    model.save(f"{out}/forecast_model")
    tests = model.predict(split.where(F.col("split") == "test"))
    tests.select(*STATION, "window_start", F.col("targets").alias("actual"), "predicted") \
        .write.mode("overwrite").parquet(f"{out}/test_forecasts")
    scored = spark.read.parquet(f"{out}/test_forecasts")
    counts = split.agg(F.count_if(F.col("split") != "test").alias("windows_train"),
                       F.count_if(F.col("split") == "test").alias("windows_test"))
    rmse = pooled_rmse(scored, "actual", "predicted").select("rmse")
    return counts.select(F.col("windows_train").cast("long"), F.col("windows_test").cast("long")) \
        .crossJoin(rmse)


def forecast_model_vs_persistence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled test RMSE of the trained forecaster next to the persistence forecast."""
    clean = clean_readings(read_table(spark, base_dir, TABLE))
    split = split_windows(forecast_windows_of(clean))
    tests = forecast_model(split).predict(split.where(F.col("split") == "test")) \
        .withColumn("naive", persistence_forecast())
    model = pooled_rmse(tests, "targets", "predicted").withColumnRenamed("rmse", "model_rmse")
    naive = pooled_rmse(tests, "targets", "naive").select(F.col("rmse").alias("persistence_rmse"))
    return model.crossJoin(naive)


def model_forecast_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual PM2.5 and the trained forecaster's value per horizon for the first test window."""
    clean = clean_readings(read_table(spark, base_dir, TABLE))
    split = split_windows(forecast_windows_of(clean))
    first = split.where(F.col("split") == "test").orderBy(*WINDOW_ORDER).limit(1)
    predicted = forecast_model(split).predict(first)
    return predicted.select(F.posexplode(F.arrays_zip("targets", "predicted")).alias("h", "p")) \
        .select((F.col("h") + 1).cast("int").alias("horizon"), F.col("p")["targets"].alias("actual"),
                F.col("p")["predicted"].alias("predicted"))


def forecast_stations(clean: DataFrame, lookback: int = 24, horizon: int = 6) -> DataFrame:
    """The next ``horizon`` values of every station that has ``lookback``, with the error to expect of each.

    The forecaster is fitted on the training windows of all stations; the expected
    error is its root mean squared error at that step over all test windows. Without
    any window there is nothing to learn from, and no forecast.
    """
    split = split_windows(forecast_windows_of(clean, lookback, horizon))
    if split.isEmpty():
        return clean.where("false").select(
            *STATION, F.lit(0).alias("horizon"), F.col("ts").alias("last_ts"), F.col("pm25").alias("predicted"),
            F.col("pm25").alias("expected_error"))
    model = forecast_model(split)
    tests = model.predict(split.where("split = 'test'"))
    errors = tests.agg(F.array(*[
        F.sqrt(F.avg(F.pow(F.col("targets")[h] - F.col("predicted")[h], F.lit(2)))) for h in range(horizon)])).first()[0]
    latest = latest_readings(clean, lookback).groupBy(*STATION).agg(
        F.max("ts").alias("last_ts"), F.sort_array(F.collect_list(F.struct(-F.col("__rn"), "pm25"))).alias("last"))
    ready = latest.where(F.size("last") == lookback).withColumn("inputs", F.col("last.pm25"))
    return model.predict(ready).select(*STATION, "last_ts", F.posexplode("predicted").alias("step", "predicted")).select(
        *STATION, (F.col("step") + 1).alias("horizon"), "last_ts", "predicted",
        F.array(*map(F.lit, errors))[F.col("step")].alias("expected_error"))


def station_forecast_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the next six PM2.5 readings of every station, forecast from its latest 24."""
    path = f"{out_dir or run_dir(spark, 'station_forecast')}/forecast"
    clean = clean_readings(read_table(spark, base_dir, TABLE)).checkpoint()
    forecast_stations(clean).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
