"""Air-quality queries over the raw sensor feed ``air_readings``.

Every function takes ``(spark, base_dir)``. "Clean" readings are those whose
time parses, one per reading_id, with NaN measures turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.temporal import ISO_TIME_PATTERN, SLASH_TIME_PATTERN
from tabulon.operators.clustering import dbscan
from tabulon.operators.encoding import standardize_columns
from tabulon.operators.ordering import run_numbers
from tabulon.plans.air.prepare import (
    CLEAN_COLUMNS, PM25_THRESHOLD, STATION, WINDOW_ORDER, clean_readings, corrected_readings, exceedance,
    forecast_windows_of, gap_split, ordered_split, parsed, timed_readings, weather_index_expr,
)
from tabulon.session import run_dir
from tabulon.sources.tables import read_table

TABLE = "air_readings"
# Hotspot clustering settings: neighbourhood radius in standard units, and
# the number of readings (itself included) that makes a reading core.
HOTSPOT_EPS = 0.3
HOTSPOT_MIN_POINTS = 5
# Pollution risk = RISK_MEAN_WEIGHT * mean PM2.5 + RISK_SHARE_WEIGHT * share above 50.
RISK_MEAN_WEIGHT = 0.7
RISK_SHARE_WEIGHT = 0.3


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_readings(read_table(spark, base_dir, TABLE))


def air_readings_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir).select(*CLEAN_COLUMNS)


def air_station_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: clean readings, readings with PM2.5, first and last reading time."""
    clean = _clean(spark, base_dir)
    return clean.groupBy(*STATION).agg(
        F.count(F.lit(1)).alias("readings"), F.count("pm25").alias("pm25_readings"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def standardized_readings(clean: DataFrame) -> DataFrame:
    """z-scores of position and PM2.5 over clean readings that have a PM2.5 value."""
    with_pm = clean.where(F.col("pm25").isNotNull())
    return standardize_columns(with_pm, {"x_coord": "z_x", "y_coord": "z_y", "pm25": "z_pm25"})


def standardize_air_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population z-scores of position and PM2.5: the input of hotspot clustering."""
    return standardized_readings(_clean(spark, base_dir)).select("reading_id", "z_x", "z_y", "z_pm25")


def weather_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverse-weather index of every clean reading (NULL when an input or a range is missing)."""
    index = weather_index_expr(timed_readings(read_table(spark, base_dir, TABLE)))
    return _clean(spark, base_dir).select("reading_id", index.alias("weather_index"))


def latest_readings(clean: DataFrame, last: int = 24) -> DataFrame:
    """The last ``last`` readings with PM2.5 of each station, numbered from the newest in ``__rn``.

    Spark runs a ranked window with a limit as a limit per station and task
    before the shuffle, so a station's rows never all meet in one task.
    """
    newest_first = Window.partitionBy(*STATION).orderBy(F.desc("ts"), F.desc("reading_id"))
    return clean.where(F.col("pm25").isNotNull()) \
        .withColumn("__rn", F.row_number().over(newest_first)).where(F.col("__rn") <= last)


def trend_table(clean: DataFrame, last: int = 24) -> DataFrame:
    """Per station with any reading: readings with PM2.5, and the slope of its last ``last`` values.

    The slope is regressed on positions 0..last-1.
    """
    counts = clean.groupBy(*STATION).agg(F.count("pm25").alias("readings"))
    tail = latest_readings(clean, last)
    slopes = tail.groupBy(*STATION).agg(
        F.count(F.lit(1)).alias("__n"),
        F.regr_slope(F.col("pm25"), (F.lit(last) - F.col("__rn")).cast("double")).alias("__slope"))
    trend = F.when(F.col("__n") == last, F.col("__slope"))
    return counts.join(slopes, list(STATION), "left").select(
        *STATION, "readings", trend.alias("trend"))


def station_pollution_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: readings with PM2.5 and the slope of its last 24 values."""
    return trend_table(_clean(spark, base_dir))


def station_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: readings, mean PM2.5, exceedance share, risk, trend and mean weather index."""
    clean = _clean(spark, base_dir)
    index = weather_index_expr(timed_readings(read_table(spark, base_dir, TABLE)))
    scored = clean.withColumn("weather_index", index)
    per_station = scored.groupBy(*STATION).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("pm25").alias("mean_pm25"),
        F.avg(exceedance()).alias("exceed_share"),
        F.avg("weather_index").alias("mean_weather_index"))
    risk = RISK_MEAN_WEIGHT * F.col("mean_pm25") + RISK_SHARE_WEIGHT * F.col("exceed_share")
    trend = trend_table(clean).select(*STATION, "trend")
    return per_station.join(trend, list(STATION), "left").select(
        *STATION, "readings", "mean_pm25", "exceed_share", risk.alias("risk"), "trend",
        "mean_weather_index")


def forecast_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-station windows of 24 past and 6 next PM2.5 values, stride 1."""
    return forecast_windows_of(_clean(spark, base_dir))


def forecast_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each forecast window's order number and its train, validation or test part."""
    split = ordered_split(forecast_windows_of(_clean(spark, base_dir)).select(*WINDOW_ORDER))
    return split.select(*STATION, "window_start", "order_no", "split")


def hotspot_labels(clean: DataFrame) -> DataFrame:
    z = standardized_readings(clean)
    return dbscan(z, "reading_id", ["z_x", "z_y", "z_pm25"], HOTSPOT_EPS, HOTSPOT_MIN_POINTS)


def pollution_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """DBSCAN cluster (or -1) and core flag of every standardised reading."""
    return hotspot_labels(_clean(spark, base_dir)).select("reading_id", "cluster", "is_core")


def cluster_risk(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Risk per hotspot cluster (noise left out) from the labelled readings."""
    joined = clean.join(labels.where(F.col("cluster") != -1), "reading_id")
    per = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("pm25").alias("mean_pm25"),
        F.avg(exceedance()).alias("exceed_share"))
    return per.withColumn("risk", RISK_MEAN_WEIGHT * F.col("mean_pm25")
                          + RISK_SHARE_WEIGHT * F.col("exceed_share"))


def cluster_pollution_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, mean PM2.5, exceedance share and risk of each hotspot cluster."""
    clean = _clean(spark, base_dir)
    return cluster_risk(clean, hotspot_labels(clean)).select(
        "cluster", "readings", "mean_pm25", "exceed_share", "risk")


def station_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean PM2.5 per station and hour of day: the daily cycle behind the forecast."""
    return _clean(spark, base_dir).where("pm25 IS NOT NULL") \
        .groupBy(*STATION, F.hour("ts").alias("hour")) \
        .agg(F.count("pm25").alias("pm25_readings"), F.avg("pm25").alias("mean_pm25"))


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Totals of the readings read, repeated, quarantined and kept, and each quarantined time text.

    A text is of kind ``missing`` (null), ``empty``, ``impossible`` (an accepted
    form that names no real time) or ``other``. Repeated ids are exact copies.
    """
    ids = parsed(raw).groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("rows"), F.any_value("ts_text").alias("ts_text"),
        F.any_value("ts").isNotNull().alias("kept"))
    total = ids.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("read"), F.count(F.lit(1)).alias("ids"),
                    F.count_if("kept").alias("kept"))
    totals = total.select(F.inline(F.array(*[
        F.struct(F.lit(line).alias("line"), F.lit(None).cast("string").alias("kind"),
                 F.lit(None).cast("string").alias("ts_text"), value.cast("long").alias("readings"))
        for line, value in (("read", F.col("read")), ("repeated", F.col("read") - F.col("ids")),
                            ("quarantined", F.col("ids") - F.col("kept")), ("kept", F.col("kept")))])))
    text = F.col("ts_text")
    kind = F.when(text.isNull(), "missing").when(text == "", "empty") \
        .when(text.rlike(ISO_TIME_PATTERN) | text.rlike(SLASH_TIME_PATTERN), "impossible").otherwise("other")
    texts = ids.where(~F.col("kept")).groupBy("ts_text").agg(F.count(F.lit(1)).alias("readings")) \
        .select(F.lit("text").alias("line"), kind.alias("kind"), "ts_text", "readings")
    return totals.unionByName(texts)


def air_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account for every reading, and list the raw time texts that were quarantined."""
    return quarantine_report(read_table(spark, base_dir, TABLE))


def air_corrected_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish one reading per station and time: corrected re-sends replace earlier versions whole."""
    path = f"{run_dir(spark, 'air_corrected_readings')}/readings"
    corrected_readings(_clean(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def episodes(readings: DataFrame, threshold: float = PM25_THRESHOLD) -> DataFrame:
    """Every longest run of consecutive readings of a station above ``threshold``.

    ``readings`` has one row per station and time. Readings without PM2.5 are skipped:
    they neither end a run nor count.
    """
    known = readings.where("pm25 IS NOT NULL").select(*STATION, "ts", "pm25")
    above = F.col("pm25") > threshold
    return run_numbers(known, ~above, ["ts"], STATION).where(above).groupBy(*STATION, "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"),
        F.max("pm25").alias("peak_pm25"), F.avg("pm25").alias("mean_pm25")).drop("run")


def pollution_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unbroken stretch of PM2.5 above 50 at a station: start, end, length, peak and mean."""
    return episodes(corrected_readings(_clean(spark, base_dir)))


def forecast_gap_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The split of ``forecast_split`` with a gap before the test part, so that no tested reading is trained on."""
    return gap_split(forecast_windows_of(_clean(spark, base_dir)))
