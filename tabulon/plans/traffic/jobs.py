"""Traffic jobs that publish tables: ingest, and the full congestion analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.metrics import classification_report, confusion_matrix
from tabulon.plans.traffic import modeling
from tabulon.plans.traffic.clusters import cluster_profile, severity_stats
from tabulon.plans.traffic.prepare import DENSITY_LEVELS, RAW_COLUMNS, clean_traffic, with_severity
from tabulon.plans.traffic.queries import (
    TABLE, feature_table, hot_congestion_cells, hourly_congestion_profile, scenario_table,
    severity_grid_pivot, traffic_null_counts,
)
from tabulon.session import run_dir
from tabulon.sources.tables import read_table


def ingest_traffic(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Publish the clean table; report missing values per column and rows dropped.

    Writes ``clean``, ``missing`` (nulls per column before and after recoding)
    and ``report`` (observations read, distinct, dropped and kept); returns the
    published clean table read back.
    """
    raw = read_table(spark, base_dir, TABLE)
    clean_traffic(raw).select(*RAW_COLUMNS, "density_code").write.mode("overwrite") \
        .parquet(f"{out_dir}/clean")
    traffic_null_counts(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/missing")
    published = spark.read.parquet(f"{out_dir}/clean")
    kept = published.count()
    raw.agg(F.count(F.lit(1)).alias("read"), F.count_distinct("obs_id").alias("distinct_ids")) \
        .select("read", "distinct_ids", (F.col("distinct_ids") - F.lit(kept)).alias("dropped"),
                F.lit(kept).alias("kept")) \
        .write.mode("overwrite").parquet(f"{out_dir}/report")
    return published


def traffic_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the clean traffic table (one row per obs_id, strict categories, no gaps) with its reports."""
    return ingest_traffic(spark, base_dir, out_dir or run_dir(spark, "traffic_ingest"))


def traffic_congestion_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Clean, derive features, cluster, score severity, train the density model and
    publish congestion by hour, place and cluster. Returns the hourly profile."""
    out = out_dir or run_dir(spark, "traffic_congestion_job")
    ingest_traffic(spark, base_dir, f"{out}/ingest")
    raw = read_table(spark, base_dir, TABLE)
    clean = clean_traffic(raw)
    feature_table(raw, clean).drop("__x_cell", "__y_cell").write.mode("overwrite").parquet(f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")

    clustered, centers, params = modeling.clustered_rows(feats)
    clustered.select("obs_id", "cluster").write.mode("overwrite").parquet(f"{out}/clusters")
    modeling.centers_in_original_units(centers, params, spark).write.mode("overwrite") \
        .parquet(f"{out}/cluster_centres")
    cluster_profile(clustered).write.mode("overwrite").parquet(f"{out}/cluster_profile")

    scored = with_severity(clean, raw).select("obs_id", "severity")
    scored.write.mode("overwrite").parquet(f"{out}/severity")
    severity = spark.read.parquet(f"{out}/severity")
    severity_stats(clustered.join(severity, "obs_id")).write.mode("overwrite") \
        .parquet(f"{out}/cluster_severity")

    model, table = modeling.fit_density_model(spark, base_dir)
    model.write().overwrite().save(f"{out}/density_model")
    preds = model.transform(table.where(F.col("split") == "test")) \
        .select("obs_id", F.col("traffic_density").alias("actual"), "predicted")
    preds.write.mode("overwrite").parquet(f"{out}/density_predictions")
    preds = spark.read.parquet(f"{out}/density_predictions")
    labels_sorted = sorted(DENSITY_LEVELS)
    classification_report(preds, "actual", "predicted", labels_sorted).write.mode("overwrite") \
        .parquet(f"{out}/classification_report")
    confusion_matrix(preds, "actual", "predicted", labels_sorted).write.mode("overwrite") \
        .parquet(f"{out}/confusion_matrix")

    severity_grid_pivot(spark, base_dir).write.mode("overwrite").parquet(f"{out}/severity_grid")
    hot_congestion_cells(spark, base_dir).write.mode("overwrite").parquet(f"{out}/hot_cells")
    modeling.predict_density(model, scenario_table(clean)).select(
        "scenario", "x_coord", "y_coord", "hour", "weekday", "rush_hour", "large_share",
        "vehicle_type", "predicted").write.mode("overwrite").parquet(f"{out}/scenarios")
    hourly_congestion_profile(spark, base_dir).write.mode("overwrite").parquet(f"{out}/hourly_profile")
    return spark.read.parquet(f"{out}/hourly_profile")
