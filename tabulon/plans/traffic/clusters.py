"""Summaries of clustered traffic observations (any labelling: k-means or a rule)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.stats import kernel_density_curves


def cluster_profile(df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Per cluster: mean place, speed, hour and rush share, modal density and size.

    ``df`` needs x_coord, y_coord, speed, hour, rush_hour and traffic_density.
    The modal density is the most frequent, ties to the smallest string.
    """
    means = df.groupBy(cluster_col).agg(
        F.avg("x_coord").alias("mean_x"), F.avg("y_coord").alias("mean_y"),
        F.avg("speed").alias("mean_speed"), F.avg("hour").alias("mean_hour"),
        F.avg("rush_hour").alias("mean_rush"), F.count(F.lit(1)).alias("observations"))
    counts = df.where(F.col("traffic_density").isNotNull()) \
        .groupBy(cluster_col, "traffic_density").agg(F.count(F.lit(1)).alias("__n"))
    modal = counts.groupBy(cluster_col).agg(F.min_by(
        F.col("traffic_density"), F.struct(-F.col("__n"), F.col("traffic_density"))
    ).alias("modal_density"))
    return means.join(modal, cluster_col, "left").select(
        cluster_col, "mean_x", "mean_y", "mean_speed", "mean_hour", "mean_rush",
        "modal_density", "observations")


def severity_stats(df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Mean, max, min and sample std (NULL for one row) of severity per cluster."""
    return df.groupBy(cluster_col).agg(
        F.avg("severity").alias("severity_mean"), F.max("severity").alias("severity_max"),
        F.min("severity").alias("severity_min"), F.stddev_samp("severity").alias("severity_std"),
        F.count(F.lit(1)).alias("observations"))


def severity_curves(df: DataFrame, cluster_col: str = "cluster", points: int = 200) -> DataFrame:
    """Gaussian kernel density of severity per cluster on ``points`` positions."""
    curves = kernel_density_curves(df, "severity", cluster_col, points, "point", "severity",
                                   "density")
    return curves.select(cluster_col, F.col("point").cast("int").alias("point"), "severity",
                         "density")
