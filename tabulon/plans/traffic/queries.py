"""Traffic congestion queries over the raw observation feed.

Every function takes ``(spark, base_dir)``, reads ``traffic_observations``
from ``base_dir`` and returns a lazy DataFrame. "Clean" rows are defined in
``prepare``: one per obs_id, strict category recoding, no missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.fractions import ceil_share
from tabulon.operators.lookup import join_lookup
from tabulon.operators.ordering import positional_index, top_rows
from tabulon.operators.profile import describe
from tabulon.operators.quantiles import approx_quantiles, exact_quantiles_wide
from tabulon.operators.stats import welch_t_test
from tabulon.plans.traffic.prepare import (
    RAW_COLUMNS, REQUIRED_COLUMNS, clean_traffic, equal_width_bin, is_high, is_large,
    mean_of_hundredths, recoded_density, recoded_vehicle, valid_rows, with_cells,
    with_severity, with_time_features,
)
from tabulon.sources.tables import read_table

TABLE = "traffic_observations"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def _clean(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = _raw(spark, base_dir)
    return raw, clean_traffic(raw)


def traffic_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean observation table with its density code."""
    _, clean = _clean(spark, base_dir)
    return clean.select(*RAW_COLUMNS, "density_code")


def traffic_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column as read and after strict recoding, with incomplete rows."""
    # Every column is needed and repeated ids are exact copies, so DISTINCT (a hash
    # aggregate on all columns) removes them; first() over strings would sort.
    raw = _raw(spark, base_dir).select(*RAW_COLUMNS).distinct()
    recoded = {"vehicle_type": recoded_vehicle(), "traffic_density": recoded_density()}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(RAW_COLUMNS):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__raw{i}"))
        aggs.append(F.count_if(recoded.get(c, F.col(c)).isNull()).alias(f"__rec{i}"))
    incomplete = None
    for c in REQUIRED_COLUMNS:
        miss = recoded.get(c, F.col(c)).isNull()
        incomplete = miss if incomplete is None else incomplete | miss
    aggs.append(F.count_if(incomplete).alias("__incomplete"))
    row = raw.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__raw{i}").cast("long").alias("missing_raw"),
                 F.col(f"__rec{i}").cast("long").alias("missing_recoded"),
                 F.col("__incomplete").cast("long").alias("incomplete_rows"))
        for i, c in enumerate(RAW_COLUMNS)])))


def traffic_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics of coordinates and speed as received (each obs_id once)."""
    raw = _raw(spark, base_dir).select("obs_id", "x_coord", "y_coord", "speed") \
        .dropDuplicates(["obs_id"])
    return describe(raw, ["x_coord", "y_coord", "speed"])


def feature_table(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean rows with time, rush-hour, grid-cell and large-vehicle-share features.

    The share is aggregated per (cell, hour) (partial aggregation absorbs hot
    cells) and joined back without moving the observations.
    """
    feats = with_cells(with_time_features(clean))
    keys = ["__x_cell", "__y_cell", "hour"]
    share = feats.groupBy(*keys).agg(F.avg(is_large()).alias("large_share"))
    return join_lookup(feats, share, keys)


def traffic_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean observation: hour, weekday, rush flag, 0.1 grid cell, density code and the
    share of cars and buses in its (cell, hour); the input of clustering and the density model."""
    raw, clean = _clean(spark, base_dir)
    return feature_table(raw, clean).select(
        "obs_id", "hour", "weekday", "rush_hour", "x_cell", "y_cell", "density_code", "large_share")


def congestion_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Congestion severity (0-100, ties-to-even hundredths) of every clean observation."""
    raw, clean = _clean(spark, base_dir)
    return with_severity(clean, raw).select("obs_id", "severity")


def large_vehicle_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of cars and buses per (grid cell, hour of day), all days pooled."""
    _, clean = _clean(spark, base_dir)
    cells = with_cells(clean.withColumn("hour", F.hour("ts")))
    return cells.groupBy("__x_cell", "__y_cell", "hour").agg(
        F.count(F.lit(1)).alias("observations"), F.avg(is_large()).alias("large_share"),
    ).select((F.col("__x_cell") / 10.0).alias("x_cell"), (F.col("__y_cell") / 10.0).alias("y_cell"),
             "hour", "observations", "large_share")


def hot_congestion_cells(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Cells where the share of High density is strictly above ``threshold``."""
    _, clean = _clean(spark, base_dir)
    per_cell = with_cells(clean).groupBy("__x_cell", "__y_cell").agg(
        F.count(F.lit(1)).alias("observations"), F.avg(is_high()).alias("high_share"))
    return per_cell.where(F.col("high_share") > threshold).select(
        (F.col("__x_cell") / 10.0).alias("x_cell"), (F.col("__y_cell") / 10.0).alias("y_cell"),
        "observations", "high_share")


def hourly_congestion_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean congestion severity per hour of day, all days pooled."""
    raw, clean = _clean(spark, base_dir)
    scored = with_severity(clean, raw)
    return scored.groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        mean_of_hundredths("severity").alias("mean_severity"))


def weekday_hour_congestion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations, mean severity and mean speed per (weekday, hour)."""
    raw, clean = _clean(spark, base_dir)
    scored = with_time_features(with_severity(clean, raw))
    return scored.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("observations"),
        mean_of_hundredths("severity").alias("mean_severity"),
        F.avg("speed").alias("mean_speed"))


def cell_hour_congestion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (grid cell, hour): volume, mean severity, High share, large-vehicle share, mean speed."""
    raw, clean = _clean(spark, base_dir)
    scored = with_cells(with_severity(clean, raw).withColumn("hour", F.hour("ts")))
    return scored.groupBy("__x_cell", "__y_cell", "hour").agg(
        F.count(F.lit(1)).alias("observations"),
        mean_of_hundredths("severity").alias("mean_severity"),
        F.avg(is_high()).alias("high_share"), F.avg(is_large()).alias("large_share"),
        F.avg("speed").alias("mean_speed"),
    ).select((F.col("__x_cell") / 10.0).alias("x_cell"), (F.col("__y_cell") / 10.0).alias("y_cell"),
             "hour", "observations", "mean_severity", "high_share", "large_share", "mean_speed")


def severity_grid_pivot(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Mean severity on a bins x bins grid of equal-width, right-closed coordinate bins."""
    raw, clean = _clean(spark, base_dir)
    valid = valid_rows(raw)
    bounds = {f"{fn}_{c}": valid.select(getattr(F, fn)(c)).scalar()
              for c in ("x_coord", "y_coord") for fn in ("min", "max")}
    scored = with_severity(clean, raw).withColumns({
        "x_bin": equal_width_bin(F.col("x_coord"), bounds["min_x_coord"], bounds["max_x_coord"], bins),
        "y_bin": equal_width_bin(F.col("y_coord"), bounds["min_y_coord"], bounds["max_y_coord"], bins),
    })
    return scored.groupBy("x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("observations"),
        mean_of_hundredths("severity").alias("mean_severity"))


def vehicle_type_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each vehicle type among clean observations."""
    _, clean = _clean(spark, base_dir)
    counts = clean.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("observations"))
    # At most three rows reach this window: one per accepted vehicle type.
    return counts.withColumn("share", F.col("observations")
                             / F.sum("observations").over(Window.partitionBy()))


def traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures: clean observations, mean speed and mean severity."""
    raw, clean = _clean(spark, base_dir)
    return with_severity(clean, raw).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("speed").alias("mean_speed"),
        mean_of_hundredths("severity").alias("mean_severity"))


def top_congested_observations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most severe observations, lower obs_id first among equals."""
    raw, clean = _clean(spark, base_dir)
    scored = with_severity(clean, raw).select(
        "obs_id", "x_coord", "y_coord", "ts", "traffic_density", "speed", "severity")
    best = top_rows(scored, [F.desc_nulls_last("severity"), F.asc("obs_id")], k)
    return best.select(F.col("rank").cast("int").alias("rank"), "obs_id", "x_coord", "y_coord",
                       "ts", "traffic_density", "speed", "severity")


def _coordinate_stats(clean: DataFrame) -> DataFrame:
    """One row: mean, p10, p50, p90 of both coordinates (exact, interpolated)."""
    probs, names = [0.1, 0.5, 0.9], ["p10", "p50", "p90"]
    long = clean.select(F.inline(F.array(
        F.struct(F.lit("x").alias("axis"), F.col("x_coord").alias("v")),
        F.struct(F.lit("y").alias("axis"), F.col("y_coord").alias("v")))))
    q = exact_quantiles_wide(long, "v", probs, names, ["axis"])
    means = long.groupBy("axis").agg(F.avg("v").alias("mean"))
    per_axis = means.join(q, "axis", "left")
    return per_axis.groupBy().agg(*[
        F.max(F.when(F.col("axis") == a, F.col(s))).alias(f"{a}_{s}")
        for a in ("x", "y") for s in ["mean", *names]])


def traffic_coordinate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and exact interpolated 10th, 50th and 90th percentiles of both coordinates."""
    _, clean = _clean(spark, base_dir)
    stats = _coordinate_stats(clean)
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(f"x_{s}").alias("x_value"),
                 F.col(f"y_{s}").alias("y_value"))
        for s in ("mean", "p10", "p50", "p90")])))


def traffic_coordinate_quantiles_approx(spark: SparkSession, base_dir: str,
                                        relative_error: float = 1e-3) -> DataFrame:
    """p10, p50 and p90 of both coordinates from one mergeable sketch pass."""
    _, clean = _clean(spark, base_dir)
    long = clean.select(F.inline(F.array(
        F.struct(F.lit("x").alias("axis"), F.col("x_coord").alias("v")),
        F.struct(F.lit("y").alias("axis"), F.col("y_coord").alias("v")))))
    q = approx_quantiles(long, "v", [0.1, 0.5, 0.9], ["axis"], relative_error)
    row = q.groupBy().agg(*[F.max(F.when(F.col("axis") == a, F.col("values"))).alias(a)
                            for a in ("x", "y")])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("statistic"), F.col("x")[i].alias("x_value"),
                 F.col("y")[i].alias("y_value"))
        for i, name in enumerate(("p10", "p50", "p90"))])))


# What-if scenarios: coordinate statistic, hour, weekday, rush flag, large share, vehicle.
SCENARIOS = (
    (1, "mean", 8, 1, 1, 0.4, "Car"),
    (2, "p90", 15, 6, 0, 0.3, "Motorcycle"),
    (3, "p10", 23, 2, 0, 0.2, "Car"),
)


def scenario_table(clean: DataFrame) -> DataFrame:
    stats = _coordinate_stats(clean)
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("scenario"), F.col(f"x_{s}").alias("x_coord"),
                 F.col(f"y_{s}").alias("y_coord"), F.lit(h).alias("hour"),
                 F.lit(wd).alias("weekday"), F.lit(r).alias("rush_hour"),
                 F.lit(share).alias("large_share"), F.lit(v).alias("vehicle_type"))
        for n, s, h, wd, r, share, v in SCENARIOS])))


def scenario_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three what-if rows whose coordinates are the mean, 90th and 10th percentiles."""
    _, clean = _clean(spark, base_dir)
    return scenario_table(clean)


def rush_hour_speed_ttest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch's t-test of speed, rush-hour observations against the rest."""
    _, clean = _clean(spark, base_dir)
    feats = with_time_features(clean)
    return welch_t_test(feats, "speed", F.col("rush_hour") == 1, F.col("rush_hour") == 0)


def holdout_split(spark: SparkSession, base_dir: str, test_fraction: float = 0.2,
                  seed: int = 42) -> DataFrame:
    """Random train/test split of clean rows with exactly ceil(fraction * n) test rows.

    Rows are ordered by a seeded hash of obs_id (obs_id breaks ties) and the
    first ceil(fraction * n) positions are 'test'. The order depends only on
    the ids and the seed, never on partitioning.
    """
    _, clean = _clean(spark, base_dir)
    return random_split_labels(clean.select("obs_id"), "obs_id", test_fraction, seed)


def random_split_labels(df: DataFrame, id_col: str, test_fraction: float, seed: int,
                        split_col: str = "split") -> DataFrame:
    keyed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(id_col)))
    idx = positional_index(keyed, ["__h", id_col], [], "__pos", size_col="__n")
    test = F.col("__pos") < ceil_share(F.col("__n"), test_fraction)
    return idx.select(*df.columns, F.when(test, F.lit("test")).otherwise(F.lit("train"))
                      .alias(split_col))
