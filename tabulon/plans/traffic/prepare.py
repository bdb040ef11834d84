"""Cleaning and feature derivation for road-traffic observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.numeric import round_half_even, scaled_int
from tabulon.functions.temporal import RUSH_HOURS, rush_hour_flag, weekday_monday0

# Accepted vehicle types; case and white space matter, anything else is missing.
VEHICLE_TYPES = ("Car", "Motorcycle", "Bus")
# Vehicle types counted as large.
LARGE_VEHICLES = ("Car", "Bus")
# Accepted density levels in code order: Low = 0, Medium = 1, High = 2.
DENSITY_LEVELS = ("Low", "Medium", "High")
# Columns an observation needs after recoding.
REQUIRED_COLUMNS = ("ts", "x_coord", "y_coord", "vehicle_type", "speed", "traffic_density")
RAW_COLUMNS = ("obs_id",) + REQUIRED_COLUMNS


def recoded_vehicle(c: Column | str = "vehicle_type") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(list(VEHICLE_TYPES)), col)


def recoded_density(c: Column | str = "traffic_density") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(list(DENSITY_LEVELS)), col)


def density_code(c: Column | str = "traffic_density") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for code, level in enumerate(DENSITY_LEVELS):
        out = (F.when(col == level, F.lit(code)) if out is None
               else out.when(col == level, F.lit(code)))
    return out.cast("int")


def is_valid(raw: DataFrame | None = None) -> Column:
    """True for rows that survive recoding with no required value missing."""
    cond = F.col("vehicle_type").isin(list(VEHICLE_TYPES)) & \
        F.col("traffic_density").isin(list(DENSITY_LEVELS))
    for c in ("ts", "x_coord", "y_coord", "speed"):
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows that survive cleaning, copies not yet removed.

    The predicates are plain ``IN`` and ``IS NOT NULL`` so they reach the
    parquet scan. Whole-table extremes (such as the top speed) can be taken
    here, before the de-duplication shuffle, since copies are exact.
    """
    return raw.where(is_valid())


def clean_traffic(raw: DataFrame) -> DataFrame:
    """One row per obs_id that survives cleaning, with its density code.

    Repeated ids are exact copies, so any one is kept; the de-duplication is a
    partial aggregation on obs_id, which no hot key can skew (ids repeat only as
    copies).
    """
    # The code is derived before the de-duplication so that queries needing only
    # fixed-width columns (ids, times, speeds, codes) de-duplicate with a hash
    # aggregate; carrying strings through first() forces a sort aggregate.
    return (valid_rows(raw).withColumn("density_code", density_code())
            .dropDuplicates(["obs_id"]))


def max_speed(raw: DataFrame) -> Column:
    """The largest clean speed, as a scalar subquery evaluated once per query."""
    return valid_rows(raw).select(F.max("speed")).scalar()


def severity(code: Column, speed: Column, top_speed: Column) -> Column:
    """Congestion severity 0-100, rounded to 2 decimals with ties to even.

    100 * (0.6 * code / 2 + 0.4 * (1 - speed / top_speed)); NULL when the top
    speed is 0. Higher density and lower speed never lower it.
    """
    raw = F.lit(100.0) * (F.lit(0.6) * code / F.lit(2.0)
                          + F.lit(0.4) * (F.lit(1.0) - F.try_divide(speed, top_speed)))
    return round_half_even(raw, 2)


def with_severity(clean: DataFrame, raw: DataFrame, col: str = "severity") -> DataFrame:
    return clean.withColumn(col, severity(F.col("density_code"), F.col("speed"), max_speed(raw)))


def mean_of_hundredths(c: Column | str) -> Column:
    """Mean of values held to 2 decimals, summed as exact integer hundredths.

    Summation order then cannot change the result, which keeps means stable
    across partitionings and engines.
    """
    return F.sum(scaled_int(c, 2)) / F.count(c) / F.lit(100.0)


def with_time_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumns({
        "hour": F.hour(ts),
        "weekday": weekday_monday0(ts),
        "rush_hour": rush_hour_flag(ts, RUSH_HOURS),
    })


def with_cells(df: DataFrame) -> DataFrame:
    """Grid cells of 0.1: the coordinate times 10, rounded ties to even, over 10.

    The integer cell index is kept for exact grouping; the double is derived.
    """
    return df.withColumns({
        "__x_cell": scaled_int("x_coord", 1),
        "__y_cell": scaled_int("y_coord", 1),
    }).withColumns({
        "x_cell": F.col("__x_cell") / F.lit(10.0),
        "y_cell": F.col("__y_cell") / F.lit(10.0),
    })


def is_large(c: str = "vehicle_type") -> Column:
    return F.col(c).isin(list(LARGE_VEHICLES)).cast("int")


def is_high(c: str = "traffic_density") -> Column:
    return (F.col(c) == F.lit("High")).cast("int")


def equal_width_bin(v: Column, lo: Column, hi: Column, bins: int = 20) -> Column:
    """Bin 0..bins-1 = number of interior edges lo + i*w (i = 1..bins-1) strictly below v.

    Bins are closed on the right. A first guess from the division is corrected
    by one edge each way, so the result equals the edge count exactly. When
    hi equals lo every value is in bin 0.
    """
    w = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.ceil((v - lo) / w) - 1, F.lit(0)), F.lit(bins - 1)).cast("int")
    down = F.when((guess > 0) & ~(lo + guess * w < v), guess - 1).otherwise(guess)
    up = F.when((down < bins - 1) & (lo + (down + 1) * w < v), down + 1).otherwise(down)
    return F.when(w > 0, up).otherwise(F.lit(0))
