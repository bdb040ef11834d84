"""Cleaning air-quality readings and building forecasting windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.fractions import floor_share
from tabulon.functions.numeric import nan_to_null
from tabulon.functions.temporal import parse_reading_time
from tabulon.operators.lookup import join_lookup
from tabulon.operators.ordering import positional_index
from tabulon.session import shared_dir

STATION = ("x_coord", "y_coord")
MEASURES = ("pm25", "temperature", "humidity", "wind_speed")
CLEAN_COLUMNS = ("reading_id", "ts", "x_coord", "y_coord") + MEASURES
# PM2.5 concentration above which a reading counts as an exceedance.
PM25_THRESHOLD = 50.0


def parsed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts", parse_reading_time("ts_text"))


def timed_readings(raw: DataFrame) -> DataFrame:
    """Readings whose time parses, repeated ones included; NaN measures become NULL."""
    return parsed(raw).where(F.col("ts").isNotNull()).select(
        "reading_id", "ts", *STATION, *[nan_to_null(F.col(m)).alias(m) for m in MEASURES])


def clean_readings(raw: DataFrame) -> DataFrame:
    """One row per reading_id whose time parses; NaN measures become NULL.

    Repeated ids are exact copies, so any one is kept. Corrected re-sends have
    new ids and stay as separate rows.
    """
    return timed_readings(raw).dropDuplicates(["reading_id"])


def corrected_readings(clean: DataFrame) -> DataFrame:
    """One reading per station and time, the latest version whole, with the number of ``versions``."""
    fields = ["reading_id", *MEASURES]
    latest = clean.groupBy(*STATION, "ts").agg(
        F.max_by(F.struct(*fields), "reading_id").alias("last"), F.count(F.lit(1)).alias("versions"))
    return latest.select(*STATION, "ts", "last.*", "versions")


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Readings whose time does not parse, with their raw text and a reason."""
    bad = parsed(raw).where(F.col("ts").isNull()).dropDuplicates(["reading_id"])
    reason = F.when(F.col("ts_text").isNull(), F.lit("missing time")) \
        .otherwise(F.lit("unparseable time"))
    return bad.select(*[c for c in raw.columns], reason.alias("reason"))


def weather_index_expr(readings: DataFrame) -> Column:
    """0.3 * scaled temperature + 0.4 * humidity / 100 + 0.3 * (1 - wind / max wind).

    Extremes are whole-table scalar subqueries over ``readings``, which may hold
    repeated rows; a zero denominator gives NULL, never an error.
    """
    tmin = readings.select(F.min("temperature")).scalar()
    tmax = readings.select(F.max("temperature")).scalar()
    wmax = readings.select(F.max("wind_speed")).scalar()
    temp = F.try_divide(F.col("temperature") - tmin, tmax - tmin)
    wind = F.lit(1.0) - F.try_divide(F.col("wind_speed"), wmax)
    return (F.lit(0.3) * temp + F.lit(0.4) * F.col("humidity") / F.lit(100.0)
            + F.lit(0.3) * wind)


def exceedance(c: str = "pm25", threshold: float = PM25_THRESHOLD) -> Column:
    """1 when the value is above the threshold, 0 when not, NULL when missing."""
    return (F.col(c) > F.lit(threshold)).cast("int")


def sequence_windows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                     value_col: str, time_col: str, lookback: int = 24, horizon: int = 6,
                     block: int = 512) -> DataFrame:
    """Sliding windows of ``lookback`` inputs and the next ``horizon`` targets, stride 1.

    Rows are numbered per group with the range-partitioned positional index.
    Positions are cut into blocks of ``block``; every row is also copied into
    the earlier blocks whose windows reach it, so each block holds every
    window that starts in it. A group of
    any size is thus processed as bounded blocks, never as one task.
    Output: the group columns, window_start, start_ts, target_ts, inputs, targets.
    """
    span = lookback + horizon
    parts = list(partition_by)
    idx = positional_index(df.select(*parts, *order_by, value_col, time_col), list(order_by),
                           parts, "__pos")
    pos = F.col("__pos")
    # A row belongs to every block whose windows reach it: blocks b with
    # b * block <= pos <= b * block + block + span - 2.
    first_home = F.greatest(F.lit(0), F.ceil((pos - F.lit(block + span - 2)) / F.lit(block)))
    homes = F.sequence(first_home.cast("long"), F.floor(pos / F.lit(block)).cast("long"))
    spread = idx.select(*parts, pos, F.col(value_col).alias("__v"), F.col(time_col).alias("__t"),
                        F.explode(homes).alias("__blk"))
    blocks = spread.groupBy(*parts, "__blk").agg(
        F.sort_array(F.collect_list(F.struct("__pos", "__v", "__t"))).alias("__items"))
    count = F.least(F.size("__items") - F.lit(span - 1), F.lit(block))
    blocks = blocks.where(count > 0)
    items = F.col("__items")
    windows = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
        (F.col("__blk") * block + i).cast("int").alias("window_start"),
        items[i]["__t"].alias("start_ts"),
        items[i + lookback]["__t"].alias("target_ts"),
        F.transform(F.slice(items, i + 1, lookback), lambda x: x["__v"]).alias("inputs"),
        F.transform(F.slice(items, i + 1 + lookback, horizon), lambda x: x["__v"]).alias("targets"),
    ))
    return blocks.select(*parts, F.inline(windows))


def forecast_windows_of(clean: DataFrame, lookback: int = 24, horizon: int = 6) -> DataFrame:
    """Per-station PM2.5 windows over clean readings with a value, in time order (ties by id)."""
    vals = clean.where(F.col("pm25").isNotNull())
    return sequence_windows(vals, list(STATION), ["ts", "reading_id"], "pm25", "ts",
                            lookback, horizon)


def _part(order_no: Column, size: Column, train_share: float, validation_share: float) -> Column:
    trained = floor_share(size, train_share)
    fitted = floor_share(trained, 1.0 - validation_share)
    return (F.when(order_no < fitted, F.lit("train")).when(order_no < trained, F.lit("validation"))
            .otherwise(F.lit("test")))


WINDOW_ORDER = ("target_ts", *STATION, "window_start")


def ordered_split(windows: DataFrame, train_share: float = 0.8, validation_share: float = 0.1
                  ) -> DataFrame:
    """Number windows by (target_ts, station, window_start); first part train, then test.

    The first floor(train_share * N) windows are for training and the rest
    test; the last share of the training part (after floor((1 - v) * T)) validates.
    All columns of ``windows`` are sorted: leave out those that are not needed.
    """
    idx = positional_index(windows, list(WINDOW_ORDER), [], "order_no", size_col="__n")
    return idx.withColumn("split", _part(F.col("order_no"), F.col("__n"), train_share, validation_share)) \
        .drop("__n")


def split_windows(windows: DataFrame, train_share: float = 0.8, validation_share: float = 0.1) -> DataFrame:
    """``windows`` with the ``split`` that ``ordered_split`` gives them, but no number.

    Only the keys are sorted, to find the last one of each part. The windows
    themselves are written once and compared with these, without another shuffle.
    """
    shared_dir(windows.sparkSession)
    windows = windows.checkpoint()
    key = F.struct(*WINDOW_ORDER)
    last = {r["split"]: r["last"] for r in ordered_split(
        windows.select(*WINDOW_ORDER), train_share, validation_share)
        .groupBy("split").agg(F.max(key).alias("last")).collect()}
    split = F.lit("test")
    for name in ("validation", "train"):
        if name in last:
            bound = F.struct(*[F.lit(last[name][c]).cast(windows.schema[c].dataType).alias(c) for c in WINDOW_ORDER])
            split = F.when(key <= bound, F.lit(name)).otherwise(split)
    return windows.withColumn("split", split)


def gap_split(windows: DataFrame, span: int = 30, train_share: float = 0.8, validation_share: float = 0.1
              ) -> DataFrame:
    """``ordered_split`` with a gap: no reading of a test window is in a window before the test part.

    ``span`` is the number of readings in a window. An earlier window that reaches
    the first test window of its station is in the ``gap``. The last share of the others
    validates. Returns the window keys, ``order_no`` and ``split``.
    """
    split = ordered_split(windows.select(*WINDOW_ORDER), train_share).checkpoint()
    # Within a station, windows are in the order of their starts.
    tests = split.where("split = 'test'").groupBy(*STATION).agg(F.min("window_start").alias("__test_start"))
    reached = (F.col("split") != "test") & (F.col("window_start") + span > F.col("__test_start"))
    split = join_lookup(split, tests, list(STATION)) \
        .withColumn("split", F.when(reached, F.lit("gap")).otherwise(F.col("split"))) \
        .select(*STATION, "window_start", "order_no", "split").checkpoint()
    free = positional_index(split.where("split NOT IN ('gap', 'test')"), ["order_no"], [], "__place", "__n")
    free = free.withColumn("split", F.when(
        F.col("__place") < floor_share(F.col("__n"), 1.0 - validation_share), "train").otherwise("validation"))
    return split.where("split IN ('gap', 'test')").unionByName(free.drop("__place", "__n"))
