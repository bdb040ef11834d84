"""Table profiles: column types and counts, missing values, descriptive statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.quantiles import exact_quantiles_wide


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: position (1-based), name, Spark type, non-null count, row count.

    All counts come from a single aggregation pass.
    """
    cols = list(columns or df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                        F.lit(types[c]).alias("data_type"), F.col(f"__nn{i}").alias("non_null"),
                        F.col("__rows").alias("rows"))
               for i, c in enumerate(cols)]
    return counts.select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None,
                total_label: str | None = "*total*") -> DataFrame:
    """Missing (NULL) values per column, plus a total row when ``total_label`` is set.

    Empty strings are values, not missing.
    """
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").cast("long").alias("missing"))
               for i, c in enumerate(cols)]
    if total_label is not None:
        total = sum((F.col(f"__m{i}") for i in range(len(cols))), F.lit(0))
        entries.append(F.struct(F.lit(total_label).alias("column_name"),
                                total.cast("long").alias("missing")))
    return counts.select(F.inline(F.array(*entries)))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column.

    Columns are stacked into one long (column_name, value) table so a single
    aggregation and a single ranked pass serve every column. A column with no
    values keeps its row, with count 0 and NULL statistics.
    """
    cols = list(columns)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])))
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quarts = exact_quantiles_wide(long, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"],
                                  ["column_name"])
    out = basic.join(quarts, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def value_counts(df: DataFrame, column: str, count_col: str = "count",
                 share_col: str | None = "share") -> DataFrame:
    """Count (and share of the non-missing total) per non-missing value of ``column``.

    The share's denominator is taken over the aggregated rows, one per value.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_col))
    if share_col:
        counts = counts.withColumn(
            share_col, F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))
    return counts


def most_frequent(df: DataFrame, column: str, group_by: Sequence[str] = (),
                  count_col: str = "count") -> DataFrame:
    """The most frequent non-missing value per group (ties to the smallest) and its count.

    Counting is a partial aggregation, so a hot value costs nothing extra; the
    pick is ``min_by`` over (-count, value) on the counted table.
    """
    groups = list(group_by)
    counts = (df.where(F.col(column).isNotNull()).groupBy(*groups, column)
              .agg(F.count(F.lit(1)).alias(count_col)))
    return counts.groupBy(*groups).agg(
        F.min_by(F.col(column), F.struct(-F.col(count_col), F.col(column))).alias(column),
        F.max(count_col).alias(count_col))
