"""Scaling and category encodings as column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``(value - mean) / population std`` for each input -> output column.

    Means and standard deviations are scalar subqueries over ``df``; Spark
    merges them into one aggregation pass. A constant column gives 0 and a
    missing value stays missing.
    """
    out = {}
    for src, dst in columns.items():
        mean = df.select(F.avg(src)).scalar()
        std = df.select(F.stddev_pop(src)).scalar()
        out[dst] = F.when(std == 0, F.when(F.col(src).isNotNull(), F.lit(0.0))) \
            .otherwise((F.col(src) - mean) / std)
    return df.withColumns(out)
