"""Exact and approximate quantiles that scale to very large groups.

``percentile`` keeps every value of a group in one task's memory. The exact
path here counts each distinct value, adds the counts up over range partitions,
picks the two order statistics around ``p * (n - 1)`` and interpolates linearly.
No task holds more than a range of distinct values, however often one occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.ordering import cumulative_sum


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_by: Sequence[str] = (), prob_col: str = "prob",
                    out_col: str = "value") -> DataFrame:
    """Linear-interpolated quantiles: one row per (group, prob) with non-null values.

    The quantile at ``p`` sits at 0-based position ``p * (n - 1)`` of the sorted
    non-null values, interpolating between its neighbours.
    """
    groups = list(group_by)
    values = df.where(F.col(value_col).isNotNull()).select(*groups, F.col(value_col).alias("__q_v"))
    # A value of any frequency is one row from here on, so no range holds a hot value's rows.
    counts = values.groupBy(*groups, "__q_v").agg(F.count(F.lit(1)).alias("__q_c"))
    placed = cumulative_sum(counts, [*groups, "__q_v"], ["__q_c"], prefix="__q_before").checkpoint()
    totals = placed.groupBy(*[F.col(g).alias(f"__q_g{i}") for i, g in enumerate(groups)]).agg(
        F.min("__q_before__q_c").alias("__q_first"), F.sum("__q_c").alias("__q_n"))
    same = F.lit(True)
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"__q_g{i}"))
    # Without groups the totals are a single row.
    indexed = placed.join(totals if groups else F.broadcast(totals), same)
    start = F.col("__q_before__q_c") - F.col("__q_first")
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    rows = indexed.select(*groups, "__q_v", "__q_c", "__q_n", start.alias("__q_pos"),
                          F.explode(probs_arr).alias(prob_col)) \
        .withColumn("__q_rank", F.col(prob_col) * (F.col("__q_n") - 1))

    def holds(position):
        return (F.col("__q_pos") <= position) & (position < F.col("__q_pos") + F.col("__q_c"))

    low, high = holds(F.floor("__q_rank")), holds(F.ceil("__q_rank"))
    agg = rows.where(low | high).groupBy(*groups, prob_col).agg(
        F.max(F.when(low, F.col("__q_v"))).alias("__q_lo"),
        F.max(F.when(high, F.col("__q_v"))).alias("__q_hi"),
        F.first("__q_rank").alias("__q_rank"))
    frac = F.col("__q_rank") - F.floor("__q_rank")
    return agg.select(*groups, prob_col,
                      (F.col("__q_lo") + (F.col("__q_hi") - F.col("__q_lo")) * frac).alias(out_col))


def exact_quantiles_wide(df: DataFrame, value_col: str, probs: Sequence[float],
                         names: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """``exact_quantiles`` with one column per probability, named by ``names``."""
    long = exact_quantiles(df, value_col, probs, group_by)
    return long.groupBy(*group_by).agg(*[
        F.max(F.when(F.col("prob") == float(p), F.col("value"))).alias(name)
        for p, name in zip(probs, names)])


def approx_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                     group_by: Sequence[str] = (), relative_error: float = 1e-4) -> DataFrame:
    """Approximate quantiles (rank error at most ``relative_error * n``), one pass.

    Each value returned is an actual value of the column. Partial sketches merge
    before the shuffle, so a hot group costs nothing extra.
    """
    accuracy = max(int(round(1.0 / relative_error)), 1)
    return df.groupBy(*group_by).agg(
        F.percentile_approx(value_col, [float(p) for p in probs], accuracy).alias("values"))
