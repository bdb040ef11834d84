"""Statistical tests and distribution summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.distributions import t_test_p_value
from tabulon.operators.lookup import join_lookup
from tabulon.operators.quantiles import exact_quantiles_wide


def welch_t_test(df: DataFrame, value: Column | str, in_group_a: Column, in_group_b: Column,
                 alpha: float = 0.05) -> DataFrame:
    """Welch's two-sample t-test of ``value`` between two groups, as one row.

    One conditional aggregation yields n, mean and sample variance per group;
    t, the Welch-Satterthwaite degrees of freedom and the two-sided p-value
    follow from that row. With fewer than 2 values in a group, t, df and p are
    NULL and ``significant`` is false.
    """
    v = F.col(value) if isinstance(value, str) else value
    va, vb = F.when(in_group_a, v), F.when(in_group_b, v)
    row = df.agg(F.count(va).alias("n_a"), F.count(vb).alias("n_b"),
                 F.avg(va).alias("mean_a"), F.avg(vb).alias("mean_b"),
                 F.var_samp(va).alias("__var_a"), F.var_samp(vb).alias("__var_b"))
    qa = F.col("__var_a") / F.col("n_a")
    qb = F.col("__var_b") / F.col("n_b")
    enough = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    t = F.when(enough, F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(qa + qb)))
    dof = F.when(enough, F.try_divide((qa + qb) * (qa + qb),
                                      qa * qa / (F.col("n_a") - 1) + qb * qb / (F.col("n_b") - 1)))
    out = row.select("n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.alias("df"))
    out = out.withColumn("p_value", t_test_p_value(F.col("t"), F.col("df")))
    return out.withColumn("significant",
                          F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))


def box_stats(df: DataFrame, value_col: str, group_by: Sequence[str]) -> DataFrame:
    """Box-plot figures per group: n, quartiles, whiskers (1.5 IQR rule), outlier count.

    Quartiles are exact and linearly interpolated. They are joined back to the
    values (one row per group) to find the whiskers, the furthest values still
    inside the fences, and count the values outside them.
    """
    groups = list(group_by)
    vals = df.where(F.col(value_col).isNotNull()).select(*groups, F.col(value_col).alias("__v"))
    quarts = exact_quantiles_wide(vals, "__v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], groups)
    iqr = F.col("q3") - F.col("q1")
    fenced = vals.join(quarts.withColumn("__lo", F.col("q1") - 1.5 * iqr)
                       .withColumn("__hi", F.col("q3") + 1.5 * iqr), groups)
    inside = (F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))
    whiskers = fenced.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("__v") >= F.col("__lo"), F.col("__v"))).alias("lower_whisker"),
        F.max(F.when(F.col("__v") <= F.col("__hi"), F.col("__v"))).alias("upper_whisker"))
    # Outliers are the values outside the whiskers, i.e. outside the fences.
    outliers = fenced.groupBy(*groups).agg(F.count_if(~inside).alias("outliers"))
    return whiskers.join(outliers, groups)


def kernel_density_curves(df: DataFrame, value_col: str, group_col: str, points: int = 200,
                          grid_col: str = "point", at_col: str = "at",
                          density_col: str = "density", bins_per_bandwidth: int = 512) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced positions.

    Bandwidth h = s * n^(-1/5) (Scott's rule in one dimension) with s the sample
    standard deviation; positions run from min - 3h to max + 3h inclusive.
    Values are first gathered in bins of h / ``bins_per_bandwidth``, each kept as
    its count, mean and variance, so the kernel sum is over bins, however many
    different values there are. With the default width this moves a density by less
    than 1e-9 / h. Groups with fewer than 2 values or s = 0 give no rows.
    """
    vals = df.where(F.col(value_col).isNotNull()).select(group_col, F.col(value_col).cast("double").alias("__v"))
    stats = vals.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp("__v").alias("__s"),
        F.min("__v").alias("__min"), F.max("__v").alias("__max"))
    stats = (stats.where((F.col("__n") >= 2) & (F.col("__s") > 0))
             .withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))))
    bin_no = F.floor((F.col("__v") - F.col("__min")) / F.col("__h") * bins_per_bandwidth)
    bins = join_lookup(vals, stats, [group_col], "inner").groupBy(group_col, bin_no.alias("__bin")).agg(
        F.count(F.lit(1)).alias("__w"), F.avg("__v").alias("__mean"), F.var_pop("__v").alias("__var"))

    lo = F.col("__min") - 3 * F.col("__h")
    hi = F.col("__max") + 3 * F.col("__h")
    grid = stats.select(group_col, "__n", "__h", lo.alias("__lo"), hi.alias("__hi"),
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias(grid_col))
    grid = grid.withColumn(at_col, F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col(grid_col)
                           / F.lit(points - 1)).drop("__lo", "__hi")
    z = (F.col(at_col) - F.col("__mean")) / F.col("__h")
    # The second term is what the spread of a bin's values adds to the kernel at their mean.
    spread = (z * z - 1) * F.col("__var") / (2 * F.col("__h") * F.col("__h"))
    norm = F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi))
    return bins.join(grid, group_col).groupBy(group_col, grid_col, at_col).agg(
        (F.sum(F.col("__w") * F.exp(-z * z / 2) * (1 + spread)) / F.first(norm)).alias(density_col))
