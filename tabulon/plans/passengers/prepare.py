"""Combining, validating, deriving and filling passenger records."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numeric import nan_to_null
from tabulon.functions.text import collapse_title, deck_letter, extract_title
from tabulon.operators.lookup import join_lookup
from tabulon.operators.quantiles import exact_quantiles
from tabulon.session import shared_dir
from tabulon.sources.tables import read_table

COLUMNS = ("passenger_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "parch",
           "ticket", "fare", "cabin", "embarked")


def read_passengers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "passenger_train"),
            read_table(spark, base_dir, "passenger_test"))


def combine(train: DataFrame, test: DataFrame, labelled_col: str | None = None) -> DataFrame:
    """Union by column name; unlabelled rows get a NULL ``survived``.

    With ``labelled_col`` set, a boolean column marks rows of ``train``.
    """
    if labelled_col:
        train = train.withColumn(labelled_col, F.lit(True))
        test = test.withColumn(labelled_col, F.lit(False))
    out = train.unionByName(test, allowMissingColumns=True)
    order = [c for c in COLUMNS if c in out.columns] + [c for c in out.columns if c not in COLUMNS]
    return out.select(*order)


def all_passengers(spark: SparkSession, base_dir: str, labelled_col: str | None = None) -> DataFrame:
    train, test = read_passengers(spark, base_dir)
    return combine(train, test, labelled_col)


def title_col(name: str = "name") -> Column:
    return collapse_title(extract_title(name))


def family_size(sib_sp: str = "sib_sp", parch: str = "parch") -> Column:
    return (F.col(sib_sp) + F.col(parch) + F.lit(1)).cast("int")


def with_features(df: DataFrame, fare_col: str = "fare") -> DataFrame:
    """Title, deck, family size, travelling alone, and fare per person."""
    out = df.withColumns({
        "title": title_col(),
        "deck": deck_letter("cabin"),
        "family_size": family_size(),
    })
    return out.withColumns({
        "is_alone": (F.col("family_size") == 1).cast("int"),
        "fare_per_person": F.try_divide(F.col(fare_col), F.col("family_size")),
    })


# ---------------------------------------------------------------- gap filling

def mode_value(df: DataFrame, column: str) -> Column:
    """The most frequent non-null value (smallest among ties) as a scalar subquery."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.min_by(F.col(column), F.struct(-F.col("n"), F.col(column)))).scalar()


def class_medians(df: DataFrame, value_col: str = "fare", group_col: str = "pclass",
                  out_col: str = "median_fare") -> DataFrame:
    """Exact median of non-null values per group (NaN counts as missing)."""
    vals = df.select(group_col, nan_to_null(F.col(value_col)).alias(value_col))
    q = exact_quantiles(vals, value_col, [0.5], [group_col])
    return q.select(group_col, F.col("value").alias(out_col))


def fill_from_group_median(df: DataFrame, stats_source: DataFrame, value_col: str = "fare",
                           group_col: str = "pclass", flag_col: str | None = "fare_imputed"
                           ) -> DataFrame:
    """Fill missing ``value_col`` with its group's median over ``stats_source``.

    The medians table has one row per group, so ``df`` is not shuffled for it.
    """
    med = class_medians(stats_source, value_col, group_col, "__median")
    joined = join_lookup(df, med, [group_col])
    updates = {value_col: F.coalesce(F.col(value_col), F.col("__median"))}
    if flag_col:
        updates[flag_col] = F.col(value_col).isNull() & F.col("__median").isNotNull()
    return joined.withColumns(updates).drop("__median").select(
        *df.columns, *([flag_col] if flag_col and flag_col not in df.columns else []))


def fill_with_mode(df: DataFrame, stats_source: DataFrame, column: str,
                   flag_col: str | None = None) -> DataFrame:
    fill = mode_value(stats_source, column)
    out = df.withColumn(column, F.coalesce(F.col(column), fill)) if not flag_col else df.withColumns({
        column: F.coalesce(F.col(column), fill),
        flag_col: F.col(column).isNull() & fill.isNotNull(),
    })
    return out


# ----------------------------------------------------- least-squares age model

def age_predictors() -> dict[str, Column]:
    """Predictors of age beside the title."""
    return {
        "pclass": F.col("pclass").cast("double"),
        "sib_sp": F.col("sib_sp").cast("double"),
        "parch": F.col("parch").cast("double"),
        "sex_male": (F.col("sex") == "male").cast("double"),
    }


def fit_by_group(df: DataFrame, group: str, predictors: Mapping[str, Column], target: Column
                 ) -> tuple[DataFrame, np.ndarray]:
    """Ordinary least squares with a level of its own for each value of ``group``.

    Returns the table ``group, level`` and the coefficients of ``predictors``. The
    levels are eliminated first: sums of products within each group, added up, give
    the coefficients, and a group's means then give its level. Any number of groups
    therefore takes one aggregate per pair of predictors. Where predictors cannot be
    told apart, the smallest coefficients are taken. Rows with a null in a predictor
    or the target are left out.
    """
    names = [*predictors, "__y"]
    values = df.select(group, *[c.alias(n) for n, c in predictors.items()], target.cast("double").alias("__y")) \
        .dropna(subset=names)
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    groups = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean{i}") for i, c in enumerate(names)],
        *[(F.covar_pop(names[i], names[j]) * F.count(F.lit(1))).alias(f"within{i}_{j}") for i, j in pairs]).checkpoint()
    sums = groups.agg(*[F.sum(f"within{i}_{j}") for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0.0
    slopes = np.linalg.pinv(products[:-1, :-1], rcond=1e-12, hermitian=True) @ products[:-1, -1]
    level = F.col(f"mean{len(slopes)}") - sum((F.lit(float(b)) * F.col(f"mean{i}") for i, b in enumerate(slopes)),
                                              F.lit(0.0))
    return groups.select(group, level.alias("level")), slopes


def fill_age(df: DataFrame, flag_col: str | None = "age_imputed") -> DataFrame:
    """Fill missing ages with the least-squares prediction; known ages stay.

    ``df`` must carry ``title``. The model is fitted on rows of ``df`` with a
    known age. Passengers without a title, or with one that no such row has, count
    as having the alphabetically first.
    """
    df = df.withColumn("age", nan_to_null(F.col("age")))
    shared_dir(df.sparkSession)
    known = df.where(F.col("age").isNotNull())
    first = known.agg(F.min("title")).first()[0]
    levels, slopes = fit_by_group(known.withColumn("title", F.coalesce("title", F.lit(first).cast("string"))), "title",
                                  age_predictors(), F.col("age"))
    base = levels.where(F.col("title").eqNullSafe(F.lit(first).cast("string"))).select("level").first()
    found = join_lookup(df, levels.withColumnRenamed("level", "__level"), ["title"])
    predicted = F.coalesce("__level", F.lit(base and base[0]).cast("double"))
    for slope, column in zip(slopes, age_predictors().values()):
        predicted = predicted + F.lit(float(slope)) * column
    updates = {"age": F.coalesce("age", predicted)}
    if flag_col:
        updates[flag_col] = F.col("age").isNull()
    return found.withColumns(updates).drop("__level")


def model_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    """All passengers with features and every gap filled from both tables' statistics.

    Fare is filled before fare per person is derived, so the model never sees
    a missing fare per person for a passenger whose class has known fares.
    """
    people = all_passengers(spark, base_dir, "labelled")
    stats_source = people
    filled = fill_from_group_median(people, stats_source, "fare", "pclass", None)
    filled = fill_with_mode(filled, stats_source, "embarked")
    filled = fill_age(filled.withColumn("title", title_col()), None)
    out = with_features(filled)
    return out.select("passenger_id", "survived", "pclass", "sex", "age", "sib_sp", "parch",
                      "fare", "embarked", "title", "deck", "family_size", "is_alone",
                      "fare_per_person", "labelled")
