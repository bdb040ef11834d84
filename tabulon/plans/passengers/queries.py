"""Passenger queries over the labelled (``passenger_train``) and unlabelled
(``passenger_test``) lists. Every function takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.numeric import nan_to_null
from tabulon.operators.ordering import positional_index
from tabulon.operators.profile import column_profile, describe, null_counts
from tabulon.operators.quantiles import approx_quantiles
from tabulon.operators.stats import box_stats, welch_t_test
from tabulon.plans.passengers.prepare import (
    COLUMNS, all_passengers, class_medians, family_size, fill_age, fill_from_group_median,
    mode_value, model_ready, read_passengers, title_col, with_features,
)


def passenger_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, deck and family features of every passenger, fare used as read."""
    return with_features(all_passengers(spark, base_dir)).select(
        "passenger_id", "title", "deck", "family_size", "is_alone", "fare_per_person")


def title_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers per collapsed title, with the share among passengers that have one."""
    titled = all_passengers(spark, base_dir).select(title_col().alias("title")) \
        .where(F.col("title").isNotNull())
    counts = titled.groupBy("title").agg(F.count(F.lit(1)).alias("passengers"))
    # One row per distinct title reaches this window.
    return counts.withColumn("share", F.col("passengers")
                             / F.sum("passengers").over(Window.partitionBy()))


def deck_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers per deck letter (U for no cabin) over both lists."""
    people = with_features(all_passengers(spark, base_dir))
    return people.groupBy("deck").agg(F.count(F.lit(1)).alias("passengers"))


def survival_rate_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers, survivors and survival rate per (class, sex, collapsed title)."""
    train, _ = read_passengers(spark, base_dir)
    grouped = train.withColumn("title", title_col()).groupBy("pclass", "sex", "title").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col("survived") == 1).cast("long").alias("survivors"))
    return grouped.withColumn("survival_rate", F.col("survivors") / F.col("passengers"))


def passenger_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, Spark type, non-null count and row count of each combined column."""
    return column_profile(all_passengers(spark, base_dir), list(COLUMNS))


def passenger_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per combined column, with a total row."""
    return null_counts(all_passengers(spark, base_dir), list(COLUMNS), "*total*")


def passenger_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the numeric passenger columns."""
    people = all_passengers(spark, base_dir)
    return describe(people, ["survived", "pclass", "age", "sib_sp", "parch", "fare"])


def embarked_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most common port (smallest among ties) and how many carry it; NULL and 0 if none."""
    people = all_passengers(spark, base_dir)
    counts = people.where(F.col("embarked").isNotNull()).groupBy("embarked").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.min_by(F.col("embarked"), F.struct(-F.col("n"), F.col("embarked"))).alias("embarked"),
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("passengers"))


def embarked_mode_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ports with gaps filled by the most common port (ties to the smallest), flagged."""
    people = all_passengers(spark, base_dir)
    fill = mode_value(people, "embarked")
    return people.select("passenger_id",
                         F.coalesce(F.col("embarked"), fill).alias("embarked"),
                         (F.col("embarked").isNull() & fill.isNotNull()).alias("embarked_imputed"))


def fare_median_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, known fares and exact median fare per ticket class."""
    people = all_passengers(spark, base_dir).withColumn("fare", nan_to_null(F.col("fare")))
    counts = people.groupBy("pclass").agg(F.count(F.lit(1)).alias("passengers"),
                                          F.count("fare").alias("fares_known"))
    return counts.join(class_medians(people), "pclass", "left").select(
        "pclass", "passengers", "fares_known", "median_fare")


def fare_median_by_class_approx(spark: SparkSession, base_dir: str,
                                relative_error: float = 1e-3) -> DataFrame:
    """Median fare per class from a mergeable sketch: rank error at most ``relative_error * n``."""
    people = all_passengers(spark, base_dir).withColumn("fare", nan_to_null(F.col("fare")))
    counts = people.groupBy("pclass").agg(F.count("fare").alias("fares_known"))
    approx = approx_quantiles(people.where(F.col("fare").isNotNull()), "fare", [0.5], ["pclass"],
                              relative_error).select("pclass", F.col("values")[0].alias("median_fare"))
    return counts.join(approx, "pclass", "left")


def fare_class_median_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fares with gaps filled by their class's exact median over both lists, flagged."""
    people = all_passengers(spark, base_dir)
    return fill_from_group_median(people, people, "fare", "pclass", "fare_imputed").select(
        "passenger_id", "fare", "fare_imputed")


def age_regression_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ages with gaps filled by a least-squares fit on class, relatives, sex and title, flagged."""
    people = all_passengers(spark, base_dir).withColumn("title", title_col())
    return fill_age(people, "age_imputed").select("passenger_id", "age", "age_imputed")


def dummy_encode_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long indicator table for sex and title, first level (by code point) dropped."""
    people = all_passengers(spark, base_dir).select("passenger_id", "sex", title_col().alias("title"))
    entries = []
    for col in ("sex", "title"):
        levels = [r[0] for r in people.where(F.col(col).isNotNull()).select(col).distinct()
                  .orderBy(col).collect()]
        for lev in levels[1:]:
            entries.append(F.struct(F.lit(f"{col}_{lev}").alias("column_name"),
                                    F.coalesce((F.col(col) == lev).cast("int"), F.lit(0))
                                    .alias("value")))
    if not entries:
        return people.select("passenger_id", F.lit(None).cast("string").alias("column_name"),
                             F.lit(None).cast("int").alias("value")).limit(0)
    return people.select("passenger_id", F.inline(F.array(*entries)))


def passenger_model_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passenger with derived features and all gaps filled: the model's input table."""
    return model_ready(spark, base_dir).drop("labelled")


def fare_welch_ttest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch's t-test of fare per person, survivors against the other labelled passengers."""
    train, _ = read_passengers(spark, base_dir)
    vals = train.withColumn("value", F.try_divide(nan_to_null(F.col("fare")), family_size())) \
        .where(F.col("value").isNotNull())
    return welch_t_test(vals, "value", F.col("survived") == 1, F.col("survived") == 0)


def fare_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of fare per person by class and outcome, fare filled by class median."""
    train, test = read_passengers(spark, base_dir)
    people = all_passengers(spark, base_dir)
    filled = fill_from_group_median(train, people, "fare", "pclass", None)
    vals = filled.withColumn("value", F.try_divide(F.col("fare"), family_size()))
    out = box_stats(vals, "value", ["pclass", "survived"])
    return out.select("pclass", "survived", "n", "q1", "median", "q3", "lower_whisker",
                      "upper_whisker", "outliers")


def stratified_fold_labels(df: DataFrame, id_col: str, label_col: str, folds: int, seed: int,
                           fold_col: str = "fold") -> DataFrame:
    """Shuffled folds that keep the class balance: within each label the rows are
    ordered by a seeded hash of the id and dealt round-robin, so fold sizes
    differ by at most one and depend only on ids and seed."""
    keyed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(id_col)))
    idx = positional_index(keyed, ["__h", id_col], [label_col], "__pos")
    return idx.select(*df.columns, (F.col("__pos") % folds).cast("int").alias(fold_col))


def stratified_folds(spark: SparkSession, base_dir: str, folds: int = 5, seed: int = 42
                     ) -> DataFrame:
    """Five shuffled folds of the labelled passengers that keep the survival balance."""
    train, _ = read_passengers(spark, base_dir)
    return stratified_fold_labels(train.select("passenger_id", "survived"), "passenger_id",
                                  "survived", folds, seed).select("passenger_id", "fold")


def passenger_family_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Describe family size and fare per person, and count passengers travelling alone."""
    people = with_features(all_passengers(spark, base_dir)).select(
        "family_size", "is_alone", F.when(F.col("family_size") != 0, nan_to_null(F.col("fare_per_person")))
        .alias("fare_per_person"))
    names = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    described = describe(people, ["family_size", "fare_per_person"]).select(
        F.col("column_name").alias("feature"), F.inline(F.array(*[
            F.struct(F.lit(n).alias("statistic"), F.col(n).cast("double").alias("value")) for n in names])))
    alone = people.agg(F.count_if(F.col("is_alone") == 0).alias("0"), F.count_if(F.col("is_alone") == 1).alias("1")) \
        .select(F.lit("is_alone").alias("feature"), F.inline(F.array(*[
            F.struct(F.lit(n).alias("statistic"), F.col(n).cast("double").alias("value")) for n in "01"])))
    return described.unionByName(alone)
