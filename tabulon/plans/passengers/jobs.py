"""Passenger ingest: validate both lists, quarantine bad rows, publish one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.plans.passengers.prepare import COLUMNS, combine, read_passengers
from tabulon.session import run_dir
from tabulon.sources.csv import read_csv
from tabulon.sources.tables import PASSENGER_TEST_SCHEMA, PASSENGER_TRAIN_SCHEMA

# Accepted values of the categorical passenger fields.
CLASSES = (1, 2, 3)
SEXES = ("male", "female")
OUTCOMES = (0, 1)
# Column names in the header of the passenger files.
CSV_NAMES = {
    "PassengerId": "passenger_id", "Survived": "survived", "Pclass": "pclass", "Name": "name",
    "Sex": "sex", "Age": "age", "SibSp": "sib_sp", "Parch": "parch", "Ticket": "ticket",
    "Fare": "fare", "Cabin": "cabin", "Embarked": "embarked",
}
# Fields of the passenger files that stand for a missing value.
CSV_MISSING = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def validation_reasons() -> Column:
    """Comma-separated reasons a combined passenger row is invalid; empty when valid."""
    checks = [
        (~F.coalesce(F.col("pclass").isin(list(CLASSES)), F.lit(False)), "pclass not 1, 2 or 3"),
        (~F.coalesce(F.col("sex").isin(list(SEXES)), F.lit(False)), "sex not male or female"),
        (F.coalesce((F.col("age") < 0) | F.isnan("age"), F.lit(False)), "age negative or NaN"),
        (F.coalesce((F.col("fare") < 0) | F.isnan("fare"), F.lit(False)), "fare negative or NaN"),
        (F.coalesce(F.col("sib_sp") < 0, F.lit(False)), "sib_sp negative"),
        (F.coalesce(F.col("parch") < 0, F.lit(False)), "parch negative"),
        (F.col("labelled") & ~F.coalesce(F.col("survived").isin(list(OUTCOMES)), F.lit(False)),
         "survived missing or not 0 or 1"),
        (F.col("__copies") > 1, "passenger_id repeated"),
    ]
    return F.concat_ws(", ", *[F.when(cond, F.lit(text)) for cond, text in checks])


def validated(train: DataFrame, test: DataFrame) -> DataFrame:
    """The combined table with a ``reason`` column (empty for valid rows).

    Repeated ids are found with a partial count per id joined back, so even a
    very frequent id is counted without gathering its rows in one task.
    """
    people = combine(train, test, "labelled")
    copies = people.groupBy(F.col("passenger_id").alias("__pid")) \
        .agg(F.count(F.lit(1)).alias("__copies")).where(F.col("__copies") > 1)
    checked = people.join(copies, F.col("passenger_id").eqNullSafe(F.col("__pid")), "left") \
        .drop("__pid").withColumn("__copies", F.coalesce("__copies", F.lit(1)))
    return checked.withColumn("reason", validation_reasons()).drop("__copies")


def publish_passengers(train: DataFrame, test: DataFrame, out: str) -> DataFrame:
    """Validate both lists and write the combined table, the quarantine and a report to ``out``."""
    checked = validated(train, test).checkpoint(eager=True)
    keep = [*COLUMNS, "labelled"]
    checked.where(F.col("reason") == "").select(*keep).write.mode("overwrite").parquet(f"{out}/passengers")
    checked.where(F.col("reason") != "").write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.agg(F.count(F.lit(1)).alias("read"), F.count_if(F.col("reason") == "").alias("kept"),
                F.count_if(F.col("reason") != "").alias("quarantined")) \
        .write.mode("overwrite").parquet(f"{out}/report")
    return train.sparkSession.read.parquet(f"{out}/passengers")


def passenger_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and publish the combined passenger table.

    Writes ``passengers`` (valid rows with the labelled flag), ``quarantine``
    (invalid rows with their reasons) and ``report`` (rows read, kept and
    quarantined), and returns the published table read back.
    """
    train, test = read_passengers(spark, base_dir)
    return publish_passengers(train, test, out_dir or run_dir(spark, "passenger_ingest"))


def ingest_passenger_files(spark: SparkSession, labelled_path: str, unlabelled_path: str,
                           out_dir: str | None = None) -> DataFrame:
    """Read both passenger lists from CSV files, validate them and publish the combined table.

    Columns are found by their header names. Writes the tables of
    ``passenger_ingest`` and ``bad_records``: the records that do not fit the schema, with the path
    they came from. A missing file or column is an error. Returns the published table read back.
    """
    out = out_dir or run_dir(spark, "passenger_files")
    lists, bad = [], []
    for path, schema in ((labelled_path, PASSENGER_TRAIN_SCHEMA), (unlabelled_path, PASSENGER_TEST_SCHEMA)):
        rows = read_csv(spark, path, schema, CSV_MISSING, CSV_NAMES, "record").checkpoint(eager=True)
        lists.append(rows.where("record IS NULL").drop("record"))
        bad.append(rows.where("record IS NOT NULL").select(F.lit(path).alias("path"), "record"))
    bad[0].unionByName(bad[1]).write.mode("overwrite").parquet(f"{out}/bad_records")
    return publish_passengers(*lists, out)
