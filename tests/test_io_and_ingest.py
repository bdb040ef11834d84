"""CSV round trip, the passenger feature stage, and ingest quarantines."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel

from tabulon.models.passenger_features import PassengerFeatures
from tabulon.plans.passengers.jobs import validated
from tabulon.sources.tables import PASSENGER_TEST_SCHEMA, PASSENGER_TRAIN_SCHEMA


def _people(spark):
    # Made-up passengers, including invalid and repeated rows.
    train = spark.createDataFrame([
        (1, 1, 1, "Doe, Mr. John", "male", 30.0, 0, 0, "A 1", 10.0, "C23 C25", "S"),
        (2, 0, 4, "Roe, Mrs. Jane", "female", 20.0, 1, 0, "B 2", 8.0, None, "C"),
        (3, None, 2, "Poe, Miss. Ann", "female", None, 0, 1, "C 3", None, None, None),
        (4, 1, 3, "Moe, Dr. Sam", " male", 40.0, 0, 0, "D 4", 5.0, None, "Q"),
        (5, 0, 3, "Loe, Master. Tim", "male", float("nan"), 2, 1, "E 5", 7.0, None, "S"),
    ], PASSENGER_TRAIN_SCHEMA)
    test = spark.createDataFrame([
        (6, 2, "Koe, Ms. Kim", "female", 33.0, 0, 0, "F 6", 12.0, None, "S"),
        (1, 2, "Doe, Mr. Jim", "male", 31.0, 0, 0, "G 7", 11.0, None, "S"),
    ], PASSENGER_TEST_SCHEMA)
    return train, test


def test_validation_reasons(spark):
    train, test = _people(spark)
    got = {(r["passenger_id"], r["labelled"]): r["reason"] for r in validated(train, test).collect()}
    assert got[(1, True)] == "passenger_id repeated" and got[(1, False)] == "passenger_id repeated"
    assert got[(2, True)] == "pclass not 1, 2 or 3"
    assert got[(3, True)] == "survived missing or not 0 or 1"
    assert got[(4, True)] == "sex not male or female"
    assert got[(5, True)] == "age negative or NaN"
    assert got[(6, False)] == ""


def test_passenger_feature_stage_saves_and_loads(spark, tmp_path):
    train, _ = _people(spark)
    model = Pipeline(stages=[PassengerFeatures()]).fit(train)
    model.write().overwrite().save(str(tmp_path / "p"))
    again = PipelineModel.load(str(tmp_path / "p"))
    rows = {r["passenger_id"]: r for r in again.transform(train).collect()}
    assert rows[1]["title"] == "Mr" and rows[1]["deck"] == "C" and rows[2]["family_size"] == 2
    assert rows[4]["title"] == "Rare" and rows[3]["deck"] == "U"
