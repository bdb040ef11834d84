"""The CSV scan on files with line breaks in fields, read in many small byte ranges."""

from __future__ import annotations

import csv
import random

import pytest

from tabulon.plans.passengers.jobs import ingest_passenger_files

TEXTS = ["plain", "a, b", 'say "hi"', "two\nlines", "\n", "\r\n", "back\\slash", '\\"', '"', '""', "  spaces  ",
         "Ünï ", "x" * 700, "a\n\n\nb" * 40, "#", "tab\t", "'"]


@pytest.fixture
def small_ranges(spark):
    """Byte ranges of 256 bytes, so that records cross many borders."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "256")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


def _written(path, rows, end="\n", quoting=csv.QUOTE_MINIMAL):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=end, quoting=quoting).writerows(rows)
    return str(path)


def test_passenger_files(spark, tmp_path):
    # Made-up passengers.
    names = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]
    one = _written(tmp_path / "train.csv", [
        names, ["1", "1", "1", "Doe, Mr. \"Jo\"\nJohn ", "male", "30.5", "0", "0", "A\\1", "10.1", "C23 C25", "S"],
        ["2", "0", "9", "Roe, Mrs. Jane", "female", "NaN", "1", "0", "B 2", "8", "", "C"],
        ["3", "0", "2", "Poe, Ms. Ann", "female", "old", "1", "0", "B 3", "8", "None", "C"]])
    two = _written(tmp_path / "test.csv", [
        [names[i] for i in (4, 0, 2, 3, 5, 6, 7, 8, 9, 10, 11)],
        ["female", "4", "3", "Koe, Ms. Kim", "n/a", "0", "0", "F 6", "12.25", "NULL", "S"]])
    found = {r["passenger_id"]: r for r in ingest_passenger_files(spark, one, two, str(tmp_path / "out")).collect()}
    assert sorted(found) == [1, 4]
    assert found[1]["name"] == "Doe, Mr. \"Jo\"\nJohn " and found[1]["ticket"] == "A\\1" and found[1]["labelled"]
    assert found[4]["fare"] == 12.25 and found[4]["age"] is None and found[4]["survived"] is None
    assert [r["passenger_id"] for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == [2]
    assert ["old" in r["record"] for r in spark.read.parquet(str(tmp_path / "out/bad_records")).collect()] == [True]
    with pytest.raises(Exception, match="(?i)path"):
        ingest_passenger_files(spark, str(tmp_path / "absent.csv"), two)
