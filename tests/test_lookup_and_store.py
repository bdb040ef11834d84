"""The lookup join, saved models, filled densities and passengers without a family size."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tabulon.models.store import data_fingerprint, saved_model
from tabulon.operators.lookup import join_lookup, table_bytes
from tabulon.plans.passengers.prepare import with_features
from tabulon.plans.traffic import queries


@pytest.mark.parametrize("limit", [0, 1 << 20])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_of_any_size_joins_like_a_plain_join(spark, limit, how):
    rows = [(i, "hot" if i % 3 else None if i % 2 else f"k{i % 40}", 1) for i in range(3000)]
    table = spark.createDataFrame(rows, "id int, key string, other int")
    names = spark.createDataFrame([("hot", 1), (None, 2), *((f"k{i}", i) for i in range(0, 40, 4))], "key string, value int")
    values = {r["key"]: r["value"] for r in names.collect()}
    found = join_lookup(table, names, ["key"], how, broadcast_bytes=limit)
    assert found.columns == ["id", "key", "other", "value"]
    expected = [(*r, values.get(r[1])) for r in rows if how == "left" or r[1] in values]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_a_frequent_key_is_spread(spark):
    rows = spark.range(20000).select("id", F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("key"))
    names = spark.range(20000).select(F.col("id").alias("key"), F.lit("x").alias("name"))
    assert table_bytes(names) > 20000 * 16
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        joined = join_lookup(rows, names, ["key"], broadcast_bytes=0)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(sizes) == 20000 and max(sizes) < 8000


def test_the_grid_share_is_joined_without_moving_observations(spark, sf0001):
    plan = queries.traffic_features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_model_is_trained_once_for_the_same_data(spark):
    data = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "x int, y string")
    trained = []

    def train():
        trained.append(len(trained))
        return f"made-up-path-{len(trained)}"

    name = f"test-{datetime.now().timestamp()}"
    first = saved_model(spark, name, data_fingerprint(data), train)
    assert saved_model(spark, name, data_fingerprint(data.orderBy(F.desc("x")).repartition(3)), train) == first
    assert saved_model(spark, name, data_fingerprint(data.distinct()), train) != first
    assert saved_model(spark, name, data_fingerprint(data, "other settings"), train) != first
    assert len(trained) == 3


def test_a_family_of_nobody_has_no_fare_per_person(spark):
    # Made up: a negative number of siblings.
    people = spark.createDataFrame([("Doe, Mr. Jo", -1, 0, 8.0, None), ("Roe, Ms. Al", 1, 0, 8.0, "C1")],
                                   "name string, sib_sp int, parch int, fare double, cabin string")
    found = with_features(people).orderBy("sib_sp").select("family_size", "fare_per_person").collect()
    assert [tuple(r) for r in found] == [(0, None), (2, 4.0)]
