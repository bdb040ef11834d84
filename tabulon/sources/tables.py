"""Declared schemas of the four raw inputs and a parquet table reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PASSENGER_TRAIN_SCHEMA = _schema(
    ("passenger_id", LongType()), ("survived", IntegerType()), ("pclass", IntegerType()),
    ("name", StringType()), ("sex", StringType()), ("age", DoubleType()),
    ("sib_sp", IntegerType()), ("parch", IntegerType()), ("ticket", StringType()),
    ("fare", DoubleType()), ("cabin", StringType()), ("embarked", StringType()),
)

PASSENGER_TEST_SCHEMA = StructType(
    [f for f in PASSENGER_TRAIN_SCHEMA.fields if f.name != "survived"])

AIR_READINGS_SCHEMA = _schema(
    ("reading_id", LongType()), ("ts_text", StringType()), ("x_coord", DoubleType()),
    ("y_coord", DoubleType()), ("pm25", DoubleType()), ("temperature", DoubleType()),
    ("humidity", DoubleType()), ("wind_speed", DoubleType()),
)

TRAFFIC_SCHEMA = _schema(
    ("obs_id", LongType()), ("ts", TimestampNTZType()), ("x_coord", DoubleType()),
    ("y_coord", DoubleType()), ("vehicle_type", StringType()), ("speed", DoubleType()),
    ("traffic_density", StringType()),
)

SCHEMAS = {
    "passenger_train": PASSENGER_TRAIN_SCHEMA,
    "passenger_test": PASSENGER_TEST_SCHEMA,
    "air_readings": AIR_READINGS_SCHEMA,
    "traffic_observations": TRAFFIC_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    A declared schema means no inference pass and a hard failure when a file
    drifts from the expected types. Unknown tables fall back to the file schema.
    """
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
