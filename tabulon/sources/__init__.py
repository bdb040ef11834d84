"""Readers and writers: declared table schemas, parquet tables, CSV scan and sink."""

from tabulon.sources.tables import (
    AIR_READINGS_SCHEMA,
    PASSENGER_TEST_SCHEMA,
    PASSENGER_TRAIN_SCHEMA,
    TRAFFIC_SCHEMA,
    read_table,
)

__all__ = [
    "AIR_READINGS_SCHEMA", "PASSENGER_TEST_SCHEMA", "PASSENGER_TRAIN_SCHEMA",
    "TRAFFIC_SCHEMA", "read_table",
]
