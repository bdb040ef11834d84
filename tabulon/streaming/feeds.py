"""Streaming sources and exactly-once batch sinks.

Sinks write each micro-batch to its own ``batch_id=N`` folder with overwrite,
so a batch replayed after a failure replaces its earlier output instead of
adding to it. Aggregations run in update mode; a key's current value is its
row in the latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COL = "batch_id"


def table_source_pattern(base_dir: str, name: str) -> str:
    """A pattern matching exactly the file or folder ``name.parquet`` in ``base_dir``.

    The streaming file source wants a folder or a pattern; a one-character
    class turns the table path into a pattern without widening it.
    """
    return f"{base_dir.rstrip('/')}/{name}.[p]arquet"


def read_feed(spark: SparkSession, source: str, schema: StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def batch_writer(targets: dict[str, Callable[[DataFrame], DataFrame]], out_dir: str
                 ) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing ``fn(batch)`` to ``out_dir/name/batch_id=N`` for each target."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, fn in targets.items():
                fn(batch).write.mode("overwrite").parquet(f"{out_dir}/{name}/{BATCH_COL}={batch_id}")
        finally:
            batch.unpersist()
    return write


def start(df: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    ws = df.writeStream.outputMode(output_mode).foreachBatch(writer) \
        .option("checkpointLocation", checkpoint)
    ws = ws.trigger(availableNow=True) if available_now else ws.trigger(
        processingTime=processing_time or "1 minute")
    return ws.start()


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All rows written by a batch sink (without the batch column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema.add(BATCH_COL, "long"))
    return reader.parquet(path).drop(BATCH_COL)


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of each key in an update-mode batch log: its row from the latest batch."""
    log = spark.read.parquet(path)
    newest = log.groupBy(*keys).agg(F.max(BATCH_COL).alias(BATCH_COL))
    return log.join(newest, [*keys, BATCH_COL]).drop(BATCH_COL)
