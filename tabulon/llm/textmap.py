"""Run a vectorised Python function over a text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Characters of text handed to a function at once, unless one text alone is longer.
CHUNK_CHARS = 4_000_000


def text_chunks(batch: pa.RecordBatch, column: str = "text", chars: int = CHUNK_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` that hold about ``chars`` of text each, to bound memory."""
    index = batch.schema.get_field_index(column)
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch.column(index)).to_pylist()):
        size += n or 0
        if size >= chars:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(df: DataFrame, keys: list[str], compute: Callable[[list], dict],
              schema: str, column: str = "text", chars: int = CHUNK_CHARS) -> DataFrame:
    """``keys`` of every row of ``df`` next to what ``compute`` makes of its text.

    ``compute`` takes a list of texts (null: None) and returns one list or array
    per new column, in the order of ``schema``, which declares the new columns.
    Key columns pass through untouched as Arrow arrays. It is given about ``chars`` of text at once.
    """
    kept = df.select(*keys, column)
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, column, chars):
                new = compute(part.column(part.schema.get_field_index(column)).to_pylist())
                old = {k: part.column(i) for i, k in enumerate(keys)}
                yield pa.RecordBatch.from_pydict(old | new)

    return kept.mapInArrow(run, f"{declared}, {schema}")
