"""Bounded samples of labelled rows for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_ids(labelled: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` rows for each value of ``label``, chosen by a hash of ``doc_id``.

    ``labelled`` has ``doc_id, label``; rows with a null in either are left out.
    The choice depends on the rows alone, not on their order or partitions. Only
    one count per label reaches the driver.
    """
    known = labelled.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    counts = known.groupBy("label").count().collect()
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit("sample")), F.lit(1 << 40))
    chosen = F.lit(False)
    for row in counts:
        share = min(1.0, per_label / row["count"])
        chosen = chosen | ((F.col("label") == F.lit(row["label"])) & (drawn < int(share * (1 << 40))))
    return known.where(chosen)


def id_remainder(divisor: int):
    """``crc32`` of ``doc_id`` written as text, modulo ``divisor``; an unknown id counts as empty."""
    text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % divisor
