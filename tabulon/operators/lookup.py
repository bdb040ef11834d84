"""Join a large table with a smaller one without gathering a frequent key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tabulon.session import shared_dir

#: Lookup tables of up to this many bytes are sent to every task.
BROADCAST_BYTES = 16 << 20
#: Tasks that the rows of one frequent key are spread over.
SPREAD = 64


def _width(name: str, kind) -> Column:
    """Bytes that a value takes, roughly."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(name), F.lit(0)) + 16
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(name))), F.lit(0)) + 32
    return F.lit(16)


def table_bytes(df: DataFrame) -> int:
    """The measured size of ``df`` in memory, roughly."""
    return df.agg(F.sum(sum((_width(f.name, f.dataType) for f in df.schema), F.lit(0)))).first()[0] or 0


def _renamed(df: DataFrame, on: Sequence[str], prefix: str) -> DataFrame:
    return df.withColumnsRenamed({c: f"{prefix}{i}" for i, c in enumerate(on)})


def join_lookup(rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left",
                broadcast_bytes: int = BROADCAST_BYTES, spread: int = SPREAD) -> DataFrame:
    """``rows`` with the columns of ``lookup``, which has at most one row for each value of ``on``.

    ``lookup`` is written out and measured first. A small one goes to every task,
    and ``rows`` stay where they are. For a larger one both tables are shuffled on
    ``on``, and the rows of frequent keys are spread over ``spread`` tasks each. Null
    keys match null keys. ``how`` is ``left`` or ``inner``.
    """
    shared_dir(rows.sparkSession)
    lookup = _renamed(lookup, on, "__key").checkpoint()
    keys = [f"__key{i}" for i in range(len(on))]
    same = [rows[c].eqNullSafe(F.col(k)) for c, k in zip(on, keys)]
    if table_bytes(lookup) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup), same, how).drop(*keys)

    counts = rows.groupBy(*on).count().checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # No more than four times as many keys as tasks can be as frequent as that.
    frequent = F.broadcast(_renamed(counts.where(F.col("count") * 4 * tasks > total).drop("count"), on, "__hot")
                           .withColumn("__parts", F.lit(spread)))
    hot = [f"__hot{i}" for i in range(len(on))]
    rest = [c for c in rows.columns if c not in on] or [F.lit(0)]
    part = F.pmod(F.xxhash64(*rest), F.coalesce("__parts", F.lit(1)))
    dealt = rows.join(frequent, [rows[c].eqNullSafe(F.col(h)) for c, h in zip(on, hot)], "left") \
        .withColumn("__part", part).drop("__parts", *hot)
    copied = lookup.join(frequent, [F.col(k).eqNullSafe(F.col(h)) for k, h in zip(keys, hot)], "left") \
        .withColumn("__copy", F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1))) \
        .drop("__parts", *hot)
    same = [dealt[c].eqNullSafe(F.col(k)) for c, k in zip(on, keys)]
    return dealt.join(copied, [*same, F.col("__part") == F.col("__copy")], how).drop("__part", "__copy", *keys)
