"""Order-dependent operators that never put a whole group into one task.

A window ``partitionBy(k).orderBy(t)`` sends every row of a key to one task, and
an unpartitioned window sends the whole table to one task. These operators use
range partitioning instead: the sort key is cut into ranges by sampling, so a
hot key spreads over many tasks. Each range is numbered locally and the counts
of the earlier ranges are added as offsets. The offsets table has one row per
(range, group) pair, so it stays small. The ranged rows are checkpointed once,
which needs ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import shared_dir

_B, _M, _N, _FIRST, _OFF = "__tb_bucket", "__tb_mono", "__tb_count", "__tb_first", "__tb_offset"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _tag_ranges(df: DataFrame, keys: Sequence[Column], buckets: int) -> DataFrame:
    """Range-partition on ``keys``, sort each range, tag rows with range id and rank.

    The range bounds come from a sample whose seed depends on the plan, so two
    branches that each recompute the exchange could disagree. The tagged rows
    are therefore written once with a reliable checkpoint (to the shared folder)
    and every later branch, and every retry after a lost executor, reads them.
    """
    shared_dir(df.sparkSession)
    tagged = (df.repartitionByRange(buckets, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_B, F.spark_partition_id())
              .withColumn(_M, F.monotonically_increasing_id()))
    return tagged.checkpoint(eager=True)


def _join_on_groups(big: DataFrame, small: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Join ``small`` (keyed by range and group) onto ``big``, NULL group keys matching."""
    renamed = small
    for i, c in enumerate(partition_by):
        renamed = renamed.withColumnRenamed(c, f"__tb_g{i}")
    cond = big[_B] == renamed[_B]
    for i, c in enumerate(partition_by):
        cond = cond & big[c].eqNullSafe(renamed[f"__tb_g{i}"])
    if not partition_by:
        # One row per range: the size is bounded by the number of ranges.
        renamed = F.broadcast(renamed)
    joined = big.join(renamed, cond)
    return joined.drop(renamed[_B]).drop(*[f"__tb_g{i}" for i in range(len(partition_by))])


def positional_index(df: DataFrame, order_by: Sequence[Column | str],
                     partition_by: Sequence[str] = (), index_col: str = "position",
                     size_col: str | None = None, buckets: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2... within each ``partition_by`` group in ``order_by`` order.

    ``order_by`` must be a total order within a group (end it with a unique
    key), so the numbering is repeatable. ``size_col``, when given, receives the
    group's row count. The work is spread over ``buckets`` range partitions.
    """
    part = list(partition_by)
    keys = [F.col(c) for c in part] + [_as_col(c) for c in order_by]
    tagged = _tag_ranges(df, keys, _buckets(df, buckets))
    stats = tagged.groupBy(_B, *part).agg(F.count(F.lit(1)).alias(_N), F.min(_M).alias(_FIRST))
    earlier = Window.partitionBy(*part).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn(_OFF, F.coalesce(F.sum(_N).over(earlier), F.lit(0)))
    if size_col:
        stats = stats.withColumn(size_col, F.sum(_N).over(Window.partitionBy(*part)))
    stats = stats.drop(_N)
    joined = _join_on_groups(tagged, stats, part)
    return (joined.withColumn(index_col, F.col(_OFF) + F.col(_M) - F.col(_FIRST))
            .drop(_B, _M, _FIRST, _OFF))


def cumulative_sum(df: DataFrame, order_by: Sequence[Column | str], value_cols: Sequence[str],
                   prefix: str = "before_", buckets: int | None = None) -> DataFrame:
    """For each row, the sum of ``value_cols`` over all rows strictly before it.

    ``order_by`` must be a total order. Output columns are ``prefix + name``.
    """
    keys = [_as_col(c) for c in order_by]
    tagged = _tag_ranges(df, keys, _buckets(df, buckets))
    totals = tagged.groupBy(_B).agg(*[F.sum(c).alias(f"__tb_t_{c}") for c in value_cols])
    earlier = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_B, *[
        F.coalesce(F.sum(f"__tb_t_{c}").over(earlier), F.lit(0)).alias(f"__tb_o_{c}")
        for c in value_cols])
    within = Window.partitionBy(_B).orderBy(_M).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select("*", *[
        F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"__tb_l_{c}") for c in value_cols])
    joined = local.join(F.broadcast(offsets), _B)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__tb_o_{c}") + F.col(f"__tb_l_{c}")).alias(prefix + c) for c in value_cols])
    return out


def run_numbers(df: DataFrame, breaks: Column, order_by: Sequence[Column | str], partition_by: Sequence[str] = (),
                run_col: str = "run", buckets: int | None = None) -> DataFrame:
    """Number the runs of consecutive rows between those where ``breaks`` is true.

    ``run_col`` is the number of such rows before this one in its ``partition_by``
    group, in ``order_by`` order: equal for all rows of a run, also when the run or
    its group fills many range partitions, since every range starts with the count that the
    earlier ones end with. Aggregate by the group and ``run_col`` to sum runs up.
    """
    part = list(partition_by)
    broken = df.withColumn("__tb_break", F.coalesce(breaks, F.lit(False)).cast("long"))
    tagged = _tag_ranges(broken, [*map(F.col, part), *map(_as_col, order_by)], _buckets(df, buckets))
    earlier = Window.partitionBy(*part).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = tagged.groupBy(_B, *part).agg(F.sum("__tb_break").alias(_N)) \
        .withColumn(_OFF, F.coalesce(F.sum(_N).over(earlier), F.lit(0))).drop(_N)
    within = Window.partitionBy(_B, *part).orderBy(_M).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn(run_col, F.coalesce(F.sum("__tb_break").over(within), F.lit(0)))
    return _join_on_groups(local, carried, part).withColumn(run_col, F.col(run_col) + F.col(_OFF)) \
        .drop(_B, _M, _OFF, "__tb_break")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int,
             rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, ranked 1..k.

    Planned as a per-partition top-k followed by a merge of at most
    ``k x partitions`` rows, so no full sort happens.
    """
    keys = [_as_col(c) for c in order_by]
    best = df.orderBy(*keys).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)))
