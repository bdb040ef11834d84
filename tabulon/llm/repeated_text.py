"""Remove long passages that occur more than once, by sparse distributed prefix doubling.

A string of ``length`` bytes is repeated if it also starts anywhere else. To find
all of them, suffixes are ranked by growing prefixes, and a suffix drops out as
soon as its rank is unique. Only sampled suffixes take part: within every
``length`` bytes the position with the smallest hash is the anchor, so equal
strings have the same anchor at the same distance.

1. All starts with the same anchor form a run. Spark sorts the runs by the rank
   of the half-length prefix at the anchor, paired with the rank of the whole
   run. Runs with a unique anchor prefix hold no repeated string.
2. A run that occurs twice as a whole is repeated throughout.
3. What is left are the ends of matches. There every start is ranked by its full
   ``length`` bytes, which settles it.

A rank is a 64-bit hash of the prefix: equal prefixes have equal ranks without a
global numbering.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.textmap import map_texts, text_chunks
from tabulon.llm.wordhash import _powers, mix
from tabulon.session import shared_dir

#: Starts looked at together; longer texts are taken in segments.
_SEGMENT = 1 << 19
_SEED = 16
#: Starts ranked in one task of the last step, and runs of one class that stay together there.
_TASK_STARTS, _TOGETHER = 2_000_000, 20_000


class _Ranks:
    """Ranks of the substrings of one segment of a text."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << max(20, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of every run of a text, the rank at its anchor and that of the run."""
    out = []
    window = length // 2
    for at in range(0, len(data) - length + 1, _SEGMENT):
        part = data[at:at + _SEGMENT + length - 1]
        n, m = len(part) - length + 1, len(part) - length // 2 + 1
        rank = _Ranks(part)
        seed = np.arange(m)
        hashed = rank(seed, np.minimum(seed + _SEED, len(part)))
        # The position below the hash makes the leftmost of equal hashes the smallest.
        key = hashed >> np.uint64(32) << np.uint64(32) | seed.astype(np.uint64)
        # Smallest key in each window, from running minima to both ends of fixed blocks.
        blocks = np.full(-(-(m + window) // window) * window, np.uint64(2**64 - 1))
        blocks[:m] = key
        blocks = blocks.reshape(-1, window)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:n], ahead[window - 1:window - 1 + n])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], n) - 1
        where = anchor[first]
        out.append((first + at, last + at, rank(where, where + window), rank(first, last + length)))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _lists(rows: list[tuple], names: list[str], types: list) -> pa.ListArray:
    """One list of structs for each tuple of equally long arrays."""
    ends = np.cumsum([0, *(len(r[0]) for r in rows)])
    columns = [pa.array(np.concatenate([np.asarray(r[i]) for r in rows]).astype(t), pa.from_numpy_dtype(t))
               for i, t in enumerate(types)]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(columns, names))


def _distinct_runs(first: np.ndarray, last: np.ndarray, anchor: np.ndarray, whole: np.ndarray) -> tuple:
    """One row for every different run of a text, with how often the text holds it.

    The further occurrences of a run are repeated for certain. Neighbouring ones
    become one stretch of weight 2 with an anchor of its own, so text that
    repeats one phrase over and over does not gather in one class.
    """
    _, lead, times = np.unique(whole, return_index=True, return_counts=True)
    again = np.ones(len(whole), bool)
    again[lead] = False
    again = np.flatnonzero(again)
    new = np.flatnonzero(np.diff(again, prepend=-2) != 1)
    until = last[again[np.append(new[1:], len(again)) - 1]] if len(again) else last[:0]
    start = first[again[new]]
    own = mix(whole[again[new]] + mix(start.astype(np.uint64) + np.uint64(len(whole))))
    return (np.append(first[lead], start), np.append(last[lead], until), np.append(anchor[lead], own),
            np.append(whole[lead], own), np.append(times, np.full(len(own), 2)))


def _ranked_starts(picked: DataFrame, length: int) -> DataFrame:
    """The rank of every start in the runs listed in ``picked`` (``text_key, text, runs``)."""
    schema = "anchor long, part int, text_key long, first int, at array<int>, ranks array<bigint>"

    def ranked(batches):
        for batch in batches:
            rows: dict = {k: [] for k in ("anchor", "part", "text_key", "first", "at", "ranks")}
            for key, text, runs in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = _bytes(text)
                for run in runs:
                    first, last = run["first"], run["last"]
                    starts = np.arange(last - first + 1)
                    ranks = _Ranks(data[first:last + length])(starts, starts + length)
                    parts = -(-run["size"] // _TOGETHER)
                    part = (ranks % np.uint64(parts)).astype(np.int64)
                    for p in np.unique(part):
                        mine = part == p
                        for name, value in (("anchor", run["anchor"]), ("part", int(p)), ("text_key", key),
                                            ("first", first), ("ranks", ranks[mine].view(np.int64)),
                                            ("at", None if parts == 1 else starts[mine].astype(np.int32))):
                            rows[name].append(value)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows["anchor"], pa.int64()), pa.array(rows["part"], pa.int32()),
                pa.array(rows["text_key"], pa.int64()), pa.array(rows["first"], pa.int32()),
                pa.array(rows["at"], pa.list_(pa.int32())), pa.array(rows["ranks"], pa.list_(pa.int64()))],
                names=list(rows))

    return picked.mapInArrow(ranked, schema)


def _repeated_starts(batches):
    """Stretches of starts whose rank another start of the same task shares."""
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    table = table.combine_chunks()
    lists = table.column("ranks").combine_chunks()
    ranks, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    begin = np.cumsum(sizes) - sizes
    at = np.arange(len(ranks)) - np.repeat(begin, sizes)
    for i in np.flatnonzero(table.column("at").is_valid().to_numpy()):
        at[begin[i]:begin[i] + sizes[i]] = table.column("at")[i].values.to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(ranks)
    same = ranks[order[1:]] == ranks[order[:-1]]
    twice = np.zeros(len(ranks), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    row, start = row[twice], at[twice] + table.column("first").to_numpy()[row[twice]]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    last = np.append(new[1:], len(start)) - 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(table.column("text_key").to_numpy()[row[new]]), pa.array(start[new].astype(np.int32)),
         pa.array(start[last].astype(np.int32))], names=["text_key", "first", "last"])


def repeated_stretches(docs: DataFrame, length: int = 400) -> DataFrame:
    """``text_key, first, last``: stretches of positions where a repeated string starts.

    ``text_key`` is the ``xxhash64`` of a text. Copies of a text share their
    stretches.
    """
    shared_dir(docs.sparkSession)
    keyed = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    names = ["first", "last", "anchor", "whole", "weight"]
    types = [np.int32, np.int32, np.int64, np.int64, np.int32]

    def runs(texts: list) -> dict:
        found = []
        for text in texts:
            first, last, anchor, whole, weight = _distinct_runs(*anchor_runs(_bytes(text), length))
            found.append((first, last, anchor.view(np.int64), whole.view(np.int64), weight))
        return {"runs": _lists(found, names, types)}

    table = map_texts(keyed, ["doc_id", "text_key"], runs,
                      "runs array<struct<first:int,last:int,anchor:bigint,whole:bigint,weight:int>>") \
        .select("doc_id", "text_key", F.inline("runs"))
    # A class gets few rows from any document, so even text that is in every document spreads out.
    same, anchored = Window.partitionBy("anchor", "whole"), Window.partitionBy("anchor")
    place = F.struct("text_key", "doc_id", "first")
    ranked = (table.repartition("anchor")
              .withColumn("copies", F.sum("weight").over(same))
              .withColumn("chosen", F.min(place).over(same) == place)
              .withColumn("size", F.sum("weight").over(anchored))
              .where("size > 1")
              .withColumn("mixed", F.min("whole").over(anchored) != F.max("whole").over(anchored))
              .select("doc_id", "text_key", "first", "last", "anchor", "size",
                      (F.col("copies") > 1).alias("repeated"), (F.col("mixed") & F.col("chosen")).alias("open"))
              .where("repeated OR open").checkpoint())

    left = ranked.where("open").groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first", "last", "anchor", "size")).alias("runs"))
    starts = ranked.where("open").agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] or 0
    texts = keyed.withColumnsRenamed({"doc_id": "d", "text_key": "k"})
    picked = left.join(texts, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
    ends = _ranked_starts(picked.select("text_key", "text", "runs"), length) \
        .repartition(max(1, starts // _TASK_STARTS + 1), "anchor", "part") \
        .mapInArrow(_repeated_starts, "text_key long, first int, last int")
    return ranked.where("repeated").select("text_key", "first", "last").union(ends)


def remove_repeated_text(docs: DataFrame, length: int = 400) -> DataFrame:
    """What is left of every document when each repeated string of ``length`` bytes is taken out.

    Returns ``doc_id``, ``n_bytes`` of the text in UTF-8, the removed ``spans``
    (``start, end``, maximal) and the ``kept`` bytes, one row per row of ``docs``.
    A byte goes if any string of ``length`` bytes over it also starts elsewhere,
    in the same document or another, first occurrence included. Null texts count
    as empty. Repeated rows are copies of each other. Other columns are ignored.
    """
    stretches = repeated_stretches(docs, length).groupBy("text_key").agg(
        F.collect_set(F.struct("first", "last")).alias("stretches"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = texts.join(stretches, F.xxhash64("text") == F.col("text_key"), "left") \
        .select("doc_id", "text", "stretches")

    def cut(batches):
        for batch in batches:
            for part in text_chunks(batch):
                sizes, spans, kept = [], [], []
                for text, found in zip(part.column(1).to_pylist(), part.column(2)):
                    data = _bytes(text)
                    start = end = np.zeros(0, np.int64)
                    if found.is_valid and len(found.values):
                        first, last = (found.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                        order = np.argsort(first, kind="stable")
                        reach = np.maximum.accumulate(last[order] + length)
                        new = np.flatnonzero(first[order][1:] > reach[:-1]) + 1
                        start = first[order][np.append(0, new)]
                        end = reach[np.append(new, len(reach)) - 1]
                    change = np.zeros(len(data) + 1, np.int8)
                    change[start] += 1
                    change[end] -= 1
                    sizes.append(len(data))
                    spans.append((start, end))
                    kept.append(data[np.cumsum(change[:-1], dtype=np.int8) == 0].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()),
                     _lists(spans, ["start", "end"], [np.int64, np.int64]), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "kept"])

    return joined.mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary")
