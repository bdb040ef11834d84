"""A manifest of a dataset as a Merkle tree, with a version of the tree for every revised row.

Every row is a leaf. Runs of 16 neighbours hash to their parent, first within each
source, then over the sources, until one root stands for the whole dataset. The
tree is persistent: a revised row makes a new version that shares all nodes but
the ones above it, so only those are hashed again.

Rows are dealt out in aligned blocks of 16 * 16 * 16 leaves. A block's part of the
tree is built, and its versions are copied, in one task; the tops of the blocks are
the leaves of the next layer, which is built the same way. A version goes on
through the upper layers along the path that its block was given.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.ordering import positional_index

#: Neighbours that share a parent.
RUN = 16
#: Levels of the tree that are built in one task.
LEVELS = 3
BLOCK = RUN ** LEVELS
#: Paths handed back to Spark at once.
_CHUNK = 512
_SIBLINGS = pa.struct([("before", pa.string()), ("after", pa.string())])
_PATH = "path array<struct<before:string,after:string>>"


def digest(text: str) -> str:
    """Lower-case hex SHA-256 of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row: of every value its length in UTF-8 bytes, a colon and the value; ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def path_top(leaf: str, path: Iterable[tuple[str, str]]) -> str:
    """The top of the tree above ``leaf``, from the siblings ``(before, after)`` at each level.

    For a leaf that is not the tree's own, the nodes on the way are the ones that
    its version copies.
    """
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


class BlockTree:
    """The part of a tree above one block of leaves."""

    def __init__(self, leaves: list[str], levels: int):
        #: Per level, the joined digests of every run of siblings.
        self.runs: list[list[str]] = []
        for _ in range(levels):
            runs = ["".join(leaves[i:i + RUN]) for i in range(0, len(leaves), RUN)]
            self.runs.append(runs)
            leaves = [digest(r) for r in runs]
        self.top = leaves[0]

    def path(self, place: int) -> list[tuple[str, str]]:
        """The siblings before and after leaf ``place`` and each of its ancestors."""
        out = []
        for runs in self.runs:
            place, at = divmod(place, RUN)
            out.append((runs[place][:64 * at], runs[place][64 * at + 64:]))
        return out


def _levels(size: int) -> int:
    """How many levels the block of a tree with ``size`` leaves has, up to ``LEVELS``."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // RUN), levels + 1
    return levels


def _blocks(nodes: DataFrame, *item: str) -> DataFrame:
    """``tree, place, size, items``: the nodes of each block in order; ``place`` and ``size`` count blocks."""
    in_block = F.struct((F.col("place") % BLOCK).alias("at"), *item)
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("place"), F.col("size").alias("leaves")) \
        .agg(F.sort_array(F.collect_list(in_block)).alias("items")) \
        .withColumn("size", F.ceil(F.col("leaves") / BLOCK)).checkpoint()


def _tops(blocks: DataFrame) -> DataFrame:
    """``tree, place, size, digest``: the top node of each block."""
    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [BlockTree(leaves, _levels(n)).top
                     for leaves, n in zip(batch.column(4).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.string())],
                                             ["tree", "place", "size", "digest"])

    tree = blocks.schema["tree"].dataType.simpleString()
    return blocks.select("tree", "place", "size", "leaves", F.col("items.digest").alias("digests")) \
        .mapInArrow(tops, f"tree {tree}, place long, size long, digest string")


def _paths(nodes: DataFrame) -> DataFrame:
    """``tree, place, path, top`` of all ``nodes``, which have ``tree, place, size, digest``.

    ``path`` leads from the node to the top of its tree.
    """
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "place", F.array().cast(_PATH[5:]).alias("path"), F.col("digest").alias("top"))
    blocks = _blocks(nodes, "digest")
    above = _paths(_tops(blocks).checkpoint())

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (n, leaves, upper) in enumerate(zip(*[batch.column(c).to_pylist() for c in (2, 3, 4)])):
                tree = BlockTree(leaves, _levels(n))
                upper = [(s["before"], s["after"]) for s in upper]
                paths = [tree.path(k) + upper for k in range(len(leaves))]
                same = pa.array([i] * len(leaves), pa.int32())
                first = batch.column(1)[i].as_py() * BLOCK
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), pa.array(range(first, first + len(leaves)), pa.int64()),
                     pa.array(paths, pa.list_(_SIBLINGS)), batch.column(5).take(same)],
                    ["tree", "place", "path", "top"])

    tree = nodes.schema["tree"].dataType.simpleString()
    return blocks.select("tree", "place", "leaves", F.col("items.digest").alias("digests")) \
        .join(above, ["tree", "place"]) \
        .select("tree", "place", "leaves", "digests", "path", "top") \
        .mapInArrow(extended, f"tree {tree}, place long, {_PATH}, top string")


def dataset_manifest(docs: DataFrame, columns: Sequence[str], group: str = "source", key: str = "doc_id",
                     revised: dict[str, str] | None = None) -> DataFrame:
    """The place of every row of ``docs`` in the dataset's tree, with the proof that it belongs there.

    A leaf covers the values of ``columns``. Leaves of one ``group`` are ordered by
    ``key``, and the groups by their names, null first. ``revised`` names, for some of the
    columns, another column with the row's later value.

    Returns ``key``, ``leaf``, ``subroot`` (top of the group), ``root`` (top of all), ``path``
    (the siblings before and after the leaf and each ancestor) and ``version_root``: the
    root of the version with the row's later values, hashed along ``path``; equal to ``root``
    if nothing was revised. An only leaf is its own subroot, and an only subroot the root.

    Nulls may stand in any column, also in ``group`` and ``key``. Rows that are equal in ``key``
    are ordered by their leaves; repeated rows are leaves of their own. An empty table has
    no leaves. Other columns are ignored.
    """
    later = [F.col((revised or {}).get(c, c)) for c in columns]
    leaves = docs.select(F.struct(F.col(group).alias("name")).alias("tree"), F.col(key).alias("key"),
                         leaf_digest([F.col(c) for c in columns]).alias("digest"), leaf_digest(later).alias("later"))
    leaves = leaves.withColumn("later", F.when(F.col("later") != F.col("digest"), F.col("later")))
    placed = positional_index(leaves, ["key", "digest", "later"], ["tree"], "place", "size")
    blocks = _blocks(placed, "key", "digest", "later")

    within = _paths(_tops(blocks).checkpoint()).checkpoint()
    subroots = within.where("place = 0").select(F.col("tree").alias("group"), F.col("top").alias("digest"))
    ordered = positional_index(subroots, ["group"], [], "place", "size") \
        .withColumn("tree", F.lit(0)).checkpoint()
    over = ordered.select("group", "place").join(_paths(ordered.drop("group")), "place") \
        .select(F.col("group").alias("tree"), F.col("path").alias("last"), F.col("top").alias("root"))
    above = within.join(over, "tree").select(
        "tree", "place", F.concat("path", "last").alias("path"), F.col("top").alias("subroot"), "root")

    def proven(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (n, upper) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                items = batch.column(1)[i].values
                leaf, later = items.field("digest"), items.field("later").to_pylist()
                tree = BlockTree(leaf.to_pylist(), _levels(n))
                upper = [(s["before"], s["after"]) for s in upper]
                shared = path_top(tree.top, upper)
                for start in range(0, len(leaf), _CHUNK):
                    part = range(start, min(start + _CHUNK, len(leaf)))
                    paths = [tree.path(k) + upper for k in part]
                    tops = [path_top(later[k], path) if later[k] else shared for k, path in zip(part, paths)]
                    same = pa.array([i] * len(part), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [items.field("key").slice(start, len(part)), leaf.slice(start, len(part)),
                         batch.column(3).take(same), batch.column(4).take(same),
                         pa.array(paths, pa.list_(_SIBLINGS)), pa.array(tops, pa.string())],
                        [key, "leaf", "subroot", "root", "path", "version_root"])

    kind = docs.schema[key].dataType.simpleString()
    return blocks.select("tree", "place", "leaves", "items").join(above, ["tree", "place"]) \
        .select("leaves", "items", "path", "subroot", "root") \
        .mapInArrow(proven, f"`{key}` {kind}, leaf string, subroot string, root string, {_PATH}, version_root string")
