"""Density-based clustering (DBSCAN) on Spark.

Points go into grid cells of side eps / sqrt(d), so any two points of one
cell are within eps of each other:

* a cell with at least ``min_points`` points makes all of them core without
  any distance computation;
* only points of sparser cells are paired with the points of nearby cells to
  count neighbours exactly;
* clusters are connected components of the graph whose nodes are cells with
  core points and whose edges join cells having two core points within eps.
  Nearby crowded cells are compared by the boxes around their points, halved
  until it is clear whether such a pair exists.

A cell's node id is its smallest core id, so a component's label is the
smallest core id of the cluster, which fixes the cluster numbering.

Cells are few however many points there are. What holds for a whole cell is looked
up by cell, so the points of crowded cells stay where they are.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.graph import connected_components
from tabulon.operators.lookup import join_lookup
from tabulon.operators.ordering import positional_index


#: Boxes are halved until a pair of them needs at most this many comparisons of points.
COMPARISONS = 1_000_000
#: Boxes halved this often are as narrow as the precision of their coordinates.
HALVINGS = 48


def _neighbour_offsets(dims: int, side: float, eps: float) -> list[tuple[int, ...]]:
    """Cell offsets whose cells can hold a point within eps of a point in cell 0."""
    reach = math.ceil(eps / side)
    out = []
    for off in itertools.product(range(-reach, reach + 1), repeat=dims):
        gap = math.sqrt(sum(max(abs(o) - 1, 0) ** 2 for o in off)) * side
        if gap <= eps:
            out.append(off)
    return out


def _sq_dist(a: Sequence[Column], b: Sequence[Column]) -> Column:
    out = None
    for x, y in zip(a, b):
        term = (x - y) * (x - y)
        out = term if out is None else out + term
    return out


def _boxes(points: DataFrame, coords: Sequence[str], halvings: int, side: float) -> tuple[DataFrame, DataFrame]:
    """``points`` with their ``place`` in cells halved so many times, and the box around those of each node and place."""
    place = F.array(*[F.floor(F.col(c) / F.lit(side) * F.lit(2.0 ** halvings)).cast("long") for c in coords])
    placed = points.select("__node", F.array(*coords).alias("at"), place.alias("place"))
    boxes = placed.groupBy("__node", "place").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"),
        *[f(F.col("at")[i]).alias(f"{f.__name__}{i}") for i in range(len(coords)) for f in (F.min, F.max)])
    return placed, boxes


def _linked_cells(core: DataFrame, coords: Sequence[str], offsets: Sequence[tuple[int, ...]], side: float,
                  eps: float, comparisons: int) -> DataFrame:
    """``src, dst``: the nodes of nearby cells of which two core points are within ``eps``.

    The points of two cells are not compared all with all. Two boxes link their
    cells if an outermost point of one is within ``eps`` of such a point of the
    other, and are dropped if they are further apart than ``eps``. What remains is
    compared point by point where few points are left, and halved elsewhere.
    """
    dims = range(len(coords))
    limit = F.lit(eps * eps)

    def within(a: Column, b: Column) -> Column:
        return _sq_dist([a[i] for i in dims], [b[i] for i in dims]) <= limit

    def named(boxes: DataFrame, side_name: str) -> DataFrame:
        return boxes.select(F.struct("*").alias(side_name))

    placed, boxes = _boxes(core, coords, 0, side)
    boxes = boxes.checkpoint()
    # Each pair of nearby cells once.
    ahead = F.array(*[F.array(*[F.lit(x).cast("long") for x in o]) for o in offsets if o > (0,) * len(coords)])
    pairs = named(boxes, "a").withColumn("ahead", F.explode(ahead)) \
        .withColumn("place", F.zip_with("a.place", "ahead", lambda x, y: x + y)) \
        .join(named(boxes, "b").withColumn("place", F.col("b.place")), "place").select("a", "b")
    found = None
    for halvings in range(1, HALVINGS + 2):
        gaps = [F.greatest(F.col(f"a.min{i}") - F.col(f"b.max{i}"), F.col(f"b.min{i}") - F.col(f"a.max{i}"), F.lit(0.0))
                for i in dims]
        # A little more than eps, so that rounding drops no pair.
        pairs = pairs.where(sum((g * g for g in gaps), F.lit(0.0)) <= limit * (1 + 1e-9)).select(
            F.col("a.__node").alias("src"), F.col("b.__node").alias("dst"),
            F.col("a.place").alias("a_place"), F.col("b.place").alias("b_place"),
            ((F.col("a.n") * F.col("b.n") <= comparisons) | F.lit(halvings > HALVINGS)).alias("few"),
            (within(F.col("a.first"), F.col("b.first")) | within(F.col("a.first"), F.col("b.last"))
             | within(F.col("a.last"), F.col("b.first")) | within(F.col("a.last"), F.col("b.last"))).alias("linked")) \
            .checkpoint()
        links = pairs.where("linked").select("src", "dst").distinct()
        unclear = pairs.join(links, ["src", "dst"], "left_anti")
        compared = unclear.where("few") \
            .join(placed.toDF("src", "a_at", "a_place"), ["src", "a_place"]) \
            .join(placed.toDF("dst", "b_at", "b_place"), ["dst", "b_place"]) \
            .where(within(F.col("a_at"), F.col("b_at"))).select("src", "dst").distinct()
        links = links.unionByName(compared).checkpoint()
        found = links if found is None else found.unionByName(links)
        crowded = unclear.where("NOT few").join(links, ["src", "dst"], "left_anti").checkpoint()
        if crowded.isEmpty():
            return found
        # Only cells that are still unclear are halved again.
        open_nodes = crowded.select(F.explode(F.array("src", "dst")).alias("__node")).distinct()
        placed, boxes = _boxes(core.join(open_nodes, "__node", "left_semi"), coords, halvings, side)
        halves = boxes.withColumn("within", F.transform("place", lambda x: F.shiftright(x, 1))).checkpoint()
        pairs = crowded.select("src", "dst", "a_place", "b_place") \
            .join(halves.select(F.col("__node").alias("src"), F.col("within").alias("a_place"),
                                F.struct(*boxes.columns).alias("a")), ["src", "a_place"]) \
            .join(halves.select(F.col("__node").alias("dst"), F.col("within").alias("b_place"),
                                F.struct(*boxes.columns).alias("b")), ["dst", "b_place"]).select("a", "b")
    return found


def dbscan(df: DataFrame, id_col: str, feature_cols: Sequence[str], eps: float,
           min_points: int, cluster_col: str = "cluster", core_col: str = "is_core",
           comparisons: int = COMPARISONS) -> DataFrame:
    """Label each row with its DBSCAN cluster (0, 1, ... by smallest core id; -1 noise).

    A row is core when at least ``min_points`` rows (itself included) lie
    within Euclidean distance ``eps``. A non-core row within eps of a core row
    takes the lowest cluster number among such rows. Repeated points count
    separately. Returns ``id_col``, ``cluster_col`` and ``core_col``.

    Rows with identical coordinates get identical answers, so the work runs on
    distinct points weighted by their multiplicity: a hot spot of repeated
    readings costs one point, not a quadratic number of pairs. ``comparisons``
    bounds the pairs of points compared between two parts of cells; it does not
    change the result.
    """
    feats = list(feature_cols)
    d = len(feats)
    # Shrunk slightly so that rounding can never put two points of a cell beyond eps.
    side = eps / math.sqrt(d) * (1.0 - 1e-9)
    eps2 = eps * eps
    cells = [f"__c{i}" for i in range(d)]
    fcols = [f"__f{i}" for i in range(d)]
    rows = df.select(F.col(id_col).alias("__id"), *[F.col(f).alias(fcols[i]) for i, f in enumerate(feats)])
    rows = rows.where(F.col("__id").isNotNull())
    for i in range(d):
        rows = rows.withColumn(cells[i], F.floor(F.col(fcols[i]) / F.lit(side)).cast("long"))
    # The last digits of a standardised value can differ between two evaluations, and both the
    # distinct points and the final join use these rows: they are computed once.
    rows = rows.dropna(subset=cells).checkpoint(eager=True)
    # Distinct points, each with its multiplicity and smallest id.
    pts = rows.groupBy(*cells, *fcols).agg(F.count(F.lit(1)).alias("__w"), F.min("__id").alias("__pt")) \
        .checkpoint(eager=True)

    offsets = _neighbour_offsets(d, side, eps)
    off_arr = F.array(*[F.struct(*[F.lit(o[i]).alias(f"__o{i}") for i in range(d)]) for o in offsets])

    cell_sizes = pts.groupBy(*cells).agg(F.sum("__w").alias("__size"), F.min("__pt").alias("__first"))
    crowded = F.col("__size") >= min_points
    sized = join_lookup(pts, cell_sizes, cells, "inner")
    sparse = sized.where(~crowded)

    # Pairs (point p of a sparse cell, point q within eps), q looked up in the nearby cells. The points
    # of a crowded cell are all core and in one cluster: its first one stands for them.
    probe = sparse.select(
        F.col("__pt").alias("__pid"), *[F.col(f).alias(f"__p{f}") for f in fcols],
        *[F.col(c).alias(f"__pc{i}") for i, c in enumerate(cells)], F.explode(off_arr).alias("__o"))
    probe = probe.select("*", *[(F.col(f"__pc{i}") + F.col("__o")[f"__o{i}"]).alias(cells[i])
                                for i in range(d)]).drop("__o")
    pairs = probe.join(sized, cells).where(
        _sq_dist([F.col(f"__p{f}") for f in fcols], [F.col(f) for f in fcols]) <= F.lit(eps2)
    ).groupBy("__pid", F.when(crowded, F.col("__first")).otherwise(F.col("__pt")).alias("__qid")) \
        .agg(F.sum("__w").alias("__w")).checkpoint(eager=True)

    sparse_core = pairs.groupBy("__pid").agg(F.sum("__w").alias("__k")) \
        .where(F.col("__k") >= min_points).select(F.col("__pid").alias("__pt"), F.lit(True).alias("__sc"))
    flagged = join_lookup(sized, sparse_core, ["__pt"]) \
        .withColumn("__core", crowded | F.coalesce("__sc", F.lit(False))).drop("__sc").checkpoint(eager=True)
    core = flagged.where("__core")

    # Graph nodes: cells holding core points, named by their smallest core id.
    node_of_cell = core.groupBy(*cells).agg(F.min("__pt").alias("__node"), F.max("__size").alias("__size")).checkpoint()
    core_nodes = join_lookup(core.drop("__size"), node_of_cell.drop("__size"), cells, "inner")

    edges = _linked_cells(core_nodes, fcols, offsets, side, eps, comparisons)
    comps = connected_components(edges.select("src", "dst").union(
        node_of_cell.select("__node", "__node")))
    # Clusters numbered 0, 1, ... in order of their smallest core id (the component label).
    numbered = positional_index(comps.select("component").distinct(), ["component"], [],
                                "__cluster")
    node_cluster = comps.join(numbered, "component").select(
        F.col("node").alias("__node"), F.col("__cluster").cast("int").alias("__cluster"))
    cell_cluster = node_of_cell.join(node_cluster, "__node").drop("__node").checkpoint()

    # Border points: not core, within eps of a core point; lowest cluster number wins.
    sparse_points = join_lookup(flagged.where(~crowded), cell_cluster.drop("__size"), cells)
    core_cluster = sparse_points.where("__core").select(F.col("__pt").alias("__qid"), "__cluster").unionByName(
        join_lookup(cell_sizes.where(crowded), cell_cluster.drop("__size"), cells, "inner")
        .select(F.col("__first").alias("__qid"), "__cluster"))
    border = pairs.join(core_cluster, "__qid").groupBy("__pid").agg(F.min("__cluster").alias("__bcluster"))
    cluster = F.when(F.col("__core"), F.col("__cluster")) \
        .otherwise(F.coalesce(F.col("__bcluster"), F.lit(-1)))
    per_point = join_lookup(sparse_points, border.withColumnRenamed("__pid", "__pt"), ["__pt"]) \
        .select(*cells, *fcols, cluster.cast("int").alias("__label"), "__core")
    # Every row takes the answer of its crowded cell, or of its distinct point.
    of_cell = cell_cluster.where(crowded).drop("__size").withColumnRenamed("__cluster", "__whole")
    out = join_lookup(join_lookup(rows, of_cell, cells), per_point, [*cells, *fcols])
    return out.select(F.col("__id").alias(id_col), F.coalesce("__whole", "__label").alias(cluster_col),
                      (F.col("__whole").isNotNull() | F.col("__core")).alias(core_col))
