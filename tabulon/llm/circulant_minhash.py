"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

A signature takes two permutations of the 64-bit numbers. The first scatters the
shingles of a document. Coordinate ``k`` is the least value that the second one
gives after the scattered shingles were shifted by ``k`` places around the circle.
Documents that share a band of coordinates are compared by their whole sets.

Documents with equal sets count as one throughout. Where few sets share a band,
all are compared. In a crowd, every set meets the one that shares most with the
others. Sets that this leaves apart are looked up by their rarest shingles: two
similar sets have one of them in common, so no link is lost.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabulon.llm.textmap import map_texts
from tabulon.llm.wordhash import mix, shingle_hashes
from tabulon.operators.graph import connected_components
from tabulon.operators.lookup import join_lookup
from tabulon.session import run_dir

#: A pair with a similarity of 0.85 shares none of 20 bands of 4 coordinates once in 2.5 million times.
BANDS, ROWS = 20, 4
#: Up to so many sets that share a band are compared in pairs.
CROWD = 16
#: Shingles that are signed at once, to stay within the processor's cache.
_CHUNK = 1 << 15
_SCATTER = np.uint64(0x5851F42D4C957F2D)


def shingle_set(text: str | None, words: int = 3) -> np.ndarray:
    """Hashes of the distinct shingles of ``text``, in rising order.

    Words are runs without ASCII white space, A-Z in lower case. A text with
    fewer words is one shingle; one without words has none.
    """
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in (text or "").encode("utf-8", "surrogatepass").lower().split()], np.uint64)
    return np.unique(shingle_hashes(hashes, words))


def signatures(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """The signature of every set, none of which may be empty."""
    ends = np.cumsum([len(s) for s in sets])
    out = np.empty((len(sets), size), np.uint64)
    scattered = mix(np.concatenate(sets) ^ _SCATTER)
    at = 0
    while at < len(sets):
        start = ends[at] - len(sets[at])
        until = max(int(np.searchsorted(ends, start + _CHUNK, "right")), at + 1)
        part = scattered[start:ends[until - 1]]
        firsts = np.concatenate([[0], ends[at:until - 1] - start])
        for k in range(size):
            out[at:until, k] = np.minimum.reduceat(mix(part + np.uint64(k)), firsts)
        at = until
    return out


def band_keys(signed: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One key for each band of every signature."""
    parts = signed.reshape(len(signed), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for r in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, r])
    return keys


def _signed_documents(docs: DataFrame, words: int, least: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, shingles, bands``; sets under ``least`` shingles have no bands."""
    def signed(texts: list) -> dict:
        sets = [shingle_set(t, words) for t in texts]
        sizes = np.array([len(s) for s in sets])
        banded = sizes >= least
        picked = [s for s, b in zip(sets, banded) if b]
        keys = band_keys(signatures(picked)) if picked else np.zeros(0, np.uint64)
        return {"n_shingles": sizes,
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "shingles": pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                    pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))),
                "bands": pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(banded * BANDS)]).astype(np.int32)),
                    pa.array(keys.ravel().view(np.int64)))}

    return map_texts(docs, ["doc_id"], signed,
                     "n_shingles long, set_key binary, shingles array<bigint>, bands array<bigint>")


class _Similarity:
    """A least Jaccard similarity as a fraction, for exact comparisons of whole numbers."""

    def __init__(self, least: float):
        share = Fraction(str(least))
        self.top, self.bottom = share.numerator, share.denominator

    def reached(self, common: Column, a: Column, b: Column) -> Column:
        """Whether sets of sizes ``a`` and ``b`` with ``common`` elements are similar."""
        return common * self.bottom >= (a + b - common) * self.top


def _similar(pairs: DataFrame, sets: DataFrame, similarity: _Similarity) -> DataFrame:
    """The distinct pairs ``a, b`` of nodes whose whole sets are similar."""
    pairs = pairs.select("a", "b").distinct().checkpoint()
    # Only sets that are in a pair are moved.
    paired = join_lookup(sets, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), ["node"], "inner")
    left, right = paired.toDF("a", "a_set"), paired.toDF("b", "b_set")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(left, "a").join(right, "b") \
        .where(similarity.reached(common, F.size("a_set"), F.size("b_set"))).select("a", "b")


def _by_rare_shingles(members: DataFrame, sets: DataFrame, similarity: _Similarity) -> DataFrame:
    """Pairs ``a, b`` of nodes in different components that may be similar; ``a`` is an outsider.

    ``members`` has ``node, component, outside``. Shingles are ranked from rare to
    common. A set can miss only so many shingles of a similar one, so the two have
    one of their first few in common. Shingles of a single member are shared with
    nobody; a set with many of them has too few left for a link.
    """
    held = join_lookup(sets, members, ["node"], "inner").select("node", "component", "outside", F.size("shingles").alias("size"),
                                             F.explode("shingles").alias("shingle"))
    uses = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"), F.min("size").alias("least")).where("uses > 1")
    shared = held.join(uses, "shingle")
    own = Window.partitionBy("node")
    # The shingles that nobody else has come first of all.
    place = F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("uses", "shingle")) - 1
    left = F.col("size") - F.col("place")
    first = shared.withColumn("place", place) \
        .where(similarity.reached(left, F.col("size"), F.greatest("least", left))) \
        .select("shingle", "node", "component", "outside", "size", left.alias("left")).checkpoint()
    outside = first.where("outside").select(
        "shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "size", "left")])
    fits = similarity.reached(F.least("left", "other_left"), F.col("size"), F.col("other_size"))
    return outside.join(first, "shingle").where((F.col("component") != F.col("other_component")) & fits) \
        .select(F.col("other_node").alias("a"), F.col("node").alias("b"))


def _components(postings: DataFrame, sets: DataFrame, similarity: _Similarity) -> DataFrame:
    """``node, component`` of the nodes that are similar to another.

    ``postings`` has ``key, node, size``: the sets under each key and their numbers of shingles.
    """
    counts = postings.groupBy("key").agg(F.count(F.lit(1)).alias("sharing")).where("sharing > 1")
    shared = postings.join(counts, "key").checkpoint()
    crowded = F.col("sharing") > CROWD

    groups = shared.where(~crowded).groupBy("key").agg(F.collect_list(F.struct("node", "size")).alias("members"))
    pairs = groups.select(F.inline(F.flatten(F.transform("members", lambda a: F.transform(
        F.filter("members", lambda b: (b["node"] > a["node"]) & similarity.reached(
            F.least(a["size"], b["size"]), a["size"], b["size"])),
        lambda b: F.struct(a["node"].alias("a"), b["node"].alias("b")))))))

    popular = shared.groupBy("node").agg(F.sum("sharing").alias("popularity"))
    crowd = shared.where(crowded).join(popular, "node")
    hubs = crowd.groupBy("key").agg(F.max(F.struct("popularity", "node", "size")).alias("hub")).checkpoint()
    meets = crowd.join(hubs, "key").select(F.col("hub.node").alias("a"), F.col("node").alias("b"),
                                           F.col("hub.size").alias("a_size"), F.col("size").alias("b_size"))
    pairs = pairs.unionByName(meets.where((F.col("a") != F.col("b")) & similarity.reached(
        F.least("a_size", "b_size"), F.col("a_size"), F.col("b_size"))).select("a", "b"))
    found = connected_components(_similar(pairs, sets, similarity), "a", "b")
    if hubs.isEmpty():
        return found

    named = shared.where(crowded).select("key", "node").join(found, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    hub = hubs.select("key", F.col("hub.node").alias("node")).join(found, "node", "left") \
        .select("key", F.coalesce("component", "node").alias("hub_component"))
    apart = named.join(hub, "key").withColumn("outside", F.col("component") != F.col("hub_component")).checkpoint()
    mixed = apart.groupBy("key").agg(F.max("outside").alias("mixed")).where("mixed").drop("mixed")
    members = apart.join(mixed, "key").groupBy("node", "component").agg(F.max("outside").alias("outside")).checkpoint()
    links = _similar(_by_rare_shingles(members, sets, similarity), sets, similarity)
    return connected_components(links.unionByName(found.toDF("a", "b")), "a", "b")


def near_duplicate_sets(docs: DataFrame, min_similarity: float = 0.85, words: int = 3) -> DataFrame:
    """Every row's ``doc_id, n_shingles, component_id`` and whether it is ``kept``.

    Documents link when the Jaccard similarity of their distinct word shingles
    is ``min_similarity`` or more; ``component_id`` is the smallest ``doc_id`` reachable
    over links, and its document is kept. Null texts and texts without words have
    no shingles and link with nothing. Rows without a ``doc_id`` link like others but name
    no component: alone they have a null one and are kept. Repeated rows have the
    same result. Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    similarity = _Similarity(min_similarity)
    # Smaller sets are similar to no other than their equals.
    least = -(-similarity.top // max(similarity.bottom - similarity.top, 1))
    path = run_dir(spark, "circulant_minhash")
    _signed_documents(docs, words, least).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    distinct = rows.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id")).checkpoint()
    firsts = distinct.select(F.col("node").alias("row"))
    postings = rows.select("row", "n_shingles", "bands").join(firsts, "row", "left_semi") \
        .select(F.explode("bands").alias("key"), F.col("row").alias("node"), F.col("n_shingles").alias("size"))
    found = _components(postings, rows.select(F.col("row").alias("node"), "shingles"), similarity)

    named = distinct.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = named.join(smallest, "component").select("set_key", "component_id")
    out = join_lookup(rows.select("doc_id", "n_shingles", "set_key"), by_set, ["set_key"])
    own = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", own.alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
