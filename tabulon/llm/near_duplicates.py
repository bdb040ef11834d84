"""Near-duplicate documents by SimHash and an inverted index on fingerprint bytes.

Two fingerprints that differ in at most ``d`` bits agree on at least ``8 - d`` of
their 8 bytes. The index therefore lists every fingerprint under each choice of
``8 - d`` byte positions and their values: whoever shares a posting has reached
the guaranteed number of shared positional bytes, and nobody else needs a look.
Single bytes as keys would put 1 in 256 of all documents in each posting and
make the tally quadratic. What shares a posting is verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.textmap import map_texts
from tabulon.operators.graph import connected_components
from tabulon.session import shared_dir

#: Shingles hashed at once.
_CHUNK = 1 << 16
#: Postings of up to this many fingerprints are verified pair by pair.
_PAIRWISE = 32


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats counted.

    Words are runs without ASCII white space, A-Z in lower case. A bit is set if
    it is set in more than half of the shingles' XXH64 values (seed 42). A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(
            starts[i:i + _CHUNK].tolist(), ends[i:i + _CHUNK].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row of ``docs``."""
    def computed(texts: list) -> dict:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return {"fingerprint": prints.view(np.int64)}

    return map_texts(docs, ["doc_id"], computed, "fingerprint long")


def linked_fingerprints(prints: DataFrame, max_bits: int = 2, position_bytes: int = 1) -> DataFrame:
    """Links ``src, dst`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct longs in ``fingerprint``. The index cuts them into
    positions of ``position_bytes`` bytes (1 or 2) and lists each under every
    choice of all but ``max_bits`` positions; wider positions take fewer rows
    but let more chance matches meet.

    A posting's members differ only in the positions outside its key. Small
    postings are verified pair by pair. In a large one, every member names itself
    and its neighbours one bit away in those positions; members that name the
    same value are at most two bits apart, and any two that are two apart do so.
    That takes rows in proportion to the posting, never its square. With
    ``max_bits`` other than 2 all postings are verified in pairs.
    """
    width = 8 * position_bytes
    masks = []
    for free in combinations(range(64 // width), max_bits):
        free_mask = sum((1 << width) - 1 << width * p for p in free)
        masks.append((~free_mask & (1 << 64) - 1,
                      [1 << width * p + k for p in free for k in range(width)]))
    signed = [m - (1 << 64) if m >> 63 else m for m, _ in masks]
    posted = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("slot", "key"))
    posting = Window.partitionBy("slot", "key")
    shared = posted.withColumn("size", F.count(F.lit(1)).over(posting)).where("size > 1")
    small = F.col("size") <= _PAIRWISE if max_bits == 2 else F.lit(True)

    groups = shared.where(small).groupBy("slot", "key").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members"))
    near = F.flatten(F.transform("members", lambda a: F.transform(
        F.filter("members", lambda b: (b > a) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)),
        lambda b: F.struct(a.alias("src"), b.alias("dst")))))
    links = groups.select(F.inline(near))
    if max_bits == 2:
        flips = F.array(*[F.array(F.lit(0).cast("long"), *[
            F.lit(x - (1 << 64) if x >> 63 else x) for x in bits]) for _, bits in masks])
        named = shared.where(~small).select("fingerprint", "slot", F.explode(
            F.transform(F.element_at(flips, F.col("slot") + 1),
                        lambda x: F.col("fingerprint").bitwiseXOR(x))).alias("centre"))
        least = F.min("fingerprint").over(Window.partitionBy("slot", "centre"))
        links = links.unionByName(named.select(
            least.alias("src"), F.col("fingerprint").alias("dst")).where("src != dst"))
    return links.distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and
    empty texts have fingerprint zero and link like any other. Rows without a
    ``doc_id`` are returned and link, but never name a component unless it has
    no other row, in which case ``component_id`` is null. Other columns are
    ignored.

    Copies collapse to one fingerprint before anything is compared, so a group of
    copies of any size costs no more than a single document.
    """
    shared_dir(docs.sparkSession)
    prints = document_fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = linked_fingerprints(distinct.select("fingerprint"), max_bits)
    groups = connected_components(links)
    grouped = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = grouped.select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first_id")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(smallest, "component").select("fingerprint", "component_id"),
                        "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group left, the one with the smallest id.

    Documents are told apart by id and text together, so unlike texts that share
    an id all stay. A row without a ``doc_id`` stays only if its group has none with one.
    """
    text_key = F.xxhash64("text")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_key.alias("text_key"))
    groups = near_duplicate_groups(docs.select(name.alias("doc_id"), "text"), shingle_words, max_bits)
    first = groups.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("__copies")) \
        .select(F.col("doc_id.doc_id").alias("__id"), F.col("doc_id.text_key").alias("__key"), "__copies").checkpoint()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("__id")) & (text_key == F.col("__key")), "left_semi")
    if not first.where("__copies > 1").isEmpty():
        rank = F.row_number().over(Window.partitionBy("doc_id", text_key).orderBy("text"))
        kept = kept.withColumn("__rank", rank).where("__rank = 1").drop("__rank")
    return kept
