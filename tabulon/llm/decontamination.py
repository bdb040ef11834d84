"""Find benchmark items inside documents.

An item and a stretch of a document as long as it are compared by their word
shingles, weighted by how often they occur. A copy as similar as asked lacks only
few of the item's shingles. An index of the item's rarest shingles, one more than
a copy can lack, therefore leads to every copy, wherever its changes stand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.textmap import map_texts
from tabulon.llm.wordhash import hash_words, mix, shingle_hashes

#: Items are looked for in groups of about this many, each in one pass over the documents.
ITEMS_AT_ONCE = 4000
_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("start_word", pa.int64()),
                             ("similarity", pa.float64())]))


def shingle_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sequences of word hashes."""
    values, at = np.unique(np.concatenate([shingle_hashes(a), shingle_hashes(b)]), return_inverse=True)
    n = max(len(a) - 4, 1)
    x, y = np.bincount(at[:n], minlength=len(values)), np.bincount(at[n:], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """The items of one group, by their rarest shingles."""

    def __init__(self, items: list[tuple], min_similarity: float, min_words: int = 1):
        """``items``: pairs of id and text; those of fewer than ``min_words`` words are left out."""
        self.min_similarity = min_similarity
        words, edges = hash_words([text for _, text in items])
        runs = [words[a:b] for a, b in zip(edges, edges[1:])]
        self.items = [(i, run) for (i, _), run in zip(items, runs) if len(run) >= max(min_words, 1)]
        self.shingles = [shingle_hashes(run) for _, run in self.items]
        #: For each length of shingle, the indexed ones in order and the item of each.
        self.tables = {}
        sizes = np.array([min(len(run), 5) for _, run in self.items])
        for size in np.unique(sizes).tolist():
            members = np.flatnonzero(sizes == size)
            values, uses = np.unique(np.concatenate([np.unique(self.shingles[m]) for m in members]),
                                     return_counts=True)
            keys, owners = [], []
            for m in members:
                own = self.shingles[m]
                lacking = math.floor((1 - min_similarity) * len(own) + 1e-9)
                rarest = np.argsort(uses[np.searchsorted(values, own)], kind="stable")[:lacking + 1]
                keys.append(np.unique(own[rarest]))
                owners.append(np.full(len(keys[-1]), m))
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(keys, kind="stable")
            self.tables[size] = keys[order], owners[order]

    def find(self, texts: list) -> list[list[dict]]:
        """For each text, the items it holds, each at its most similar place."""
        words, edges = hash_words(texts)
        found: list[list[dict]] = [[] for _ in texts]
        for size, (keys, owners) in self.tables.items():
            if len(words) < size:
                continue
            seen = shingle_hashes(words, size)
            low = np.searchsorted(keys, seen)
            at = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == seen)
            doc = np.searchsorted(edges, at, "right") - 1
            inside = at + size <= edges[doc + 1]
            at, doc = at[inside], doc[inside]
            low, high = low[at], np.searchsorted(keys, seen[at], "right")
            pairs = {(d, m) for d, a, b in zip(doc.tolist(), low.tolist(), high.tolist())
                     for m in owners[a:b].tolist()}
            for d, m in sorted(pairs):
                start, end = int(edges[d]), int(edges[d + 1])
                place = self._best_place(words[start:end], seen[start:end - size + 1], m)
                if place:
                    found[d].append({"item_id": self.items[m][0], "start_word": place[0], "similarity": place[1]})
        return found

    def _best_place(self, words: np.ndarray, seen: np.ndarray, m: int) -> tuple[int, float] | None:
        """Where item ``m`` is in a document most similarly, and how much; None if nowhere enough.

        The best stretch can begin with one of the item's shingles: moving its
        start up to the first of them loses none.
        """
        run, own = self.items[m][1], self.shingles[m]
        shared = np.isin(seen, own)
        counts = np.concatenate([[0], np.cumsum(shared)])
        starts = np.flatnonzero(shared)
        held = counts[np.minimum(starts + len(own), len(seen))] - counts[starts]
        enough = held >= self.min_similarity * len(own) - 1e-9
        starts, held = starts[enough], held[enough]
        # Stretches of the same shingles, of which repetitive texts have many, are equally similar.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(seen))])
        content = sums[np.minimum(starts + len(own), len(seen))] - sums[starts]
        differing = np.sort(np.unique(content, return_index=True)[1])
        starts, held = starts[differing], held[differing]
        best = None
        for s in starts[np.argsort(-held, kind="stable")].tolist():
            alike = shingle_similarity(words[s:s + len(run)], run)
            if alike >= self.min_similarity and (best is None or alike > best[1]):
                best = s, alike
                if alike == 1:
                    break
        return best


def _few_at_a_time(texts: list, chars: int = 300_000) -> Iterator[list]:
    """Parts of ``texts`` whose words fit into the processor's cache."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8,
                      items_at_once: int = ITEMS_AT_ONCE, min_words: int = 1) -> DataFrame:
    """``doc_id, item_id, start_word, similarity`` for every item found in a document.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other
    columns are ignored. Null and empty texts match nothing. Items of few words
    have too few shingles to lack one and must occur exactly; those of fewer than
    ``min_words`` are not looked for. Items are handed to the tasks in groups of bounded
    size, so a benchmark of any length takes more passes, not more memory.
    Repeated rows on either side give repeated matches.
    """
    groups = max(1, -(-benchmark.count() // items_at_once))
    out = None
    for g in range(groups):
        picked = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == g)
        index = ItemIndex([(r["item_id"], r["text"]) for r in picked.select("item_id", "text").collect()],
                          min_similarity, min_words)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        found = map_texts(
            docs, ["doc_id"], lambda texts, s=shared: {"found": pa.array(
                [f for part in _few_at_a_time(texts) for f in s.value.find(part)],
                _FOUND)},
            "found array<struct<item_id:bigint,start_word:bigint,similarity:double>>")
        found = found.where(F.size("found") > 0).select("doc_id", F.inline("found"))
        out = found if out is None else out.unionByName(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8,
                      min_words: int = 5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, chosen by their text, whatever their id.

    Items of fewer than ``min_words`` words, such as a bare "Yes", stand in many
    documents that never saw the benchmark, and drop none. Documents without a text stay.
    """
    keyed = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = benchmark_matches(keyed, benchmark, min_similarity, min_words=min_words) \
        .select(F.col("doc_id").alias("__key")).distinct()
    return docs.join(found, F.xxhash64("text") == F.col("__key"), "left_anti")
