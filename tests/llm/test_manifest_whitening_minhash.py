"""The dataset manifest, embedding whitening and MinHash near-duplicates against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import circulant_minhash, merkle, queries, whitening

WORDS = [a + b for a in "ka le mi no pu ra si to vu we".split() for b in "ban dor fel gim lus mer tan".split()]


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------- manifest

def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        levels.append(nodes)
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        start = place // 16 * 16
        out.append(("".join(level[start:place]), "".join(level[place + 1:start + 16])))
        place //= 16
    return out


@pytest.fixture(scope="module")
def sources(spark):
    """Made-up rows: a source of more than one block, an only leaf, and nulls in every column."""
    rows = [(i, "large", f"Text {i}", f"Text {i}" if i % 7 else f"text {i}") for i in range(4200)]
    rows += [(i, f"s{i % 18}", "Short", "Short") for i in range(5000, 5060)]
    rows += [(1, "one", "Alone", "Alone"), (2, None, "No source", "no source"), (None, "one", None, None),
             (7, "large", "Text 7", "text 7"), (9001, "one", "", ""), (9001, "one", "Ünï", "ünï")]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, text string, later string").repartition(5)


def test_manifest_equals_a_plain_tree(sources):
    rows, table = sources
    columns = ["doc_id", "source", "text"]

    def leaf(*values) -> str:
        return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    groups: dict = {}
    for i, source, text, later in rows:
        groups.setdefault(source, []).append(
            ((i is not None, i or 0), leaf(i, source, text), leaf(i, source, later), i))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([m[1] for m in sorted(groups[s], key=lambda m: m[:3])]) for s in order}
    top = _levels([trees[s][-1][0] for s in order])
    expected = []
    for k, s in enumerate(order):
        for place, (_, own, later, i) in enumerate(sorted(groups[s], key=lambda m: m[:3])):
            path = _siblings(trees[s], place) + _siblings(top, k)
            node = later
            for before, after in path:
                node = _digest(before, node, after)
            expected.append((i, own, trees[s][-1][0], top[-1][0], path, node))
    found = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["path"]], r["version_root"])
             for r in merkle.dataset_manifest(table, columns, revised={"text": "later"}).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert 600 < sum(r[5] != r[3] for r in found) < 610

    shown = queries.manifest_digests(merkle.dataset_manifest(table, columns, revised={"text": "later"})) \
        .where("doc_id = 1 AND leaf = subroot OR doc_id = 4100").collect()
    by_id = {e[0]: e for e in expected}
    for r in shown:
        assert r["proof_sha256"] == _digest(*[x for level in by_id[r["doc_id"]][4] for x in level])
        assert r["verified"] == (r["folded_root"] == r["root"])


def test_manifest_of_few_rows(spark, sources):
    table = sources[1]
    assert merkle.dataset_manifest(table.where("false"), ["text"]).count() == 0
    only = merkle.dataset_manifest(table.where("source = 'one' AND doc_id = 1"), ["text"]).first()
    assert only["leaf"] == only["subroot"] == only["root"] == only["version_root"] and only["path"] == []


# ---------------------------------------------------------------- whitening

@pytest.mark.parametrize("high", [2, 100, 1 << 20, 1 << 45])
def test_cross_products_are_exact(high):
    x = np.random.default_rng(high).integers(0, high, (333, 5))
    x[:, 2] = 0
    assert (whitening.cross_products(x).astype(object) == x.astype(object).T @ x.astype(object)).all()


def test_whitening(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6))).round(3)
    good[5], good[6], good[:, 4] = good[7], 1e3, 0.25
    nan, infinite = [float("nan"), *good[0][1:].tolist()], [*good[0][1:].tolist(), float("-inf")]
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    odd = [(900, None), (901, nan), (902, infinite), (903, [None, *good[0][1:].tolist()]), (904, []), (905, [1.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3) \
        .write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.embedding_components(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(good * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    variance, vectors = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    order = np.argsort(-variance)[:5]                 # one dimension is constant
    white = (x - sums / n) @ vectors[:, order] / np.sqrt(variance[order])
    assert len(found) == 700 * 5 and (found["n"] == n).all()
    exact = [sum(int(v) ** 2 for v in row) for row in n * x - sums]
    assert found["deviation"].tolist() == [d for d in exact for _ in range(5)]
    assert np.abs(np.abs(found["whitened"].to_numpy().reshape(-1, 5)) - np.abs(white)).max() < 1e-6
    assert np.allclose(found["explained"][:5], variance[order] / variance.sum(), rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-6


def test_whitening_without_variance(spark, tmp_path):
    for name, rows in (("none", []), ("one", [(1, [0.5, 2.0])]), ("same", [(1, [0.5]), (2, [0.5])])):
        folder = tmp_path / name
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(folder / "embeddings.parquet"))
        assert queries.embedding_components(spark, str(folder)).collect() == []


# ---------------------------------------------------------------- near-duplicates by MinHash

def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1))))


def _families() -> list[tuple[int | None, str | None]]:
    """Made-up texts: crowds around a text and without one, copies, short and empty texts, and a long one."""
    rng = random.Random(5)

    def changed(words: list[str], times: int) -> str:
        words = list(words)
        for _ in range(times):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
        return " ".join(words)

    texts: list[str | None] = []
    for size, members in ((60, 70), (150, 60)):
        base = rng.choices(WORDS, k=size)
        texts += [changed(base, k % 7) for k in range(members)]
        # Twins far from the middle of the crowd: only each other's neighbours.
        far = changed(base, size // 6).split()
        texts += [" ".join(far), " ".join([*far[:-1], "end"])]
    texts += [changed(rng.choices(WORDS, k=40), 0) for _ in range(30)]
    long = rng.choices(WORDS, k=30_000)
    texts += [" ".join(long), changed(long, 300).upper(), "Two words", "two  WORDS", "one", None, "", " \n\t ",
              "À à b", "à À b", texts[0], texts[0]]
    return [*enumerate(texts, 10), (None, texts[0]), (None, "without an id"), (10, texts[0])]


def test_minhash_components_equal_brute_force(spark):
    rows = _families()
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string") \
        .repartition(4)
    sets = list({_shingles(t) for _, t in rows if _shingles(t)})
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if 100 * common >= 85 * (len(a) + len(sets[j]) - common) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    place = {s: g for s, g in zip(sets, group)}
    least: dict = {}
    for i, t in rows:
        if _shingles(t) and i is not None:
            g = place[_shingles(t)]
            least[g] = min(least.get(g, math.inf), i)
    expected = []
    for i, t in rows:
        s = _shingles(t)
        component = least.get(place[s]) if s else i
        expected.append((i, len(s), component, i == component))
    found = [tuple(r) for r in circulant_minhash.near_duplicate_sets(table).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert circulant_minhash.near_duplicate_sets(table.where("false")).count() == 0


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    b = np.concatenate([a[:800], rng.integers(0, 1 << 63, 200, dtype=np.uint64)])
    signed = circulant_minhash.signatures([np.unique(a), np.unique(b)], 4000)
    assert abs((signed[0] == signed[1]).mean() - 800 / 1200) < 0.04
