"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors become fixed-point integers, so their covariance can be known exactly. Each
dimension is cut into bit planes, 64 rows to a word. The number of common ones of
two planes, weighted by their place values, adds up to the cross-product of two
dimensions without a single multiplication of entries. Tasks return only these
sums, whose number depends on the dimensions and not on the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fixed-point entries beyond this are moved to it; every sum then fits into 38 digits.
LARGEST = 1 << 44
#: Components with a smaller share of the largest variance are noise of the arithmetic.
_LEAST_SHARE = 1e-11
#: Rows whose bit planes are held at once.
_ROWS = 1 << 13


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` without rows whose vector is null or holds a null, NaN or infinite entry.

    Vectors of another length than most (the longest among ties) are left out too.
    """
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = vectors.where(F.col(column).isNotNull() & finite)
    lengths = usable.groupBy(F.size(column).alias("length")).count()
    common = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return usable.where(F.size(column) == common) if common else usable.where("false")


def fixed_point(entries: np.ndarray, scale: int, offset: int) -> np.ndarray:
    """``floor(scale * entry) + offset`` as integers."""
    scaled = np.floor(entries.astype(np.float64) * scale)
    return np.clip(scaled, -float(LARGEST), float(LARGEST)).astype(np.int64) + offset


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums over rows of ``x[:, i] * x[:, j]`` for non-negative ``x``, by counting common bits."""
    rows, dims = x.shape
    padded = np.zeros((dims, -(-rows // 64) * 64), np.int64)
    padded[:, :rows] = x.T
    planes, owner, place = [], [], []
    for d in range(dims):
        for bit in range(int(padded[d].max()).bit_length()):
            planes.append(np.packbits((padded[d] >> bit & 1).astype(np.uint8)).view(np.uint64))
            owner.append(d)
            place.append(bit)
    # Python's integers where a sum may outgrow 64 bits.
    exact = np.int64 if 2 * max(place, default=0) + 2 + rows.bit_length() < 63 else object
    weights = np.array([1 << p for p in place], exact)
    out = np.zeros((dims, dims), exact)
    if not planes:
        return out
    words, owner = np.array(planes), np.array(owner)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    for p in range(len(words)):
        common = np.bitwise_count(words[p] & words[first[np.searchsorted(owner[first], owner[p])]:]).sum(1, dtype=np.int64)
        at = len(words) - len(common)
        starts = first[first >= at]
        sums = np.add.reduceat(common.astype(exact) * weights[at:], starts - at)
        out[owner[p], owner[starts]] += sums * weights[p]
    return np.triu(out) + np.triu(out, 1).T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, column: str, sums: Callable, kind: str) -> pd.DataFrame:
    """``i, j, value``: the entries of the matrices that ``sums`` makes of parts of the rows, added up."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            rows = _matrix(batch.column(0))
            for start in range(0, len(rows), _ROWS):
                found = sums(rows[start:start + _ROWS])
                total = found if total is None else total + found
        if total is not None:
            i, j = np.nonzero(np.triu(np.ones(total.shape, bool)))
            values = total[i, j].tolist()
            if kind != "double":
                values = [Decimal(v) for v in values]
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array(values, pa.float64() if kind == "double" else pa.decimal128(38, 0))], ["i", "j", "value"])

    return vectors.select(column).mapInArrow(partial, f"i int, j int, value {kind}") \
        .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()


@dataclass
class Whitening:
    """What whitens a vector, and what is known of the list it was fitted on."""

    #: Rows of the list, and per dimension the sum of their fixed-point entries.
    rows: int
    sums: list[int]
    scale: int
    offset: int
    #: Variances of the components, falling, and the components as columns.
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, entries: np.ndarray) -> np.ndarray:
        """``rows * x - sums`` as exact integers, for fixed-point entries x."""
        x = fixed_point(entries, self.scale, self.offset)
        largest = max(abs(self.rows * int(v) - s) for v, s in zip([*x.min(0), *x.max(0)], [*self.sums] * 2))
        if largest * 4 < 1 << 63:
            # A whole number of means is taken off first, so that no product outgrows 64 bits.
            mean = np.array([s // self.rows for s in self.sums], np.int64)
            rest = np.array([s % self.rows for s in self.sums], np.int64)
            return (x - mean) * self.rows - rest
        return x.astype(object) * self.rows - np.array(self.sums, object)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.rows).astype(np.float64) @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32, scale: int = 64,
                  offset: int = 0) -> Whitening | None:
    """The whitening of all ``vectors``, which must be usable and of one length; None without any.

    Entries become the integers ``floor(scale * entry) + offset``. Their covariance
    (divisor: number of rows) is centred in integers before it is rounded once. At
    most ``components`` are kept, those of the largest variance, and none without any.
    """
    def sums(entries: np.ndarray) -> np.ndarray:
        x = fixed_point(entries, scale, offset)
        low = x.min(0)
        # Smaller numbers have fewer planes; the last column of ones also gives the sums and the number of rows.
        ones = np.ones((len(x), 1), np.int64)
        shifted = cross_products(np.hstack([x - low, ones])).astype(object)
        low = np.array([*low.tolist(), 0], object)
        total = shifted[-1]
        return shifted + np.outer(low, total) + np.outer(total, low) + np.outer(low, low) * len(x)

    found = _summed(vectors, column, sums, "decimal(38,0)")
    if found.empty:
        return None
    dims = int(found["i"].max())
    products = np.zeros((dims + 1, dims + 1), object)
    for i, j, value in found.itertuples(index=False):
        products[i, j] = products[j, i] = int(value)
    n, totals = products[-1, -1], products[-1, :-1]
    scatter = n * products[:-1, :-1] - np.outer(totals, totals)
    covariance = (scatter / (n * n)).astype(np.float64)
    variances, vectors_ = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > _LEAST_SHARE * variances.max()] if variances.max() > 0 else order[:0]
    return Whitening(n, totals.tolist(), scale, offset, variances[order], vectors_[:, order],
                     float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, keys: list[str], column: str = "embedding") -> DataFrame:
    """``keys`` of every row with its ``whitened`` vector and ``deviation``.

    ``deviation`` is the exact squared length of ``rows * x - sums``, a decimal; null
    if it has more than 38 digits.
    """
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            centred = model.centred(_matrix(batch.column(len(keys))))
            largest = int(abs(centred).max())
            exact = centred if largest ** 2 * centred.shape[1] < 1 << 63 else centred.astype(object)
            deviation = [Decimal(v) if v < 10 ** 38 else None for v in (exact * exact).sum(1).tolist()]
            white = pa.array(model.whitened(centred).ravel())
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(model.variances)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, white)],
                [*keys, "deviation", "whitened"])

    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*keys).schema)
    return vectors.select(*keys, column).mapInArrow(
        mapped, f"{declared}, deviation decimal(38,0), whitened array<double>")


def identity_error(white: DataFrame) -> float:
    """How far the covariance of the ``whitened`` vectors is from the identity, at its worst entry."""
    def sums(rows: np.ndarray) -> np.ndarray:
        extended = np.hstack([rows, np.ones((len(rows), 1))])
        return extended.T @ extended

    found = _summed(white, "whitened", sums, "double")
    size = int(found["i"].max()) + 1
    products = np.zeros((size, size))
    products[found["i"], found["j"]] = found["value"]
    # The vectors are centred already: what is left of their means is rounding.
    means = products[:-1, -1] / products[-1, -1]
    covariance = np.triu(products[:-1, :-1] / products[-1, -1] - np.outer(means, means))
    return float(np.abs(covariance - np.eye(size - 1)).max())
