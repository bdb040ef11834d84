"""Brute-force implementations that the tests check results against."""

from __future__ import annotations

import numpy as np


def dbscan_brute(ids, X, eps, min_points):
    """Exact DBSCAN with the library's conventions: clusters numbered by smallest
    core id, border points to the lowest neighbouring cluster, noise -1."""
    ids = np.asarray(ids)
    X = np.asarray(X, dtype=float)
    n = len(ids)
    nbrs = []
    for s in range(0, n, 2048):
        block = X[s:s + 2048]
        d2 = ((block[:, None, :] - X[None, :, :]) ** 2).sum(-1)
        for row in d2:
            nbrs.append(np.nonzero(row <= eps * eps)[0])
    core = np.array([len(nb) >= min_points for nb in nbrs])
    parent = np.arange(n)

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for i in np.nonzero(core)[0]:
        for j in nbrs[i]:
            if core[j]:
                ri, rj = find(i), find(j)
                if ri != rj:
                    parent[max(ri, rj)] = min(ri, rj)
    roots = {}
    for i in np.nonzero(core)[0]:
        r = find(i)
        roots[r] = min(roots.get(r, ids[i]), ids[i])
    order = sorted(set(roots.values()))
    number = {root: order.index(m) for root, m in roots.items()}
    labels = np.full(n, -1)
    for i in np.nonzero(core)[0]:
        labels[i] = number[find(i)]
    for i in np.nonzero(~core)[0]:
        cl = [labels[j] for j in nbrs[i] if core[j]]
        if cl:
            labels[i] = min(cl)
    return dict(zip(ids.tolist(), zip(labels.tolist(), core.tolist())))
