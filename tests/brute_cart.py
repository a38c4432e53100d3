"""A plain-Python CART grower written from the semantics, used only to check the Spark fits.

Rows are (row_key, features, label); weights count bootstrap repeats. Gains are
exact fractions. Feature draws and bootstrap draws use the same keyed md5 hash
as the library, computed with hashlib.
"""

from __future__ import annotations

import hashlib
import math
import struct
from fractions import Fraction


def keyed_hash(*parts) -> int:
    return int(hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:15], 16)


def as_float32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def uniform_edges(rows, n_bins=32):
    width = len(rows[0][1])
    edges = []
    for f in range(width):
        vals = [as_float32(r[1][f]) for r in rows]
        m, r = min(vals), max(vals) - min(vals)
        r = 0.001 if r < 1e-12 else r
        edges.append([m + r / float(n_bins) * (b + 1) for b in range(n_bins)])
    return edges


def bin_of(v, edges_f):
    return min(sum(1 for e in edges_f if e < v), len(edges_f) - 1)


def bootstrap(rows, n_trees, seed):
    """Per tree, {row_key: weight} for exactly N draws with replacement."""
    order = sorted(rows, key=lambda r: (keyed_hash("index", seed, r[0]), r[0]))
    n = len(order)
    out = []
    for t in range(n_trees):
        w = {}
        for j in range(n):
            key = order[keyed_hash("boot", seed, t, j) % n][0]
            w[key] = w.get(key, 0) + 1
        out.append(w)
    return out


def allowed(n_features, k, seed, tree_id, node_id):
    if k >= n_features:
        return list(range(n_features))
    drawn = sorted(range(n_features), key=lambda f: (keyed_hash("feat", seed, tree_id, node_id, f), f))[: max(k, 1)]
    return sorted(drawn)


def grow(rows, weights, max_depth, min_leaf, method="exact", edges=None, k=None, seed=42, tree_id=0):
    """Node table rows (tree_id, node_id, depth, feature, threshold, left, right, label, gini, sample_count)."""
    width = len(rows[0][1])
    k = width if k is None else k
    vals = {r[0]: [as_float32(v) for v in r[1]] for r in rows}
    labels = {r[0]: r[2] for r in rows}
    out = []
    frontier = [(0, [r[0] for r in rows if weights.get(r[0], 0) > 0])]
    next_id, depth = 1, 0
    while frontier:
        nxt = []
        for node_id, keys in frontier:
            counts = {}
            for key in keys:
                counts[labels[key]] = counts.get(labels[key], 0) + weights[key]
            n = sum(counts.values())
            s2 = sum(c * c for c in counts.values())
            label = min(counts, key=lambda lab: (-counts[lab], lab))
            gini = 1.0 - s2 / (n * n)
            best = None
            if not (len(counts) == 1 or n < 2 * min_leaf or depth >= max_depth):
                for f in allowed(width, k, seed, tree_id, node_id):
                    if method == "exact":
                        distinct = sorted({vals[key][f] for key in keys})
                        cands = [((a + b) / 2.0, (a + b) / 2.0, a) for a, b in zip(distinct, distinct[1:])]
                        side = lambda key, c: vals[key][f] <= c[2]
                    else:
                        cands = [(b, edges[f][b], b) for b in range(len(edges[f]))]
                        side = lambda key, c: bin_of(vals[key][f], edges[f]) <= c[2]
                    for order_key, threshold, at in cands:
                        left, right = {}, {}
                        for key in keys:
                            d = left if side(key, (order_key, threshold, at)) else right
                            d[labels[key]] = d.get(labels[key], 0) + weights[key]
                        nl, nr = sum(left.values()), sum(right.values())
                        if nl < min_leaf or nr < min_leaf:
                            continue
                        g = lambda d, m: 1 - Fraction(sum(c * c for c in d.values()), m * m)
                        gain = g(counts, n) - Fraction(nl, n) * g(left, nl) - Fraction(nr, n) * g(right, nr)
                        rank = (gain, -f, -order_key)
                        if best is None or rank > best[0]:
                            best = (rank, f, threshold, at, side)
            if best is None:
                out.append((tree_id, node_id, depth, -1, 0.0, -1, -1, label, gini, n))
                continue
            _, f, threshold, at, side = best
            lid, rid = next_id, next_id + 1
            next_id += 2
            out.append((tree_id, node_id, depth, f, threshold, lid, rid, label, gini, n))
            nxt.append((lid, [key for key in keys if side(key, (None, threshold, at))]))
            nxt.append((rid, [key for key in keys if not side(key, (None, threshold, at))]))
        frontier = nxt
        depth += 1
    return sorted(out)


def sqrt_k(width):
    return max(1, int(math.floor(math.sqrt(width))))
