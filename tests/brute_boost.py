"""A slow, obviously-correct boosting implementation used only by the tests.

It fits one group at a time with plain loops over nodes, features and
thresholds, following the same rules as the vectorised trainer.
"""

from __future__ import annotations

import math

import numpy as np


def _gain(gt, ht, gl, hl, lam, min_child):
    gr, hr = gt - gl, ht - hl
    if hl < min_child or hr < min_child:
        return -math.inf
    return round(0.5 * (gl * gl / (hl + lam) + gr * gr / (hr + lam) - gt * gt / (ht + lam)), 9)


def fit_one(x, y, w, base_prob, rounds=100, eta=0.3, max_depth=6, lam=1.0, min_child=1.0):
    n, nf = x.shape
    margin = np.full(n, math.log(base_prob / (1 - base_prob)))
    trees = []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        g, h = w * (p - y), w * p * (1 - p)
        nodes = [None]
        frontier = [(0, np.arange(n), 0)]
        while frontier:
            nxt = []
            for node, idx, depth in frontier:
                gt, ht = g[idx].sum(), h[idx].sum()
                best = (-math.inf, None)
                if depth < max_depth:
                    for f in range(nf):
                        v = x[idx, f]
                        miss = np.isnan(v)
                        gm, hm = g[idx][miss].sum(), h[idx][miss].sum()
                        vals = np.unique(v[~miss])
                        if miss.any() and (~miss).any():
                            cg = _gain(gt, ht, gm, hm, lam, min_child)
                            if cg > best[0] or (cg == best[0] and best[1] is not None and (-f, -vals[0]) > best[1][:2]):
                                best = (cg, (-f, -vals[0], f, vals[0], True))
                        for a, b in zip(vals[:-1], vals[1:]):
                            mid = a + (b - a) * 0.5
                            thr = b if mid <= a else mid
                            left = (~miss) & (v < thr)
                            gl, hl = g[idx][left].sum(), h[idx][left].sum()
                            gr_ = _gain(gt, ht, gl, hl, lam, min_child)
                            gl_ = _gain(gt, ht, gl + gm, hl + hm, lam, min_child)
                            cg, ml = (gl_, True) if gl_ >= gr_ else (gr_, False)
                            if cg > best[0] or (cg == best[0] and best[1] is not None and (-f, -thr) > best[1][:2]):
                                best = (cg, (-f, -thr, f, thr, ml))
                if best[0] > 0:
                    _, _, f, thr, ml = best[1]
                    v = x[idx, f]
                    go_left = np.where(np.isnan(v), ml, v < thr)
                    li = len(nodes)
                    nodes += [None, None]
                    nodes[node] = (f, thr, li, li + 1, ml, None)
                    nxt += [(li, idx[go_left], depth + 1), (li + 1, idx[~go_left], depth + 1)]
                else:
                    val = -eta * gt / (ht + lam)
                    nodes[node] = (-1, None, None, None, None, val)
                    margin[idx] += val
            frontier = nxt
        trees.append(nodes)
    return trees
