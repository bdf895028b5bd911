"""Ranked search, near duplicates among vectors and clustering against plain Python, on rows made up here."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from courtline.llm import centroids, ranked_search, vector_dedup

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    own = [(i, collections.Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    held = collections.Counter(t for _, c in own for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, asked in wanted.items():
        scores = []
        for i, c in own:
            m = 50 + 50 * c.total() * n_docs // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if c[t])
            if score:
                scores.append((-score, i is None, i or 0))
        out += [(item, k, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("at_once, docs_at_once", [(200_000, 16_384), (10, 40)])
def test_search_finds_the_highest_scores(spark, monkeypatch, at_once, docs_at_once):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "DOCS_AT_ONCE", docs_at_once)
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "The", "THE", "x_y", "a-b", "漢字", "\x7f"]
    text = lambda n: " ".join(vocabulary[min(int(draw.expovariate(0.08)), len(vocabulary) - 1)] for _ in range(n))
    docs = [(i, text(draw.choice([1, 5, 20, 200]))) for i in range(300)]
    docs += [(i, docs[7][1]) for i in range(300, 380)] + [(400, None), (401, ""), (402, " ._"), (None, "w1 w2"), (403, "w3 " * 9000)]
    items = [(k, text(12)) for k in range(8)] + [(20, docs[7][1]), (21, None), (22, "nowhere"), (23, "w1"), (23, "W2"), (None, "w5")]
    found = ranked_search.search(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, term int"), 20)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items, 20)


def test_search_in_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(docs.where("false"), items).count() == 0
    assert ranked_search.search(docs, items.where("false")).count() == 0


def directions():
    """Vectors in tight groups, alone, repeated, scaled, and such as have no direction."""
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 16))
    rows = [c + draw.standard_normal(16) * draw.choice([0.05, 0.2]) * np.linalg.norm(c) / 4 for c in centres for _ in range(25)]
    rows += list(draw.standard_normal((150, 16))) + [rows[0]] * 30 + [3 * rows[40], 1e-200 * rows[41], 1e200 * rows[42]]
    rows = [r.tolist() for r in rows] + [r[:5].tolist() for r in centres[:3]] + [centres[0][:5].tolist()]
    rows += [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    order = draw.permutation(len(rows))
    return [(100 + k, rows[i]) for k, i in enumerate(order)]


@pytest.mark.parametrize("cell", [50_000, 20])
def test_near_duplicate_vectors(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_dedup, "CELL", cell)
    rows = directions()
    units = {}
    for i, v in rows:
        if v and None not in v and np.isfinite(v).all() and any(v):
            x = np.array(v) / max(map(abs, v))
            units[i] = x / np.linalg.norm(x)
    label, links = {i: i for i, _ in rows}, collections.Counter()
    for i, x in units.items():
        for j, y in units.items():
            if i < j and len(x) == len(y) and x @ y >= 0.95:
                links.update((i, j))
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    assert len(links) > 100
    docs = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, key int").repartition(4)
    found = vector_dedup.near_duplicate_vectors(docs)
    assert sorted(map(tuple, found.collect())) == sorted((i, links[i], label[i], label[i] == i) for i, _ in rows)
    assert vector_dedup.near_duplicate_vectors(docs.where("false")).count() == 0


@pytest.mark.parametrize("count", [400, 9, 0])
def test_clusters(spark, count):
    draw = np.random.default_rng(4)
    x = draw.standard_normal((count, 8)).round(1) + draw.integers(0, 3, (count, 1))
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(900, None), (901, [1.0] * 7), (902, [math.nan] * 8), (903, [None] * 8)]
    whole = np.floor(x * 64).astype(int)
    order = sorted(range(count), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    now = whole[order]
    for turn in range(7 if count else 0):
        far = np.square(whole[:, None, :] - now[None]).sum(axis=2)
        own = far.argmin(axis=1)
        if turn < 6:
            now = np.array([whole[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else now[c] for c in range(len(now))])
    want = [(i, int(own[i]), int(far[i].min())) for i in range(count)]
    docs = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    found, at = centroids.cluster_vectors(docs, rounds=6, width=8)
    assert sorted(map(tuple, found.collect())) == want
    assert at.tolist() == (now.tolist() if count else [])
