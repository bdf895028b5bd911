"""Explanations against all orders of showing features, and records against the merged table."""

import itertools
import math

import pytest

from courtline import jobs
from courtline.config import FEATURES, MODEL_SCHEMA
from courtline.plans import audit
from courtline.plans.predict import score_latest_with_saved


def leaf_sum(trees, values):
    """Sum of the leaves that a row reaches; nodes index the canonical features."""
    total = 0.0
    for tree in trees:
        node = tree["nodes"][0]
        while node.feature != -1:
            v = values.get(node.feature)
            left = node.missing_left if v is None else v < node.threshold
            node = tree["nodes"][node.left if left else node.right]
        total += node.value
    return total


def average_gains(trees, values):
    """Shapley values from every set of features that the trees read."""
    used = sorted({n.feature for t in trees for n in t["nodes"]} - {-1, -2})
    out = dict.fromkeys(range(len(FEATURES)), 0.0)
    score = {s: leaf_sum(trees, {f: values[f] for f in s}) for k in range(len(used) + 1) for s in itertools.combinations(used, k)}
    for shown, before in score.items():
        for f in set(used) - set(shown):
            share = math.factorial(len(shown)) * math.factorial(len(used) - len(shown) - 1) / math.factorial(len(used))
            out[f] += share * (score[tuple(sorted((*shown, f)))] - before)
    return out


def explained(spark, matches, models):
    got = {}
    for r in audit.explain_forecasts(matches, models).collect():
        got.setdefault(r.model_id, {})[r.feature] = r
    return got


def test_explanations_of_stored_forecasts(spark, small):
    matches, models = jobs.read_matches(spark, small), jobs.read_saved_models(spark, small)
    got = explained(spark, matches, models)
    scored = score_latest_with_saved(matches, models).collect()
    assert set(got) == {r.model_id for r in scored} and any(r["_trees"] for r in scored)
    for r in scored:
        rows, values = got[r.model_id], {i: r[c] for i, c in enumerate(FEATURES)}
        trees = [] if r.model_kind == "constant" else r["_trees"]
        # Sums of trees have sums of Shapley values, so each tree's few features are enough.
        want = [sum(part) for part in zip(*[average_gains([t], values).values() for t in trees])] or [0.0] * len(FEATURES)
        assert [rows[c].contribution for c in FEATURES] == pytest.approx(want, abs=2e-9)
        assert [rows[c].value for c in FEATURES] == [None if v is None else float(v) for v in values.values()]
        hidden = leaf_sum(trees, {})
        if trees and 0 < r.base_prob < 1:
            assert math.log(rows["age_1"].baseline_prob / (1 - rows["age_1"].baseline_prob)) == pytest.approx(
                math.log(r.base_prob / (1 - r.base_prob)) + hidden, abs=1e-6)
        else:
            assert rows["age_1"].baseline_prob == r.base_prob


def test_a_feature_read_twice_on_a_path(spark, small):
    matches = jobs.read_matches(spark, small)
    known = matches.where("surface = 'Clay' and winner_name < loser_name and winner_age > 15 and w_ace is not null").first()
    leaf, split = (lambda v: (-1, None, None, None, None, v)), (lambda f, t, a, b, m: (f, t, a, b, m, None))
    age, aces, again = FEATURES.index("age_1"), FEATURES.index("aces_1"), FEATURES.index("age_1")
    tree = [split(age, 10.0, 1, 2, True), leaf(1.0), split(aces, -1.0, 3, 4, True), leaf(-2.0),
            split(again, 200.0, 5, 6, False), leaf(4.0), leaf(8.0)]
    model = spark.createDataFrame([{
        "model_id": 1, "player_1": known.winner_name.lower(), "player_2": known.loser_name.lower(), "surface": "clay",
        "profile": "full", "model_kind": "boosted", "feature_cols": list(FEATURES), "n_rows": 9, "pos_weight": 1.0,
        "base_prob": 0.5, "trees": [tree, tree[:1] + [leaf(3.0), leaf(5.0)]]}], MODEL_SCHEMA)
    row = score_latest_with_saved(matches, model).first()
    want = average_gains(row["_trees"], {i: row[c] for i, c in enumerate(FEATURES)})
    got = explained(spark, matches, model)[1]
    assert [got[c].contribution for c in FEATURES] == pytest.approx(list(want.values()), abs=2e-9) and any(want.values())


def test_equal_samples_have_no_distance(spark):
    rows = [("a", v, new) for v in (1.0, 2.0, 2.0, None) for new in (False, True, True)]
    rows += [("b", 1.0, False), ("b", 2.0, True), ("c", None, True), ("c", 3.0, False)]
    found = audit.largest_distance(spark.createDataFrame(rows, "k string, value double, is_new boolean"), ["k"])
    assert sorted(map(tuple, found.collect())) == [("a", 4, 8, 1, 2, 0.0), ("b", 1, 1, 0, 0, 1.0), ("c", 1, 1, 0, 1, None)]
