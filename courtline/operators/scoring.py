"""Scoring feature rows with stored models, entirely as Spark expressions.

A model's trees are walked by higher-order functions (``aggregate`` over the
trees, and over a bounded number of steps per tree), so scoring stays in the
JVM with no Python worker and no data collected.

Before rows are scored, each model is rewritten once (on the model table, one
row per model) so that tree nodes index the canonical feature order: stored
models may list their features in any order, and a node's ``feature`` points
into that model's own ``feature_cols``. A name that is not one of the sixteen
features reads as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.config import FEATURES


def canonical_trees(feature_cols: Column, trees: Column) -> Column:
    """Trees whose nodes index the canonical feature array (-1 stays a leaf, unknown names -> -2)."""
    canon = F.array(*[F.lit(c) for c in FEATURES])
    perm = F.transform(feature_cols, lambda c: (F.array_position(canon, c) - 1).cast("int"))

    def node(n):
        idx = F.when(n["feature"] < 0, F.lit(-1)).otherwise(
            F.coalesce(F.get(perm, n["feature"]), F.lit(-2)))
        return F.struct(idx.cast("int").alias("feature"), n["threshold"].alias("threshold"),
                        n["left"].alias("left"), n["right"].alias("right"),
                        n["missing_left"].alias("missing_left"), n["value"].alias("value"))

    return F.transform(trees, lambda t: F.transform(t, node))


def tree_depth(tree: Column) -> Column:
    """Steps from the root to the deepest leaf.

    Goes down level by level; a tree of n nodes has at most ``(n - 1) / 2``
    levels below its root.
    """
    def below(state, _):
        inner = F.filter(state["level"], lambda i: F.get(tree, i)["feature"] != -1)
        level = F.flatten(F.transform(inner, lambda i: F.array(F.get(tree, i)["left"], F.get(tree, i)["right"])))
        return F.struct(level.alias("level"), (state["depth"] + (F.size(level) > 0).cast("int")).alias("depth"))

    levels = F.sequence(F.lit(1), F.greatest(F.lit(1), F.floor((F.size(tree) - 1) / 2).cast("int")))
    start = F.struct(F.array(F.lit(0)).alias("level"), F.lit(0).alias("depth"))
    # Most trees of small groups are a single leaf.
    return F.when(F.size(tree) == 1, 0).otherwise(F.aggregate(levels, start, below, lambda state: state["depth"]))


def prepare_models(models: DataFrame) -> DataFrame:
    """Add ``_trees``: each tree's depth and its nodes, re-indexed to the canonical feature order."""
    return models.withColumn("_trees", F.transform(
        canonical_trees(F.col("feature_cols"), F.col("trees")),
        lambda t: F.struct(tree_depth(t).alias("depth"), t.alias("nodes"))))


def _leaf_value(tree: Column, feats: Column) -> Column:
    """Value of the leaf a row reaches in one tree; a leaf maps to itself, so extra steps are harmless."""
    nodes = tree["nodes"]
    steps = F.sequence(F.lit(1), F.greatest(F.lit(1), tree["depth"]))

    def step(node, _):
        nd = F.get(nodes, node)
        v = F.get(feats, nd["feature"])
        nxt = F.when(v.isNull(), F.when(nd["missing_left"], nd["left"]).otherwise(nd["right"])) \
               .otherwise(F.when(v < nd["threshold"], nd["left"]).otherwise(nd["right"]))
        return F.when(nd["feature"] == -1, node).otherwise(nxt)

    leaf = F.aggregate(steps, F.lit(0), step)
    return F.get(nodes, leaf)["value"]


def margin_sum(trees: Column, feats: Column) -> Column:
    """Sum of leaf values over all trees for one row."""
    return F.aggregate(trees, F.lit(0.0).cast("double"),
                       lambda acc, t: acc + F.coalesce(_leaf_value(t, feats), F.lit(0.0)))


def _reachable_leaves(tree: Column, feats: Column) -> Column:
    """The leaves a row can reach in one tree while some of its features are still hidden.

    A hidden feature counts as missing. Each leaf comes with two bit sets: the
    features that must be ``shown`` and those that must be ``hidden`` to get there.
    """
    nodes = tree["nodes"]
    bits = F.array(*[F.lit(1 << i) for i in range(len(FEATURES))])

    def place(node, shown, hidden):
        return F.struct(node.alias("node"), shown.alias("shown"), hidden.alias("hidden"))

    def below(at):
        nd = F.get(nodes, at["node"])
        v, bit = F.get(feats, nd["feature"]), F.get(bits, nd["feature"])
        if_hidden = F.when(nd["missing_left"], nd["left"]).otherwise(nd["right"])
        if_shown = F.when(v.isNull(), if_hidden).when(v < nd["threshold"], nd["left"]).otherwise(nd["right"])
        both = F.array(place(if_shown, at["shown"].bitwiseOR(bit), at["hidden"]),
                       place(if_hidden, at["shown"], at["hidden"].bitwiseOR(bit)))
        return (F.when(nd["feature"] == -1, F.array(at))
                .when(if_shown == if_hidden, F.array(place(if_shown, at["shown"], at["hidden"])))
                .otherwise(F.filter(both, lambda p: p["shown"].bitwiseAND(p["hidden"]) == 0)))

    steps = F.sequence(F.lit(1), F.greatest(F.lit(1), tree["depth"]))
    ends = F.aggregate(steps, F.array(place(F.lit(0), F.lit(0), F.lit(0))),
                       lambda level, _: F.flatten(F.transform(level, below)))
    return F.transform(ends, lambda p: F.struct(
        F.coalesce(F.get(nodes, p["node"])["value"], F.lit(0.0)).alias("value"), p["shown"].alias("shown"), p["hidden"].alias("hidden")))


def contributions(trees: Column, feats: Column) -> Column:
    """Each feature's Shapley value: what showing it adds to the sum of leaves, averaged over all orders.

    A leaf that needs ``s`` features shown and ``h`` hidden is reached in an
    order when all of the first come before all of the second. So showing a
    feature of the first set leads to it in (s-1)! h! / (s+h)! of the orders,
    and one of the second leads away from it in s! (h-1)! / (s+h)!. No order
    has to be tried.
    """
    leaves = F.flatten(F.transform(trees, lambda t: _reachable_leaves(t, feats)))
    bits = F.array(*[F.lit(1 << i) for i in range(len(FEATURES))])

    def add(sums, leaf):
        s, h = F.bit_count(leaf["shown"]), F.bit_count(leaf["hidden"])
        orders = F.factorial(s + h)
        return F.transform(sums, lambda total, i: total + (
            F.when(leaf["shown"].bitwiseAND(F.get(bits, i)) != 0, leaf["value"] * F.factorial(s - 1) * F.factorial(h) / orders)
            .when(leaf["hidden"].bitwiseAND(F.get(bits, i)) != 0, -leaf["value"] * F.factorial(s) * F.factorial(h - 1) / orders)
            .otherwise(0.0)))

    return F.aggregate(leaves, F.array(*[F.lit(0.0) for _ in FEATURES]), add)


def probability(model_kind: Column, base_prob: Column, trees: Column, feats: Column) -> Column:
    """``prob_1``: base_prob for constant models, else sigmoid(logit(base_prob) + leaves)."""
    inner = F.log(base_prob / (1 - base_prob)) + margin_sum(trees, feats)
    boosted = 1 / (1 + F.exp(-inner))
    plain = (model_kind == "constant") | (F.size(trees) == 0) | (base_prob <= 0) | (base_prob >= 1)
    return F.when(plain, base_prob).otherwise(boosted)


def feature_vector() -> Column:
    """The row's sixteen features as ARRAY<DOUBLE> in canonical order."""
    return F.array(*[F.col(c).cast("double") for c in FEATURES])


def score(rows: DataFrame, models: DataFrame, keys) -> DataFrame:
    """Join rows to prepared models on ``keys`` and add ``prob_1`` and ``prob_2``.

    ``rows`` carries the sixteen feature columns; ``models`` carries
    ``model_kind``, ``base_prob`` and ``_trees`` (see :func:`prepare_models`).
    """
    joined = rows.join(models, list(keys))
    prob = probability(F.col("model_kind"), F.col("base_prob"), F.col("_trees"), feature_vector())
    return joined.withColumn("prob_1", prob).withColumn("prob_2", 1 - F.col("prob_1"))
