"""Bounded-memory estimates over the match table: distinct counts, heavy pairs and quantiles.

These answer planning questions (how many players and pairs, which rivalry
dominates, how big training groups get) in one pass whose per-task memory
does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.config import SURFACES
from courtline.session import cut_lineage, ship_task_code

# Requested relative standard error of the HyperLogLog++ distinct counts. Spark rounds it to
# 2**15 registers, an actual error of about 0.6%, so a 2% tolerance is over three sigma.
DISTINCT_RSD = 0.008
# Counters kept per task by the heavy-pair summary; the estimate is low by at most N / (k + 1).
HEAVY_COUNTERS = 2000
# A pair is reported when its estimate reaches this share of all rows (between the 0.5% floor
# and the 1% ceiling the summary's error allows).
HEAVY_SHARE = 0.0075


def pair_hash():
    """A 64-bit hash naming a pair, for distinct counting without building strings."""
    return F.xxhash64("player_1", "player_2")


def approx_player_count(labelled: DataFrame) -> DataFrame:
    """Estimated number of distinct players over both sides of named matches."""
    names = labelled.select(F.explode(F.array("winner_name", "loser_name")).alias("p"))
    return names.agg(F.approx_count_distinct("p", DISTINCT_RSD).cast("double").alias("estimate"))


def approx_pair_count(labelled: DataFrame) -> DataFrame:
    """Estimated distinct pairs per modelled surface and over all rows, in one aggregate."""
    surface = F.lower("surface")
    h = pair_hash()
    aggs = [F.approx_count_distinct(F.when(surface == s, h), DISTINCT_RSD).alias(s) for s in SURFACES]
    aggs.append(F.approx_count_distinct(h, DISTINCT_RSD).alias("all"))
    wide = labelled.agg(*aggs)
    names = [*SURFACES, "all"]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("surface"), F.col(f"`{n}`").cast("double").alias("estimate"))
        for n in names]))
    return wide.select(stacked.alias("r")).select("r.surface", "r.estimate")


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Per-task heavy-hitter summary: at most ``k`` counters, each low by at most n / (k + 1)."""
    counters: dict[tuple[str, str], int] = {}
    seen = 0
    for batch in batches:
        seen += len(batch)
        counts = batch.groupby(["player_1", "player_2"], sort=False).size()
        for key, c in counts.items():
            counters[key] = counters.get(key, 0) + int(c)
        if len(counters) > k:
            cut = sorted(counters.values(), reverse=True)[k]
            counters = {key: c - cut for key, c in counters.items() if c > cut}
    rows = [(p1, p2, float(c), 0) for (p1, p2), c in counters.items()]
    # One extra row carries the task's row count (no pair).
    rows.append((None, None, 0.0, seen))
    yield pd.DataFrame(rows, columns=["player_1", "player_2", "est", "rows"])


def approx_top_rivalries(labelled: DataFrame, k: int = HEAVY_COUNTERS,
                         share: float = HEAVY_SHARE) -> DataFrame:
    """Pairs holding a large share of all rows, with estimated meetings.

    Each task keeps a Misra-Gries summary of ``k`` counters over its rows;
    the summaries (at most ``k`` rows per task) are summed per pair. Every
    estimate is low by at most N / (k + 1), so with k = 2000 a pair with 1% of
    the rows is always reported and none under 0.5% ever is.
    """
    ship_task_code()
    # Written once: the sums per pair and the row count both come from these few rows.
    summaries = cut_lineage(labelled.select("player_1", "player_2").mapInPandas(
        lambda it: _misra_gries(it, k),
        "player_1 string, player_2 string, est double, rows long"))
    per_task = summaries.where(F.col("player_1").isNotNull()).groupBy("player_1", "player_2").agg(
        F.sum("est").alias("est_meetings"))
    total = summaries.groupBy().agg(F.sum("rows").alias("n"))
    # ``total`` is a single row, so the cross join is a broadcast of one value.
    joined = per_task.crossJoin(F.broadcast(total))
    return joined.where(F.col("est_meetings") >= F.col("n") * share).select(
        "player_1", "player_2", "est_meetings")


def approx_group_size_quantiles(sizes: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Estimated training-group sizes at the given quantiles, plus the exact largest (q = 1.0)."""
    agg = sizes.agg(
        F.percentile_approx("n_rows", list(quantiles), 10000).alias("qs"),
        F.max("n_rows").alias("mx"))
    pairs = [F.struct(F.lit(float(q)).alias("q"), F.col("qs")[i].cast("double").alias("n_rows_estimate"))
             for i, q in enumerate(quantiles)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").cast("double").alias("n_rows_estimate")))
    return agg.select(F.explode(F.array(*pairs)).alias("r")).select("r.q", "r.n_rows_estimate")
