"""Centroid clustering: exact k-means that rescans a vector only when its bound has run out."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import written
from courtline.session import ship_task_code

CLUSTERS, ROUNDS = 16, 3
#: Components of a vector, and whole steps that a component of 1 is cut into.
WIDTH, STEPS = 64, 64
#: Larger components, in steps, count as this, so that sums and distances fit into 64 bits.
LARGEST = 1 << 27
# Bounds are doubles; one counts as run out this much early.
_SLACK = 1e-6


def _whole(batches: Iterator[pa.RecordBatch], width: int, steps: int) -> Iterator[pa.RecordBatch]:
    """Vectors of the right width without nulls or infinite components, in whole steps."""
    for batch in batches:
        lists = batch.column(1)
        own = np.flatnonzero(lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width)
        x = lists.take(pa.array(own)).flatten().cast(pa.float64()).fill_null(math.nan).to_numpy(zero_copy_only=False)
        x = x.reshape(-1, width)
        fit = np.isfinite(x).all(axis=1)
        x = np.clip(np.floor(np.clip(x[fit], -LARGEST, LARGEST) * steps), -LARGEST, LARGEST).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own[fit])), _lists(x)], ["vec_id", "x"])


def _lists(x: np.ndarray) -> pa.ListArray:
    at = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
    return pa.ListArray.from_arrays(at, pa.array(x.reshape(-1)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    return np.stack([np.square(x - c).sum(axis=1) for c in centroids], axis=1)


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, spent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Scan all centroids for each vector: its nearest, and the drift at which another may be as near.

    That drift is the gap between the distances to the second and to the
    nearest centroid, on top of what the cluster has drifted so far.
    """
    for batch in batches:
        x = _matrix(batch.column(1), centroids.shape[1])
        d = distances(x, centroids)
        cluster = d.argmin(axis=1)
        near = np.sqrt(np.sort(d, axis=1)[:, :2].astype(float))
        gap = near[:, 1] - near[:, 0] if len(centroids) > 1 else np.full(len(x), np.inf)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(cluster.astype(np.int32)), pa.array(spent[cluster] + gap)],
            ["vec_id", "x", "was", "cluster", "expires"])


def _moved(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    """What each cluster gains and loses, as one row of count and sums for each cluster and task."""
    total = np.zeros((k, width + 1), np.int64)
    for batch in batches:
        x = np.pad(_matrix(batch.column(0), width), ((0, 0), (1, 0)), constant_values=1)
        was, now = (np.asarray(c) for c in batch.columns[1:])
        for c in range(k):
            total[c] += x[now == c].sum(axis=0) - x[was == c].sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), _lists(total)], ["cluster", "total"])


def cluster_vectors(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH,
                    steps: int = STEPS, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Put each vector into the cluster of its nearest centroid, after ``rounds`` rounds of moving the centroids.

    ``vectors`` has ``vec_id`` and ``embedding``. Only vectors of ``width``
    components, none null or infinite, take part; the others are left out. A
    component counts in whole ``steps``-ths, rounded down, so all sums and
    distances are exact. The first centroids are the ``k`` vectors whose ids,
    with ``seed``, have the smallest hashes. Of equally near centroids the one
    with the smaller number counts; a centroid without vectors stays where it
    is. Returns ``vec_id``, ``cluster`` and ``distance`` (squared) for each
    row, and the centroids. With fewer than ``k`` vectors there are as many
    clusters as vectors. Rows that repeat an id take part each for itself;
    other columns play no part.

    Every cluster keeps its vectors in the order in which their bounds run
    out: on disk, sorted by the drift that each can bear. After the centroids
    have moved, only the front of that order is read, scanned against all
    centroids and put into a new sorted run; the rest can't have a nearer
    centroid. Sums follow from the vectors that changed cluster.
    """
    ship_task_code()
    points = written(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        lambda b: _whole(b, width, steps), "vec_id long, x array<int>"), "points")
    start = points.orderBy(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256), "vec_id", "x").limit(k)
    centroids = np.array([r.x for r in start.collect()], np.int64).reshape(-1, width)
    k = len(centroids)
    if not k:
        return points.selectExpr("vec_id", "0 as cluster", "0L as distance"), centroids
    kind = "vec_id long, x array<int>, was int, cluster int, expires double"

    def scan(rows: DataFrame, now: np.ndarray, spent: np.ndarray) -> DataFrame:
        found = rows.mapInArrow(lambda b: _assign(b, now, spent), kind)
        return written(found.sortWithinPartitions("cluster", "expires"), "run")

    def above(floor: np.ndarray):
        """Whether a row's bound lies above its cluster's entry in ``floor``."""
        rows = F.lit(False)
        for c in range(k):
            rows |= (F.col("cluster") == c) & (F.col("expires") > float(floor[c]))
        return rows

    spent, total = np.zeros(k), np.zeros((k, width + 1), np.int64)
    newest = scan(points.withColumn("was", F.lit(-1)), centroids, spent)
    # Each run with the drift up to which its rows have been taken out.
    runs = [(newest, np.full(k, -np.inf))]
    for _ in range(rounds):
        moved = newest.where("was <> cluster").select("x", "was", "cluster").mapInArrow(
            lambda b: _moved(b, k, width), "cluster int, total array<long>")
        sums = moved.select("cluster", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum("col"))
        for cluster, at, change in sums.collect():
            total[cluster, at] += change
        full = total[:, 0] > 0
        before, centroids = centroids, centroids.copy()
        centroids[full] = total[full, 1:] // total[full, :1]
        drift = np.sqrt(np.square(centroids - before).sum(axis=1).astype(float))
        others = np.array([np.delete(drift, c).max(initial=0) for c in range(k)])
        spent = spent + drift + others
        bar = spent + _SLACK
        popped = [run.where(above(floor) & ~above(bar)) for run, floor in runs]
        rows = popped[0]
        for more in popped[1:]:
            rows = rows.union(more)
        newest = scan(rows.select("vec_id", "x", F.col("cluster").alias("was")), centroids, spent)
        runs = [(run, bar) for run, _ in runs] + [(newest, np.full(k, -np.inf))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = np.square(_matrix(batch.column(1), width) - centroids[np.asarray(batch.column(2))]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(far)], ["vec_id", "cluster", "distance"])

    rows = runs[0][0].where(above(runs[0][1]))
    for run, floor in runs[1:]:
        rows = rows.union(run.where(above(floor)))
    return rows.select("vec_id", "x", "cluster").mapInArrow(measure, "vec_id long, cluster int, distance long"), centroids


def clusters_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings of a folder; each row also says how tight its cluster and the whole result are."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = written(found, "clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(c, sums.get(c, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest())
            for c, x in enumerate(centroids.tolist())]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
