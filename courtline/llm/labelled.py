"""What the trained scorers share: the fold held out, and a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Score from which a text counts as labelled 1.
THRESHOLD = 0.7


def held_out(folds: int, held: int) -> Column:
    """Whether a row is in the fold that no training sees, by its id; rows without an id are not."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == held, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held: int, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` documents outside the held-out fold, in an order their ids fix.

    Rows without an id or a label are passed over; of several labels for an id the largest counts.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(folds, held))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` short rows, so every task can have them all.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scored(docs: DataFrame, task, more: str, folds: int, held: int) -> DataFrame:
    """Run ``task`` over ids and texts; it gives ``doc_id``, ``score`` and the columns in ``more``."""
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        task, "doc_id long, score double" + more)
    return out.select("doc_id", held_out(folds, held).alias("held_out"), "score",
                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                      *[c for c in out.columns if c not in ("doc_id", "score")])
