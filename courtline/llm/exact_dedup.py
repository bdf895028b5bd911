"""Exact duplicates: sorted runs of text digests merged along a tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import written
from courtline.session import ship_task_code

#: Runs that meet at one level of the tree.
FAN_IN = 16

# Only white space that one space does not already stand for is matched.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def even_space(text) -> F.Column:
    """The text with each run of ASCII white space as one space (null: empty)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each digest, with the first of its ids and the sum of ``n``; equal digests follow each other."""
    last = None
    for batch in batches:
        if last is not None:
            batch = pa.concat_batches([last, batch])
        if not batch.num_rows:
            continue
        new = np.ones(batch.num_rows, bool)
        new[1:] = False
        for column in ("run", "digest", "n_bytes"):
            own = batch.column(column)
            new[1:] |= pc.not_equal(own[1:], own[:-1]).to_numpy(zero_copy_only=False)
        at = np.flatnonzero(new)
        sums = pa.array(np.add.reduceat(np.asarray(batch.column("n")), at))
        out = pa.RecordBatch.from_arrays(
            [sums if name == "n" else batch.column(name).take(pa.array(at)) for name in batch.schema.names], schema=batch.schema)
        yield out[:-1]
        last = out[-1:]
    if last is not None:
        yield last


def merge_runs(runs: DataFrame, levels: int, fan_in: int = FAN_IN) -> DataFrame:
    """One row per digest with its smallest ``doc_id`` and its ``n`` rows.

    ``runs`` has columns ``run`` (0 to ``fan_in ** levels`` - 1), ``digest``,
    ``n_bytes``, ``doc_id`` and ``n``. Every run is sorted and keeps one row of
    each digest. Then, at each level, ``fan_in`` runs exchange slices: slice k
    of each goes to the k-th of them, which merges them in digest order and
    keeps the row with the smallest id. A text with any number of copies
    therefore reaches a task at most ``fan_in`` times, and no task ever holds
    the whole result. Digests count as equal only when the texts' lengths agree too.
    """
    order = ["run", "digest", "n_bytes", F.asc_nulls_last("doc_id")]
    runs = runs.sortWithinPartitions(*order).mapInArrow(_merge, runs.schema)
    for level in range(levels):
        step = fan_in ** level
        own = F.pmod(F.floor(F.col("run") / step), F.lit(fan_in))
        slice_ = F.pmod(F.shiftright(F.xxhash64("digest"), 4 * level), F.lit(fan_in))
        runs = runs.withColumn("run", (F.col("run") + (slice_ - own) * step).cast("long"))
        runs = runs.repartition("run").sortWithinPartitions(*order).mapInArrow(_merge, runs.schema)
    return runs.drop("run")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` the row that stays of all those with its text.

    Texts are equal when they agree after each run of white space is made one
    space; null counts as empty. Returns ``doc_id``, ``keep_id`` (the smallest
    id with that text), ``group_size``, ``kept`` and ``text_sha256``. Rows
    that repeat an id and its text are all marked kept or all not; a row
    without an id is kept only when no equal text has one. An empty table
    gives an empty result; other columns play no part.
    """
    ship_task_code()
    text = even_space(F.col("text"))
    digests = written(docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("n_bytes"),
        F.spark_partition_id().cast("long").alias("run")), "digests")
    # Each task's rows are a run, so their number follows the data.
    runs, levels = (digests.agg(F.max("run")).first()[0] or 0) + 1, 1
    while FAN_IN ** levels < runs:
        levels += 1
    first = digests.select("run", "digest", "n_bytes", "doc_id", F.lit(1).cast("long").alias("n"))
    # Written before it is joined: only then can Spark split a digest that most rows have.
    groups = written(merge_runs(first, levels).withColumnRenamed("doc_id", "keep_id"), "groups")
    return digests.join(groups, ["digest", "n_bytes"]).select(
        "doc_id", "keep_id", F.col("n").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def exact_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the exact duplicates among all documents of a folder."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
