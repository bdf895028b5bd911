"""Repeated lines and runs of lines: a suffix array over line ids by distributed prefix doubling."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import written
from courtline.session import ship_task_code

#: Characters that a run of lines has at least for its copies to be deleted.
MIN_CHARS = 40
#: What does not count at either end of a line.
SPACE = " \t\n\v\f\r"


def _numbered(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Number each document's lines and say which runs that begin there are to be looked up.

    These have ``least`` to ``most`` lines: they reach ``min_chars`` and no
    longer do without their first or without their last line.
    """
    for batch in batches:
        own = batch.column("own")
        sizes = pc.fill_null(pc.list_value_length(own), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        own = own.flatten()
        document = np.repeat(np.arange(len(sizes)), sizes)
        begin, end = (np.cumsum(sizes) - sizes)[document], np.cumsum(sizes)[document]
        at = np.arange(len(document))
        total = np.concatenate([[0], np.cumsum(own.field("chars").to_numpy(zero_copy_only=False), dtype=np.int64)])
        # The line with which a run from here reaches min_chars; the document's end if none does.
        full = np.minimum(np.searchsorted(total[1:], total[:-1] + max(1, min_chars)), end)
        after = np.where(at + 1 < end, np.append(full[1:], 0), end)
        least = full - at + 1
        most = np.minimum(np.maximum(least, after - at), end - at)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(document)), batch.column("row").take(pa.array(document)),
             pa.array((at - begin).astype(np.int32)), pa.array(least.astype(np.int32)), pa.array(most.astype(np.int32)),
             own.field("a"), own.field("b")], ["doc_id", "row", "line", "least", "most", "a", "b"])


def _ranked(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give runs of ``n`` lines with equal ``a`` and ``b`` one rank, in order, and drop those alone with theirs.

    Also returns the runs to delete. Runs of one rank begin the suffixes of one
    interval of the suffix array, in which neighbours share at least ``n`` lines.
    """
    place, keys = F.struct("doc_id", "row", "line"), ["n", "a", "b"]
    groups = written(runs.groupBy(*keys).agg(F.count("*").alias("copies"), F.min(place).alias("first"))
                     .where("copies > 1").orderBy(*keys)
                     .select(*keys, "first", F.monotonically_increasing_id().alias("rank")), "ranks")
    found = written(runs.join(groups, keys).select(
        "doc_id", "row", "line", "least", "most", "n", "rank", (place > F.col("first")).alias("later")), "suffixes")
    return found, found.where("later and n >= least").select("row", "line", "n")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delete the lines that a document's runs cover, and blank lines between two of them.

    Runs count only lines that are not blank.
    """
    for batch in batches:
        out = []
        for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
            if not runs:
                out.append((doc_id, text.count("\n") + 1, 0, text))
                continue
            lines = text.split("\n")
            full = np.array([bool(x.strip(SPACE)) for x in lines])
            change = np.zeros(int(full.sum()) + 2, np.int64)
            for run in runs:
                change[run["line"] + 1] += 1
                change[run["line"] + 1 + run["n"]] -= 1
            covered = np.cumsum(change) > 0
            last = np.cumsum(full)
            gone = covered[last] & covered[last + ~full]
            out.append((doc_id, len(lines), int(gone.sum()), "\n".join(x for x, g in zip(lines, gone) if not g)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            ["doc_id", "n_lines", "n_removed", "text"])


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Delete every later copy of a line or run of lines.

    Lines end at a line feed and are equal when they agree without the white
    space around them. Blank lines neither end a run nor count in it; those
    between two lines that go, go with them. A line goes when it lies in a run
    of any length with ``min_chars`` characters or more that also starts
    earlier: in a document with a smaller id, or further up in the same one.
    So a short line goes only with the lines around it. All is judged on the
    input. Returns ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` for each
    row; a null text counts as empty, which is one line. Rows without an id
    come first. Rows that repeat an id and its text count as one. Other
    columns play no part.

    A repeated run with enough characters is covered by the shortest such runs
    in it: those that fall below ``min_chars`` without their first or without
    their last line. They repeat wherever it does, so looking them up finds
    every line of the longest common runs. Each round ranks suffixes by twice
    as many lines, from the ranks that the round before gave to both halves,
    and the runs of lengths in between by two halves that overlap. A suffix
    leaves once no other has its rank or no run to look up reaches further.
    """
    ship_task_code()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Two hashes name a row: one alone could clash among billions of them.
    docs = docs.withColumn("row", F.struct(F.xxhash64("doc_id", "text").alias("a"), F.crc32("text").alias("b")))
    full = F.filter(F.transform(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE))), lambda x: x != "")
    lines = docs.select("doc_id", "row", F.transform(full, lambda x: F.struct(
        F.char_length(x).alias("chars"), F.xxhash64(x).alias("a"), F.crc32(x).alias("b"))).alias("own")).mapInArrow(
        lambda batches: _numbered(batches, min_chars),
        "doc_id long, row struct<a:long,b:long>, line int, least int, most int, a long, b long")
    suffixes, later = _ranked(written(lines, "lines").withColumn("n", F.lit(1)))
    runs, n = [later], 1
    while not suffixes.where((F.col("n") == n) & (F.col("most") > n)).isEmpty():
        suffixes = suffixes.where(F.col("n") == n)
        half = suffixes.select("row", F.col("line").alias("next"), F.col("rank").alias("b")).dropDuplicates(["row", "next"])
        wanted = F.filter(F.sequence(F.lit(n + 1), F.lit(2 * n)), lambda x: (x <= F.col("most")) & (
            (x >= F.col("least")) | (x == 2 * n)))
        pairs = suffixes.select("doc_id", "row", "line", "least", "most", F.col("rank").alias("a"),
                                F.explode(wanted).alias("n")).withColumn("next", F.col("line") + F.col("n") - n)
        suffixes, later = _ranked(pairs.join(half, ["row", "next"]).drop("next"))
        runs.append(later)
        n *= 2
    runs = reduce(DataFrame.union, runs).groupBy("row").agg(F.collect_set(F.struct("line", "n")).alias("runs"))
    return docs.join(runs.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "runs").mapInArrow(
        _without, "doc_id long, n_lines long, n_removed long, text string")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder without their repeated lines."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
