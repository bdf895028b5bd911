"""Near duplicates: fast similarity sketches, banding, and exact comparison of full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import words
from courtline.llm.tables import components, written
from courtline.session import ship_task_code

#: At a similarity of 0.8, all bands of a pair differ once in two million times: (1 - 0.8**6) ** 48.
BANDS, ROWS = 48, 6
#: Shingles of the documents compared in one task; larger candidate groups are compared in parts.
BLOCK_SHINGLES = 1_500_000


def shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, one text after the other, and where each begins.

    A text with fewer words than a shingle has one shingle of them all.
    """
    data, offsets = words.byte_view(column)
    data = words.lower(data)
    starts, stops, first = words.split(data, offsets)
    own = words.hashes(data, starts, stops)
    found = words.runs(own, length)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= length:
            sets.append(np.unique(found[a:b - length + 1]))
        else:
            sets.append(words.runs(own[a:b], int(b - a)) if b > a else own[:0])
    return (np.concatenate(sets) if sets else own[:0]), np.cumsum([0, *map(len, sets)])


def sketch(items: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """A fast similarity sketch of ``size`` coordinates for each set.

    Each round throws every item of a set into one random bin and keeps a
    bin's smallest value, earlier rounds before later ones. From round
    ``size`` on, all items go into the bin of that number, so none stays
    empty. A set leaves as soon as its bins are full: long sets after a few
    rounds. Two sets agree in a coordinate with the probability of their
    similarity, and the share of equal coordinates concentrates around it as
    for independent hash functions.
    """
    counts = np.diff(first)
    out = np.full((len(counts), size), np.iinfo(np.uint64).max)
    open_ = np.flatnonzero(counts)
    for turn in range(2 * size):
        if not len(open_):
            break
        n = counts[open_]
        begin = np.cumsum(n) - n
        if turn == 0 or len(open_) < before:
            at = np.arange(int(n.sum())) + np.repeat(first[open_] - begin, n)
            mine, row = items[at], np.repeat(open_, n)
        before = len(open_)
        thrown = words.mix(mine ^ np.uint64(turn * 0xD1342543DE82EF95 % 2**64))
        value = (thrown >> np.uint64(16)) | np.uint64(turn << 48)
        if turn < size:
            bins = ((thrown & np.uint64(0xFFFF)) * np.uint64(size)) >> np.uint64(16)
            np.minimum.at(out.reshape(-1), row * size + bins.astype(np.int64), value)
        else:
            out[open_, turn - size] = np.minimum(out[open_, turn - size], np.minimum.reduceat(value, begin))
        open_ = open_[(out[open_] == np.iinfo(np.uint64).max).any(axis=1)]
    return out


def _survey(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Per text: size and digest of its shingle set, and a hash for each band of its sketch."""
    for piece in words.pieces(batches):
        items, first = shingle_sets(piece.column(1), length)
        digests = [hashlib.blake2b(items[a:b].tobytes(), digest_size=16).digest() for a, b in zip(first[:-1], first[1:])]
        coordinates = sketch(items, first, BANDS * ROWS).reshape(-1, BANDS, ROWS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), coordinates.shape[:2])
        for row in range(ROWS):
            bands = words.chain(bands, coordinates[:, :, row])
        full = np.diff(first) > 0
        at = np.append(0, np.cumsum(full * BANDS)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [piece.column(0), pa.array(np.diff(first), pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(at, pa.array(bands[full].reshape(-1).view(np.int64)))],
            ["doc_id", "n_shingles", "digest", "bands"])


def linked(items: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first set it is linked with, directly or through others."""
    n = len(first) - 1
    sizes = np.diff(first)
    owner = np.repeat(np.arange(n), sizes)
    _, item, common = np.unique(items, return_inverse=True, return_counts=True)
    order = np.argsort(item, kind="stable")
    holders, end = owner[order], np.cumsum(common)
    label = np.arange(n)
    for i in range(n):
        mine = item[first[i]:first[i + 1]]
        mine = mine[common[mine] > 1]
        if not len(mine) or (label == label[i]).all():
            continue
        lengths = common[mine]
        at = np.arange(int(lengths.sum())) + np.repeat(end[mine] - np.cumsum(lengths), lengths)
        shared = np.bincount(holders[at], minlength=n)
        near = 100 * shared >= percent * (sizes + sizes[i] - shared)
        near[i] = True
        groups = np.unique(label[near])
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
    return label


def _compare(table: pa.Table, length: int, percent: int) -> pa.Table:
    """Links each document of a group to the smallest that it is near to."""
    table = table.sort_by("doc_id")
    ids = np.asarray(table["doc_id"])
    items, first = shingle_sets(table["text"].combine_chunks(), length)
    label = linked(items, first, percent)
    far = ids != ids[label]
    return pa.table({"a": ids[far], "b": ids[label][far]})


def _links_in_groups(docs: DataFrame, members: DataFrame, length: int, percent: int) -> DataFrame:
    """Links between the documents of each group: ``members`` has their ``node``, ``label`` of the group and size ``n``.

    A group of several blocks is compared in pairs of blocks; each pair holds both blocks whole.
    """
    blocks = written(members.groupBy("label").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks")), "blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != own)))
    placed = members.join(blocks, "label").select(
        F.col("node").alias("doc_id"), "label", own.alias("own"), other.alias("other")).select(
        "doc_id", "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return docs.join(placed.hint("shuffle_hash"), "doc_id").groupBy("label", "i", "j").applyInArrow(
        lambda t: _compare(t.select(["doc_id", "text"]), length, percent), "a long, b long")


def _links_in_crowds(docs: DataFrame, bands: DataFrame, length: int, percent: int) -> DataFrame:
    """Links that connect the near duplicates of groups too large for one task.

    ``bands`` has ``doc_id``, its size ``n``, each ``band`` it shares and the
    smallest document ``b`` there. Each document is first compared with the
    one of these that it shares most bands with, which connects most copies
    of a text in one pass. Only documents that still share a band with a part
    they are not connected to are then compared with each other.
    """
    spokes = bands.where("doc_id <> b").groupBy("doc_id", "b").agg(F.count("*").alias("common"), F.max("n").alias("n"))
    spokes = written(spokes.groupBy("doc_id").agg(
        F.max("n").alias("n"), F.max_by("b", F.struct("common", -F.col("b"))).alias("centre")), "spokes")
    slices = written(spokes.groupBy("centre").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("slices")), "slices")
    placed = spokes.join(slices, "centre").select("doc_id", "centre", F.pmod(F.xxhash64("doc_id"), "slices").alias("slice")).union(
        slices.select("centre", "centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))))
    links = written(docs.join(placed.hint("shuffle_hash"), "doc_id").groupBy("centre", "slice").applyInArrow(
        lambda t: _compare(t.select(["doc_id", "text"]), length, percent), "a long, b long"), "centre-links")

    parts = components(links).select(F.col("node").alias("doc_id"), F.col("label").alias("part"))
    parted = written(bands.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id")), "parts")
    apart = written(parted.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                    .where("low < high").select("band"), "apart")
    rest = written(parted.join(apart, "band").select("doc_id", "b", "n"), "rest")
    members = components(rest.select(F.col("doc_id").alias("a"), "b")).join(
        rest.select(F.col("doc_id").alias("node"), "n").distinct(), "node")
    return links.union(_links_in_groups(docs, written(members, "candidates"), length, percent))


def near_duplicates(docs: DataFrame, length: int = 4, percent: int = 80) -> DataFrame:
    """Put documents whose shingle sets agree in ``percent`` of their union, or more, into one group.

    A document's set holds its distinct runs of ``length`` words, A-Z in lower
    case. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, its own included) and ``kept`` (whether that is the
    document itself) for each row of ``docs``. Null, empty and blank texts
    have no shingles and no links; rows that share an id are one document; a
    row without an id is linked with nothing and not kept. Other columns play
    no part.

    Documents with equal sets are one candidate. Candidates that share a band
    of their sketches, or are connected by such, form a group; the full sets
    of its documents are compared in one task, or, for a large group, with
    a document they share most bands with and then where parts stay apart.
    """
    ship_task_code()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    survey = written(docs.mapInArrow(
        lambda b: _survey(b, length),
        "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    rows = survey.select("doc_id", "n_shingles", "digest")
    # Sums that rows are joined with are written first: only then can Spark split a key that most rows have.
    equal = written(rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles")), "equal")
    bands = survey.join(equal.select("digest", F.col("first_id").alias("doc_id")), ["digest", "doc_id"]).select(
        "doc_id", F.explode("bands").alias("band"))
    shared = written(bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
                     .where("b < last").drop("last"), "bands")
    stars = components(bands.join(shared, "band").select(F.col("doc_id").alias("a"), "b"))

    sizes = equal.groupBy(F.col("first_id").alias("node")).agg(F.max("n_shingles").alias("n"))
    members = written(stars.join(sizes, "node"), "candidates")
    crowds = written(members.groupBy("label").agg(F.sum("n").alias("n")).where(
        F.col("n") > BLOCK_SHINGLES).select("label"), "crowds")
    links = _links_in_groups(docs, members.join(crowds, "label", "left_anti"), length, percent)
    if not crowds.isEmpty():
        crowded = members.join(crowds, "label").select(F.col("node").alias("doc_id"), "n")
        links = links.union(_links_in_crowds(
            docs, written(bands.join(crowded, "doc_id").join(shared, "band"), "crowded-bands"), length, percent))

    # Rows that share an id link the groups of equal sets they belong to.
    same = rows.join(equal.select("digest", "first_id"), "digest").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    repeated = same.groupBy("a").agg(F.min("b").alias("b"), F.max("b").alias("last")).where("b < last")
    found = components(links.union(repeated.select("a", "b")).union(repeated.select("a", "last")))
    grouped = rows.join(equal.select("digest", "first_id"), "digest", "left").join(
        found.select(F.col("node").alias("first_id"), "label"), "first_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "first_id", "doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"),
                          F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near duplicates among all documents of a folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
