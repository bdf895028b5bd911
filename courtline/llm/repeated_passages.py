"""Passages that documents share: found by hashes, confirmed and located word by word with Aho-Corasick automata."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import words
from courtline.llm.tables import written
from courtline.session import ship_task_code

#: Words of a passage at least, and words of the phrases that stand for it.
WINDOW, PHRASE = 50, 16
#: Words of passages that one automaton holds, about: 60 bytes each.
WORDS_PER_SHARD = 1_000_000


def _lists(values: np.ndarray, first: np.ndarray, kind) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))


def _survey(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Per text: its words' digest and number, and the phrase that stands for each stretch of windows.

    The phrase of a window is the one with the smallest hash in it, so equal
    windows have the same one, and neighbours mostly share theirs.
    """
    inner = window - PHRASE + 1
    for piece in words.pieces(batches):
        data, offsets = words.byte_view(piece.column(1))
        starts, stops, first = words.split(data, offsets)
        digests = [hashlib.sha256(b" ".join(data[a:b].tobytes().split())).hexdigest()
                   for a, b in zip(offsets[:-1], offsets[1:])]
        least = words.runs(words.hashes(data, starts, stops), PHRASE)
        done = 1
        while done < inner:
            step = min(done, inner - done)
            least = np.minimum(least[:max(0, len(least) - step)], least[step:])
            done += step
        doc = np.repeat(np.arange(len(digests)), np.diff(first))
        n = max(0, len(doc) - window + 1)
        whole = doc[:n] == doc[window - 1:]
        new = np.ones(n, bool)
        new[1:] = (least[1:n] != least[:n - 1]) | (doc[1:n] != doc[:n - 1])
        begin = np.flatnonzero(new & whole)
        ends = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)[:n])
        at = np.searchsorted(begin, first).astype(np.int32)
        before = first[doc[begin]]
        yield pa.RecordBatch.from_arrays(
            [piece.column(0), piece.column(2), pa.array(digests, pa.string()), pa.array(np.diff(first), pa.int64()),
             _lists(least[begin].view(np.int64), at, pa.int64()),
             _lists(begin - before, at, pa.int32()), _lists(ends - before, at, pa.int32())],
            ["doc_id", "row", "digest", "n_words", "phrase", "lo", "hi"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The hash and place of every window that starts inside one of its document's stretches."""
    for piece in words.pieces(batches):
        data, offsets = words.byte_view(piece.column(1))
        starts, stops, first = words.split(data, offsets)
        found = words.runs(words.hashes(data, starts, stops), window)
        stretches = piece.column(3)
        per_doc = np.diff(np.asarray(stretches.offsets))
        flat = stretches.flatten()
        base = np.repeat(first[:-1], per_doc)
        change = np.zeros(len(starts) + 2, np.int32)
        np.add.at(change, base + np.asarray(flat.field(0)), 1)
        np.add.at(change, base + np.asarray(flat.field(1)) + 1, -1)
        place = np.flatnonzero(np.cumsum(change)[:len(found)])
        doc = np.searchsorted(first, place, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[place].view(np.int64)), *(piece.column(i).take(pa.array(doc)) for i in (0, 2)),
             pa.array(place - first[doc], pa.int32())], ["hash", "doc_id", "row", "place"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join windows that follow each other in a document and in its source."""
    for batch in batches:
        doc, row, place, source, source_row, there = (np.asarray(c) for c in batch.columns)
        if not len(doc):
            continue
        new = np.ones(len(doc), bool)
        new[1:] = (np.diff(place) != 1) | (np.diff(there) != 1)
        for same in (doc, row, source, source_row):
            new[1:] |= same[1:] != same[:-1]
        at = np.flatnonzero(new)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[at]), pa.array(source[at]), pa.array(source_row[at]), pa.array(there[at], pa.int32()),
             pa.array(np.diff(np.append(at, len(doc))), pa.int32())], ["doc_id", "source", "source_row", "begin", "windows"])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of each passage, from its source's text."""
    for batch in batches:
        shards, sources, passages = [], [], []
        for shard, source, text, cuts in zip(*(c.to_pylist() for c in batch.columns)):
            own = text.encode().split()
            for cut in cuts:
                shards.append(shard)
                sources.append(source)
                passages.append(b" ".join(own[cut["begin"]:cut["begin"] + cut["windows"] + window - 1]).decode())
        yield pa.RecordBatch.from_arrays(
            [pa.array(shards, pa.int64()), pa.array(sources, pa.int64()), pa.array(passages, pa.string())],
            ["shard", "source", "text"])


class _Automaton:
    """Finds passages in texts; its letters are whole words."""

    def __init__(self, passages: dict[str, int], window: int) -> None:
        self.letters: dict[bytes, int] = {}
        self.found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for text, source in passages.items():
            key = tuple(self.letters.setdefault(w, len(self.letters) + 1) for w in text.encode().split())
            if len(key) >= window:
                self.found.add_word(key, (len(key), source))
        if len(self.found):
            self.found.make_automaton()

    def covered(self, own: list[bytes], doc_id: int) -> np.ndarray:
        """Which words lie in a passage from a document with a smaller id."""
        change = np.zeros(len(own) + 1, np.int64)
        if len(self.found):
            for end, (length, source) in self.found.iter(tuple(self.letters.get(w, 0) for w in own)):
                if source < doc_id:
                    change[end + 1 - length] += 1
                    change[end + 1] -= 1
        return np.cumsum(change[:-1]) > 0


def _search(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Compile each shard's passages, which come first, and stream its documents through them."""
    shard, passages, automaton = None, {}, None
    for piece in words.pieces(batches, "text"):
        out = []
        for now, doc_id, source, text in zip(*(c.to_pylist() for c in piece.columns)):
            if now != shard:
                shard, passages, automaton = now, {}, None
            if doc_id is None:
                passages[text] = min(source, passages.get(text, source))
                continue
            automaton = automaton or _Automaton(passages, window)
            own = text.encode().split()
            gone = automaton.covered(own, doc_id)
            out.append((doc_id, hashlib.sha256(b" ".join(own)).hexdigest(), int(gone.sum()),
                        b" ".join(w for w, g in zip(own, gone) if not g).decode()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.string(), pa.int64(), pa.string()))],
            ["doc_id", "digest", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word in a run of ``window`` words that a document with a smaller id holds too.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_removed``, ``kept`` (the words that stay, joined by one space; null
    where none was removed) and ``kept_sha256``. All is judged on the input.
    A null or empty text has no words; a row without an id keeps all of them;
    rows that share an id don't count for each other. Other columns play no part.

    Hashes only nominate: a window counts through the phrase in it with the
    smallest hash, only windows around phrases of two or more documents are
    hashed themselves, and what recurs is cut from its first document and
    searched for, word by word, in the documents that may hold it. Of many
    documents with the same words, the second stands for all later ones.
    """
    ship_task_code()
    # IDs are made long here, as the functions that run in tasks expect.
    # Of rows that share an id, each is known by its text, too.
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.pmod(
        F.xxhash64("text"), F.lit(1 << 31)).cast("int").alias("row"))
    survey = written(docs.mapInArrow(
        lambda b: _survey(b, window),
        "doc_id long, row int, digest string, n_words long, phrase array<long>, lo array<int>, hi array<int>"), "survey")
    rows = survey.select("doc_id", "digest", "n_words")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    ranked = rows.join(firsts, "digest")
    seconds = ranked.where("doc_id > first_id").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    searched = firsts.select("digest", F.col("first_id").alias("doc_id")).union(seconds.select("digest", "doc_id"))

    stretches = survey.where(F.size("phrase") > 0).join(searched, ["doc_id", "digest"]).select(
        "doc_id", "row", F.inline(F.arrays_zip("phrase", "lo", "hi")))
    # Sums that rows are joined with are written first: only then can Spark split a key that most rows have.
    shared = written(stretches.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                     .where("a < b").select("phrase"), "phrases")
    stretches = stretches.join(shared, "phrase").groupBy("doc_id", "row").agg(
        F.collect_list(F.struct("lo", "hi")).alias("stretches"))
    suspects = written(docs.join(stretches.hint("shuffle_hash"), ["doc_id", "row"]).select(
        "doc_id", "text", "row", "stretches"), "suspects")

    found = written(suspects.mapInArrow(
        lambda b: _windows(b, window), "hash long, doc_id long, row int, place int"), "windows")
    at = F.shiftleft(F.col("row").cast("long"), 32) + F.col("place")
    first = written(found.groupBy("hash").agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last"), F.min_by(at, "doc_id").alias("at")).where(
        "source < last").select("hash", "source", F.shiftright("at", 32).cast("int").alias("source_row"),
                                F.pmod("at", F.lit(1 << 32)).cast("int").alias("there")), "sources")
    passages = written(
        found.join(first, "hash").where("doc_id > source").select("doc_id", "row", "place", "source", "source_row", "there")
        .repartition("doc_id").sortWithinPartitions("doc_id", "row", "place")
        .mapInArrow(_stretches, "doc_id long, source long, source_row int, begin int, windows int"), "passages")

    n = passages.agg(F.sum(F.col("windows") + window - 1)).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(n // WORDS_PER_SHARD + docs.sparkSession.sparkContext.defaultParallelism))
    cuts = passages.select(shard.alias("shard"), F.col("source").alias("doc_id"), F.col("source_row").alias("row"),
                           "begin", "windows").distinct()
    cuts = cuts.groupBy("shard", "doc_id", "row").agg(F.collect_list(F.struct("begin", "windows")).alias("cuts"))
    texts = suspects.select("doc_id", "text", "row")
    phrases = cuts.join(texts, ["doc_id", "row"]).select("shard", "doc_id", "text", "cuts").mapInArrow(
        lambda b: _cut(b, window), "shard long, source long, text string")
    targets = texts.join(passages.select("doc_id").distinct(), "doc_id")
    search = phrases.select("shard", F.lit(None).cast("long").alias("doc_id"), "source", "text").union(
        targets.select(shard, "doc_id", F.lit(None).cast("long"), "text"))
    cleaned = written(
        search.repartition("shard").sortWithinPartitions("shard", F.col("doc_id").asc_nulls_first())
        .mapInArrow(lambda b: _search(b, window), "doc_id long, digest string, n_removed long, kept string")
        .where("n_removed > 0").dropDuplicates(["doc_id", "digest"]), "cleaned")

    answers = cleaned.join(firsts, "digest").select(
        "digest", (F.col("doc_id") > F.col("first_id")).alias("later"), "n_removed", "kept")
    return rows.join(firsts, "digest").withColumn("later", F.col("doc_id") > F.col("first_id")).join(
        answers, ["digest", "later"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), "kept",
        F.coalesce(F.sha2("kept", 256), "digest").alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder with their repeated passages removed, as counts and digests."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
