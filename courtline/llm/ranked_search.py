"""Ranked lexical search: lists sorted by impact are read in step until the best documents are certain (NRA)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm import words
from courtline.llm.tables import written
from courtline.session import ship_task_code

#: Documents that an item gets at most.
TOP = 50
#: Terms of the items that are searched for in one pass over the documents, about: 100 bytes each in every task.
TERMS_AT_ONCE = 200_000
#: Documents whose lists lie in one task's memory, about: 1 KB each.
DOCS_AT_ONCE = 16_384

# Terms are runs of ASCII letters and digits and of all bytes beyond ASCII.
_APART = np.ones(256, bool)
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
# One more than any term's share of a score, which is below 10**9 / 1000.
_PEAK = 1 << 20


def _terms(column: pa.Array) -> tuple[np.ndarray, ...]:
    """The texts' bytes in lower case, where their terms begin and end, and the terms before each text."""
    data, offsets = words.byte_view(column)
    data = words.lower(data)
    return data, *words.split(data, offsets, _APART)


def _flat(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``begin[i], begin[i] + 1, ...``, ``sizes[i]`` numbers for each i."""
    return np.arange(int(sizes.sum())) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)


class Vocabulary:
    """Finds known terms in texts: their hashes nominate, their bytes decide."""

    def __init__(self, terms: list[str]) -> None:
        self.data, starts, stops, _ = _terms(pa.array(terms))
        hashed = words.hashes(self.data, starts, stops)
        self.order = np.argsort(hashed)
        self.hashes, self.starts, self.sizes = hashed[self.order], starts[self.order], (stops - starts)[self.order]

    def find(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are known terms, and the number of each one's term."""
        hashed = words.hashes(data, starts, stops)
        at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
        word = np.flatnonzero((self.hashes[at] == hashed) & (self.sizes[at] == stops - starts))
        at = at[word]
        if len(word):
            sizes = self.sizes[at]
            same = data[_flat(starts[word], sizes)] == self.data[_flat(self.starts[at], sizes)]
            exact = np.logical_and.reduceat(same, np.cumsum(sizes) - sizes)
            word, at = word[exact], at[exact]
        return word, self.order[at]


def _postings(batches: Iterator[pa.RecordBatch], known: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Per text: its number of terms, and how often each known term occurs in it."""
    for piece in words.pieces(batches):
        data, starts, stops, first = _terms(piece.column(1))
        word, term = known.find(data, starts, stops)
        doc = np.searchsorted(first, word, "right") - 1
        pairs, times = np.unique(doc << 32 | term, return_counts=True)
        at = pa.array(np.searchsorted(pairs >> 32, np.arange(piece.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [piece.column(0), pa.array(np.diff(first)), pa.ListArray.from_arrays(at, pa.array((pairs & 0xFFFFFFFF).astype(np.int32))),
             pa.ListArray.from_arrays(at, pa.array(times))], ["doc_id", "n", "terms", "times"])


class Lists:
    """For some documents, each term's occurrences with the greatest share of a score first.

    A share lies below ``_PEAK``; times the term's weight it is what the term
    adds to a document's score.
    """

    def __init__(self, postings: pa.Table, documents: int, length: int) -> None:
        n, per_doc = np.asarray(postings["n"]), np.asarray(pa.compute.list_value_length(postings["terms"]))
        m = 50 + 50 * n * documents // max(1, length)
        doc = np.repeat(np.arange(len(n)), per_doc)
        term, times = (np.asarray(postings[c].combine_chunks().flatten()).astype(np.int64) for c in ("terms", "times"))
        share = 1_000_000_000 * times // (1000 * times + 20 * m[doc])
        key = term * _PEAK + (_PEAK - 1 - share)
        order = np.argsort(key, kind="stable")
        self.size, self.key, self.doc, self.share = len(n), key[order], doc[order], share[order]

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the ``top`` highest scores above 0, first the highest, and these scores.

        Every round reads all lists down to half the impact of the round
        before. What a document has got so far is its lowest possible score;
        with the next impact of each list it wasn't seen in, it is the
        highest. Documents whose highest falls below the lowest of ``top``
        others are out. Reading ends when the scores of all that are left are
        certain, so equal scores are told apart rightly, too.
        """
        at, end = (np.searchsorted(self.key, (terms + k) * _PEAK) for k in (0, 1))
        low, left = np.zeros(self.size, np.int64), np.ones(self.size, bool)
        seen: list[tuple[np.ndarray, np.ndarray]] = []
        # The next impact of each list
        ahead = np.where(at < end, weights * self.share[np.minimum(at, len(self.key) - 1)], 0) if len(self.key) else at
        bar, settled = ahead.max(initial=0), False
        while ahead.any():
            bar //= 2
            least = np.minimum(-(-bar // weights), _PEAK - 1)
            to = np.clip(np.searchsorted(self.key, terms * _PEAK + (_PEAK - 1 - least), "right"), at, end)
            rows, own = _flat(at, to - at), np.repeat(np.arange(len(terms)), to - at)
            if settled:
                use = left[self.doc[rows]]
                rows, own = rows[use], own[use]
            np.add.at(low, self.doc[rows], weights[own] * self.share[rows])
            seen.append((self.doc[rows], own))
            at = to
            ahead = np.where(at < end, weights * self.share[np.minimum(at, len(self.key) - 1)], 0)
            floor = np.partition(low, -top)[-top] if self.size >= top else 0
            # Once no unseen document can get in, those that were seen are looked at one by one.
            settled = settled or ahead.sum() < floor
            if settled:
                more = np.full(self.size, ahead.sum())
                for doc, which in seen:
                    np.subtract.at(more, doc, ahead[which])
                left &= low + more >= floor
                if not more[left].any():
                    break
        found = np.flatnonzero(left & (low > 0))
        found = found[np.lexsort((found, -low[found]))][:top]
        return found, low[found]


def _search(batches: Iterator[pa.RecordBatch], items: list[tuple[int, np.ndarray, np.ndarray]], documents: int,
            length: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of those in this task for every item."""
    held: list[pa.RecordBatch] = []

    def answer() -> pa.RecordBatch:
        # In the order of their ids, so that of equal scores the smaller id comes first.
        table = pa.Table.from_batches(held).sort_by("doc_id")
        lists = Lists(table, documents, length)
        found = [lists.best(terms, weights, top) for _, terms, weights in items]
        docs = np.concatenate([d for d, _ in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([i for i, _, _ in items], [len(d) for d, _ in found]).astype(np.int32)),
             table["doc_id"].combine_chunks().take(pa.array(docs)), pa.array(np.concatenate([s for _, s in found]))],
            ["item", "doc_id", "score"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= DOCS_AT_ONCE:
            yield answer()
            held.clear()
    if held:
        yield answer()


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in words.pieces(batches):
        data, starts, stops, first = _terms(piece.column(1))
        own = [data[a:b].tobytes().decode() for a, b in zip(starts, stops)]
        yield pa.RecordBatch.from_arrays(
            [piece.column(0).take(pa.array(np.repeat(np.arange(piece.num_rows), np.diff(first)))), pa.array(own, pa.string())],
            ["item_id", "term"])


def _highest(found: DataFrame, top: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Find the ``top`` documents with the highest scores for every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Terms are runs of letters and digits, A-Z in lower case; a
    document scores for each different term that it shares with an item, more
    for rare terms and for frequent ones in short documents, in whole numbers.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Equal
    scores stand by ``doc_id``, null last; rows that repeat an id are ranked
    each for itself. Null and empty texts have no terms, and items without
    any, or whose terms are nowhere, get no rows. Rows of ``items`` with one
    id, or without one, are one item. Other columns play no part.

    The documents are dealt into shards, each with its own lists. A shard
    names its best for each item, and the best of these are the answer. More
    than about TERMS_AT_ONCE terms are searched for in several passes.
    """
    ship_task_code()
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = items.schema["item_id"].dataType.simpleString()
    asked = written(items.select("item_id", "text").mapInArrow(_item_terms, f"item_id {kind}, term string").distinct(), "terms")
    passes = asked.count() // TERMS_AT_ONCE + 1
    answers = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for turn in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).collect()
        if rows:
            answers = answers.union(_answer(docs, rows, kind, top))
    return answers


def _answer(docs: DataFrame, asked: list, kind: str, top: int) -> DataFrame:
    """The answers for items given as rows of ``item_id`` and ``term``."""
    spark = docs.sparkSession
    terms = sorted({r.term for r in asked})
    known = spark.sparkContext.broadcast(Vocabulary(terms))
    postings = written(docs.mapInArrow(
        lambda b: _postings(b, known.value), "doc_id long, n long, terms array<int>, times array<long>"), "postings")
    documents, length = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())

    number, of_item = {t: i for i, t in enumerate(terms)}, {}
    for r in asked:
        of_item.setdefault(r.item_id, []).append(number[r.term])
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held.items()}
    items = []
    for i, own in enumerate(of_item.values()):
        own = np.array(sorted(t for t in own if weight.get(t)), np.int64)
        items.append((i, own, np.array([weight[t] for t in own.tolist()], np.int64)))
    shared = spark.sparkContext.broadcast(items)
    shards = max(spark.sparkContext.defaultParallelism, documents // DOCS_AT_ONCE)
    found = postings.where(F.size("terms") > 0).repartition(shards).mapInArrow(
        lambda b: _search(b, shared.value, documents, length, top), "item int, doc_id long, score long")
    # With very many shards, the best of groups of them come first.
    group = F.pmod(F.spark_partition_id(), F.lit(math.isqrt(shards)))
    best = _highest(_highest(found.withColumn("group", group), top, "item", "group"), top, "item")
    names = spark.createDataFrame(list(enumerate(of_item)), f"item int, item_id {kind}")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder that resemble each benchmark item most, to find leaked test questions."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
