"""Toxic texts: sentence scores combined by noisy-or, learned from labels of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import words
from courtline.llm.labelled import sample, scored, sigmoid
from courtline.llm.tables import written
from courtline.session import ship_task_code

#: Labelled documents to learn from, and word beginnings to learn weights for, at most.
SAMPLE, FEATURES = 12_000, 4_096
#: Documents of the sample that a word beginning is in at least.
LEAST = 3

_BEGINNINGS = (4, 6, 8)


def sentences(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Where words begin and end, the words before each text, and for each word whether it starts a sentence.

    A sentence ends with a word that ends in a full stop, ! or ?, and with its line.
    """
    data, offsets = words.byte_view(column)
    data = words.lower(data)
    starts, stops, first = words.split(data, offsets)
    new = np.ones(len(starts), bool)
    if len(starts):
        ends = np.isin(data[stops - 1], np.frombuffer(b".!?", np.uint8))
        ends |= data[np.minimum(stops, len(data) - 1)] == 10
        new[1:] = ends[:-1]
        new[first[:-1][np.diff(first) > 0]] = True
    return data, starts, stops, first, new


def beginnings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Each word's first 4, 6 and 8 bytes as numbers, one row each; shorter words count from 4 on as they are."""
    packed = np.zeros(len(starts), np.uint64)
    for k in range(8):
        at = starts + k
        inside = at < stops
        packed[inside] |= data[at[inside]].astype(np.uint64) << np.uint64(8 * k)
    return np.stack([packed & np.uint64(2 ** (8 * k) - 1) for k in _BEGINNINGS])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, and how many labelled 1, have each word beginning."""
    for piece in words.pieces(batches, limit=8 * words.PIECE_BYTES):
        data, starts, stops, first, _ = sentences(piece.column(0))
        keys, label = beginnings(data, starts, stops), np.asarray(piece.column(1))
        own = [np.unique(keys[:, a:b]) for a, b in zip(first[:-1], first[1:])]
        found, at = np.unique(np.concatenate(own), return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(np.bincount(at, minlength=len(found))),
             pa.array(np.bincount(at, np.repeat(label, [len(o) for o in own]), len(found)).astype(np.int64))],
            ["key", "n", "toxic"])


class Model:
    """A weight for each word beginning in ``keys`` (sorted), and one for every sentence."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.weights, self.bias = keys, np.zeros(len(keys)), -8.0
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)

    def hits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that have a beginning with a weight, and its number; equal beginnings of a word count once."""
        at, which = [], []
        for row in range(len(keys)):
            new = self.maybe[self._slot(keys[row])]
            if row:
                new &= keys[row] != keys[row - 1]
            word = np.flatnonzero(new)
            found = np.searchsorted(self.keys, keys[row][word])
            exact = self.keys[np.minimum(found, len(self.keys) - 1)] == keys[row][word] if len(self.keys) else word < 0
            at.append(word[exact])
            which.append(found[exact])
        return np.concatenate(at), np.concatenate(which)

    def fit(self, doc: np.ndarray, sentence: np.ndarray, which: np.ndarray, plain: np.ndarray, label: np.ndarray,
            steps: int = 300, rate: float = 0.1, ridge: float = 1e-5) -> Model:
        """Adam on the noisy-or likelihood: a document is toxic unless none of its sentences is.

        Hits come with their document and sentence; ``plain`` counts each
        document's sentences without any.
        """
        sentence, at = np.unique(sentence, return_inverse=True)
        owner = np.zeros(len(sentence), np.int64)
        owner[at] = doc
        moved = np.zeros((2, len(self.keys) + 1))
        for step in range(1, steps + 1):
            score = self.bias + np.bincount(at, self.weights[which], len(sentence))
            p, p0 = sigmoid(score), sigmoid(np.array(self.bias))
            # -log of the chance that no sentence is toxic
            clean = np.bincount(owner, np.logaddexp(0, np.minimum(score, 30)), len(label)) + plain * np.logaddexp(0, self.bias)
            odds = np.where(label == 1, -1 / np.expm1(np.maximum(clean, 1e-6)), 1.0) / len(label)
            ds = odds[owner] * p
            g = np.append(np.bincount(which, ds[at], len(self.keys)) + ridge * self.weights, ds.sum() + (odds * plain).sum() * p0)
            moved = np.array([0.9, 0.99])[:, None] * moved + np.array([0.1, 0.01])[:, None] * np.stack([g, g * g])
            move = rate * moved[0] / (1 - 0.9 ** step) / (np.sqrt(moved[1] / (1 - 0.99 ** step)) + 1e-9)
            self.weights -= move[:-1]
            self.bias -= float(move[-1])
        return self


def train(docs: DataFrame, labels: DataFrame, folds: int, held: int, rows: int = SAMPLE) -> Model:
    """Learn from at most ``rows`` labelled documents outside the held-out fold."""
    texts = written(sample(docs, labels, "toxic", folds, held, rows), "labelled")
    total = texts.agg(F.count("*"), F.sum("label")).first()
    share = (total[1] or 0) / max(1, total[0])
    # Evidence for label 1 only: a sentence without any is not toxic.
    keys = texts.mapInArrow(_count, "key long, n long, toxic long").groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(
        (F.col("n") >= LEAST) & (F.col("toxic") > (1 + share) / 2 * F.col("n"))).orderBy(
        F.desc("toxic"), "key").limit(FEATURES).select("key").collect()
    model = Model(np.unique(np.array([k for k, in keys], np.int64).view(np.uint64)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches):
            data, starts, stops, first, new = sentences(piece.column(0))
            at, which = model.hits(beginnings(data, starts, stops))
            order = np.argsort(at, kind="stable")
            number = np.cumsum(new)
            ends = np.searchsorted(at[order], first)
            counts = np.append(0, number)[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.stack([number[at[order][a:b]] - n, which[order][a:b]]).astype(np.int32).tobytes()
                           for a, b, n in zip(ends[:-1], ends[1:], counts)], pa.binary()),
                 pa.array(np.diff(counts)), piece.column(1)], ["hits", "sentences", "label"])

    found = sorted(map(tuple, texts.mapInArrow(find, "hits binary, sentences long, label int").collect()))
    hits = [np.frombuffer(h, np.int32).reshape(2, -1) for h, _, _ in found]
    if not found or not len(model.keys):
        return model
    doc = np.repeat(np.arange(len(found)), [h.shape[1] for h in hits])
    number, which = np.concatenate(hits, axis=1).astype(np.int64)
    sentence = doc * (1 << 32) + number
    with_hits = np.bincount(np.unique(sentence) >> 32, minlength=len(found))
    return model.fit(doc, sentence, which, np.array([n for _, n, _ in found]) - with_hits,
                     np.array([y for _, _, y in found]))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held: int = 1) -> DataFrame:
    """Score how likely each text is toxic, and find its offending sentences.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows whose id falls into
    fold ``held`` of ``folds`` are not learned from. Returns ``doc_id``,
    ``held_out``, ``score``, ``predicted`` and ``offending`` (the sentences
    more likely toxic than not) for each row of ``docs``. Only the text is
    looked at; a null or empty text has no sentence and scores 0.
    """
    ship_task_code()
    model = train(docs, labels, folds, held)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches):
            data, starts, stops, first, new = sentences(piece.column(1))
            at, which = model.hits(beginnings(data, starts, stops))
            begin = np.flatnonzero(new)
            total = np.full(len(begin), model.bias)
            np.add.at(total, (np.cumsum(new) - 1)[at], model.weights[which])
            before = np.searchsorted(begin, first)
            clean = np.append(0, np.cumsum(np.logaddexp(0, np.minimum(total, 30))))[before]
            bad = np.flatnonzero(total > 0)
            texts, _ = words.byte_view(piece.column(1))
            last = np.append(begin[1:], len(starts))[bad] - 1
            lines = [texts[a:b].tobytes().decode() for a, b in zip(starts[begin[bad]], stops[last])]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(-np.expm1(-np.diff(clean))),
                 pa.ListArray.from_arrays(np.searchsorted(bad, before).astype(np.int32), pa.array(lines, pa.string()))],
                ["doc_id", "score", "offending"])

    return scored(docs, score, ", offending array<string>", folds, held)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of all documents of a folder."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"))
