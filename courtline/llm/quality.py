"""Quality of texts: attention-based multiple-instance learning over passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from courtline.llm import words
from courtline.llm.labelled import sample, scored, sigmoid
from courtline.session import ship_task_code

#: Words in a passage, and labelled documents to learn from at most.
PASSAGE, SAMPLE = 64, 8_000

# Kinds of bytes at a word's ends: other, lower case, upper case, digit, full stop, comma, ! and ?, symbol, non-ASCII.
_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",",
                                b"!?", b"#$%&*+/<=>@\\^_|~{}[]", bytes(range(128, 256))), 1):
    _KINDS[list(_bytes)] = _kind
_N = 9


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and the number of passages before each text (and in all).

    A passage is described by the kinds of bytes its words begin and end
    with, words equal to the one before, and word lengths. A text without
    words has one passage of zeros.
    """
    data, offsets = words.byte_view(column)
    starts, stops, first = words.split(data, offsets)
    n = np.diff(first)
    count = np.maximum(1, -(-n // PASSAGE))
    before = np.append(0, np.cumsum(count))
    own = np.repeat(before[:-1] - 0, n) + (np.arange(len(starts)) - np.repeat(first[:-1], n)) // PASSAGE
    size = before[-1]
    lengths = stops - starts
    # The first eight bytes and the length stand for a word here.
    same = np.zeros(len(starts), bool)
    hashed = words.hashes(data, starts, np.minimum(stops, starts + 8)) + lengths.astype(np.uint64)
    same[1:] = (hashed[1:] == hashed[:-1]) & (own[1:] == own[:-1])
    second = np.minimum(starts + 1, stops - 1)
    columns = [np.bincount(own * _N + _KINDS[data[at]], minlength=size * _N).reshape(size, _N)
               for at in (starts, second, stops - 1)]
    columns += [np.bincount(own, w, size)[:, None] for w in (same, np.log(lengths), lengths > 20)]
    total = np.bincount(own, minlength=size)[:, None]
    return np.hstack([*(c / np.maximum(total, 1) for c in columns), np.log1p(total)]).astype(np.float32), before


class Model:
    """Passages are encoded, weighted by gated attention, summed and classified."""

    def __init__(self, x: np.ndarray, hidden: int = 16, gates: int = 8, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(0), x.std(0) + 0.01
        self.p = {k: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32) for k, shape in {
            "encode": (x.shape[1], hidden), "shift": (1, hidden), "look": (hidden, gates), "gate": (hidden, gates),
            "weigh": (gates, 1), "judge": (hidden, 1), "bias": (1, 1)}.items()}

    def forward(self, x: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        p, at = self.p, before[:-1]
        z = np.tanh(np.clip((x - self.mean) / self.scale, -5, 5) @ p["encode"] + p["shift"])
        look, gate = np.tanh(z @ p["look"]), sigmoid(z @ p["gate"])
        # The weights' logarithms are bounded by the gates, so no maximum has to be taken off.
        a = np.exp((look * gate) @ p["weigh"])
        a /= np.repeat(np.add.reduceat(a, at), np.diff(before), axis=0)
        whole = np.add.reduceat(a * z, at)
        return z, look, gate, a, whole, sigmoid(whole @ p["judge"] + p["bias"])

    def gradients(self, x: np.ndarray, before: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, n, at = self.p, np.diff(before), before[:-1]
        z, look, gate, a, whole, y = self.forward(x, before)
        error = (y - label[:, None]) / len(label)
        back = np.repeat(error @ p["judge"].T, n, axis=0)
        pull = (back * z).sum(1, keepdims=True)
        ds = a * (pull - np.repeat(np.add.reduceat(a * pull, at), n, axis=0))
        dg = ds @ p["weigh"].T
        dlook, dgate = dg * gate * (1 - look ** 2), dg * look * gate * (1 - gate)
        dz = (a * back + dlook @ p["look"].T + dgate @ p["gate"].T) * (1 - z ** 2)
        return {"encode": np.clip((x - self.mean) / self.scale, -5, 5).T @ dz, "shift": dz.sum(0, keepdims=True),
                "look": z.T @ dlook, "gate": z.T @ dgate, "weigh": (look * gate).T @ ds,
                "judge": whole.T @ error, "bias": error.sum(0, keepdims=True)}

    def fit(self, x: np.ndarray, before: np.ndarray, label: np.ndarray, epochs: int = 25, batch: int = 200,
            rate: float = 0.01, seed: int = 1) -> Model:
        """Adam over batches of whole documents."""
        draw, moved = np.random.default_rng(seed), {k: (0, 0) for k in self.p}
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(label))
            for own in (order[i:i + batch] for i in range(0, len(order), batch)):
                n = np.diff(before)[own]
                ends = np.append(0, np.cumsum(n))
                rows = np.arange(ends[-1]) + np.repeat(before[own] - ends[:-1], n)
                step += 1
                for k, g in self.gradients(x[rows], ends, label[own]).items():
                    m, v = moved[k]
                    m, v = moved[k] = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                    self.p[k] = self.p[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, folds: int, held: int, rows: int = SAMPLE) -> Model | None:
    """Learn from at most ``rows`` labelled documents outside the held-out fold; None where there are none."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches):
            x, before = passages(piece.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[a:b].tobytes() for a, b in zip(before[:-1], before[1:])], pa.binary()), piece.column(1)],
                ["x", "label"])

    # Rows come back in any order; sorted, they always give the same model.
    found = sorted(map(tuple, sample(docs, labels, "quality", folds, held, rows).mapInArrow(
        describe, "x binary, label int").collect()))
    if not found:
        return None
    width = len(passages(pa.array([""]))[0][0])
    parts = [np.frombuffer(x, np.float32).reshape(-1, width) for x, _ in found]
    x, before = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
    return Model(x).fit(x, before, np.array([y for _, y in found], np.float32))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held: int = 2) -> DataFrame:
    """Score how likely each text is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows whose id falls
    into fold ``held`` of ``folds`` are not learned from. Returns ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` for each row of ``docs``. Only
    the text is looked at; null counts as empty, and all empty texts have one
    score. Without any label all scores are 0.5.
    """
    ship_task_code()
    model = train(docs, labels, folds, held)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches):
            x, before = passages(piece.column(1))
            y = model.forward(x, before)[-1][:, 0].astype(float) if model else np.full(piece.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(y)], ["doc_id", "score"])

    return scored(docs, score, "", folds, held)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents of a folder."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
