"""Near duplicates among vectors: an exact range join over cells around pivots."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import components, written
from courtline.session import ship_task_code

#: Cosine from which two vectors are near duplicates.
LEAST = 0.95
#: Different vectors that a task holds to compare others with, about (0.5 KB each for 64 components).
CELL = 50_000
#: Pivots at least and at most, and vectors of which the pivots are chosen.
FEWEST, MOST, SAMPLE = 8, 1_024, 4_000
# Vectors compared at a time with those of a cell.
_ROWS = 128
# Distances to pivots are rounded; a cell is left out only beyond this.
_SLACK = 1e-7


def _units(column: pa.Array, dims: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of components, the rows that have it, and their values."""
    for dim in np.unique(dims[dims > 0]):
        rows = np.flatnonzero(dims == dim)
        x = column.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
        yield rows, x.to_numpy(zero_copy_only=False).reshape(-1, dim)


def _dims(column: pa.Array) -> np.ndarray:
    return column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector: a digest of its components and the vector at length 1; null where it has no direction."""
    for batch in batches:
        keys, units = [None] * batch.num_rows, [None] * batch.num_rows
        for rows, x in _units(batch.column(1), _dims(batch.column(1))):
            with np.errstate(all="ignore"):
                # Scaled first, so that squares neither overflow nor vanish.
                x = x / np.abs(x).max(axis=1, keepdims=True)
                unit = x / np.sqrt(np.square(x).sum(axis=1, keepdims=True))
            for row, own in zip(rows.tolist(), unit + 0.0):
                if np.isfinite(own).all():
                    units[row] = own
                    keys[row] = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
        keys = [k if i is not None else None for k, i in zip(keys, batch.column(0).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.binary()), pa.array(units, pa.list_(pa.float64()))], ["vec_id", "key", "unit"])


def choose_pivots(units: list[np.ndarray], count: int) -> dict[int, np.ndarray]:
    """Pivots for each number of components: each next one is the vector farthest from those before it."""
    by_dim: dict[int, list[np.ndarray]] = {}
    for unit in units:
        by_dim.setdefault(len(unit), []).append(unit)
    out = {}
    for dim, own in by_dim.items():
        x = np.stack(own)
        chosen, near = [0], x @ x[0]
        while len(chosen) < min(count, len(x)) and near.min() < 1 - 1e-9:
            chosen.append(int(near.argmin()))
            near = np.maximum(near, x @ x[chosen[-1]])
        out[dim] = x[chosen]
    return out


def _to_pivots(column: pa.Array, pivots: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of components, the rows that have it and their distances to its pivots."""
    for rows, x in _units(column, _dims(column)):
        own = pivots.get(x.shape[1], np.zeros((1, x.shape[1])))
        yield x.shape[1], rows, np.sqrt(np.maximum(0, 1 + np.square(own).sum(axis=1) - 2 * x @ own.T))


def _spread(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How many vectors each pivot is nearest to, and how far the nearest and the farthest of them lie."""
    for batch in batches:
        for dim, _, far in _to_pivots(batch.column(0), pivots):
            home, near = far.argmin(axis=1), far.min(axis=1)
            cells, at, n = np.unique(home, return_inverse=True, return_counts=True)
            inner, outer = np.full(len(cells), np.inf), np.zeros(len(cells))
            np.minimum.at(inner, at, near)
            np.maximum.at(outer, at, near)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(cells), dim)), pa.array(cells), pa.array(n), pa.array(inner), pa.array(outer)],
                ["dim", "cell", "n", "inner", "outer"])


def _deal(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray], places: dict[int, np.ndarray],
          reach: float) -> Iterator[pa.RecordBatch]:
    """Send each vector home and, as a guest, to the places that may hold vectors within ``reach``.

    A place is a cell or a part of a large one. ``places`` has, for each number
    of components, rows of place, cell, inner and outer distance from the
    pivot. Of two places that vectors could visit either way, one is the host.
    """
    for batch in batches:
        for dim, rows, far in _to_pivots(batch.column(3), pivots):
            place, cell, inner, outer = places[dim].T
            cell, place = cell.astype(int), place.astype(int)
            nearest, home = far.min(axis=1)[:, None], far.argmin(axis=1)
            # The parts of the home cell take turns, by the vectors' digests.
            first, parts = np.searchsorted(cell, home), np.bincount(cell, minlength=far.shape[1])[home]
            turn = np.array([int.from_bytes(k[:6], "little") for k in batch.column(0).take(pa.array(rows)).to_pylist()])
            own = first + turn % parts
            to = far[:, cell]
            slack = reach + _SLACK
            # By the triangle inequality, nothing within reach lies where one of these fails.
            goes = (to <= outer + slack) & (to >= inner - slack) & (to <= nearest + 2 * slack)
            other = np.arange(len(place))[None, :]
            goes &= np.where((own[:, None] + other) % 2 == 0, other < own[:, None], other > own[:, None])
            goes[np.arange(len(rows)), own] = True
            row, at = np.nonzero(goes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place[at]), pa.array(at != own[row]), *(c.take(pa.array(rows[row])) for c in batch.columns)],
                ["place", "guest", "key", "first_id", "copies", "unit"])


class _Place:
    """The vectors at home in one place, and what has been found to be near to them."""

    def __init__(self, table: pa.Table, least: float) -> None:
        self.keys, self.ids, self.copies, self.units = _columns(table)
        self.least, self.label, self.near = least, np.arange(len(self.ids)), np.zeros(len(self.ids))
        for at in range(0, len(self.ids), _ROWS):
            rows = np.arange(at, min(at + _ROWS, len(self.ids)))
            self.near[rows] += self._compare(self.units[rows])[0] - self.copies[rows]

    def _compare(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each vector: how many at home are near, copies included, and the first; and which are near to which."""
        hit = units @ self.units.T >= self.least
        some = np.flatnonzero(hit.any(axis=1))
        near, first = np.zeros(len(units)), np.full(len(units), -1)
        near[some], first[some] = hit[some] @ self.copies, hit[some].argmax(axis=1)
        for row in some:
            own = self.label[hit[row]]
            if own.min() < own.max():
                self.label[np.isin(self.label, own)] = own.min()
        return near, first, hit

    def visit(self, table: pa.Table) -> pa.RecordBatch:
        """Compare guests; returns those that are near to any vector here."""
        keys, ids, copies, units = _columns(table)
        near, first, hit = self._compare(units)
        some = np.flatnonzero(near)
        self.near += copies[some] @ hit[some]
        return _found(keys[some], near[some], ids[some], self.ids[first[some]])

    def leave(self) -> pa.RecordBatch:
        some = np.flatnonzero(self.near)
        return _found(self.keys[some], self.near[some], self.ids[some], self.ids[self.label[some]])


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    keys, ids, copies = (table[c].to_numpy() for c in ("key", "first_id", "copies"))
    return keys, ids, copies.astype(float), table["unit"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)


def _found(keys: np.ndarray, near: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(near.astype(np.int64)), pa.array(a, pa.int64()), pa.array(b, pa.int64())],
        ["key", "near", "a", "b"])


def _join(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each place with each other and with its guests, who come after them."""
    now, home, place = None, [], None
    for batch in batches:
        at = np.asarray(batch.column(0))
        guest = batch.column(1).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.append(True, (np.diff(at) != 0) | (guest[1:] != guest[:-1]))) if len(at) else at
        for begin, end in zip(edges, np.append(edges[1:], len(at))):
            if at[begin] != now:
                if home:
                    place = _Place(pa.Table.from_batches(home), least)
                if place:
                    yield place.leave()
                now, home, place = at[begin], [], None
            if not guest[begin]:
                home.append(batch.slice(begin, end - begin))
                continue
            if home:
                place, home = _Place(pa.Table.from_batches(home), least), []
            for row in range(begin, end if place else begin, _ROWS):
                yield place.visit(pa.Table.from_batches([batch.slice(row, min(_ROWS, end - row))]))
    if home:
        place = _Place(pa.Table.from_batches(home), least)
    if place:
        yield place.leave()


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, and group what is linked.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per row:
    ``vec_id``, ``n_links`` (other rows that it is linked with directly),
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (whether that is its own). All pairs count, in double
    precision, and none is missed. Null, empty and zero vectors, those with a
    null or infinite component and rows without an id are linked with nothing;
    vectors of different lengths never are. Rows that repeat an id count each for
    itself; groups with the same smallest id are one. Other columns play no part.

    Vectors that point the same way are compared once. Pivots, far from each
    other, cut the rest into cells; a vector visits another cell only if, by
    the triangle inequality, something within reach may lie there. Each cell,
    or part of a large one, is joined in a task of its own. How many cells a
    vector visits depends on the data: few where vectors form clusters, up to
    half of all where they point everywhere.
    """
    ship_task_code()
    rows = written(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        _survey, "vec_id long, key binary, unit array<double>"), "units")
    # All rows with one key have the same unit vector.
    different = written(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "different")

    n = different.count()
    sample = different.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("unit").collect()
    pivots = choose_pivots([np.array(r.unit) for r in sample], min(MOST, max(FEWEST, n // CELL)))
    cells = different.select("unit").mapInArrow(
        lambda b: _spread(b, pivots), "dim long, cell long, n long, inner double, outer double").groupBy("dim", "cell").agg(
        F.sum("n").alias("n"), F.min("inner").alias("inner"), F.max("outer").alias("outer"))
    places: dict[int, list] = {}
    for number, r in enumerate(r for r in sorted(cells.collect()) for _ in range(-(-r.n // CELL))):
        places.setdefault(r.dim, []).append((number, r.cell, r.inner, r.outer))
    places = {dim: np.array(own, float) for dim, own in places.items()}

    reach = float(np.sqrt(2 - 2 * least))
    dealt = different.select("key", "first_id", "copies", "unit").mapInArrow(
        lambda b: _deal(b, pivots, places, reach),
        "place long, guest boolean, key binary, first_id long, copies long, unit array<double>")
    # More partitions than places, as hashing puts several places into one.
    found = written(dealt.repartition(4 * max(1, sum(map(len, places.values()))), "place").sortWithinPartitions(
        "place", "guest").mapInArrow(lambda b: _join(b, least), "key binary, near long, a long, b long"), "near")

    near = found.groupBy("key").agg(F.sum("near").alias("near"))
    groups = components(found.select("a", "b"))
    about = written(different.select("key", "first_id", "copies").join(near, "key", "left").join(
        groups.select(F.col("node").alias("first_id"), "label"), "first_id", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        F.coalesce("label", "first_id").alias("component_id")), "about")
    return rows.select("vec_id", "key").join(about, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_duplicates_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near duplicates among all embeddings of a folder."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
