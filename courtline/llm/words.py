"""Words of many texts at once, as NumPy arrays over the texts' bytes.

A word is a run of bytes other than space and the five ASCII control characters
from tab to carriage return. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled together up to this many bytes; a longer text is handled whole, on its own.
PIECE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: none) and, for each text, where it begins; one more offset ends the last."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts together stay under ``limit`` bytes, or hold one text."""
    for batch in batches:
        _, offsets = byte_view(batch.column(batch.schema.get_field_index(column)))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashed sequences put one after the other."""
    return mix(left * np.uint64(_BASE) + right + np.uint64(0x632BE59BD9B4E019))


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def split(data: np.ndarray, offsets: np.ndarray,
          apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and the number of words before each text (and in all).

    ``apart`` says for each of the 256 bytes whether it stands between words.
    """
    inside = ~apart[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = stops - starts
    first = np.cumsum(lengths) - lengths
    source = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    letters = data[source + np.repeat(starts, lengths)].astype(np.uint64)
    letters += np.uint64(1)
    letters *= powers[source]
    return mix(np.add.reduceat(letters, first) + lengths.astype(np.uint64))


def runs(x: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive items of ``x`` (fewer than that: none)."""
    out, have, done = None, x, 0
    power = 1
    while True:
        if length & power:
            if out is None:
                out = have
            else:
                n = max(0, min(len(out), len(have) - done))
                out = chain(out[:n], have[done:done + n])
            done += power
        if done == length:
            return out[:max(0, len(x) - length + 1)]
        have = chain(have[:max(0, len(have) - power)], have[power:])
        power *= 2
