"""Byte-level BPE: a minimal perfect hash for pre-tokens in the vocabulary, merges from a heap for the rest."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import words
from courtline.session import ship_task_code

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoded words that a task remembers, about 120 MB; beyond, it keeps those that came up again.
REMEMBERED = 500_000

_SPREAD, _STEP = 0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15
# Any white space or separator next to a space; such texts are split by the full pattern.
_UNEVEN = regex.compile(r"[\s\x1c-\x1f\x85] |^ | $| [\s\x1c-\x1f\x85]")


def read_ranks(path: str) -> list[bytes]:
    """The byte string of each id, from a file of base64 strings and ranks."""
    with open(path, "rb") as lines:
        pairs = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines)]
    table = [b""] * (max(rank for rank, _ in pairs) + 1)
    for rank, token in pairs:
        table[rank] = token
    return table


def _hash_all(tokens: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(t) for t in tokens])
    data = np.frombuffer(b"".join(tokens), np.uint8)
    return words.hashes(data, np.append(0, ends[:-1]), ends)


class PerfectHash:
    """A place of its own in ``0..n-1`` for each of ``n`` keys.

    Keys fall into small buckets. Large buckets first, each takes the first
    displacement that sends all its keys to free places; buckets of one key
    then name theirs directly, as negative numbers.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        self.n = len(hashes)
        self.moves = np.zeros(self.n, np.int64)
        self.keys = np.zeros(self.n, np.int64)
        buckets: dict[int, list[int]] = {}
        for key, bucket in enumerate((hashes % np.uint64(len(self.moves))).tolist()):
            buckets.setdefault(bucket, []).append(key)
        own, free = hashes.tolist(), [True] * self.n
        singles = []
        for bucket, keys in sorted(buckets.items(), key=lambda kv: -len(kv[1])):
            if len(keys) == 1:
                singles.append((bucket, keys[0]))
                continue
            move = 0
            while True:
                shift = move * _STEP & 0xFFFFFFFFFFFFFFFF
                places = {(((own[k] ^ shift) * _SPREAD & 0xFFFFFFFFFFFFFFFF) >> 32) % self.n for k in keys}
                if len(places) == len(keys) and all(free[p] for p in places):
                    break
                move += 1
            self.moves[bucket] = move
            for k in keys:
                place = (((own[k] ^ shift) * _SPREAD & 0xFFFFFFFFFFFFFFFF) >> 32) % self.n
                free[place], self.keys[place] = False, k
        for (bucket, key), place in zip(singles, (p for p in range(self.n) if free[p])):
            self.moves[bucket], self.keys[place] = -1 - place, key

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """The only key that each hash can belong to."""
        move = self.moves[(hashes % np.uint64(len(self.moves))).astype(np.int64)]
        place = (((hashes ^ (move.astype(np.uint64) * np.uint64(_STEP))) * np.uint64(_SPREAD))
                 >> np.uint64(32)) % np.uint64(self.n)
        return self.keys[np.where(move < 0, -1 - move, place.astype(np.int64))]


class BytePairs:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, table: list[bytes]) -> None:
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        self.lengths = np.array([len(token) for token in table])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.ranks = {token: rank for rank, token in enumerate(table) if token}
        known = self.known = list(self.ranks.items())
        self.places = PerfectHash(_hash_all([token for token, _ in known]))
        self.size, self.single = len(table), [self.ranks.get(bytes([byte]), -1) for byte in range(256)]
        # The id that two ids join to
        self.joined = {left * self.size + right: rank for token, rank in known for i in range(1, len(token))
                       if (left := self.ranks.get(token[:i])) is not None
                       and (right := self.ranks.get(token[i:])) is not None}
        self.split = regex.compile(PATTERN)
        self.words: dict[str, bytes] = {}
        # Words that came up again after they were learned; these are kept longest.
        self.again: set[str] = set()

    def merge(self, token: bytes) -> list[int]:
        """Ids of a string that is not in the vocabulary: join the pair with the lowest rank, leftmost first.

        A part is named by its id. A heap entry is one number: the rank of a
        pair, which is also the id it joins to, before the place of its left part.
        """
        joined, size, n = self.joined.get, self.size, len(token)
        part = [self.single[byte] for byte in token]
        shift = n.bit_length()
        heap = [rank << shift | i for i in range(n - 1) if (rank := joined(part[i] * size + part[i + 1])) is not None]
        heapify(heap)
        after, before, low = list(range(1, n + 1)), list(range(-1, n)), (1 << shift) - 1
        while heap:
            top = heappop(heap)
            i, rank = top & low, top >> shift
            j = after[i]
            # An entry whose parts have been joined to others since has had its day.
            if j >= n or joined(part[i] * size + part[j]) != rank:
                continue
            k = after[i] = after[j]
            part[i], part[j], after[j] = rank, -size, n
            if k < n:
                before[k] = i
                if (new := joined(rank * size + part[k])) is not None:
                    heappush(heap, new << shift | i)
            h = before[i]
            if h >= 0 and (new := joined(part[h] * size + rank)) is not None:
                heappush(heap, new << shift | h)
        return [p for p in part if p >= 0]

    def _learn(self, new: list[str]) -> None:
        """Encode words, and remember them and the pre-tokens they consist of."""
        # Most words are ASCII letters after a space: one pre-token, which needs no pattern.
        tokens = {word for word in new if word.isascii() and word[1:].isalpha() and (word[0] == " " or word[0].isalpha())}
        cut = {word: self.split.findall(word) for word in new if word not in tokens}
        tokens = list(tokens.union(*cut.values()).difference(self.words))
        if tokens:
            raw = [token.encode() for token in tokens]
            for token, own, place in zip(tokens, raw, self.places.candidates(_hash_all(raw)).tolist()):
                known, rank = self.known[place]
                self.words[token] = array("i", [rank] if known == own else self.merge(own)).tobytes()
        for word, own in cut.items():
            self.words[word] = b"".join([self.words[token] for token in own])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as 32-bit numbers in a row.

        Where single spaces stand between other characters, no pre-token
        crosses the start of one, so each word with the space before it is
        encoded once.
        """
        cut = []
        for text in texts:
            own = [text] if _UNEVEN.search(text) else text.split(" ")
            if len(own) == 1:
                own = self.split.findall(text)
            else:
                own[1:] = [" " + word for word in own[1:]]
            cut.append(own)
        own = set().union(*cut)
        again = own.intersection(self.words)
        if len(self.words) > REMEMBERED:
            kept = again | self.again
            self.words = {word: self.words[word] for word in (kept if len(kept) < REMEMBERED else again)}
            self.again = set()
        self.again |= again
        self._learn(list(own - again))
        return [b"".join(map(self.words.__getitem__, own)) for own in cut]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for: first those of every token, then the second ones of longer tokens, and so on."""
        left, source = self.lengths[ids], self.begins[ids]
        at = np.cumsum(left)
        out = np.empty(at[-1] if len(at) else 0, np.uint8)
        at -= left
        while len(at):
            out[at] = self.bytes[source]
            more = left > 1
            left, source, at = left[more] - 1, source[more] + 1, at[more] + 1
        return out


def _round_trip(batches: Iterator[pa.RecordBatch], table, decoded: bool) -> Iterator[pa.RecordBatch]:
    # The worker keeps this value from task to task, and with it the words encoded so far.
    coder = table.value.get("coder")
    if coder is None:
        coder = table.value["coder"] = BytePairs(table.value["table"])
    for piece in words.pieces(batches):
        ids = coder.encode([text or "" for text in piece.column(1).to_pylist()])
        ends = np.cumsum([0, *map(len, ids)]) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        columns = [piece.column(0), pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(flat))]
        if decoded:
            columns.append(pa.array([coder.decode(flat[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][:len(columns)])


def encode(docs: DataFrame, rank_file: str, decoded: bool = False) -> DataFrame:
    """Token ids of each row's text: ``doc_id`` and ``ids``, and ``decoded``, the bytes they stand for, if asked for.

    ``rank_file`` is a path on the machine that starts the job; the vocabulary
    (under 1 MB) is sent to the tasks. Special tokens' strings are ordinary
    text. A null text counts as empty and has no ids; repeated rows are
    encoded alike; other columns play no part.
    """
    ship_task_code()
    table = docs.sparkSession.sparkContext.broadcast({"table": read_ranks(rank_file)})
    kind = "doc_id long, ids array<int>" + ", decoded binary" * decoded
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _round_trip(batches, table, decoded), kind)


def ids_digest(ids: str) -> Column:
    """Lowercase hex SHA-256 of decimal ids joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)


def token_counts_of_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents of a folder; returns counts and digests of ids and bytes.

    ``tokenizer_dir`` holds the rank file; by default the environment variable TOKENIZER_DIR names it.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode(spark.read.parquet(f"{folder}/documents.parquet"), rank_file, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
