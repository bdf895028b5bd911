"""Language of texts: Bayesian fusion of the text with the page's declared language and its address."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import words
from courtline.llm.tables import written
from courtline.session import ship_task_code

#: Texts of each language to learn from, about, and slots for the hashes of three bytes.
SAMPLE, SLOTS = 4_000, 1 << 15
#: Neighbouring bytes depend on each other: a long text counts as this many independent draws.
EVIDENCE = 100
#: Chance that a page declares its true language.
DECLARED = 0.9
#: Pages that a level of the address needs to weigh as much as the level above it.
SMOOTH = 5.0
#: What a text is called that fits no known language better than random bytes.
UNKNOWN = "und"


def triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all three neighbouring bytes, A-Z in lower case, and how many come before each text (and in all).

    Triples with a digit or ASCII symbol tell nothing and are left out.
    """
    data, offsets = words.byte_view(column)
    data = words.lower(data)
    plain = (data >= 97) & (data <= 122) | (data >= 128) | (data == 32)
    x = data.astype(np.uint32)
    code = x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)
    use = plain[:-2] & plain[1:-1] & plain[2:]
    for edge in offsets[1:-1]:
        use[max(0, edge - 2):edge] = False
    at = np.flatnonzero(use)
    return (code[at] * np.uint32(0x9E3779B1)) >> np.uint32(17), np.searchsorted(at, offsets)


def learn(docs: DataFrame, rows: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages, and for each the logarithm of how much likelier than chance each slot is.

    Every ``lang`` in ``docs`` is a language, however rare. Each is learned from
    all its rows or, if it has more than ``rows``, from about that many.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for piece in words.pieces(batches):
            slots, first = triples(piece.column(0))
            for lang, a, b in zip(piece.column(1).to_pylist(), first[:-1], first[1:]):
                total.setdefault(lang, np.zeros(SLOTS, np.int64))
                total[lang] += np.bincount(slots[a:b], minlength=SLOTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()), pa.array([c.tobytes() for c in total.values()], pa.binary())],
            ["lang", "counts"])

    known = docs.where("lang is not null").select("text", "lang", F.xxhash64("doc_id", "text").alias("turn"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    chosen = F.shiftrightunsigned("turn", 11) / float(1 << 53) * F.col("n") < rows
    texts = written(known.join(F.broadcast(sizes), "lang").where(chosen).select("text", "lang"), "sample")
    total: dict[str, np.ndarray] = {}
    # One partition's counts at a time: they take 256 KB a language.
    for lang, counts in texts.coalesce(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        total[lang] = total.get(lang, 0) + np.frombuffer(counts, np.int64)
    languages = sorted(total)
    table = np.array([total[x] for x in languages], float).reshape(len(languages), SLOTS) + 0.1
    return languages, np.log(table / table.sum(1, keepdims=True) * SLOTS).astype(np.float32)


def _prior(levels: list[str], declared: list[Column]) -> Column:
    """Chance of each language by address: each level's pages, without this one, smoothed by the level above."""
    n = len(declared)
    chance = F.array(*[F.lit(1.0 / n)] * n)
    own = F.array(*[d.cast("double") for d in declared])
    for level in levels:
        rest = F.zip_with(F.col(level), own, lambda c, o: c - o)
        total = F.aggregate(rest, F.lit(0.0), lambda a, x: a + x)
        chance = F.zip_with(rest, chance, lambda c, p: (c + SMOOTH * p) / (total + SMOOTH))
    return chance


def page_evidence(pages: DataFrame, languages: list[str]) -> DataFrame:
    """For each ``doc_id`` of ``pages``, the logarithm of each language's chance before the text is read.

    ``pages`` has ``doc_id``, ``url`` and ``html``. Of several pages of a
    document the first by address counts. What all pages of a host, of its
    domain and of its suffix declare, those without a document included,
    counted by grouped aggregation, is the prior; the page's own declaration is then weighed in.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    lang = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    rows = written(pages.where("url is not null").select(
        "doc_id", host.alias("host"), F.coalesce(lang, F.lit("")).alias("declared"), F.xxhash64("url").alias("turn"))
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("world", F.lit(0)), "pages")
    declared = [F.col("declared") == x for x in languages]
    joined = rows.where("doc_id is not null").groupBy("doc_id").agg(
        F.min_by(F.struct("host", "declared", "domain", "suffix", "world"), "turn").alias("page")).select("doc_id", "page.*")
    for level in ("world", "suffix", "domain", "host"):
        counts = rows.groupBy(level).agg(
            F.array(*[F.count_if(d).cast("double") for d in declared]).alias(f"{level}_counts"))
        joined = joined.join(counts, level)
    known = F.exists(F.array(*declared), lambda d: d)
    miss = (1 - DECLARED) / max(1, len(languages) - 1)
    said = F.array(*[F.when(~known, 1.0).when(d, DECLARED).otherwise(miss) for d in declared])
    prior = _prior(["world_counts", "suffix_counts", "domain_counts", "host_counts"], declared)
    return joined.select("doc_id", F.zip_with(prior, said, lambda p, s: F.log(p) + F.log(s)).alias("before"))


def identify_language(docs: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Name the language of every text.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, of which a bounded sample
    of each language is learned from; it plays no part in a row's own answer. ``pages`` may
    give evidence for some documents. Returns ``doc_id``, ``language``,
    ``probability`` and ``kept`` for each row. Texts that fit no known
    language better than random bytes are ``und`` and not kept, whatever their
    page says; nor are null and blank ones. Texts without three letters in a
    row are too short to judge and kept: their page names the language, and
    without a page they are ``und``.
    """
    ship_task_code()
    languages, table = learn(docs)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.pieces(batches):
            slots, first = triples(piece.column(1))
            full = np.diff(first) > 0
            sums = np.zeros((piece.num_rows, len(languages)))
            for k, row in enumerate(table):
                if full.any():
                    sums[full, k] = np.add.reduceat(row[slots], first[:-1][full], dtype=np.float64)
            n = np.maximum(1, np.diff(first))
            sums *= np.minimum(1, EVIDENCE / n)[:, None]
            short = ~full
            short[short] = [bool(x and x.strip()) for x in piece.column(1).filter(pa.array(short)).to_pylist()]
            at = np.arange(piece.num_rows + 1, dtype=np.int32) * len(languages)
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.ListArray.from_arrays(at, pa.array(sums.reshape(-1))), pa.array(short)],
                ["doc_id", "fit", "short"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        fit, "doc_id long, fit array<double>, short boolean")
    if pages is None or not languages:
        both = texts.withColumn("before", F.lit(None).cast("array<double>"))
    else:
        both = texts.join(page_evidence(pages, languages), "doc_id", "left")
    none = F.array(*[F.lit(0.0)] * len(languages)).cast("array<double>")
    score = F.zip_with("fit", F.coalesce("before", none), lambda a, b: a + b)
    best = both.select("doc_id", "fit", "short", F.col("before").isNotNull().alias("paged"), score.alias("score")).withColumn("top", F.array_max("score"))
    names = F.array(*[F.lit(x) for x in languages]).cast("array<string>")
    fits = F.coalesce(F.array_max("fit") > 0, F.lit(False))
    named = fits | F.col("short") & F.col("paged")
    share = 1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    return best.select(
        "doc_id", F.when(named, F.get(names, F.array_position("score", F.col("top")).cast("int") - 1))
        .otherwise(UNKNOWN).alias("language"), F.when(named, share).alias("probability"),
        (fits | F.col("short")).alias("kept"))


def pages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's web pages with the id of the document each holds, which ends the path of its address."""
    number = F.regexp_extract("url", r"^[^?#]*/(\d{1,18})(?:\.\w+)?/?(?:[?#]|$)", 1)
    return spark.read.parquet(f"{folder}/pages.parquet").select(
        F.when(number != "", number).cast("long").alias("doc_id"), "url", "html")


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of all documents of a folder, with the evidence of its web pages."""
    return identify_language(spark.read.parquet(f"{folder}/documents.parquet"), pages_of_documents(spark, folder))
