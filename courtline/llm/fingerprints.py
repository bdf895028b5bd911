"""Document fingerprints: the smallest hashes of a text's shingles, as DataFrame functions only.

A fingerprint is a sorted array of at most ``SIZE`` numbers below 2**48. Those
of parts merge into that of the whole, and two of them estimate how much their
texts share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Hashes in a fingerprint; the standard error of a likeness is at most 0.5 / sqrt(SIZE), here 0.044.
SIZE, SHINGLE = 128, 5


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The ``size`` smallest hashes of a text's distinct runs of ``shingle`` words.

    A text with fewer words has one run of them all; one without words, or
    null, has an empty fingerprint.
    """
    words = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""),
                        lambda w: F.xxhash64(w))
    def smallest(own: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(own) - shingle, F.lit(0))),
                           lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(own, i + k) for k in range(shingle)]), 16))
        return F.when(F.size(own) == 0, F.array().cast("array<long>")).otherwise(
            F.slice(F.sort_array(F.array_distinct(runs)), 1, size))
    return _given(words, smallest)


def merge(left: Column, right: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def likeness(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of two texts' shingles that both have, 0 to 1; two without shingles are alike."""
    return _given(merge(left, right, size), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, left), right)) / F.size(both)))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise(
        (size - 1) * F.lit(2.0 ** 48) / F.element_at(sketch, -1))


def containment(part: Column, whole: Column, size: int = SIZE) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too; null where ``part`` has none."""
    both = likeness(part, whole, size) * distinct_shingles(merge(part, whole, size), size)
    return F.when(F.size(part) > 0, F.least(F.lit(1.0), both / distinct_shingles(part, size)))


def as_text(sketch: Column) -> Column:
    """Twelve hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 12, "0")), "")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, a half edited version of it, and compare it with that and with the next text.

    Documents stand in descending order of ``doc_id``, those without one last;
    rows that share an id stand in the order of a hash of their texts. After
    the last comes the first again. The edited text has the last half of its
    characters (rounded down) replaced by as many from the start of the next
    text, or all if that has fewer. Null texts count as empty. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` for each row;
    other columns play no part.

    Rows are dealt into ranges of ids. So that the last row of a range finds
    its successor, the first row of each range visits the range before it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("at"))
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("at", [i / n for i in range(1, n)], 10 * n)).first()[0]
    edges = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>")
    part = F.size(F.filter(edges, lambda c: c >= F.col("at")))
    heads = sorted(docs.groupBy(part.alias("part")).agg(F.max("at")).collect())
    visits = F.create_map(*[F.lit(x) for (_, head), (before, _) in zip(heads, heads[-1:] + heads[:-1])
                            for x in (head, before)]) if heads else F.lit(None).cast("map<long,int>")
    visit = F.struct(F.element_at(visits, F.col("at")).alias("part"), F.lit(True).alias("guest"))
    dealt = docs.select("*", F.inline(F.filter(F.array(
        F.struct(part.alias("part"), F.lit(False).alias("guest")), visit), lambda x: x["part"].isNotNull())))

    order = Window.partitionBy("part").orderBy("guest", F.desc("at"), F.xxhash64("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.char_length("text") - half),
                      F.coalesce(F.lead("text").over(order), F.lit("")).substr(F.lit(1), half))
    both = dealt.select("doc_id", "part", "guest", "at", "text", edited.alias("edited")).select(
        "*", fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("other"))
    return both.withColumn("next", F.lead("own").over(order)).where("not guest").select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents of a folder."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet"))
