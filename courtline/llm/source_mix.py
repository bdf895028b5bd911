"""Mixing sources to target weights: a min-cost flow from documents' membership patterns to source quotas."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from heapq import heappop, heapreplace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import written

#: Patterns of sources that a mix may have: they are planned in the driver, about 1 KB each.
MAX_PATTERNS = 200_000
#: Slices of a pattern's documents in seeded order; only the totals of slices are summed up in one place.
SLICES = 1 << 14


def targets(sizes: Sequence[float], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` times all sizes by weight, none above ``most`` times its size.

    What is cut off is shared again by weight among the rest, until nothing is above.
    """
    out, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else weights[i] * unit
        left -= sum(out[i] for i in full)
        full = set(full)
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def route(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[float], passes: int) -> list[int]:
    """Words to take from each pattern so that every source gets its quota at the least cost.

    A pattern is the sources its documents belong to, and their words. Taking
    its words for the k-th time costs k - 1 a word, so the cost is convex and
    repetition is spread evenly. Each quota is sent along the cheapest path
    left, which may take a pattern over from another source that then turns
    to a pattern of its own. What no path can carry stays unfilled.
    """
    load, flow = [0] * len(patterns), [dict.fromkeys(sources, 0) for sources, _ in patterns]
    # Each source's patterns, those taken least often first; and those that it could take over, by who has them.
    open_: list[list[tuple[int, int]]] = [[] for _ in quotas]
    held: list[dict[int, dict[int, None]]] = [{} for _ in quotas]
    for p, (sources, words) in enumerate(patterns):
        for s in sources if words else ():
            open_[s].append((0, p))

    def cheapest(s: int) -> tuple[int, int] | None:
        """The source's pattern with the fewest passes so far, and these."""
        while open_[s]:
            done, p = open_[s][0]
            now = load[p] // patterns[p][1]
            if now == done:
                return done, p
            # Passes only grow, so an outdated entry is too low and comes up here in time.
            heappop(open_[s]) if now >= passes else heapreplace(open_[s], (now, p))
        return None

    def change(p: int, s: int, amount: int) -> None:
        before = flow[p][s]
        flow[p][s] += amount
        if bool(before) != bool(flow[p][s]):
            for other in patterns[p][0]:
                if other != s:
                    own = held[other].setdefault(s, {})
                    own.pop(p) if before else own.setdefault(p)

    for start, quota in enumerate(quotas):
        need = round(quota)
        while need > 0:
            # Breadth first over sources; a path costs what the next pass over its last pattern does.
            came: dict[int, tuple[int, int] | None] = {start: None}
            queue, best = deque([start]), None
            while queue and (best is None or best[0]):
                s = queue.popleft()
                if (found := cheapest(s)) and (best is None or found[0] < best[0]):
                    best = (*found, s)
                for other, own in held[s].items():
                    if own and other not in came:
                        came[other] = (s, next(iter(own)))
                        queue.append(other)
            if best is None:
                break
            done, p, end = best
            amount, path, at = min(need, (done + 1) * patterns[p][1] - load[p]), [], end
            while (step := came[at]) is not None:
                amount = min(amount, flow[step[1]][at])
                path.append((at, *step))
                at = step[0]
            load[p] += amount
            change(p, end, amount)
            for at, before, through in path:
                change(through, at, -amount)
                change(through, before, amount)
            need -= amount
    return load


def mix(docs: DataFrame, weigh: Callable[[Sequence[str | None]], Sequence[float]], share: float = 1.5,
        passes: int = 2, seed: int = 17, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Choose how often to take each document so that sources get words in proportion to their weights.

    ``docs`` has ``doc_id``, ``text`` and ``sources``, an array of the sources
    a document belongs to (null is a source, too). ``weigh`` gives the weights
    of the sources, which it gets in code-point order with null last.

    Returns the documents (``doc_id``, ``size`` in words, ``sources`` and
    ``taken``, the words taken with repetition, and the columns of ``docs`` that
    ``keep`` names) and the sources (``source``,
    ``source_size`` and ``target``). Documents are taken whole, at most
    ``passes`` times, in an order that ``seed`` and the row fix, but for the
    last of each set of sources, of which only the words still missing are
    taken. Of rows that agree in id and size, any may come first. Documents without words, or
    without sources, are never taken. A mix with more than MAX_PATTERNS
    different sets of sources is refused.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sources = F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))
    pattern = F.to_json(F.array_sort(sources))
    # Rows without an id take their turn by their text, or all of one size would come at once.
    own = F.coalesce("doc_id", F.xxhash64("text"))
    rows = written(docs.select("doc_id", size.alias("size"), sources.alias("sources"), pattern.alias("pattern"),
                               F.xxhash64(F.lit(seed), own, size).alias("turn"), *keep), "sized")
    sums = rows.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size"))
    found = sums.limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} different sets of sources")

    names = sorted({s for r in found for s in r.sources}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    sizes = [0] * len(names)
    for r in found:
        for s in r.sources:
            sizes[number[s]] += r.size
    # Words of documents in several sources count once in the total that is shared out.
    total, alone = sum(r.size for r in found if r.sources), sum(sizes)
    quotas = targets(sizes, weigh(names), share * total / alone if alone else 0, passes)
    load = route([([number[s] for s in r.sources], r.size) for r in found], quotas, passes)
    spark = docs.sparkSession
    plan = spark.createDataFrame([(r.pattern, amount // r.size if r.size else 0, amount % r.size if r.size else 0)
                                  for r, amount in zip(found, load)], "pattern string, whole long, rest long")
    slice_ = F.shiftrightunsigned("turn", 50).cast("int")
    slices = rows.groupBy("pattern", slice_.alias("slice")).agg(F.sum("size").alias("n"))
    before = slices.withColumn("before", F.sum("n").over(Window.partitionBy("pattern").orderBy("slice")) - F.col("n"))
    order = Window.partitionBy("pattern", "slice").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    chosen = rows.withColumn("slice", slice_).join(before.drop("n"), ["pattern", "slice"]).join(
        F.broadcast(plan), "pattern").withColumn("more", F.greatest(F.lit(0), F.least("size", F.col("rest") - earlier)))
    return (chosen.select("doc_id", "size", "sources", (F.col("size") * F.col("whole") + F.col("more")).alias("taken"),
                          *keep),
            spark.createDataFrame(list(zip(names, sizes, quotas)), "source string, source_size long, target double"))


def three_one_two(names: Sequence[str | None]) -> list[float]:
    """Weights 3, 1, 2 and again."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(names))]


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of a folder by their source: half as many words again, weighted 3, 1, 2, repeating."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    taken, sources = mix(docs.select("doc_id", "text", F.array("source").alias("sources")), three_one_two)
    return taken.join(F.broadcast(sources), F.col("sources")[0].eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", "taken")
