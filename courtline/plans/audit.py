"""Looking back at answers and ahead at new results: what was known, what changed, and why a forecast says what it says."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.config import FEATURES, SURFACES
from courtline.operators import scoring
from courtline.operators.pairs import canonical_pair
from courtline.operators.requests import requested_pair
from courtline.plans.features import match_features, training_rows
from courtline.plans.merge import feed_winners, merge_match_feed
from courtline.plans.predict import score_latest_with_saved
from courtline.session import written
from courtline.sources.matches import nan_to_null

PAIR = ["player_1", "player_2"]
GROUP = [*PAIR, "surface"]
#: Running totals are built inside blocks of this many seconds, so that no pair is sorted whole.
BLOCK_SECONDS = 3600


# ---------------------------------------------------------------- records as they stood

def record_changes(matches: DataFrame, feed: DataFrame, pairs: DataFrame) -> DataFrame:
    """When and by how much the records of ``pairs`` change as the feed arrives.

    A version of a match counts from its arrival until the next version of the
    same match arrives; matches stored from the start have no ``at``. Columns:
    the pair, ``at``, ``rows`` (on any surface), and per modelled surface
    ``<surface>_meetings`` and ``<surface>_wins_1``.
    """
    seen = ["surface", "winner_name", "loser_name"]
    arrived = feed.groupBy("match_id", "ingested_at").agg(F.max(F.struct(*seen)).alias("match"))
    following = F.lead("ingested_at").over(Window.partitionBy("match_id").orderBy("ingested_at"))
    versions = arrived.select("match_id", "match.*", F.col("ingested_at").alias("since"), following.alias("until"))
    stored = canonical_pair(matches.select("match_id", *seen)).join(pairs, PAIR, "left_semi").join(
        feed.groupBy("match_id").agg(F.min("ingested_at").alias("until")), "match_id", "left").withColumn(
        "since", F.lit(None).cast("timestamp"))
    held = stored.unionByName(canonical_pair(versions).join(pairs, PAIR, "left_semi"))
    steps = held.select(*PAIR, F.lower("surface").alias("surface"), "label", F.inline(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("n")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("n"))))).where("n = 1 or at is not null")
    counts = [F.sum("n").alias("rows")]
    for surface in SURFACES:
        on = F.col("surface") == surface
        counts += [F.sum(F.when(on, F.col("n")).otherwise(0)).alias(f"{surface}_meetings"),
                   F.sum(F.when(on, F.col("n") * F.col("label")).otherwise(0)).alias(f"{surface}_wins_1")]
    return steps.groupBy(*PAIR, "at").agg(*counts)


def records_when_asked(requests: DataFrame, matches: DataFrame, feed: DataFrame) -> DataFrame:
    """The surface records that each request would have been answered with when it was asked.

    Three rows per request. A feed row that arrives at the very moment of a
    request counts. Requests and changes of a pair are put in one time line;
    running totals inside an hour are added to the totals of the hours before.
    """
    asked = requested_pair(requests).select("request_id", "requested_at", *PAIR, "valid")
    pairs = written(asked.where("valid").select(*PAIR).distinct(), "asked-pairs")
    changes = record_changes(matches, feed, pairs)
    counts = [c for c in changes.columns if c not in (*PAIR, "at")]
    line = changes.unionByName(
        asked.where("valid").select(*PAIR, F.col("requested_at").alias("at"), "request_id"), allowMissingColumns=True)
    line = written(line.withColumn("block", F.coalesce(
        F.floor(F.unix_seconds("at") / BLOCK_SECONDS), F.lit(-1 << 62))), "time-line")

    earlier = Window.partitionBy(*PAIR).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = line.groupBy(*PAIR, "block").agg(*[F.sum(c).alias(c) for c in counts]).select(
        *PAIR, "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts])
    # The range frame takes in everything of the same instant.
    inside = Window.partitionBy(*PAIR, "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stood = line.select("request_id", *PAIR, "block", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(c) for c in counts]
                        ).where("request_id is not null").join(before, [*PAIR, "block"])
    total = {c: F.col(c) + F.col(f"{c}_before") for c in counts}
    surfaces = F.array(*[F.struct(
        F.lit(s).alias("surface"), total[f"{s}_meetings"].alias("n"), total[f"{s}_wins_1"].alias("won")) for s in SURFACES])
    known = stood.select("request_id", *PAIR, total["rows"].alias("rows"), F.inline(surfaces))
    status = F.when(F.col("rows") == 0, "no_pair_history").when(F.col("n") == 0, "no_surface_history").otherwise("ok")
    met = F.col("n") > 0
    answers = known.select("request_id", "surface", *PAIR, status.alias("status"), F.when(met, F.col("n")).alias("meetings"),
                           F.when(met, F.col("won")).alias("wins_1"), F.when(met, F.col("n") - F.col("won")).alias("wins_2"))
    invalid = asked.where("not valid").select(
        "request_id", F.explode(F.array(*[F.lit(s) for s in SURFACES])).alias("surface"), *PAIR,
        F.lit("invalid_request").alias("status"))
    return answers.unionByName(invalid, allowMissingColumns=True)


# ---------------------------------------------------------------- drift

def largest_distance(values: DataFrame, keys: list[str]) -> DataFrame:
    """Compare old with new values per key: the Kolmogorov-Smirnov distance of the two samples.

    ``values`` has the ``keys``, ``value`` and the boolean ``is_new``. Returns
    the rows and nulls of both sides and ``distance``, which is null where a
    side has no values. Equal values are counted first; the counts are then
    ranged over the tasks, so that no key is summed up in one of them.
    """
    counts = values.groupBy(*keys, "value").agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    # Written once: the number of a task's range must be the same wherever it is used.
    ranged = written(counts.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()), "value-counts")
    present = ranged.where("value is not null")
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = present.groupBy(*keys, "part").agg(F.sum("old").alias("old_part"), F.sum("new").alias("new_part")).select(
        *keys, "part", *[f(F.sum(f"{side}_part")).alias(f"{side}_{name}") for side in ("old", "new") for name, f in (
            ("before", lambda s: F.coalesce(s.over(earlier), F.lit(0))), ("all", lambda s: s.over(Window.partitionBy(*keys))))])
    inside = Window.partitionBy(*keys, "part").orderBy("value")
    share = {side: F.try_divide(F.col(f"{side}_before") + F.col(f"{side}_here"), F.col(f"{side}_all")) for side in ("old", "new")}
    distance = present.select(*keys, "part", *[F.sum(side).over(inside).alias(f"{side}_here") for side in ("old", "new")]).join(
        parts, [*keys, "part"]).groupBy(*keys).agg(F.max(F.abs(share["old"] - share["new"])).alias("distance"))
    missing = F.col("value").isNull()
    return ranged.groupBy(*keys).agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
        F.sum(F.when(missing, F.col("old")).otherwise(0)).alias("old_missing"),
        F.sum(F.when(missing, F.col("new")).otherwise(0)).alias("new_missing")).join(distance, keys, "left")


def feature_drift(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """How far each feature of the feed's new matches lies from the matches the models learned from.

    One row per modelled surface and feature. New matches get their features
    from the merged table; only their pairs are rebuilt there.
    """
    fresh = written(feed_winners(feed, ["match_id", "winner_name", "loser_name"]).join(
        matches.select("match_id"), "match_id", "left_anti"), "new-matches")
    old = training_rows(match_features(nan_to_null(matches)))
    merged = nan_to_null(merge_match_feed(matches, feed))
    new = training_rows(match_features(merged, only_pairs=canonical_pair(fresh))).join(
        fresh.select("match_id"), "match_id", "left_semi")
    features = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES])
    values = [rows.select("surface", F.lit(is_new).alias("is_new"), F.inline(features)) for rows, is_new in ((old, False), (new, True))]
    found = largest_distance(values[0].union(values[1]), ["surface", "feature"])
    every = matches.sparkSession.createDataFrame([(s, f) for s in SURFACES for f in FEATURES], "surface string, feature string")
    sizes = ["old_rows", "new_rows", "old_missing", "new_missing"]
    return every.join(found, ["surface", "feature"], "left").na.fill(0, sizes).select("surface", "feature", *sizes, "distance")


# ---------------------------------------------------------------- explanations

def explain_forecasts(matches: DataFrame, models: DataFrame) -> DataFrame:
    """How much each feature moves each stored default-profile forecast towards player 1.

    Sixteen rows per forecast; see :func:`courtline.operators.scoring.contributions`.
    """
    scored = score_latest_with_saved(matches, models)
    unknown = F.array(*[F.lit(None).cast("double") for _ in FEATURES])
    none = F.array(*[F.lit(0.0) for _ in FEATURES])
    features = scoring.feature_vector()
    parts = F.when(F.col("model_kind") == "constant", none).otherwise(scoring.contributions(F.col("_trees"), features))
    rows = F.arrays_zip(F.array(*[F.lit(c) for c in FEATURES]).alias("feature"), features.alias("value"), parts.alias("part"))
    baseline = scoring.probability(F.col("model_kind"), F.col("base_prob"), F.col("_trees"), unknown)
    return scored.select(*GROUP, "model_id", F.col("match_id").alias("scored_match_id"), baseline.alias("baseline_prob"),
                         F.inline(rows).alias("feature", "value", "part")).select(
        *GROUP, "feature", "model_id", "scored_match_id", "value", F.round("part", 9).alias("contribution"), "baseline_prob")
