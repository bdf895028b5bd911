"""End-to-end predictions: train, store, reload and score, or score from stored models.

Two families:

* **From history** (``predict_full``, ``predict_fast`` and their request
  forms): train one model per group, then score each pair's latest match.
  The default profile stores its models in a snapshot store and scores with
  the models read back; the fast profile keeps them in memory.
* **From the store** (``predict_proba``, ``predict_from_saved_*``, reports):
  take the current stored version of every model and score with it; nothing
  is trained.

The scored row is never a held-out match: features include the statistics of
the match being labelled and the latest match is itself a training row, so
these probabilities describe the fit, not validated forecasts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.config import MODEL_SCHEMA, SURFACES
from courtline.functions.names import display_name, percent_text
from courtline.operators import history, records, requests, scoring, training
from courtline.operators.pairs import valid_pair
from courtline.operators.pairs import canonical_pair
from courtline.plans.features import (FEATURE_COLUMNS, features_of_profiles, match_features, modelled,
                                      training_rows)
from courtline.session import cut_lineage, written
from courtline.sources import model_store

PAIR = ["player_1", "player_2"]
GROUP = ["player_1", "player_2", "surface"]
MODEL_COLS = [f.name for f in MODEL_SCHEMA.fields]


# ---------------------------------------------------------------- helpers

def surface_grid(pairs: DataFrame) -> DataFrame:
    """Every pair repeated for clay, grass and hard (a generator, no shuffle)."""
    return pairs.select(*PAIR, F.explode(F.array(*[F.lit(s) for s in SURFACES])).alias("surface"))


def stamp_models(trained: DataFrame, profile: str) -> DataFrame:
    """Give trained models the stored columns: profile, feature list, id and save time."""
    run = uuid.uuid4().hex
    now = time.time()
    out = training.with_feature_columns(trained, profile).withColumns({
        "model_id": F.abs(F.xxhash64(*GROUP, F.lit(profile), F.lit(run))),
        "trained_at": F.lit(now).cast("timestamp"),
    })
    return out.select(*MODEL_COLS)


def current_of_profile(models: DataFrame, profile: str) -> DataFrame:
    """Current version of every key of one profile, prepared for scoring."""
    current = model_store.current_models(models.where(F.col("profile") == profile))
    return scoring.prepare_models(current)


def latest_pair_rows(features: DataFrame) -> DataFrame:
    """Each pair's latest feature row on any surface (all feature columns)."""
    return history.latest_rows(features, PAIR, FEATURE_COLUMNS)


def latest_group_rows(features: DataFrame) -> DataFrame:
    """Each group's latest feature row on its modelled surface."""
    return history.latest_rows(modelled(features), GROUP, FEATURE_COLUMNS)


def group_records(features: DataFrame) -> DataFrame:
    """meetings, wins_1, wins_2 per group over feature rows on modelled surfaces."""
    return records.record_counts(modelled(features), GROUP)


# ---------------------------------------------------------------- scoring from the store

def score_with_stored(matches: DataFrame, models: DataFrame) -> DataFrame:
    """Every match of a group with a current stored model, scored by it, for each profile.

    Features are built only for pairs that have a model.
    """
    current = scoring.prepare_models(model_store.current_models(models))
    feats = features_of_profiles(matches, only_pairs=current.select(*PAIR))
    return scoring.score(feats, current.select(*GROUP, "profile", "model_id", "model_kind", "base_prob",
                                               "n_rows", "_trees"), [*GROUP, "profile"])


def predict_proba(matches: DataFrame, models: DataFrame) -> DataFrame:
    """Score every feature row with the current stored model of its group and profile."""
    return score_with_stored(matches, models).select(
        "match_id", "profile", "model_id", *PAIR, "label", "prob_1", "prob_2")


def predict_label(scored: DataFrame) -> DataFrame:
    return scored.select("match_id", "profile",
                         (F.col("prob_1") > 0.5).cast("int").alias("predicted_label"))


def win_percentages(scored: DataFrame) -> DataFrame:
    return scored.select("match_id", "profile", (F.col("prob_1") * 100).alias("pct_1"),
                         (F.col("prob_2") * 100).alias("pct_2"))


def favourite(p1="player_1", p2="player_2", a="prob_1", b="prob_2"):
    """player_1 when its chance is strictly higher, else player_2 (an even chance names player_2)."""
    return F.when(F.col(a) > F.col(b), F.col(p1)).otherwise(F.col(p2))


def predicted_winner(scored: DataFrame) -> DataFrame:
    return scored.select("match_id", "profile", *PAIR, favourite().alias("predicted_winner"))


def modelled_groups(labelled: DataFrame) -> DataFrame:
    """Distinct (pair, lower-cased surface) of cleaned rows on a modelled surface."""
    return (labelled.select(*PAIR, F.lower("surface").alias("surface"))
            .where(F.col("surface").isin(*SURFACES)).distinct())


def score_latest_with_saved(matches: DataFrame, models: DataFrame) -> DataFrame:
    """Every pair's latest feature row beside each current default-profile model of the pair, scored.

    One row per current model whose pair has a cleaned row on the model's
    surface. The scored row is the pair's latest match on any surface. The
    running history is built only for pairs that have such a model (the
    restriction runs before the history shuffle).
    """
    live = current_of_profile(models, "full").join(
        modelled_groups(canonical_pair(matches)), GROUP, "left_semi")
    feats = match_features(matches, "full", only_pairs=live.select(*PAIR))
    latest = latest_pair_rows(feats)
    return scoring.score(
        latest.withColumnRenamed("surface", "scored_surface"),
        live.select(*GROUP, "model_id", "model_kind", "base_prob", "_trees"), PAIR)


def predict_from_saved_full(matches: DataFrame, models: DataFrame) -> DataFrame:
    """Score every pair's latest match with each current default-profile model of the pair."""
    return score_latest_with_saved(matches, models).select(
        *GROUP, "model_id", F.col("match_id").alias("scored_match_id"), "prob_1", "prob_2")


def predict_from_saved_fast(matches: DataFrame, models: DataFrame) -> DataFrame:
    """Score each group's latest match on its surface with the current fast-profile model.

    Features are built only for pairs with a current fast-profile model.
    """
    current = current_of_profile(models, "fast")
    feats = match_features(matches, "fast", only_pairs=current.select(*PAIR))
    recs = group_records(feats)
    latest = latest_group_rows(feats)
    live = current.select(*GROUP, "model_id", "model_kind", "base_prob", "_trees")
    scored = scoring.score(latest, live, GROUP).join(recs, GROUP)
    return scored.select(
        *GROUP, "model_id", F.col("match_id").alias("scored_match_id"), "meetings", "wins_1",
        "wins_2", "prob_1", "prob_2", (F.col("prob_1") * 100).alias("pct_1"),
        (F.col("prob_2") * 100).alias("pct_2"),
        favourite(a="pct_1", b="pct_2").alias("predicted_winner"))


def outcome_shares(predictions: DataFrame) -> DataFrame:
    """Two rows per scored group: each player with their winning probability."""
    sides = F.array(
        F.struct(F.lit(1).alias("side"), F.col("player_1").alias("player"),
                 F.col("prob_1").alias("probability")),
        F.struct(F.lit(2).alias("side"), F.col("player_2").alias("player"),
                 F.col("prob_2").alias("probability")))
    return predictions.select(*GROUP, F.inline(sides))


def percent_texts(predictions: DataFrame) -> DataFrame:
    return predictions.select(*GROUP, percent_text("pct_1").alias("pct_1_text"),
                              percent_text("pct_2").alias("pct_2_text"))


def verdict(predictions: DataFrame) -> DataFrame:
    """The fast profile's verdict with display names and percentages as text."""
    return predictions.select(
        *GROUP, display_name("surface").alias("surface_display"),
        display_name("player_1").alias("player_1_display"),
        display_name("player_2").alias("player_2_display"),
        "meetings", "wins_1", "wins_2",
        display_name("predicted_winner").alias("winner_display"),
        percent_text("pct_1").alias("pct_1_text"), percent_text("pct_2").alias("pct_2_text"))


def model_fit_report(matches: DataFrame, models: DataFrame) -> DataFrame:
    """Log loss of each current stored model over its group's present rows, and its stored size."""
    p = F.least(F.greatest(F.col("prob_1"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return score_with_stored(matches, models).groupBy(*GROUP, "profile", "model_id").agg(
        F.count(F.lit(1)).alias("rows"), F.first("n_rows").alias("stored_rows"),
        F.avg(loss).alias("log_loss"))


def model_coverage(features: DataFrame, models: DataFrame) -> DataFrame:
    """Per profile and surface: groups with history, how many have a current model, and orphans."""
    groups = training_rows(features).select(*GROUP).distinct().withColumn("_g", F.lit(True))
    current = model_store.current_models(models).select(*GROUP, "profile").withColumn("_m", F.lit(True))
    profiles = groups.sparkSession.createDataFrame([(p,) for p in ("full", "fast")], "profile string")
    # Each side is one row per key; the outer join lines up groups and models per profile.
    grid = groups.crossJoin(F.broadcast(profiles))
    both = grid.join(current, [*GROUP, "profile"], "full_outer")
    counts = both.where(F.col("surface").isin(*SURFACES)).groupBy("profile", "surface").agg(
        F.count_if(F.col("_g")).alias("groups"),
        F.count_if(F.col("_g") & F.col("_m")).alias("covered"),
        F.count_if(F.col("_g") & F.col("_m").isNull()).alias("missing"),
        F.count_if(F.col("_m") & F.col("_g").isNull()).alias("orphaned"))
    full_grid = profiles.crossJoin(
        groups.sparkSession.createDataFrame([(s,) for s in SURFACES], "surface string"))
    return full_grid.join(counts, ["profile", "surface"], "left").na.fill(
        0, ["groups", "covered", "missing", "orphaned"]).select(
        "profile", "surface", "groups", "covered", "missing", "orphaned")


# ---------------------------------------------------------------- training and scoring

def train_profile(features: DataFrame, profile: str, only_groups: DataFrame | None = None) -> DataFrame:
    """Train the models of a profile on its feature rows (optionally only some groups)."""
    rows = training_rows(features)
    if only_groups is not None:
        rows = rows.join(only_groups.select(*GROUP).distinct(), GROUP, "left_semi")
    return stamp_models(training.train_models(rows, profile), profile)


def predict_full(spark: SparkSession, features: DataFrame, store: str,
                 only_groups: DataFrame | None = None) -> DataFrame:
    """Train, upsert into ``store``, read back and score each valid pair's latest match.

    One row per valid pair and surface (or per asked group when
    ``only_groups`` is given): status 'ok' with probabilities when the pair
    played on the surface, else 'no_surface_history' with NULL results.
    """
    trained = train_profile(features, "full", only_groups)
    model_store.save_models(spark, trained, store)
    reloaded = current_of_profile(model_store.load_models(spark, store), "full")
    valid = features.where(valid_pair())
    latest = latest_pair_rows(valid)
    groups = modelled(valid).select(*GROUP).distinct().withColumn("_has", F.lit(True))
    grid = surface_grid(latest.select(*PAIR))
    if only_groups is not None:
        grid = grid.join(only_groups.select(*GROUP).distinct(), GROUP, "left_semi")
    scored = scoring.score(
        latest.withColumnRenamed("surface", "scored_surface"),
        reloaded.select(*GROUP, "model_kind", "base_prob", "_trees"), PAIR)
    joined = grid.join(groups, GROUP, "left").join(
        scored.select(*GROUP, "match_id", "prob_1", "prob_2"), GROUP, "left")
    ok = F.col("_has").isNotNull()
    return joined.select(
        *GROUP, F.when(ok, "ok").otherwise("no_surface_history").alias("status"),
        F.when(ok, F.col("match_id")).alias("scored_match_id"),
        F.when(ok, F.col("prob_1")).alias("prob_1"), F.when(ok, F.col("prob_2")).alias("prob_2"))


def predict_fast(features: DataFrame, only_groups: DataFrame | None = None) -> DataFrame:
    """Record, in-memory model and scored latest surface match for every valid pair and surface."""
    trained = training.train_models(
        training_rows(features) if only_groups is None else
        training_rows(features).join(only_groups.select(*GROUP).distinct(), GROUP, "left_semi"),
        "fast")
    models = scoring.prepare_models(training.with_feature_columns(trained, "fast"))
    valid = features.where(valid_pair())
    latest = latest_group_rows(valid)
    recs = group_records(valid)
    scored = scoring.score(latest, models.select(*GROUP, "model_kind", "base_prob", "_trees"), GROUP)
    grid = surface_grid(valid.select(*PAIR).distinct())
    if only_groups is not None:
        grid = grid.join(only_groups.select(*GROUP).distinct(), GROUP, "left_semi")
    joined = grid.join(recs, GROUP, "left").join(
        scored.select(*GROUP, "match_id", "prob_1", "prob_2"), GROUP, "left")
    ok = F.col("meetings").isNotNull()
    out = joined.select(
        *GROUP, F.when(ok, "ok").otherwise("no_surface_history").alias("status"),
        F.when(ok, F.col("match_id")).alias("scored_match_id"),
        "meetings", "wins_1", "wins_2",
        F.when(ok, F.col("prob_1")).alias("prob_1"), F.when(ok, F.col("prob_2")).alias("prob_2"))
    return out.withColumns({"pct_1": F.col("prob_1") * 100, "pct_2": F.col("prob_2") * 100}) \
              .withColumn("predicted_winner", F.when(ok, favourite(a="pct_1", b="pct_2")))


# ---------------------------------------------------------------- requests

def request_frame(requests_df: DataFrame, rows: DataFrame,
                  models: DataFrame | None = None) -> DataFrame:
    """Requests expanded per surface with their status (see :func:`requests.request_status`).

    ``rows`` are cleaned match rows with ``player_1``, ``player_2`` and
    ``surface`` (labelled matches or feature rows); no history is needed.
    """
    expanded = requests.expand_requests(requests_df)
    pairs = rows.select(*PAIR).distinct()
    groups = modelled_groups(rows)
    mods = None
    if models is not None:
        mods = models.where(F.col("profile") == "full").select(*GROUP).distinct()
    return requests.request_status(expanded, pairs, groups, mods)


def answer_requests(status: DataFrame, answers: DataFrame, columns) -> DataFrame:
    """Attach per-group answers to requests whose status is 'ok'; other rows get NULLs."""
    ok = F.col("status") == "ok"
    joined = status.join(answers.select(*GROUP, *columns), GROUP, "left")
    return joined.select("request_id", "surface", *PAIR, "status",
                         *[F.when(ok, F.col(c)).alias(c) for c in columns])


def asked_groups(status: DataFrame) -> DataFrame:
    return status.where(F.col("status") == "ok").select(*GROUP).distinct()


def asked_features(status: DataFrame, matches: DataFrame, profile: str) -> tuple[DataFrame, DataFrame]:
    """The groups asked about, and the feature rows of their pairs, written once for several readers."""
    asked = cut_lineage(asked_groups(status))
    return asked, written(match_features(matches, profile, only_pairs=asked), "features")


def predict_full_requests(spark: SparkSession, requests_df: DataFrame, matches: DataFrame,
                          store: str) -> DataFrame:
    status = request_frame(requests_df, canonical_pair(matches))
    asked, features = asked_features(status, matches, "full")
    answers = predict_full(spark, features, store, asked)
    out = answer_requests(status, answers, ["scored_match_id", "prob_1", "prob_2"])
    return out.select("request_id", *PAIR, "surface", "status", "scored_match_id", "prob_1", "prob_2")


def predict_fast_requests(requests_df: DataFrame, matches: DataFrame) -> DataFrame:
    status = request_frame(requests_df, canonical_pair(matches))
    asked, features = asked_features(status, matches, "fast")
    cols = ["scored_match_id", "meetings", "wins_1", "wins_2", "prob_1", "prob_2", "pct_1",
            "pct_2", "predicted_winner"]
    out = answer_requests(status, predict_fast(features, asked), cols)
    return out.select("request_id", *PAIR, "surface", "status", *cols)


def request_status(requests_df: DataFrame, matches: DataFrame, models: DataFrame) -> DataFrame:
    return request_frame(requests_df, canonical_pair(matches), models).select(
        "request_id", "surface", *PAIR, "status")


def saved_answers(matches: DataFrame, models: DataFrame) -> dict[str, DataFrame]:
    """Static lookups to answer any request from stored default-profile models.

    ``pairs`` and ``groups`` say which pairs and surfaces have history,
    ``modelled`` which have any stored 'full' model, and ``scored`` holds,
    per group with history and a current model, the scored latest pair match.
    Each is one row per key, so its size follows the number of pairs, not of
    requests.
    """
    labelled = canonical_pair(matches)
    model_keys = models.where(F.col("profile") == "full").select(*GROUP).distinct()
    return {"pairs": labelled.select(*PAIR).distinct(), "groups": modelled_groups(labelled),
            "modelled": model_keys,
            "scored": predict_from_saved_full(matches, models)}


def answer_from_lookups(requests_df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Expand requests per surface, give each a status and attach the stored-model answer."""
    expanded = requests.expand_requests(requests_df)
    status = requests.request_status(expanded, lookups["pairs"], lookups["groups"],
                                     lookups["modelled"])
    return answer_requests(status, lookups["scored"],
                           ["scored_match_id", "model_id", "prob_1", "prob_2"])


def answer_requests_saved(requests_df: DataFrame, matches: DataFrame, models: DataFrame,
                          precomputed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Answer requests from stored default-profile models, scoring each asked group once.

    Statuses need only the cleaned pairs; the running history is built for
    the asked pairs alone. With ``precomputed`` lookups (see
    :func:`saved_answers`) requests are joined to ready answers instead.
    """
    if precomputed is not None:
        return answer_from_lookups(requests_df, precomputed)
    status = request_frame(requests_df, canonical_pair(matches), models)
    asked = asked_groups(status)
    current = current_of_profile(models, "full").join(asked, GROUP, "left_semi")
    feats = match_features(matches, "full", only_pairs=asked.select(*PAIR))
    latest = latest_pair_rows(feats)
    scored = scoring.score(latest.withColumnRenamed("surface", "scored_surface"),
                           current.select(*GROUP, "model_id", "model_kind", "base_prob", "_trees"),
                           PAIR).withColumnRenamed("match_id", "scored_match_id")
    return answer_requests(status, scored, ["scored_match_id", "model_id", "prob_1", "prob_2"])
