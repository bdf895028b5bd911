"""Ready-made jobs over a folder of tables.

Each job takes a Spark session and the folder that holds the tables as
``<folder>/<table>.parquet`` (``matches``, ``match_feed``,
``matchup_requests``, ``saved_models``) and returns a DataFrame. Jobs that
write (model stores, merged tables, streams) put their output under the
session's shared checkpoint folder; the lower-level functions they call take
explicit output paths for production use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.config import PATTERN_COLUMNS, SURFACES
from courtline.functions import names as fn
from courtline.operators import history, pairs, quality, records, requests, sketches, training
from courtline.plans import features as feat
from courtline.plans import audit, curate, forecasts, merge, players, predict
from courtline.session import cut_lineage, scratch_path, written
from courtline.sources import model_store
from courtline.sources.matches import ingest_matches as ingest
from courtline.sources.matches import read_parquet, read_raw_matches, scan_matches
from courtline.sources.snapshots import read_current, write_version
from courtline.streaming import feed


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    return scan_matches(spark, table_path(folder, "matches"))


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "matchup_requests"), "request table")


def labelled_matches(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.canonical_pair(read_matches(spark, folder))


def surface_results(spark: SparkSession, folder: str) -> DataFrame:
    """Pair, lower-cased surface and label of every match: enough to size training groups, without history."""
    return labelled_matches(spark, folder).withColumn("surface", F.lower("surface")).select(
        "player_1", "player_2", "surface", "label")


# ---------------------------------------------------------------- cleaning and pairs

def drop_unnamed(spark: SparkSession, folder: str) -> DataFrame:
    """Match rows that name both players, otherwise unchanged (NaN kept as stored)."""
    raw = read_parquet(spark, table_path(folder, "matches"), "match table")
    return pairs.drop_unnamed(raw)


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Both names lower-cased for every named match."""
    return pairs.normalize_names(pairs.drop_unnamed(read_matches(spark, folder))).select(
        "match_id", "winner_name", "loser_name")


def canonical_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Every named match with its ordered pair and whether player 1 won."""
    return labelled_matches(spark, folder).select("match_id", "player_1", "player_2", "label")


def outcome_label(spark: SparkSession, folder: str) -> DataFrame:
    """1 when the alphabetically first player won, with the winner and player 1 shown."""
    return labelled_matches(spark, folder).select(
        "match_id", F.col("winner_name").alias("winner"), "player_1", "label")


def pair_key(spark: SparkSession, folder: str) -> DataFrame:
    """One order-independent pair value per named match."""
    return labelled_matches(spark, folder).select("match_id", fn.pair_key().alias("pair"))


def player_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Every player of a fully named match, with their place in the sorted picker list."""
    return records.player_roster(labelled_matches(spark, folder))


def impute_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks as the fast profile sees them: 999 when missing, truncated to INT."""
    return pairs.impute_ranks(pairs.drop_unnamed(read_matches(spark, folder))).select(
        "match_id", "winner_rank", "loser_rank")


def orient_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Winner and loser ranks moved to the sides of player 1 and player 2."""
    return pairs.orient_stats(labelled_matches(spark, folder), names=("rank",)).select(
        "match_id", "player_1", "player_2", "rank_1", "rank_2")


def orient_serve_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aces, double faults and break points moved to the two sides."""
    out = pairs.orient_stats(labelled_matches(spark, folder),
                             names=("aces", "double_faults", "bp_saved", "bp_faced"))
    return out.select("match_id", "aces_1", "aces_2", "double_faults_1", "double_faults_2",
                      "bp_saved_1", "bp_saved_2", "bp_faced_1", "bp_faced_2")


def orient_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Winner and loser ages moved to the two sides."""
    return pairs.orient_stats(labelled_matches(spark, folder), names=("age",)).select(
        "match_id", "age_1", "age_2")


def orient_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """The fast profile's prefix-swap orientation of ten winner/loser columns."""
    out = pairs.orient_by_pattern(labelled_matches(spark, folder))
    return out.select("match_id", *[f"{c}_{s}" for c in PATTERN_COLUMNS for s in (1, 2)])


# ---------------------------------------------------------------- history

def history_rows(spark: SparkSession, folder: str) -> DataFrame:
    return history.pair_history(labelled_matches(spark, folder).select(
        "match_id", "player_1", "player_2", "label", "tourney_date", "surface"))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each match's 1-based place in its pair's history."""
    return history_rows(spark, folder).select(
        "match_id", "player_1", "player_2", (F.col("prior_meetings") + 1).alias("position"))


def pair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier meetings and each side's earlier wins for every match."""
    return history_rows(spark, folder).select(
        "match_id", "player_1", "player_2", "prior_wins_1", "prior_wins_2", "prior_meetings")


def prior_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Player 1's share of the pair's earlier meetings won (0.0 at a first meeting)."""
    return history.prior_win_rate(history_rows(spark, folder)).select(
        "match_id", "prior_win_rate_1")


def latest_for_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's most recent match on any surface."""
    return history.latest_for_pair(labelled_matches(spark, folder)).select(
        "player_1", "player_2", "match_id", "tourney_date", "surface")


def latest_on_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's most recent match on each modelled surface."""
    rows = records.on_modelled_surface(labelled_matches(spark, folder))
    return history.latest_on_surface(rows).select(
        "player_1", "player_2", "surface", "match_id", "tourney_date")


# ---------------------------------------------------------------- features

def features(spark: SparkSession, folder: str, profile: str = "full") -> DataFrame:
    return feat.match_features(read_matches(spark, folder), profile)


def write_features(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    """Write a profile's feature table to a new shared folder and read it from there."""
    table = features(spark, folder, profile)
    path = scratch_path(spark, f"features-{profile}")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def match_features_full(spark: SparkSession, folder: str) -> DataFrame:
    """The default profile's feature table, written and read back."""
    return write_features(spark, folder, "full")


def match_features_fast(spark: SparkSession, folder: str) -> DataFrame:
    """The fast profile's feature table, written and read back."""
    return write_features(spark, folder, "fast")


def filter_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of every pair that some request names (a semi-join on the pair)."""
    asked = requests.requested_pair(read_requests(spark, folder)).where(
        F.col("player_1").isNotNull()).select("player_1", "player_2")
    # History never crosses pairs, so the others are left out before it is built.
    rows = feat.match_features(read_matches(spark, folder), "full", only_pairs=asked)
    return rows.select("match_id", "player_1", "player_2", "label", "prior_meetings")


def filter_surface(spark: SparkSession, folder: str, surface: str = "clay") -> DataFrame:
    """Feature rows on one surface, with history still counted over every surface."""
    rows = features(spark, folder, "full").where(F.col("surface") == surface)
    return rows.select("match_id", "player_1", "player_2", "surface", "prior_meetings",
                       "prior_wins_1")


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every training row: group, the sixteen features in model order and the label."""
    return feat.training_matrix(features(spark, folder, "full"))


def scoring_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid pair's feature row of its latest match on any surface."""
    return feat.scoring_snapshot(features(spark, folder, "full"))


# ---------------------------------------------------------------- records

def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair's record on clay, grass and hard."""
    return records.head_to_head(labelled_matches(spark, folder))


def head_to_head_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair's meetings and wins per season, over all surfaces."""
    return records.head_to_head_by_year(labelled_matches(spark, folder))


def player_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's matches, wins and losses on clay, grass and hard."""
    return records.player_records(labelled_matches(spark, folder))


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    """The default profile's positive-class weight per pair and surface."""
    return records.class_weight(head_to_head(spark, folder)).select(
        "player_1", "player_2", "surface", "meetings", "wins_1", "pos_weight")


def model_key(spark: SparkSession, folder: str) -> DataFrame:
    """The file-style label of each pair-and-surface model."""
    return records.model_keys(head_to_head(spark, folder))


def top_rivalries(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most played valid pairs with their records."""
    return records.top_rivalries(labelled_matches(spark, folder), 100)


def training_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Size and kind of fit of every training group, per profile."""
    rows = feat.training_rows(surface_results(spark, folder))
    return records.training_plan(rows)


def constant_models(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-form models of the groups that cannot split, for both profiles."""
    rows = feat.training_rows(surface_results(spark, folder))
    return records.constant_models(rows)


def display_name(spark: SparkSession, folder: str) -> DataFrame:
    """Display forms of every roster name and modelled surface."""
    roster = records.player_names(labelled_matches(spark, folder)).select(
        F.lit("player").alias("kind"), F.col("player").alias("value"))
    surfaces = spark.createDataFrame([("surface", s) for s in SURFACES], "kind string, value string")
    both = roster.unionByName(surfaces)
    return both.withColumn("display", fn.display_name("value"))


def match_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of raw match rows the jobs drop, cannot model or may double count."""
    raw = read_parquet(spark, table_path(folder, "matches"), "match table")
    return quality.match_quality_report(raw)


def ingest_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed copy of the raw match table (NaN as NULL), written under the shared folder."""
    return ingest(spark, table_path(folder, "matches"), scratch_path(spark, "matches"))


def curate_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches with one spelling per player and each match once; unusable rows are written beside them."""
    return curate.write_curated(spark, read_matches(spark, folder), scratch_path(spark, "curated"))


# ---------------------------------------------------------------- forecasts

def pre_match_features(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen features from what was known before each match, written and read back."""
    table = forecasts.pre_match_features(read_matches(spark, folder))
    path = scratch_path(spark, "features-before")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def forecast_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every match forecast by its surface's model of all earlier matches."""
    return forecasts.forecast_all_pairs(spark, pre_match_features(spark, folder), scratch_path(spark, "forecasts"))


def calibrate_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The all-pairs forecasts of matches since 2020, as stated and as corrected by how 2020 and 2021 came out."""
    return forecasts.calibrate_forecasts(spark, pre_match_features(spark, folder), scratch_path(spark, "calibration"))


def winning_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's longest run of wins and the run they are on."""
    return players.winning_streaks(curate.curate_matches(read_matches(spark, folder))[0])


def common_opponents(spark: SparkSession, folder: str) -> DataFrame:
    """Every two players compared through the opponents that both have played."""
    return players.common_opponents(curate.curate_matches(read_matches(spark, folder))[0])


def misspelt_names(spark: SparkSession, folder: str) -> DataFrame:
    """Player names that are probably slips for a more common name."""
    return players.misspelt_names(read_matches(spark, folder))


def identify_players(spark: SparkSession, folder: str) -> DataFrame:
    """The players of every match, from ids and names together."""
    return players.identify_players(read_matches(spark, folder))


def player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One rating per player from all results at once."""
    return forecasts.player_ratings(read_matches(spark, folder))


def answer_any_request(spark: SparkSession, folder: str) -> DataFrame:
    """Every request answered from overall ratings, also where the players never met."""
    return forecasts.answer_any_request(read_requests(spark, folder), read_matches(spark, folder))


def score_new_results(spark: SparkSession, folder: str) -> DataFrame:
    """What the stored model then in force said about each new result of the feed."""
    return forecasts.score_new_results(read_matches(spark, folder), read_feed(spark, folder),
                                       read_saved_models(spark, folder))


def backtest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """How both profiles, trained on the matches before 2020, would have forecast the later ones."""
    return forecasts.backtest_forecasts(spark, read_matches(spark, folder), scratch_path(spark, "backtest"))


# ---------------------------------------------------------------- requests

def expand_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request checked and repeated for clay, grass and hard."""
    return requests.expand_requests(read_requests(spark, folder))


def history_index(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs with any cleaned match, and distinct groups on modelled surfaces."""
    by_surface = labelled.groupBy("player_1", "player_2", F.lower("surface").alias("surface")).agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("label") == 1).alias("wins_1"),
        F.count_if(F.col("label") == 0).alias("wins_2"))
    pair_index = by_surface.select("player_1", "player_2").distinct()
    groups = by_surface.where(F.col("surface").isin(*SURFACES))
    return pair_index, groups


def records_of_requests(asked: DataFrame, matches: DataFrame) -> DataFrame:
    """The surface record of every requested pair over a match table, with a status where there is none."""
    expanded = requests.expand_requests(asked)
    pair_index, groups = history_index(pairs.canonical_pair(matches))
    answered = requests.request_status(expanded, pair_index, groups,
                                       carry=("meetings", "wins_1", "wins_2"))
    ok = F.col("status") == "ok"
    return answered.select(
        "request_id", "surface", "player_1", "player_2", "status",
        *[F.when(ok, F.col(c)).alias(c) for c in ("meetings", "wins_1", "wins_2")])


def head_to_head_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The surface record of every requested pair, with a status where there is none."""
    return records_of_requests(read_requests(spark, folder), read_matches(spark, folder))


# ---------------------------------------------------------------- stored models

def read_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    return model_store.read_models(spark, table_path(folder, "saved_models"))


def load_models(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every stored model, with its feature and tree counts."""
    current = model_store.current_models(read_saved_models(spark, folder))
    return current.select(
        "player_1", "player_2", "surface", "profile", "model_id", "model_kind", "feature_cols",
        "base_prob", "trees", F.size("feature_cols").alias("n_features"),
        F.size("trees").alias("n_trees"))


def store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved model version in the order of saving, with the time it was replaced."""
    return model_store.version_history(read_saved_models(spark, folder))


def save_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved version upserted into a fresh snapshot store, read back with model keys."""
    store = scratch_path(spark, "model-store")
    model_store.save_models(spark, read_saved_models(spark, folder), store)
    stored = model_store.load_models(spark, store)
    return model_store.with_model_key(stored).select(
        "model_id", "player_1", "player_2", "surface", "profile", "model_kind", "model_key",
        "feature_cols", "n_rows", "pos_weight", "base_prob", "trees", "trained_at")


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row scored with the current stored model of its group, per profile."""
    scored = predict.predict_proba(read_matches(spark, folder), read_saved_models(spark, folder))
    return scored.select("match_id", "profile", "model_id", "prob_1", "prob_2")


def predict_label(spark: SparkSession, folder: str) -> DataFrame:
    """The 0/1 class the stored model predicts for every feature row."""
    return predict.predict_label(
        predict.predict_proba(read_matches(spark, folder), read_saved_models(spark, folder)))


def win_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored-model win percentages of both sides for every feature row."""
    return predict.win_percentages(
        predict.predict_proba(read_matches(spark, folder), read_saved_models(spark, folder)))


def predicted_winner(spark: SparkSession, folder: str) -> DataFrame:
    """The player a stored model favours for every feature row."""
    return predict.predicted_winner(
        predict.predict_proba(read_matches(spark, folder), read_saved_models(spark, folder)))


def predict_from_saved_full(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's latest match scored with its current default-profile models."""
    return predict.predict_from_saved_full(read_matches(spark, folder),
                                           read_saved_models(spark, folder))


def predict_from_saved_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's latest surface match scored with its current fast-profile model."""
    return predict.predict_from_saved_fast(read_matches(spark, folder),
                                           read_saved_models(spark, folder))


def outcome_shares(spark: SparkSession, folder: str) -> DataFrame:
    """One row per player and probability for every scored pair and surface."""
    return predict.outcome_shares(predict_from_saved_full(spark, folder))


def percent_text(spark: SparkSession, folder: str) -> DataFrame:
    """The fast profile's stored-model percentages as text with two decimals."""
    return predict.percent_texts(predict_from_saved_fast(spark, folder))


def verdict_from_saved(spark: SparkSession, folder: str) -> DataFrame:
    """The fast profile's verdict from stored models, with display names."""
    return predict.verdict(predict_from_saved_fast(spark, folder))


def model_fit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss of every current stored model on its group's present rows."""
    return predict.model_fit_report(read_matches(spark, folder), read_saved_models(spark, folder))


def model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile and surface: groups with a current model, without one, and orphaned models."""
    return predict.model_coverage(surface_results(spark, folder), read_saved_models(spark, folder))


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Why each request and surface can or cannot be answered from history and stored models."""
    return predict.request_status(read_requests(spark, folder), read_matches(spark, folder),
                                  read_saved_models(spark, folder))


def answer_requests_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Every request answered on three surfaces from stored default-profile models."""
    return predict.answer_requests_saved(read_requests(spark, folder), read_matches(spark, folder),
                                         read_saved_models(spark, folder))


# ---------------------------------------------------------------- training

def materialised_features(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    """The feature table written once to the shared folder, for jobs that read it several times."""
    return written(features(spark, folder, profile), "features")


def train_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """One class-weighted boosted model per valid pair and modelled surface."""
    out = predict.train_profile(materialised_features(spark, folder, "full"), "full")
    return out.select("player_1", "player_2", "surface", "profile", "model_kind", "feature_cols",
                      "n_rows", "pos_weight", "base_prob", "trees")


def train_unweighted(spark: SparkSession, folder: str) -> DataFrame:
    """One unweighted boosted model per valid pair and modelled surface."""
    out = predict.train_profile(materialised_features(spark, folder, "fast"), "fast")
    return out.select("player_1", "player_2", "surface", "profile", "model_kind", "feature_cols",
                      "n_rows", "pos_weight", "base_prob", "trees")


def fit_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, groups and fit seconds of every bucket of the default profile's training."""
    report = training.fit_skew(feat.training_rows(materialised_features(spark, folder, "full")), "full")
    return written(report, "fit-skew")


def predict_full(spark: SparkSession, folder: str) -> DataFrame:
    """Train, store, reload and score every valid pair on each modelled surface."""
    feats = materialised_features(spark, folder, "full")
    return predict.predict_full(spark, feats, scratch_path(spark, "model-store"))


def predict_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Record, in-memory model and favourite for every valid pair and modelled surface."""
    return predict.predict_fast(materialised_features(spark, folder, "fast"))


def predict_full_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests answered with the default profile, training only the groups asked about."""
    return predict.predict_full_requests(spark, read_requests(spark, folder), read_matches(spark, folder),
                                         scratch_path(spark, "model-store"))


def predict_fast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests answered with the fast profile, training only the groups asked about."""
    return predict.predict_fast_requests(read_requests(spark, folder), read_matches(spark, folder))


# ---------------------------------------------------------------- estimates

def approx_player_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct players (HyperLogLog++, one pass)."""
    return sketches.approx_player_count(labelled_matches(spark, folder))


def approx_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct pairs per modelled surface and overall."""
    return sketches.approx_pair_count(labelled_matches(spark, folder))


def approx_top_rivalries(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs that hold a large share of all matches, from per-task heavy-hitter summaries."""
    return sketches.approx_top_rivalries(labelled_matches(spark, folder))


def approx_group_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated training-group sizes at the 50th to 99.9th percentiles, and the largest."""
    rows = feat.training_rows(surface_results(spark, folder))
    return sketches.approx_group_size_quantiles(records.group_sizes(rows))


# ---------------------------------------------------------------- feed merge

def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "match_feed"), "match feed")


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_matches(spark, table_path(folder, "matches"))


def merge_match_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The match table with the feed upserted by match_id, written as a new version and read back."""
    root = scratch_path(spark, "matches")
    write_version(spark, merge.merge_match_feed(read_raw(spark, folder), read_feed(spark, folder)), root)
    return read_current(spark, root)


def merge_feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of what merging the feed does to the match table."""
    return merge.merge_feed_summary(read_raw(spark, folder), read_feed(spark, folder))


def feed_touched_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs whose matches a feed merge adds, changes or takes away."""
    return merge.feed_touched_pairs(read_raw(spark, folder), read_feed(spark, folder))


def incremental_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Default-profile models retrained for the groups the feed changed, upserted into a store."""
    out = merge.incremental_retrain(spark, read_raw(spark, folder), read_feed(spark, folder),
                                    read_saved_models(spark, folder),
                                    scratch_path(spark, "model-store"))
    return out.select("player_1", "player_2", "surface", "profile", "model_kind", "feature_cols",
                      "n_rows", "pos_weight", "base_prob", "trees")


# ---------------------------------------------------------------- audits

def records_when_asked(spark: SparkSession, folder: str) -> DataFrame:
    """Every request with the surface records as the match table stood when it was asked."""
    return audit.records_when_asked(read_requests(spark, folder), read_matches(spark, folder), read_feed(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Where the features of the feed's new matches differ from those the models learned from."""
    return audit.feature_drift(read_raw(spark, folder), read_feed(spark, folder))


def explain_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """How much each feature moves each stored default-profile forecast."""
    return audit.explain_forecasts(read_matches(spark, folder), read_saved_models(spark, folder))


# ---------------------------------------------------------------- streams

def stream_match_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The match table after streaming the whole feed into it."""
    return feed.stream_match_feed(spark, table_path(folder, "match_feed"), read_raw(spark, folder),
                                  scratch_path(spark, "feed-stream"))


def stream_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Surface records kept current while the feed streams in."""
    return feed.stream_head_to_head(spark, table_path(folder, "match_feed"), read_raw(spark, folder),
                                    scratch_path(spark, "h2h-stream"))


def stream_match_features(spark: SparkSession, folder: str) -> DataFrame:
    """Default-profile feature rows kept current while the feed streams in."""
    return feed.stream_match_features(spark, table_path(folder, "match_feed"),
                                      read_raw(spark, folder), scratch_path(spark, "features-stream"))


def stream_retrain_touched(spark: SparkSession, folder: str) -> DataFrame:
    """The model store after retraining the groups each streamed feed batch touches."""
    return feed.stream_retrain_touched(spark, table_path(folder, "match_feed"),
                                       read_raw(spark, folder), read_saved_models(spark, folder),
                                       scratch_path(spark, "retrain-stream"))


def stream_request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Requests answered as they stream in, from stored models and the current matches."""
    reqs = read_requests(spark, folder)
    return feed.stream_request_status(
        spark, table_path(folder, "matchup_requests"), reqs.schema, read_matches(spark, folder),
        read_saved_models(spark, folder), scratch_path(spark, "request-stream")).select(
        "request_id", "surface", "player_1", "player_2", "status", "scored_match_id", "model_id",
        "prob_1", "prob_2")
