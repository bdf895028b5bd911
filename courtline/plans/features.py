"""The head-to-head feature table and the training rows built from it.

``match_features`` is the pipeline's base table: one row per named match with
the pair, the label, the pair's running prior record and the sixteen oriented
features. Two profiles exist:

* ``full`` keeps missing ranks missing and gives each player their own age.
* ``fast`` fills a missing rank with 999, truncates ranks to INT and, by its
  prefix-swap orientation, gives both sides the winner's age.

The plan is projections plus the running history (see
:mod:`courtline.operators.history`); no Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.config import FEATURES, PROFILES, SURFACES
from courtline.operators.history import latest_rows, pair_history, prior_win_rate
from courtline.operators.pairs import (canonical_pair, impute_ranks, orient_by_pattern,
                                       orient_stats, valid_pair)

FEATURE_COLUMNS = ("match_id", "player_1", "player_2", "surface", "tourney_date", "label",
                   "rank_1", "rank_2", "prior_wins_1", "prior_wins_2", "prior_meetings",
                   "prior_win_rate_1", "aces_1", "aces_2", "double_faults_1", "double_faults_2",
                   "bp_saved_1", "bp_saved_2", "bp_faced_1", "bp_faced_2", "age_1", "age_2")

GROUP = ("player_1", "player_2", "surface")


def check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected 'full' or 'fast'")


def _with_history(matches: DataFrame, only_pairs: DataFrame | None) -> DataFrame:
    """Labelled matches with the running record of their pair and the statistics as stored."""
    labelled = canonical_pair(matches)
    if only_pairs is not None:
        labelled = labelled.join(only_pairs.select("player_1", "player_2").distinct(),
                                 ["player_1", "player_2"], "left_semi")
    return prior_win_rate(pair_history(labelled.select(
        "match_id", "player_1", "player_2", "label", "tourney_date",
        F.lower("surface").alias("surface"), "winner_rank", "loser_rank",
        "w_ace", "l_ace", "w_df", "l_df", "w_bpSaved", "l_bpSaved",
        "w_bpFaced", "l_bpFaced", "winner_age", "loser_age")))


def _oriented(rows: DataFrame, profile: str) -> DataFrame:
    """Add the statistics of both sides as a profile sees them."""
    if profile == "full":
        return orient_stats(rows)
    return orient_by_pattern(orient_stats(impute_ranks(rows), names=("rank",))).withColumns({
        "aces_1": F.col("w_ace_1"), "aces_2": F.col("w_ace_2"),
        "double_faults_1": F.col("w_df_1"), "double_faults_2": F.col("w_df_2"),
        "bp_saved_1": F.col("w_bpSaved_1"), "bp_saved_2": F.col("w_bpSaved_2"),
        "bp_faced_1": F.col("w_bpFaced_1"), "bp_faced_2": F.col("w_bpFaced_2"),
        "age_1": F.col("winner_age_1"), "age_2": F.col("winner_age_2"),
    })


def match_features(matches: DataFrame, profile: str = "full",
                   only_pairs: DataFrame | None = None) -> DataFrame:
    """Build the feature table of a profile from a cleaned match table.

    With ``only_pairs`` (columns ``player_1``, ``player_2``) only those pairs
    are built; history never crosses pairs, so their rows are unchanged and
    the semi-join runs before the shuffle.
    """
    check_profile(profile)
    return _oriented(_with_history(matches, only_pairs), profile).select(*FEATURE_COLUMNS)


def features_of_profiles(matches: DataFrame, only_pairs: DataFrame | None = None) -> DataFrame:
    """Every match once for each profile, with ``profile`` and all features as DOUBLE.

    The running history, which the profiles share, is built once.
    """
    rows = _with_history(matches, only_pairs)
    for profile in PROFILES:
        rows = _oriented(rows, profile).withColumn(f"_{profile}", F.struct(
            F.lit(profile).alias("profile"), *[F.col(c).cast("double").alias(c) for c in FEATURES]))
    return rows.select("match_id", "player_1", "player_2", "surface", "label",
                       F.inline(F.array(*[f"_{profile}" for profile in PROFILES])))


def modelled(features: DataFrame) -> DataFrame:
    """Rows on a modelled surface (lower-cased surface exactly clay, grass or hard)."""
    return features.where(F.col("surface").isin(*SURFACES))


def training_rows(features: DataFrame) -> DataFrame:
    """Feature rows that train a model: a valid pair on a modelled surface."""
    return modelled(features).where(valid_pair())


def feature_array(cols=FEATURES):
    """The sixteen features as ARRAY<DOUBLE> in model order; NULL elements stay NULL."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def training_matrix(features: DataFrame) -> DataFrame:
    """One row per training row: group, the feature array and the label."""
    return training_rows(features).select(
        "match_id", *GROUP, feature_array().alias("features"), "label")


def scoring_snapshot(features: DataFrame) -> DataFrame:
    """For every valid pair, its feature row of the latest match on any surface."""
    rows = features.where(valid_pair())
    return latest_rows(rows, ["player_1", "player_2"], FEATURE_COLUMNS).select(*FEATURE_COLUMNS)
