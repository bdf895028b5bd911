"""Every job with a plain-SQL statement returns the same rows as DuckDB running that SQL."""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from courtline import jobs, jobs_sql

CASES = {
    "canonical_pair": jobs_sql.CANONICAL_PAIR, "outcome_label": jobs_sql.OUTCOME_LABEL,
    "normalize_names": jobs_sql.NORMALIZE_NAMES, "player_roster": jobs_sql.PLAYER_ROSTER,
    "impute_ranks": jobs_sql.IMPUTE_RANKS, "orient_ranks": jobs_sql.ORIENT_RANKS,
    "orient_serve_stats": jobs_sql.ORIENT_SERVE_STATS, "orient_ages": jobs_sql.ORIENT_AGES,
    "order_history": jobs_sql.ORDER_HISTORY, "pair_history": jobs_sql.PAIR_HISTORY,
    "prior_win_rate": jobs_sql.PRIOR_WIN_RATE, "latest_for_pair": jobs_sql.LATEST_FOR_PAIR,
    "latest_on_surface": jobs_sql.LATEST_ON_SURFACE,
    "match_features_full": jobs_sql.MATCH_FEATURES_FULL,
    "match_features_fast": jobs_sql.MATCH_FEATURES_FAST,
    "scoring_snapshot": jobs_sql.SCORING_SNAPSHOT, "filter_surface": jobs_sql.FILTER_SURFACE,
    "filter_pair": jobs_sql.FILTER_PAIR, "head_to_head": jobs_sql.HEAD_TO_HEAD,
    "class_weight": jobs_sql.CLASS_WEIGHT, "player_records": jobs_sql.PLAYER_RECORDS,
    "head_to_head_by_year": jobs_sql.HEAD_TO_HEAD_BY_YEAR, "model_key": jobs_sql.MODEL_KEY,
    "top_rivalries": jobs_sql.TOP_RIVALRIES, "training_plan": jobs_sql.TRAINING_PLAN,
    "constant_models": jobs_sql.CONSTANT_MODELS, "expand_requests": jobs_sql.EXPAND_REQUESTS,
    "head_to_head_requests": jobs_sql.HEAD_TO_HEAD_REQUESTS,
    "request_status": jobs_sql.REQUEST_STATUS, "display_name": jobs_sql.DISPLAY_NAME,
    "match_quality_report": jobs_sql.MATCH_QUALITY_REPORT,
    "model_coverage": jobs_sql.MODEL_COVERAGE, "load_models": jobs_sql.LOAD_MODELS,
    "merge_match_feed": jobs_sql.MERGE_MATCH_FEED,
    "merge_feed_summary": jobs_sql.MERGE_FEED_SUMMARY,
    "stream_match_feed": jobs_sql.MERGE_MATCH_FEED,
    "stream_head_to_head": jobs_sql.STREAM_HEAD_TO_HEAD,
    "curate_matches": jobs_sql.CURATE_MATCHES, "store_history": jobs_sql.STORE_HISTORY,
    "feed_touched_pairs": jobs_sql.FEED_TOUCHED_PAIRS,
    "pre_match_features": jobs_sql.PRE_MATCH_FEATURES,
    "winning_streaks": jobs_sql.WINNING_STREAKS, "common_opponents": jobs_sql.COMMON_OPPONENTS,
    "records_when_asked": jobs_sql.RECORDS_WHEN_ASKED, "feature_drift": jobs_sql.FEATURE_DRIFT,
}


def folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    for folder in folders(data_root):
        got = rows_of_spark(getattr(jobs, name)(spark, folder))
        want = rows_of_duck(duck(folder), CASES[name])
        assert not diff(got, want), f"{name} on {folder}:\n{diff(got, want)}"
