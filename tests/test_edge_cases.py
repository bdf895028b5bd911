"""Hand-derived expectations on a ten-row match table with every awkward case.

The rows are made up for the test: a null name, an empty name, a self-match,
mixed letter case, a non-ASCII name, tied and missing dates, a fractional
rank and an unmodelled surface.
"""

import pytest

from courtline.config import MATCH_SCHEMA
from courtline.functions.names import display_name
from courtline.operators import history, records, requests
from courtline.operators.pairs import canonical_pair
from courtline.plans.features import match_features
from courtline.plans.predict import request_frame

N = None
ROWS = [
    (1, 20200101, "Clay", "Ana Ruiz", "Bo Lee", 5, 9, 7, 2, 1, 4, 3, 5, 4, 9, 24.0, 30.0),
    (2, 20200201, "Hard", "BO LEE", "ana ruiz", 8, N, 11, 3, 2, 6, 1, 4, 2, 8, 30.1, 24.1),
    (3, 20200201, "Clay", "Ana Ruiz", "Bo Lee", 4, 8, N, N, N, N, N, N, N, N, 24.1, 30.1),
    (4, 20200301, "CLAY", "Bo Lee", "Ana Ruiz", 7.9, 4, 9, 5, 0, 3, 6, 2, 7, 6, 30.2, 24.2),
    (5, N, "Carpet", "Ana Ruiz", "Bo Lee", 3, 7, 6, 6, 2, 2, 0, 1, 0, 3, 24.3, 30.3),
    (6, 20191201, N, "Ana Ruiz", "Bo Lee", 6, 10, 4, 8, 3, 1, 2, 2, 3, 5, 23.9, 29.9),
    (7, 20200101, "Grass", N, "Cy Oh", 1, 2, 1, 1, 1, 1, 1, 1, 1, 1, 20.0, 21.0),
    (8, 20200101, "Grass", "Zed Wu", "Émile Roy", 20, 30, 15, 10, 2, 3, 4, 5, 4, 7, 22.0, 27.0),
    (9, 20200101, "Hard", "Di Fox", "DI FOX", 40, 41, 1, 2, 3, 4, 5, 6, 7, 8, 25.0, 26.0),
    (10, 20200101, "Hard", "Bo Lee", "", 9, N, 5, 0, 1, 7, 0, 2, 0, 8, 30.0, N),
]
COLS = ["match_id", "tourney_date", "surface", "winner_name", "loser_name", "winner_rank",
        "loser_rank", "w_ace", "l_ace", "w_df", "l_df", "w_bpSaved", "l_bpSaved", "w_bpFaced",
        "l_bpFaced", "winner_age", "loser_age"]


@pytest.fixture(scope="module")
def matches(spark):
    schema = ", ".join(f"{c} {MATCH_SCHEMA[c].dataType.simpleString()}" for c in COLS)
    rows = [tuple(float(v) if isinstance(v, (int, float)) and i >= 5 and v is not None else v
                  for i, v in enumerate(r)) for r in ROWS]
    return spark.createDataFrame(rows, schema)


def test_history(matches):
    feats = {r.match_id: r for r in match_features(matches, "full").collect()}
    assert 7 not in feats
    expect = {6: (1, 0, 0, 0, 0.0), 1: (1, 1, 0, 1, 1.0), 2: (0, 2, 0, 2, 1.0),
              3: (1, 2, 1, 3, 2 / 3), 4: (0, 3, 1, 4, 0.75), 5: (1, 3, 2, 5, 0.6),
              8: (1, 0, 0, 0, 0.0), 9: (1, 0, 0, 0, 0.0), 10: (0, 0, 0, 0, 0.0)}
    for mid, (label, w1, w2, m, rate) in expect.items():
        r = feats[mid]
        assert (r.label, r.prior_wins_1, r.prior_wins_2, r.prior_meetings) == (label, w1, w2, m)
        assert r.prior_win_rate_1 == pytest.approx(rate)
    assert (feats[8].player_1, feats[8].player_2) == ("zed wu", "émile roy")
    assert (feats[10].player_1, feats[10].player_2) == ("", "bo lee")


def test_orientation(matches):
    full = {r.match_id: r for r in match_features(matches, "full").collect()}
    fast = {r.match_id: r for r in match_features(matches, "fast").collect()}
    for f in (full[2], fast[2]):
        assert (f.aces_1, f.aces_2, f.double_faults_1, f.double_faults_2) == (3, 11, 6, 2)
        assert (f.bp_saved_1, f.bp_saved_2, f.bp_faced_1, f.bp_faced_2) == (4, 1, 8, 2)
    assert (full[2].rank_1, full[2].rank_2, full[2].age_1, full[2].age_2) == (None, 8, 24.1, 30.1)
    assert (fast[2].rank_1, fast[2].rank_2, fast[2].age_1, fast[2].age_2) == (999, 8, 30.1, 30.1)
    assert full[4].rank_2 == 7.9 and fast[4].rank_2 == 7


def test_groups_and_latest(matches):
    labelled = canonical_pair(matches)
    recs = {(r.player_1, r.player_2, r.surface): (r.meetings, r.wins_1, r.wins_2)
            for r in records.head_to_head(labelled).collect()}
    assert recs == {("ana ruiz", "bo lee", "clay"): (3, 2, 1), ("ana ruiz", "bo lee", "hard"): (1, 0, 1),
                    ("zed wu", "émile roy", "grass"): (1, 1, 0), ("di fox", "di fox", "hard"): (1, 1, 0),
                    ("", "bo lee", "hard"): (1, 0, 1)}
    weights = {(r.player_1, r.surface): r.pos_weight
               for r in records.class_weight(records.head_to_head(labelled)).collect()}
    assert weights[("ana ruiz", "clay")] == 0.75 and weights[("ana ruiz", "hard")] == 1.5
    latest = {(r.player_1, r.player_2): r.match_id for r in history.latest_for_pair(labelled).collect()}
    assert latest[("ana ruiz", "bo lee")] == 5
    on_surface = {(r.player_1, r.surface): r.match_id
                  for r in history.latest_on_surface(records.on_modelled_surface(labelled)).collect()}
    assert on_surface[("ana ruiz", "clay")] == 4 and on_surface[("ana ruiz", "hard")] == 2


def test_roster_and_display(spark, matches):
    roster = records.player_roster(canonical_pair(matches)).orderBy("position").collect()
    assert [r.player for r in roster] == ["", "ana ruiz", "bo lee", "di fox", "zed wu", "émile roy"]
    assert [r.position for r in roster] == [1, 2, 3, 4, 5, 6]
    shown = spark.createDataFrame([("ana ruiz",), ("",)], "v string").select(display_name("v")).collect()
    assert [r[0] for r in shown] == ["Ana ruiz", ""]


def test_request_status(spark, matches):
    feats = match_features(matches, "full")
    reqs = spark.createDataFrame(
        [(1, "Ana Ruiz", "Bo Lee"), (2, "bo lee", "ANA RUIZ"), (3, "Ana Ruiz", "Zed Wu"),
         (4, "Di Fox", "di fox"), (5, "", "Bo Lee"), (6, None, "Bo Lee")],
        "request_id long, name_a string, name_b string")
    got = {(r.request_id, r.surface): r.status for r in request_frame(reqs, feats).collect()}
    for rid in (1, 2):
        assert [got[(rid, s)] for s in ("clay", "grass", "hard")] == ["ok", "no_surface_history", "ok"]
    assert {got[(3, s)] for s in ("clay", "grass", "hard")} == {"no_pair_history"}
    for rid in (4, 5, 6):
        assert {got[(rid, s)] for s in ("clay", "grass", "hard")} == {"invalid_request"}
    empty = spark.createDataFrame([], "player_1 string, player_2 string, surface string, profile string")
    with_models = {(r.request_id, r.surface): r.status
                   for r in request_frame(reqs, feats, empty).collect()}
    assert [with_models[(1, s)] for s in ("clay", "grass", "hard")] == [
        "no_model", "no_surface_history", "no_model"]
    expanded = requests.expand_requests(reqs).where("request_id = 6").collect()
    assert all(r.player_1 is None and r.player_2 is None and not r.valid for r in expanded)
