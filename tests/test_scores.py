"""Scores from stored models against a plain walk through their trees."""

import math

import pytest

from courtline import jobs
from courtline.config import FEATURES
from courtline.operators.pairs import orient_by_pattern


def plain_probability(model, row):
    """Probability that player 1 wins, by following every tree node by node."""
    base = model.base_prob
    if model.model_kind == "constant" or not model.trees or not 0 < base < 1:
        return base
    margin = math.log(base / (1 - base))
    for tree in model.trees:
        node = tree[0]
        while node.feature >= 0:
            value = row[model.feature_cols[node.feature]]
            left = node.missing_left if value is None else value < node.threshold
            node = tree[node.left if left else node.right]
        margin += node.value
    return 1 / (1 + math.exp(-margin))


@pytest.fixture(scope="module")
def expected(spark, small):
    """By match and profile: the model, the feature row and the probability."""
    models = {}
    for m in jobs.read_saved_models(spark, small).collect():
        key = (m.player_1, m.player_2, m.surface, m.profile)
        if key not in models or (m.trained_at, m.model_id) > (models[key].trained_at, models[key].model_id):
            models[key] = m
    out = {}
    for profile in ("full", "fast"):
        for row in jobs.features(spark, small, profile).collect():
            model = models.get((row.player_1, row.player_2, row.surface, profile))
            if model:
                out[row.match_id, profile] = model, row, plain_probability(model, row)
    return out


def test_every_score(spark, small, expected):
    got = {(r.match_id, r.profile): r for r in jobs.predict_proba(spark, small).collect()}
    assert got.keys() == expected.keys() and got
    for key, (model, _, p) in expected.items():
        assert got[key].model_id == model.model_id
        assert got[key].prob_1 == pytest.approx(p, abs=1e-9)
        assert got[key].prob_2 == pytest.approx(1 - p, abs=1e-9)


def test_labels_percentages_and_winners(spark, small, expected):
    labels = {(r.match_id, r.profile): r.predicted_label for r in jobs.predict_label(spark, small).collect()}
    shares = {(r.match_id, r.profile): (r.pct_1, r.pct_2) for r in jobs.win_percentages(spark, small).collect()}
    winners = {(r.match_id, r.profile): r.predicted_winner for r in jobs.predicted_winner(spark, small).collect()}
    assert labels.keys() == shares.keys() == winners.keys() == expected.keys()
    for key, (_, row, p) in expected.items():
        assert shares[key] == pytest.approx((100 * p, 100 - 100 * p), abs=1e-7)
        if abs(p - 0.5) > 1e-9:
            assert labels[key] == int(p > 0.5)
            assert winners[key] == (row.player_1 if p > 0.5 else row.player_2)


def test_fit_report(spark, small, expected):
    losses = {}
    for model, row, p in expected.values():
        p = min(max(p, 1e-15), 1 - 1e-15)
        losses.setdefault(model.model_id, []).append(-math.log(p if row.label else 1 - p))
    got = {r.model_id: r for r in jobs.model_fit_report(spark, small).collect()}
    assert got.keys() == losses.keys()
    for model_id, each in losses.items():
        assert got[model_id].rows == len(each)
        assert got[model_id].log_loss == pytest.approx(sum(each) / len(each), abs=1e-9)


def test_shares_have_a_row_for_each_side(spark, small):
    want = set()
    for r in jobs.predict_from_saved_full(spark, small).collect():
        group = (r.player_1, r.player_2, r.surface)
        want |= {(*group, 1, r.player_1, r.prob_1), (*group, 2, r.player_2, r.prob_2)}
    got = jobs.outcome_shares(spark, small).select("player_1", "player_2", "surface", "side", "player", "probability")
    assert {tuple(r) for r in got.collect()} == want


def test_order_of_features(spark, small):
    rows = {r.match_id: r for r in jobs.features(spark, small, "full").collect()}
    order = ["rank_1", "rank_2", "prior_wins_1", "prior_wins_2", "prior_meetings", "prior_win_rate_1",
             "aces_1", "aces_2", "double_faults_1", "double_faults_2", "bp_saved_1", "bp_saved_2",
             "bp_faced_1", "bp_faced_2", "age_1", "age_2"]
    assert list(FEATURES) == order
    for r in jobs.training_matrix(spark, small).collect():
        assert list(r.features) == [rows[r.match_id][c] for c in order]


def test_every_column_oriented_by_name(spark):
    """Serve columns of the winner swap with the loser's; all others show one value on both sides."""
    names = ["w_ace", "l_ace", "w_df", "l_df", "w_bpSaved", "l_bpSaved", "w_bpFaced", "l_bpFaced",
             "winner_age", "loser_age"]
    values = dict(zip(names, range(1, 11)))
    rows = spark.createDataFrame([(label, *values.values()) for label in (1, 0)], ["label", *names])
    for r in orient_by_pattern(rows).collect():
        for name, value in values.items():
            other = values["l_" + name[2:]] if name.startswith("w_") else value
            want = (value, other) if r.label == 1 else (other, value)
            assert (r[f"{name}_1"], r[f"{name}_2"]) == want


def test_fast_verdicts_from_stored_models(spark, small, expected):
    """The scored row is the group's latest on its surface; the record counts all of the group's rows."""
    groups = {}
    for (_, profile), (model, row, p) in expected.items():
        if profile == "fast":
            groups.setdefault((row.player_1, row.player_2, row.surface), []).append((row, model, p))
    got = {(r.player_1, r.player_2, r.surface): r for r in jobs.predict_from_saved_fast(spark, small).collect()}
    texts = {(r.player_1, r.player_2, r.surface): r for r in jobs.verdict_from_saved(spark, small).collect()}
    assert got.keys() == texts.keys() == groups.keys() and got
    for key, rows in groups.items():
        row, model, p = max(rows, key=lambda r: (r[0].tourney_date is None, r[0].tourney_date or 0, r[0].match_id))
        wins = sum(r[0].label for r in rows)
        r, text = got[key], texts[key]
        assert (r.model_id, r.scored_match_id) == (model.model_id, row.match_id)
        assert (r.meetings, r.wins_1, r.wins_2) == (len(rows), wins, len(rows) - wins)
        assert (r.prob_1, r.pct_2) == pytest.approx((p, 100 - 100 * p), abs=1e-7)
        assert r.predicted_winner == (row.player_1 if r.pct_1 > r.pct_2 else row.player_2)
        assert text.winner_display == r.predicted_winner[:1].upper() + r.predicted_winner[1:]
        assert float(text.pct_1_text.rstrip("%")) == pytest.approx(100 * p, abs=0.0051)
        assert (text.surface_display, text.meetings) == (key[2].capitalize(), len(rows))
