"""Forecasts: nothing later reaches them, and their numbers agree with plain Python."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline import jobs
from courtline.config import MATCH_SCHEMA
from courtline.plans import curate

from test_scores import plain_probability


def matches_of(spark, *results):
    """Made-up matches: winner, loser, and date or None."""
    return spark.createDataFrame([{"match_id": i, "winner_name": w, "loser_name": l, "tourney_date": d, "surface": "Clay"}
                                  for i, (w, l, d) in enumerate(results)], MATCH_SCHEMA)


def check_ratings(ratings, matches):
    """At the optimum, ln(rating) is wins minus the chances of winning, summed over a player's matches."""
    rest = {p: math.log(r) for p, r in ratings.items()}
    for w, l in matches:
        chance = ratings[w] / (ratings[w] + ratings[l])
        rest[w] -= 1 - chance
        rest[l] += 1 - chance
    assert max(map(abs, rest.values())) < 1e-3
    assert abs(sum(map(math.log, ratings.values()))) < 1e-3


def test_ratings(spark, small):
    rows = [(r.winner_name, r.loser_name) for r in jobs.labelled_matches(spark, small).collect()]
    rows = [(w, l) for w, l in rows if w and l and w != l]
    got = jobs.player_ratings(spark, small).collect()
    check_ratings({r.player: r.rating for r in got}, rows)
    assert {r.player: r.wins for r in got} == {p: Counter(w for w, _ in rows)[p] for pair in rows for p in pair}
    assert {r.player: r.matches for r in got} == Counter(p for pair in rows for p in pair)


def test_any_request(spark, small):
    ratings = {r.player: r.rating for r in jobs.player_ratings(spark, small).collect()}
    met = Counter((r.player_1, r.player_2) for r in jobs.labelled_matches(spark, small).collect())
    got = jobs.answer_any_request(spark, small).collect()
    assert len(got) == jobs.read_requests(spark, small).count()
    asked = {r.request_id: r for r in jobs.read_requests(spark, small).collect()}
    for r in got:
        names = [asked[r.request_id].name_a, asked[r.request_id].name_b]
        a, b = sorted(n.lower() for n in names) if None not in names else (None, None)
        if not a or not b or a == b:
            assert r.status == "invalid_request"
        elif a not in ratings or b not in ratings:
            assert r.status == "unknown_player"
        else:
            assert (r.status, r.meetings) == ("ok", met[a, b])
            assert r.prob_1 == pytest.approx(ratings[a] / (ratings[a] + ratings[b]), abs=1e-3)
            continue
        assert (r.meetings, r.prob_1, r.prob_2) == (None, None, None)


def test_new_results_by_the_model_in_force(spark, small):
    known = {r.match_id for r in jobs.read_matches(spark, small).collect()}
    latest = {(r.player_1, r.player_2): r for r in jobs.scoring_snapshot(spark, small).collect()}
    models = [m for m in jobs.read_saved_models(spark, small).collect() if m.profile == "full"]
    versions = defaultdict(list)
    for r in jobs.read_feed(spark, small).collect():
        if r.match_id not in known:
            versions[r.match_id].append(r)
    want = {}
    for match_id, rows in versions.items():
        new, since = max(rows, key=lambda r: r.ingested_at), min(r.ingested_at for r in rows)
        w, l, surface = ((v or "").lower() for v in (new.winner_name, new.loser_name, new.surface))
        if not w or not l or w == l or surface not in ("clay", "grass", "hard"):
            continue
        pair = min(w, l), max(w, l)
        saved = [m for m in models if (m.player_1, m.player_2, m.surface) == (*pair, surface) and m.trained_at <= since]
        model = max(saved, key=lambda m: (m.trained_at, m.model_id), default=None)
        row = latest.get(pair)
        p = plain_probability(model, row) if model and row else None
        want[match_id] = (since, model and model.model_id, row and row.match_id, p, None if p is None else (p > 0.5) == (w == pair[0]))
    got = {r.match_id: r for r in jobs.score_new_results(spark, small).collect()}
    assert got.keys() == want.keys() and any(v[3] is not None for v in want.values())
    for match_id, (since, model_id, scored, p, correct) in want.items():
        r = got[match_id]
        assert (r.arrived_at, r.model_id, r.scored_match_id, r.correct) == (since, model_id, scored, correct)
        assert r.prob_1 == (None if p is None else pytest.approx(p, abs=1e-9))


def test_curated_twice_is_curated_once(spark, small):
    matches = jobs.read_matches(spark, small)
    once, aside = curate.curate_matches(matches)
    again, none = curate.curate_matches(once)
    assert none.count() == 0
    assert once.drop("copies").exceptAll(again.drop("copies")).count() == 0
    assert once.agg(F.sum("copies")).first()[0] + aside.count() == matches.count()
