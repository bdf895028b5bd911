"""Answers that train models: requests against the answers for all groups, and the retraining stream against a full training."""

from compare import rows_of_spark
from courtline import jobs
from courtline.operators.pairs import canonical_pair
from courtline.plans import predict
from courtline.plans.features import match_features, training_rows

GROUP = ["player_1", "player_2", "surface"]


def test_drop_unnamed(spark, small):
    every = spark.read.parquet(f"{small}/matches.parquet")
    want = [r for r in rows_of_spark(every) if None not in (r[every.columns.index("winner_name")], r[every.columns.index("loser_name")])]
    assert sorted(map(str, rows_of_spark(jobs.drop_unnamed(spark, small)))) == sorted(map(str, want)) and len(want) < every.count()


def check_requests(spark, small, answered, every, columns):
    """Each request gets its group's answer, and a status alone where there is none."""
    status = {(r.request_id, r.surface): r.status for r in jobs.head_to_head_requests(spark, small).collect()}
    known = {tuple(r[c] for c in GROUP): [r[c] for c in columns] for r in every.collect()}
    found = answered.collect()
    assert len(found) == len(status) and "ok" in status.values()
    for r in found:
        assert r.status == status[r.request_id, r.surface]
        want = known[tuple(r[c] for c in GROUP)] if r.status == "ok" else [None] * len(columns)
        assert [r[c] for c in columns] == want


def test_full_requests(spark, small):
    check_requests(spark, small, jobs.predict_full_requests(spark, small), jobs.predict_full(spark, small),
                   ["scored_match_id", "prob_1", "prob_2"])


def test_fast_requests(spark, small):
    check_requests(spark, small, jobs.predict_fast_requests(spark, small), jobs.predict_fast(spark, small),
                   ["scored_match_id", "meetings", "wins_1", "wins_2", "prob_1", "prob_2", "pct_1", "pct_2", "predicted_winner"])


def test_features_are_kept_by_column(spark, small):
    """Jobs that read the features several times read only the columns they need."""
    kept = jobs.materialised_features(spark, small, "full")
    assert kept.inputFiles()
    assert sorted(map(str, rows_of_spark(kept))) == sorted(map(str, rows_of_spark(jobs.features(spark, small))))


def test_features_of_asked_pairs_are_kept_by_column(spark, small):
    matches = jobs.read_matches(spark, small)
    status = predict.request_frame(jobs.read_requests(spark, small), canonical_pair(matches))
    asked, kept = predict.asked_features(status, matches, "fast")
    assert kept.inputFiles()
    want = match_features(matches, "fast", only_pairs=asked)
    assert sorted(map(str, rows_of_spark(kept))) == sorted(map(str, rows_of_spark(want)))
