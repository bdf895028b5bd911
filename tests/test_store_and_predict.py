"""Model store semantics and end-to-end prediction laws."""

import datetime as dt

from pyspark.sql import functions as F

from courtline import jobs
from courtline.config import MODEL_SCHEMA
from courtline.plans import predict
from courtline.session import read_text, write_text
from courtline.sources import model_store


def model_row(mid, p1, surface, when, base=0.5):
    # A made-up stored model version for the store tests.
    return (mid, p1, "zz", surface, "full", "constant", ["rank_1"], 3, 1.0, base, [],
            dt.datetime(2024, 1, when))


def test_save_keeps_newest_and_other_keys(spark, scratch):
    store = f"{scratch}/store"
    first = spark.createDataFrame([model_row(1, "a", "clay", 1), model_row(2, "b", "clay", 1)], MODEL_SCHEMA)
    second = spark.createDataFrame([model_row(3, "a", "clay", 5, 0.9), model_row(4, "a", "clay", 2)],
                                   MODEL_SCHEMA)
    model_store.save_models(spark, first, store)
    model_store.save_models(spark, second, store)
    got = {(r.player_1, r.surface): r.model_id for r in model_store.load_models(spark, store).collect()}
    assert got == {("a", "clay"): 3, ("b", "clay"): 2}
    model_store.save_models(spark, second, store)
    again = {(r.player_1, r.surface): r.model_id for r in model_store.load_models(spark, store).collect()}
    assert again == got


def test_ties_on_save_time_take_highest_id(spark, scratch):
    store = f"{scratch}/store"
    rows = spark.createDataFrame([model_row(7, "a", "hard", 3), model_row(9, "a", "hard", 3)], MODEL_SCHEMA)
    model_store.save_models(spark, rows, store)
    assert [r.model_id for r in model_store.load_models(spark, store).collect()] == [9]


def test_predict_full_laws(spark, small):
    out = jobs.predict_full(spark, small).cache()
    ok = out.where("status = 'ok'")
    assert ok.where(F.abs(F.col("prob_1") + F.col("prob_2") - 1) > 1e-12).count() == 0
    assert ok.where((F.col("prob_1") < 0) | (F.col("prob_1") > 1)).count() == 0
    assert out.where("status <> 'ok' and prob_1 is not null").count() == 0
    plan = jobs.training_plan(spark, small)
    ones = plan.where("wins_2 = 0").select("player_1", "player_2", "surface")
    assert {r.prob_1 for r in ok.join(ones, ["player_1", "player_2", "surface"]).collect()} <= {1.0}
    zeros = plan.where("wins_1 = 0").select("player_1", "player_2", "surface")
    assert {r.prob_1 for r in ok.join(zeros, ["player_1", "player_2", "surface"]).collect()} <= {0.0}


def test_request_answers_ignore_name_order(spark, small):
    reqs = jobs.read_requests(spark, small)
    swapped = reqs.select("request_id", "requested_at", F.col("name_b").alias("name_a"),
                          F.col("name_a").alias("name_b"))
    matches = jobs.read_matches(spark, small)
    models = jobs.read_saved_models(spark, small)
    a = predict.answer_requests_saved(reqs, matches, models).collect()
    b = predict.answer_requests_saved(swapped, matches, models).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_prior_counts_add_up(spark, small):
    feats = jobs.features(spark, small, "full")
    assert feats.where("prior_wins_1 + prior_wins_2 <> prior_meetings").count() == 0


def test_fast_predictions_name_the_favourite(spark, small):
    out = jobs.predict_fast(spark, small).where("status = 'ok'")
    bad = out.where(F.when(F.col("pct_1") > F.col("pct_2"), F.col("player_1"))
                    .otherwise(F.col("player_2")) != F.col("predicted_winner"))
    assert bad.count() == 0
    assert out.where("meetings <> wins_1 + wins_2").count() == 0


def test_marker_files_are_replaced_whole(spark, scratch):
    for path in (f"{scratch}/_CURRENT", f"file://{scratch}/_OTHER"):
        assert read_text(spark, path) is None
        write_text(spark, path, "one")
        write_text(spark, path, "zwei é")
        assert read_text(spark, path) == "zwei é"


def test_saves_through_a_url_keep_each_others_keys(spark, small, scratch):
    store, models = f"file://{scratch}/store", model_store.read_models(spark, f"{small}/saved_models.parquet")
    first, second = models.where("surface = 'clay'"), models.where("surface = 'hard'")
    model_store.save_models(spark, first, store)
    model_store.save_models(spark, second, store)
    assert {r.surface for r in model_store.load_models(spark, store).select("surface").distinct().collect()} == {"clay", "hard"}
