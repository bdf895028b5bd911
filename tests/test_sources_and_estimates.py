"""Schema checks fail before any row is written; estimates stay within their bounds."""

import os

import pytest
from pyspark.sql import functions as F

from courtline import jobs
from courtline.sources.matches import SourceError, ingest_matches
from courtline.sources.model_store import read_models


def test_ingest_rejects_missing_or_mistyped_columns(spark, small, scratch):
    raw = spark.read.parquet(os.path.join(small, "matches.parquet"))
    missing = os.path.join(scratch, "missing")
    raw.drop("winner_age").write.parquet(missing)
    with pytest.raises(SourceError, match="winner_age"):
        ingest_matches(spark, missing, os.path.join(scratch, "out1"))
    assert not os.path.exists(os.path.join(scratch, "out1"))
    mistyped = os.path.join(scratch, "mistyped")
    raw.withColumn("tourney_date", F.col("tourney_date").cast("string")).write.parquet(mistyped)
    with pytest.raises(SourceError, match="tourney_date"):
        ingest_matches(spark, mistyped, os.path.join(scratch, "out2"))
    with pytest.raises(SourceError, match="cannot read"):
        ingest_matches(spark, os.path.join(scratch, "nowhere"), os.path.join(scratch, "out3"))


def test_ingest_keeps_rows_and_turns_nan_into_null(spark, small, scratch):
    out = ingest_matches(spark, os.path.join(small, "matches.parquet"), os.path.join(scratch, "typed"))
    raw = spark.read.parquet(os.path.join(small, "matches.parquet"))
    assert out.count() == raw.count()
    doubles = [f.name for f in out.schema.fields if f.dataType.simpleString() == "double"]
    assert out.where(" or ".join(f"isnan({c})" for c in doubles)).count() == 0


def test_model_store_rejects_a_bad_schema(spark, small, scratch):
    models = spark.read.parquet(os.path.join(small, "saved_models.parquet"))
    bad = os.path.join(scratch, "bad")
    models.withColumn("base_prob", F.col("base_prob").cast("string")).write.parquet(bad)
    with pytest.raises(SourceError, match="base_prob"):
        read_models(spark, bad)


def test_estimates_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labelled = jobs.labelled_matches(spark, folder)
    players = jobs.player_roster(spark, folder).count()
    est = jobs.approx_player_count(spark, folder).first().estimate
    assert abs(est - players) <= 0.02 * players
    exact = {r.surface: r.n for r in labelled.withColumn("surface", F.lower("surface"))
             .where(F.col("surface").isin("clay", "grass", "hard"))
             .groupBy("surface").agg(F.countDistinct("player_1", "player_2").alias("n")).collect()}
    exact["all"] = labelled.select("player_1", "player_2").distinct().count()
    for r in jobs.approx_pair_count(spark, folder).collect():
        assert abs(r.estimate - exact[r.surface]) <= 0.02 * exact[r.surface]
    n = labelled.count()
    counts = {(r.player_1, r.player_2): r.m for r in
              labelled.groupBy("player_1", "player_2").agg(F.count("*").alias("m")).collect()}
    heavy = {(r.player_1, r.player_2): r.est_meetings for r in jobs.approx_top_rivalries(spark, folder).collect()}
    assert {k for k, m in counts.items() if m >= 0.01 * n} <= set(heavy)
    for k, est in heavy.items():
        assert counts[k] >= 0.005 * n and abs(est - counts[k]) <= 0.001 * n
    sizes = sorted(r.n_rows for r in jobs.training_plan(spark, folder).collect())
    for r in jobs.approx_group_size_quantiles(spark, folder).collect():
        if r.q == 1.0:
            assert r.n_rows_estimate == sizes[-1]
        else:
            lo = sizes.index(r.n_rows_estimate) if r.n_rows_estimate in sizes else None
            assert lo is not None
            rank_lo = lo + 1
            rank_hi = len(sizes) - sizes[::-1].index(r.n_rows_estimate)
            target = r.q * len(sizes)
            assert rank_lo - 0.01 * len(sizes) <= target <= rank_hi + 0.01 * len(sizes)
