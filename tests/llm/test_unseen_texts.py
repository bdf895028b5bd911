"""Learned operators on texts they did not learn from, and estimates from fingerprints."""

import os
import random

import pytest
from pyspark.sql import functions as F

from courtline.llm import fingerprints, language, toxicity


def test_languages_of_texts_without_a_label(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    half = docs.withColumn("lang", F.when(F.xxhash64("doc_id") % 2 == 0, F.col("lang")))
    unseen = docs.join(half.where("lang is null").select("doc_id"), "doc_id", "left_semi").select("doc_id", "lang")
    found = language.identify_language(half).join(unseen, "doc_id").collect()
    assert sum(r.language == r.lang for r in found) >= 0.97 * len(found) > 0


def test_most_toxic_texts_are_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    found = toxicity.toxicity_of_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = [r for r in found if r.toxic], [r for r in found if not r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.75 * len(toxic) > 0
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)
    assert all(r.offending for r in toxic if r.predicted)


def test_offending_sentences_are_located(spark):
    """Made-up texts: some hold one of three invented insults among harmless sentences."""
    draw = random.Random(3)
    names, verbs = ["The baker", "A sailor", "My aunt", "The clerk"], ["paints a boat", "reads the news", "grows beans", "mends a coat"]
    insults = ["You are a rotten grumblefink", "Every grumblefink should vanish", "Nobody wants a grumblefink here"]
    rows, planted = [], {}
    for i in range(1200):
        text = [f"{draw.choice(names)} {draw.choice(verbs)} on day {draw.randrange(90)}" for _ in range(6)]
        if i % 3 == 0:
            planted[i] = draw.choice(insults)
            text.insert(draw.randrange(7), planted[i])
        rows.append((i, ". ".join(text) + ".", int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).where("held_out").collect()
    assert len(found) > 300
    for r in found:
        assert [s.rstrip(".") for s in r.offending] == ([planted[r.doc_id]] if r.doc_id in planted else [])


def test_sizes_and_containment(spark):
    words = [f"w{i}" for i in range(6000)]
    texts = [(" ".join(words[:a]), " ".join(words[:b])) for a, b in ((50, 100), (1500, 6000), (3000, 3000), (3, 3), (0, 40))]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "i int, part string, whole string").select(
        "i", *[fingerprints.fingerprint(F.col(c)).alias(c) for c in ("part", "whole")])
    part, whole = F.col("part"), F.col("whole")
    found = sorted(tuple(r) for r in rows.select(
        "i", fingerprints.distinct_shingles(part), fingerprints.distinct_shingles(whole), fingerprints.containment(part, whole),
        fingerprints.containment(whole, part)).collect())
    assert found[0] == (0, 46.0, 96.0, 1.0, pytest.approx(46 / 96))
    assert found[1][1:] == (pytest.approx(1496, rel=0.3), pytest.approx(5996, rel=0.3), pytest.approx(1, abs=0.4), pytest.approx(0.25, abs=0.12))
    assert found[2][3:] == (1.0, 1.0) and found[3][1:] == (1.0, 1.0, 1.0, 1.0)
    assert found[4][1:] == (0.0, 36.0, None, 0.0)
