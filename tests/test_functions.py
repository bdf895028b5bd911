"""Display and verdict expressions on hand-picked values."""

from pyspark.sql import functions as F

from courtline.functions.names import display_name, model_key, pair_key, percent_text
from courtline.plans.predict import favourite


def test_percent_text_rounds_half_to_even_without_grouping(spark):
    df = spark.createDataFrame([(12.125,), (100.0,), (0.0,), (1234.5,), (33.335,)], "p double")
    got = [r[0] for r in df.select(percent_text("p")).collect()]
    assert got[:4] == ["12.12%", "100.00%", "0.00%", "1234.50%"]
    assert got[4] in ("33.33%", "33.34%")  # 33.335 is not exact in binary


def test_even_chance_names_player_two(spark):
    df = spark.createDataFrame([("a", "b", 0.5, 0.5), ("a", "b", 0.6, 0.4), ("a", "b", 0.4, 0.6)],
                               "player_1 string, player_2 string, prob_1 double, prob_2 double")
    assert [r[0] for r in df.select(favourite()).collect()] == ["b", "a", "b"]


def test_display_name_and_keys(spark):
    df = spark.createDataFrame([("ana ruiz", "bo_lee", "clay"), ("ÉMILE roy", "", "hard")],
                               "player_1 string, player_2 string, surface string")
    rows = df.select(display_name("player_1"), model_key(), pair_key().alias("k")).collect()
    assert rows[0][0] == "Ana ruiz" and rows[1][0] == "Émile roy"
    assert rows[0][1] == "ana ruiz_bo_lee_clay"
    assert rows[1][2].player_1 == "ÉMILE roy" and rows[1][2].player_2 == ""
    same = spark.createDataFrame([("x", "y")], "a string, b string").select(
        (pair_key(F.least("a", "b"), F.greatest("a", "b")) ==
         pair_key(F.least("b", "a"), F.greatest("b", "a"))).alias("eq")).first().eq
    assert same
