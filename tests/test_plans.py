"""Plan shape and invariance: the feature job stays in the JVM and ignores partitioning."""

from courtline import jobs
from courtline.plans.features import match_features

from compare import diff, rows_of_spark


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_pushes_filters(spark, small):
    plan = plan_text(jobs.features(spark, small, "full"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "FlatMapGroupsInArrow", "MapInPandas"):
        assert python_node not in plan
    assert "IsNotNull(winner_name)" in plan and "IsNotNull(loser_name)" in plan
    # Only the seventeen columns the features use are read.
    assert "tourney_name" not in plan and "w_svpt" not in plan


def test_features_ignore_partitioning_and_row_order(spark, small):
    matches = jobs.read_matches(spark, small)
    base = rows_of_spark(match_features(matches, "full"))
    shuffled = matches.repartition(5).orderBy("winner_name").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = rows_of_spark(match_features(shuffled, "full"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not diff(base, other)


def test_a_later_match_leaves_earlier_features_alone(spark, small):
    matches = jobs.read_matches(spark, small)
    named = matches.where("winner_name is not null and loser_name is not null")
    latest = named.agg({"match_id": "max"}).first()[0]
    top = matches.agg({"match_id": "max"}).first()[0]
    # A copy of a named match, played after every other match of its pair.
    extra = (matches.where(f"match_id = {latest}")
             .withColumns({"match_id": matches.match_id * 0 + top + 1,
                           "tourney_date": matches.tourney_date * 0 + 99991231}))
    before = {r.match_id: r for r in match_features(matches, "full").collect()}
    after = {r.match_id: r for r in match_features(matches.unionByName(extra), "full").collect()}
    assert all(after[k] == v for k, v in before.items())
